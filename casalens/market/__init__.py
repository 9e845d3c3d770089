"""Housing market analytics: prices by location and month, correlations and time on market."""

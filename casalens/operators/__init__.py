"""General-purpose DataFrame operators that handle key skew while producing exact results."""

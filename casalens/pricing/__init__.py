"""Home price estimation: price models, model evaluation, price flags and seller guidance."""

"""Data quality analysis of the raw export: missing values, rule violations, free text and area coverage."""

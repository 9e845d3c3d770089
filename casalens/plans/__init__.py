"""End-to-end study pipelines, from raw listings to the dashboard CSV, JSON summary and findings."""

"""Structured Streaming jobs over incoming CSV files, the change feed and sellers' price requests."""

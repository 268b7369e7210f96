"""Structured Streaming jobs. Each ``*_SQL`` constant is the DuckDB query for a final result."""

"""Batch jobs and reports. Each ``*_SQL`` constant is a DuckDB reference query used in tests."""

"""Weather-sensor analytics on PySpark: stream ingest, a Parquet lake, daily views and serving."""

__version__ = "0.1.0"

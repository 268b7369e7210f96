"""Statistical and machine learning models for readings and daily statistics."""

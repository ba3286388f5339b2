"""Data quality checks and profiling for feeds and tables."""

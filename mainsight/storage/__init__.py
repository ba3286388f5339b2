"""Parquet storage for job outputs."""

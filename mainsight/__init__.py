"""Mainsight: a PySpark data warehouse for a water utility."""

__version__ = "0.1.0"

"""Structured Streaming versions of the sensor loads and reports."""

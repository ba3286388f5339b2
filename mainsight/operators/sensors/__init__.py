"""Operators for processing and reporting on logger and SCADA readings."""

"""Readers that load tables, landed files, spreadsheets and databases into DataFrames."""

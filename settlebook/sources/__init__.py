"""Readers for tables, workbooks and CSV files, and writers for results."""

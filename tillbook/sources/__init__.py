"""Readers and writers for tables, CSV files, job outputs and published warehouse versions."""

"""Tillbook transforms raw invoice lines into validated tables and sales analytics on Spark."""

__version__ = "0.2.0"

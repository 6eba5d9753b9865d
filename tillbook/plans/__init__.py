"""Batch jobs that compose operators, write the outputs and validate the written data."""

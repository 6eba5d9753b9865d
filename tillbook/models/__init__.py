"""Spark ML models trained on the stored tables."""

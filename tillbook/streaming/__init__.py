"""Structured Streaming jobs that update tables incrementally and resume safely from a checkpoint."""

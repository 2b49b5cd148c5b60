"""Streaming jobs that incrementally update tables as ratings and verdicts arrive."""

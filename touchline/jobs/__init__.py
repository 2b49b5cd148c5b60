"""Batch jobs that take DataFrames and an output directory, and are safe to interrupt and rerun."""

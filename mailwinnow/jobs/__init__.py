"""Batch jobs. Each takes its input and output folders as arguments."""

"""Batch jobs that take paths, publish their output atomically and are safe to rerun."""

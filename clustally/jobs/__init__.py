"""Batch jobs that read input paths, apply operators and store the results. Safe to rerun."""

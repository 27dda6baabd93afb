"""Batch jobs for validation, cleaning, loading, aggregation and store maintenance."""

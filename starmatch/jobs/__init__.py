"""Batch jobs that read inputs from storage and persist their results."""

"""Batch jobs that write tables. Each can be rerun after a failure without manual cleanup."""

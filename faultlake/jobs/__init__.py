"""Batch jobs that write to the lakehouse. Each is safe to rerun after a failure and returns a report of exact counts."""

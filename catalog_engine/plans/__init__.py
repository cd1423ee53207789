"""Batch jobs that write tables: daily loads, refreshes and logs."""

"""Batch jobs that write to a warehouse: full loads, publishing and incremental merges."""

"""Readers and writers for CSV feeds, Parquet extracts, warehouse tables and the SQL catalog."""

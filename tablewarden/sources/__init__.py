"""Data sources and sinks: Parquet stores, shared directories and generated series."""

"""Data sources and sinks: Parquet, CSV, landing folders and relational databases."""

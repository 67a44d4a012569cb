"""Data sources and sinks: Parquet, CSV, the warehouse and relational databases."""

"""Readers and writers for input tables, CSV files, the Parquet warehouse and relational databases."""

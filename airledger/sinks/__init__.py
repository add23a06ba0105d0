"""Sinks for the Parquet warehouse, its run log and views, and relational databases."""

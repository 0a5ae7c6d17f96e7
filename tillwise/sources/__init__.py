"""Table readers and writers for Parquet, CSV, relational databases and scratch storage."""

"""Readers for the raw inputs, the versioned Parquet warehouse and JDBC tables."""

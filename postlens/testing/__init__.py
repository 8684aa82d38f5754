"""Helpers for checking jobs against reference SQL run by DuckDB over the same Parquet tables."""

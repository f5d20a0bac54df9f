"""Readers for the raw JSON files and the typed Parquet input tables."""

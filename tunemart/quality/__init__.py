"""Data quality checks and audits for the staged and loaded tables."""

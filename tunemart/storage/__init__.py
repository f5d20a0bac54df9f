"""Storage layer: Parquet folders, atomically loaded tables and shared scratch space."""

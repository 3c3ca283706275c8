"""Storage layer: Parquet tables with atomic commits, and scratch directories."""

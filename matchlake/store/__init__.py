"""Parquet tables with atomic commits."""

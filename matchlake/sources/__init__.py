"""Data sources: Parquet tables, saved JSON responses and the paginated remote service."""

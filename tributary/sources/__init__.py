"""Table readers: Parquet tables by name, the archived broker log, files on disk."""

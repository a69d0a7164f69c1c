"""Storage layer: Parquet tables with atomic commits, on any file system Spark supports."""

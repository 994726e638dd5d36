"""Table storage for jobs: Parquet directories that are committed atomically."""

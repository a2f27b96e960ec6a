"""Table schemas and Parquet I/O."""

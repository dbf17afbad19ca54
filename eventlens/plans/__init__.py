"""Jobs of (spark, folder) that read the Parquet tables and return a result."""

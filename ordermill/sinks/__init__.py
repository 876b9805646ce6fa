"""Places to write to: Parquet tables with atomic batches, the warehouse, and JDBC databases."""

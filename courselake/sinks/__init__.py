"""Writers: CSV layouts, SQL insert dumps and versioned Parquet tables."""

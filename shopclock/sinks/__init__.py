"""Writers for CSV reports and for Parquet tables that support upserts."""

"""Writers for Parquet tables, upsert tables and individually named files."""

"""Storage layer: keyed Parquet tables, CSV exports and external databases."""

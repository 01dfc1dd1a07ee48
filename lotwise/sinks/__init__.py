"""Writers for CSV, JSON, Parquet and plain text outputs."""

"""Sources and sinks: landed tables, raw CSV export lines, CSV/Parquet outputs."""

"""Sources and sinks: landed Parquet tables, raw CSV files, output folders."""

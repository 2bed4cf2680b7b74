"""Source schemas and I/O for Parquet tables, CSV files, workbooks and keyed tables."""

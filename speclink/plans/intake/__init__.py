"""Type casting, cleaning and data quality reports for the raw sources."""

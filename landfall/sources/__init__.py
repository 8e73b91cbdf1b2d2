"""Sources: landed Parquet objects and their footers."""

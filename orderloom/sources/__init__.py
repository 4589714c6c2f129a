"""I/O for Parquet, CSV, versioned tables, views and scratch folders."""

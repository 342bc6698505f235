"""End-to-end jobs. Each takes DataFrames as input, writes to a warehouse, and is safe to restart."""

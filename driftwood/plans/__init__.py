"""End-to-end jobs. Each public job takes (spark, root), where root is a
folder of Parquet tables, and returns its result DataFrame."""

"""End-to-end jobs and table-level entry points taking (spark, data_dir)."""

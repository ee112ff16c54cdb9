"""End-to-end jobs.  Each public job is a function of ``(spark, tables_dir)`` returning a DataFrame."""

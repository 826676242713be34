"""End-to-end jobs. Each public function takes ``(spark, tables_dir)`` -- a folder
holding the raw Parquet tables -- plus optional keyword arguments, and returns
a DataFrame with the job's result."""

"""End-to-end plans: each takes ``(spark, data_dir)``, runs one job and returns its result."""

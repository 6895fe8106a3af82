"""End-to-end analyses. Each public function takes ``(spark, data_dir)``."""

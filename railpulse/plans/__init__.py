"""End-to-end jobs: one function per report or pipeline, each from (spark, data_dir)."""

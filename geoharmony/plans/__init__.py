"""Pipelines and reporting queries, each a function of ``(spark, data_dir)``."""

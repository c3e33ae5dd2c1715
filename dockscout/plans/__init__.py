"""Analyses. Each is a DataFrame transformation with a ``(spark, data_dir)`` query that runs it on the source tables."""

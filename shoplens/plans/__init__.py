"""Runnable jobs. Each takes ``(spark, data_dir)``, reads the raw tables stored
as ``<data_dir>/<table>.parquet`` and returns its result as a DataFrame."""

"""Whole jobs: each reads the tables it needs from a folder and returns a DataFrame.

Every job function takes ``(spark, base_dir)``, where ``base_dir`` holds one
Parquet file or folder per table (``order_records.parquet`` and so on).
"""

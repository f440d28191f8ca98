"""End-to-end jobs over a folder of raw tables (``<tables_dir>/<name>.parquet``).

Every job takes ``(spark, tables_dir)`` and returns a DataFrame; jobs that
write lake tables, quarantine folders or models do so below a fresh run folder
in the cluster's checkpoint folder and return what they wrote, read back.
"""

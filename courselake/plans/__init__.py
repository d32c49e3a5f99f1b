"""End-to-end jobs over a folder of stored tables.

Every job takes ``(spark, base_dir)`` where ``base_dir`` holds one Parquet dataset per
landed table (``<base_dir>/<table>.parquet``), plus an optional ``out_dir`` for the
tables the job writes (a fresh folder under ``spark.checkpoint.dir`` by default).
Jobs that own a table write it and return it as read back from storage.
"""

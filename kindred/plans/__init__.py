"""Named end-to-end jobs.

Each job takes ``(spark, tables_dir)``: ``tables_dir`` holds the stored
tables as ``<name>.parquet``.  Jobs return a DataFrame; those that must
also write tables (rejects, archives, stream sinks) put them in a fresh
folder under ``spark.checkpoint.dir``.
"""

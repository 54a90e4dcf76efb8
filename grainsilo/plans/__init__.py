"""Named jobs over a folder of statistics tables.

Each job is a function ``(spark, base_dir, **params) -> DataFrame`` that reads the
tables it needs from ``base_dir`` (``<base_dir>/<table>.parquet``) and returns its
result lazily.  Jobs that publish a table write it under the session's output
root (see ``grainsilo.sources.sinks``) and return the table as read back.
"""

"""Whole jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the deployment's tables as ``<name>.parquet``.  Jobs that
must persist a result write it under the session's ``spark.checkpoint.dir``
and return the table read back.
"""

"""Named queries and whole jobs over a folder of input tables.

Every query function takes ``(spark, data_dir)`` and returns a DataFrame;
``data_dir`` holds the tables as ``<name>.parquet``.
"""

"""Jobs that connect operators to their inputs and output tables.

Every job with the signature ``(spark, data_dir)`` reads the Parquet tables in that directory and
returns a DataFrame. Jobs that write tables also take ``root``, the store's directory, which
defaults to a new directory under ``spark.checkpoint.dir``.
"""

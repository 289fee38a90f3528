"""Complete jobs. Each public job is a function of (spark, data_dir) returning a DataFrame.

``data_dir`` is a folder holding the tables as ``<name>.parquet``.
"""

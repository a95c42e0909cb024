"""Complete jobs.  Each public job takes ``(spark, data_dir)``, where ``data_dir``
holds the input tables as ``<name>.parquet``, and returns a DataFrame."""

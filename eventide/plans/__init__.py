"""Jobs over the shop's tables. Each takes ``(spark, base)``, where ``base`` is the folder
holding the tables as ``<name>.parquet``, and returns its result as a DataFrame."""

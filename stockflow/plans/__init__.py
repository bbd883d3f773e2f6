"""End-to-end jobs. Each takes ``(spark, data_dir)``, where ``data_dir``
holds the landed raw tables as ``<table>.parquet``, and returns a lazy
DataFrame (jobs that publish tables return the published table)."""

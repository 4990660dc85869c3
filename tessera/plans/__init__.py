"""End-to-end batch jobs. Each public job takes ``(spark, data_dir)``, reads the Parquet
tables it needs from ``data_dir`` and returns its result DataFrame; jobs that write
outputs write below the session's shared folder (``spark.checkpoint.dir``)."""

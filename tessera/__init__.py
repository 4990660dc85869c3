"""tessera: Spark-native jobs for ingesting, enriching and modelling tabular data.

The library is a set of plain functions from DataFrame to DataFrame, grouped by role:

- ``tessera.sources`` / ``tessera.sinks``: readers and writers (delimited text, JSON
  envelopes, relational tables over JDBC, Parquet tables).
- ``tessera.functions``: column expressions (line splitting, message codecs, tuple
  rendering, hash buckets, epoch dates).
- ``tessera.operators``: the reusable operators (positional and header-driven parsing,
  joins, metrics, time-series windows, classifiers, forecasters).
- ``tessera.plans``: the end-to-end batch jobs, one function per job taking
  ``(spark, data_dir)``.
- ``tessera.streaming``: the Structured Streaming versions of the arriving-data jobs.
"""

__all__ = ["sources", "sinks", "functions", "operators", "plans", "streaming"]

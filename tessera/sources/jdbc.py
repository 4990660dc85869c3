"""Relational tables over JDBC."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tessera.session import single_machine

URL_SETTING = "spark.tessera.jdbc.url"
# Holds the part number of each row in tables that are read in parallel.
PART_COLUMN = "read_part"


def database_url(spark: SparkSession, url: str | None = None) -> str:
    """``url``, or else the one that the session names in ``spark.tessera.jdbc.url``.

    Without either, a single-machine session gets an in-process database of its own. On a
    cluster every process would see a different one, so there a missing URL is an error.
    """
    found = url or spark.conf.get(URL_SETTING, None)
    if found:
        return found
    if not single_machine(spark):
        raise RuntimeError(f"no database is configured; pass a JDBC URL or set {URL_SETTING}")
    return f"jdbc:derby:memory:tessera-{uuid.uuid4().hex};create=true"


def new_table_name(prefix: str) -> str:
    """A table name that no earlier run has used."""
    return f"{prefix}_{uuid.uuid4().hex}".upper()


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None, num_partitions: int = 8,
              properties: dict | None = None) -> DataFrame:
    """Full scan of a relational table.

    With ``partition_column`` the scan is split into ``num_partitions`` range queries run in
    parallel; filters and projections on the result are pushed into the SQL Spark sends.
    """
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                           upperBound=upper, numPartitions=num_partitions, properties=props)


def read_parts(spark: SparkSession, url: str, table: str, n_parts: int = 64, num_partitions: int = 8,
               properties: dict | None = None) -> DataFrame:
    """A table written by ``write_in_parts``, read over ``num_partitions`` connections at once.

    Each asks for its own range of part numbers, also where all other columns are text.
    """
    return read_jdbc(spark, url, table, PART_COLUMN, 0, n_parts, min(num_partitions, n_parts), properties).drop(PART_COLUMN)

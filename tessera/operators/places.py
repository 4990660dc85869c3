"""Row numbers within groups of any size, groups held in pieces, and the first rows of a table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import materialize


def with_places(df: DataFrame, key: str, order: Sequence[str], place: str = "place") -> DataFrame:
    """``df`` with each row's ``place`` within its ``key``, from 0, in the order of ``order``.

    A window would put all rows of a key into one task. Here rows are sorted across the cluster,
    so a hot key may span many tasks, and places follow from how many of its rows the tasks before
    hold. Nulls are one key and come first. Rows equal in key and order are numbered in any order.
    """
    spark = df.sparkSession
    rows = df.select(F.col(key).alias("key"), F.struct(*order).alias("by"), F.struct(*df.columns).alias("row"))
    rows = materialize(spark, rows, "places-rows").repartitionByRange("key", "by").sortWithinPartitions("key", "by")
    rows = materialize(spark, rows.select("key", "row", F.monotonically_increasing_id().alias("at")), "places-sorted")
    rows = rows.withColumn("task", F.shiftright("at", 33))
    counts = rows.groupBy("task", "key").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("key").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = materialize(spark, counts.select(
        F.col("task").alias("in_task"), F.col("key").alias("of_key"),
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift")), "places-starts")
    placed = rows.join(starts, (F.col("task") == F.col("in_task")) & F.col("key").eqNullSafe(F.col("of_key")))
    return placed.select("row.*", (F.col("at") + F.col("shift")).alias(place))


def first_rows(df: DataFrame, n: int, *order: Column, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows in an order, numbered from 1 in the column ``rank``.

    Every task keeps its own first ``n`` rows and one task merges those, so nothing else is sorted
    or shuffled. End the order with a key, or equal rows may come out differently in each run.
    """
    first = df.orderBy(*order).limit(n)
    return first.select(F.row_number().over(Window.orderBy(*order)).alias(rank), *df.columns)


def cogroup_pieces(inputs: Mapping[str, tuple[DataFrame, Sequence[str]]], key: str, rows: int = 1000) -> DataFrame:
    """Each key's records from several inputs side by side, in pieces of at most ``rows`` records.

    ``inputs`` names the inputs, each with the columns that order its records. Gives ``key``,
    ``piece`` (from 0) and an array of records for each input: piece ``p`` holds those from place
    ``p * rows`` on, and is empty where an input has fewer. So a key with half of all records is
    many rows of bounded size, dealt to many tasks. Records with a null key form a group too.
    """
    parts = None
    for name, (df, order) in inputs.items():
        placed = with_places(df.select(F.col(key).alias("key"), F.struct(*df.columns).alias("record"),
                                       F.struct(*order).alias("sorted_by")), "key", ["sorted_by"])
        part = placed.select("key", F.floor(F.col("place") / rows).cast("int").alias("piece"),
                             F.struct("place", "record").alias(name))
        parts = part if parts is None else parts.unionByName(part, allowMissingColumns=True)
    # Lists leave out nulls, which stand for the other inputs' records.
    lists = [F.transform(F.sort_array(F.collect_list(name), asc=True), lambda x: x["record"]).alias(name) for name in inputs]
    return parts.groupBy("key", "piece").agg(*lists).withColumnRenamed("key", key)

"""JSON envelope operators: parse the ``fields`` object of each record, quarantine the
records whose ``fields`` is not an object, discover keys and flatten to string columns."""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import md5

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.json_text import fields_map, parse_object_fields

# Column names that the flattened table uses for itself.
RESERVED = {"file_name", "recordid", "batch"}


def parsed(records: DataFrame, col: str = "fields") -> DataFrame:
    """Records with ``_status`` ('ok', 'none', 'rejected') and ``_map`` (string map)."""
    p = records.withColumn("_p", parse_object_fields(F.col(col)))
    return p.select("*", F.col("_p.status").alias("_status"), fields_map(F.col("_p")).alias("_map")).drop("_p")


def accepted(p: DataFrame) -> DataFrame:
    return p.filter(F.col("_status") != "rejected")


def rejected(p: DataFrame) -> DataFrame:
    return p.filter(F.col("_status") == "rejected")


def field_rows(p: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Long form: one row per accepted record and key, ``(keep..., key, value)``."""
    return accepted(p).select(*keep, F.explode("_map").alias("key", "value"))


def discover_keys(p: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per key (and ``by`` group): rows holding it and distinct files among them."""
    rows = field_rows(p, [*by, "file_name"])
    return rows.groupBy(*by, "key").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("file_name").alias("n_files")
    )


def key_names(p: DataFrame) -> list[str]:
    """Sorted distinct keys; only the key vocabulary reaches the driver."""
    return sorted(r[0] for r in accepted(p).select(F.explode(F.map_keys("_map"))).distinct().collect())


def column_name(key: str) -> str:
    """Column name of a key, from the key alone, so it is the same in every batch.

    Catalogs ignore case, so a key that is not all lower case gets a suffix from its hash, as
    does one that the table uses itself or that looks as if it had such a suffix.
    """
    if key and key == key.lower() and key not in RESERVED and "__" not in key:
        return key
    return f"{key}__{md5(key.encode()).hexdigest()[:8]}"


def flatten(p: DataFrame, keys: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """One string column per key; an absent key is NULL."""
    m = F.col("_map")
    return accepted(p).select(*keep, *[F.try_element_at(m, F.lit(k)).alias(column_name(k)) for k in keys])


def file_summary(p: DataFrame) -> DataFrame:
    """Per file: earliest arrival, records, rejected, empty, and distinct keys."""
    status = F.col("_status")
    per_file = p.groupBy("file_name").agg(
        F.min("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(status == "rejected").alias("n_rejected"),
        F.count_if((status != "rejected") & (F.size("_map") == 0)).alias("n_empty"),
    )
    keys = field_rows(p, ["file_name"]).groupBy("file_name").agg(F.countDistinct("key").alias("n_keys"))
    return per_file.join(keys, "file_name", "left").select(
        "file_name", "arrived_at", "n_records", "n_rejected", "n_empty",
        F.coalesce(F.col("n_keys"), F.lit(0)).alias("n_keys"),
    )

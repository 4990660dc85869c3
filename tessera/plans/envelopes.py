"""Open-data envelope jobs: JSON records arriving in files, whose ``fields`` object has
keys that vary by dataset and record. The jobs parse, quarantine, profile and flatten
them into an all-string warehouse table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.envelopes import (
    accepted, discover_keys, field_rows, file_summary, flatten, key_names, parsed, rejected,
)
from tessera.session import fresh_path, materialize, read_table
from tessera.sinks.tables import create_string_table, read_back
from tessera.sources.files import read_json_arrays


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    records = read_table(spark, data_dir, "open_records").select(
        "recordid", "datasetid", "fields", "file_name", "arrived_at")
    return parsed(records)


def envelope_read_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted records with ``fields`` as a string map."""
    p = _parsed(spark, data_dir)
    return p.filter(F.col("_status") != "rejected").select(
        "recordid", "file_name", "datasetid", F.col("_map").alias("fields"))


def envelopes_from_files(spark: SparkSession, folder: str, rejects: str) -> DataFrame:
    """The envelopes of the files below ``folder``, each a JSON array, with ``fields`` as a string map.

    Below ``rejects`` it writes the elements whose ``fields`` is no object (``elements``) and the
    files that are not one valid array (``files``).
    """
    elements, broken = read_json_arrays(spark, folder)
    broken.write.parquet(f"{rejects}/files")
    member = lambda name: F.try_element_at("members", F.lit(name))
    # A text written as a JSON string loses its quotes and escapes here, and a null is no text.
    text = lambda name: F.get_json_object(F.concat(F.lit("["), member(name), F.lit("]")), "$[0]").alias(name)
    names = "recordid", "datasetid", "record_timestamp"
    p = parsed(elements.select("source_file", "pos", F.col("members").isNull().alias("odd"), *map(text, names), member("fields").alias("fields")))
    usable = ~F.col("odd") & (F.col("_status") != "rejected")
    p.filter(~usable).select("source_file", "pos", *names, "fields").write.parquet(f"{rejects}/elements")
    return p.filter(usable).select("source_file", *names, F.col("_map").alias("fields"))


def envelope_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose ``fields`` text is not a JSON object."""
    return rejected(_parsed(spark, data_dir)).select("recordid", "file_name", "fields")


def envelope_discover_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every key under ``fields`` with the rows and files holding it."""
    return discover_keys(_parsed(spark, data_dir))


def envelope_keys_per_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys per dataset with the number of rows holding each."""
    return discover_keys(_parsed(spark, data_dir), by=["datasetid"]).drop("n_files")


def envelope_field_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long form of the flattened table: one row per record and key."""
    return field_rows(_parsed(spark, data_dir), ["recordid", "file_name"])


def envelope_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arriving file: records, rejects, empty records and distinct keys."""
    return file_summary(_parsed(spark, data_dir))


def envelope_flatten_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The all-string warehouse table: one column per discovered key, created new.

    The parsed records are written once to the shared folder, so the key discovery and
    the flattening read them instead of parsing twice.
    """
    p = materialize(spark, _parsed(spark, data_dir), "envelopes_parsed")
    table = fresh_path(spark, "envelope_table")
    create_string_table(flatten(p, key_names(p), keep=["file_name", "recordid"]), table)
    return read_back(spark, table)


def envelope_current_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest usable delivery of each record.

    Deliveries whose ``fields`` is not a JSON object are passed over. Of equally late ones the
    greatest by file name and then by content counts, so the order of rows does not matter.
    """
    order = ["arrived_at", "file_name", "fields", "datasetid", "record_timestamp"]
    usable = accepted(parsed(read_table(spark, data_dir, "open_records").select("recordid", *order)))
    latest = usable.groupBy("recordid").agg(F.max(F.struct(*order)).alias("row"))
    return latest.select("recordid", *[f"row.{c}" for c in ("datasetid", "record_timestamp", "fields", "file_name", "arrived_at")])

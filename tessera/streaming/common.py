"""Shared streaming plumbing: arriving-file sources, idempotent batch sinks, runners."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def arriving(spark: SparkSession, source: str, schema: StructType,
             max_files: int | None = None) -> DataFrame:
    """A stream of the Parquet files that appear under ``source`` (folder or glob)."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def table_glob(data_dir: str, name: str) -> str:
    """A glob naming the Parquet table ``name`` in ``data_dir`` as an arriving file."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def batch_writer(target: str, transform: Callable[[DataFrame, int], DataFrame]):
    """A foreachBatch function writing ``transform(batch)`` to ``target/batch=<id>``.

    Overwriting the batch's own folder makes a replayed batch harmless. The batch is kept
    while it is processed, as a transform may read it more than once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            transform(batch, batch_id).write.mode("overwrite").parquet(f"{target}/batch={batch_id}")
        finally:
            batch.unpersist()
    return write


def run_available(stream_writer) -> None:
    """Process everything available now, then stop."""
    q = stream_writer.trigger(availableNow=True).start()
    q.awaitTermination()


def read_batches(spark: SparkSession, target: str, schema: StructType | None = None) -> DataFrame:
    """All batch folders of ``target`` as one table (columns merged by name)."""
    reader = spark.read.option("mergeSchema", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(target)

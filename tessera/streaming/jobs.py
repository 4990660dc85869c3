"""Streaming versions of the arriving-data jobs.

Each ``*_stream`` function takes the arriving-file source, a target folder and a
checkpoint folder, processes what is available and returns the target as it stands.
Running it again with the same checkpoint continues where the last run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.delimited import CONSO_COLUMNS
from tessera.operators.envelopes import flatten, key_names, parsed
from tessera.operators.forecast import forecast
from tessera.operators.timeseries import daily_mean
from tessera.plans.consumption import flow_join
from tessera.plans.planets import PLANET_COLUMNS, payload_rows, rejected_payloads
from tessera.session import materialize
from tessera.sinks.tables import replace_rows
from tessera.sources.files import source_path
from tessera.streaming.common import arriving, batch_writer, read_batches, run_available

FLOW_COLUMNS = [*CONSO_COLUMNS, "date_publication", "ligne", "code", "int_v2_40c"]


def conso_enrich_stream(spark: SparkSession, source: str, naf: DataFrame, target: str,
                        checkpoint: str, schema, max_files: int | None = None) -> DataFrame:
    """Lines of consumption files parsed by their file's header and joined to the lookup.

    A file's lines may arrive in several batches and before its header. Headers are kept
    beside the target; lines without one wait there until it arrives, so the result is that
    of the batch job however the lines are spread. ``max_files`` limits a micro-batch.
    """
    headers, waiting = f"{target}-headers", f"{target}-waiting"

    def enrich(batch: DataFrame, batch_id: int) -> DataFrame:
        batch.filter("line_no = 1").write.mode("overwrite").parquet(f"{headers}/batch={batch_id}")
        known = spark.read.schema(schema).parquet(*[f"{headers}/batch={i}" for i in range(batch_id + 1)])
        lines = batch.filter("line_no > 1")
        if batch_id:
            lines = lines.unionByName(spark.read.schema(schema).parquet(f"{waiting}/batch={batch_id - 1}"))
        files = known.select("source_file").distinct()
        lines.join(files, "source_file", "left_anti").select(*schema.names) \
            .write.mode("overwrite").parquet(f"{waiting}/batch={batch_id}")
        joined = flow_join(known.unionByName(lines.join(files, "source_file", "left_semi")), naf)
        for c in FLOW_COLUMNS:
            if c not in joined.columns:
                joined = joined.withColumn(c, F.lit(None).cast("string"))
        return joined.select(*FLOW_COLUMNS)

    stream = arriving(spark, source, schema, max_files)
    run_available(stream.writeStream.foreachBatch(batch_writer(target, enrich))
                  .option("checkpointLocation", checkpoint))
    return read_batches(spark, target).select(*FLOW_COLUMNS)


def envelope_ingest_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                           schema) -> DataFrame:
    """Each micro-batch of envelope records flattened to string columns for the keys it
    holds; the table's columns grow as new keys arrive (batches merge by name)."""
    def flat(batch: DataFrame, _: int) -> DataFrame:
        p = materialize(spark, parsed(batch), "envelopes")
        return flatten(p, key_names(p), keep=["file_name", "recordid"])

    stream = arriving(spark, source, schema, max_files=1)
    run_available(stream.writeStream.foreachBatch(batch_writer(target, flat))
                  .option("checkpointLocation", checkpoint))
    return read_batches(spark, target).drop("batch")


def daily_mean_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                      schema) -> DataFrame:
    """Running daily means per series, kept up to date in the table ``target``.

    Sum and counts per series and day are state in the checkpoint. Each batch puts the days it
    updated in the place of their old rows, so the target always has one row for a series and
    day, also after a batch is replayed. No watermark: late rows still count."""
    ticks = arriving(spark, source, schema).select("series", "Timestamp", "Weighted_Price")
    agg = daily_mean(ticks)

    def update(batch: DataFrame, _: int) -> None:
        # Stored by month, as a folder for each day would hold little more than its file's footer.
        days = batch.withColumn("month", F.trunc("day", "month"))
        replace_rows(materialize(batch.sparkSession, days, "updated-days"), target, ["series", "day"], "month")

    run_available(agg.writeStream.outputMode("update").foreachBatch(update).option("checkpointLocation", checkpoint))
    return spark.read.parquet(target).select("series", "day", "mean_price", "n_rows", "n_values")


def forecast_serve_stream(spark: SparkSession, source: str, models: DataFrame, target: str,
                          checkpoint: str, schema) -> DataFrame:
    """Requests answered as they arrive, joined to the static model table; the file sink
    with its checkpoint answers each request exactly once, and ids seen before are kept in
    state, so a request delivered again is not answered again."""
    req = arriving(spark, source, schema).dropDuplicates(["request_id"]).select(
        "request_id", "series", F.posexplode("instances").alias("pos", "instance"))
    answered = forecast(req.withColumn("pos", F.col("pos").cast("int")), models, "instance")
    run_available(answered.select("request_id", "series", "pos", "instance", "prediction")
                  .writeStream.format("parquet").option("checkpointLocation", checkpoint)
                  .option("path", target))
    return spark.read.parquet(target)


def planet_append_stream(spark: SparkSession, source: str, seed: DataFrame, target: str,
                         rejects: str, checkpoint: str, schema) -> DataFrame:
    """Payloads validated as they arrive; valid rows appended to the planet table seeded
    with ``seed``, invalid payloads written apart. Each batch overwrites its own folder,
    so a replay applies no payload twice, nor does a payload delivered again."""
    seed.select(*PLANET_COLUMNS).write.mode("overwrite").parquet(f"{target}/batch=seed")

    def apply(batch: DataFrame, batch_id: int) -> DataFrame:
        rejected_payloads(batch).write.mode("overwrite").parquet(f"{rejects}/batch={batch_id}")
        return payload_rows(batch).select(*PLANET_COLUMNS)

    stream = arriving(spark, source, schema).dropDuplicates(["request_id"])
    run_available(stream.writeStream.foreachBatch(batch_writer(target, apply))
                  .option("checkpointLocation", checkpoint))
    return spark.read.parquet(target).select(*PLANET_COLUMNS)


def publish_stream(spark: SparkSession, source: str, topic: str, checkpoint: str, schema) -> DataFrame:
    """Each arriving file row becomes one message in the ``topic`` folder; the file sink
    and its checkpoint publish every file exactly once."""
    from tessera.operators.relay import publish

    files = arriving(spark, source, schema)
    run_available(publish(files).writeStream.format("parquet").option("path", topic)
                  .option("checkpointLocation", checkpoint))
    return spark.read.parquet(topic)


def publish_files_stream(spark: SparkSession, folder: str, topic: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Each text file that arrives below ``folder`` becomes one message in the ``topic`` folder.

    Messages have the file's path as ``file_name`` and the time it was written as ``arrived_at``.
    The checkpoint knows the files published before, so a restart repeats none. ``max_files``
    limits a micro-batch. A file is held whole, as it is one message; files of no bytes are passed
    over, as Spark does. Move files into the folder once they are complete.
    """
    from tessera.operators.relay import publish

    reader = spark.readStream.schema("value string").option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    files = reader.text(folder, wholetext=True).select(source_path().alias("file_name"), F.col("_metadata.file_modification_time").alias("arrived_at"),
                                       F.col("value").alias("content"))
    run_available(publish(files).writeStream.format("parquet").option("path", topic).option("checkpointLocation", checkpoint))
    return spark.read.parquet(topic)


def consume_stream(spark: SparkSession, source: str, table: str, quarantine: str,
                   checkpoint: str, schema, keep: list[str], dedup_key: str | None = "message_id") -> DataFrame:
    """Messages decoded as they arrive; readings appended to ``table``, rejected messages
    and lines written to ``quarantine``. With ``dedup_key`` a redelivered message is
    dropped against the ids kept in the checkpointed state, across restarts too."""
    from tessera.operators.relay import (
        checked, classify_lines, decoded_elements, readings, rejected_lines,
    )

    msgs = arriving(spark, source, schema)
    if dedup_key:
        msgs = msgs.dropDuplicates([dedup_key])

    def load(batch: DataFrame, batch_id: int) -> DataFrame:
        if dedup_key:
            checked(batch).filter(F.col("reason").isNotNull()).select(dedup_key, "reason") \
                .write.mode("overwrite").parquet(f"{quarantine}/messages/batch={batch_id}")
        lines = classify_lines(decoded_elements(batch, keep=keep))
        rejected_lines(lines, [*keep, "pos"]).write.mode("overwrite") \
            .parquet(f"{quarantine}/lines/batch={batch_id}")
        return readings(lines, [*keep, "pos"])

    run_available(msgs.writeStream.foreachBatch(batch_writer(table, load))
                  .option("checkpointLocation", checkpoint))
    return spark.read.parquet(table).drop("batch")

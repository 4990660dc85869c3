"""The streaming jobs run over the given tables: each table is read as one arriving
file, processed until nothing is left, and the job's target is returned. Targets and
checkpoints live under the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.plans.prices import stored_split, train_models
from tessera.session import fresh_path, read_table
from tessera.streaming.common import table_glob
from tessera.streaming.jobs import (
    conso_enrich_stream, consume_stream, daily_mean_stream, envelope_ingest_stream,
    forecast_serve_stream, planet_append_stream, publish_stream,
)


def _schema(spark: SparkSession, data_dir: str, name: str):
    return read_table(spark, data_dir, name).schema


def conso_stream_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arriving consumption files enriched with the industry lookup and appended."""
    base = fresh_path(spark, "conso_stream")
    naf = read_table(spark, data_dir, "naf_codes").select("ligne", "code_naf", "int_v2_40c")
    return conso_enrich_stream(spark, table_glob(data_dir, "conso_lines"), naf, f"{base}/table",
                               f"{base}/checkpoint", _schema(spark, data_dir, "conso_lines"))


def envelope_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arriving envelope records flattened into a table whose columns grow."""
    base = fresh_path(spark, "envelope_stream")
    return envelope_ingest_stream(spark, table_glob(data_dir, "open_records"), f"{base}/table",
                                  f"{base}/checkpoint", _schema(spark, data_dir, "open_records"))


def ticks_daily_mean_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily means kept up to date as ticks arrive in any order."""
    base = fresh_path(spark, "ticks_stream")
    return daily_mean_stream(spark, table_glob(data_dir, "price_ticks"), f"{base}/table",
                             f"{base}/checkpoint", _schema(spark, data_dir, "price_ticks"))


def price_forecast_stream_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arriving forecast requests answered with the stored per-series models."""
    base = fresh_path(spark, "forecast_stream")
    models = train_models(spark, stored_split(spark, data_dir), f"{base}/models")
    return forecast_serve_stream(spark, table_glob(data_dir, "forecast_requests"), models,
                                 f"{base}/answers", f"{base}/checkpoint",
                                 _schema(spark, data_dir, "forecast_requests"))


def planet_payload_stream_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arriving planet payloads validated and appended to the seeded planet table."""
    base = fresh_path(spark, "planet_stream")
    return planet_append_stream(spark, table_glob(data_dir, "planet_payloads"),
                                read_table(spark, data_dir, "planet_rows"), f"{base}/table",
                                f"{base}/rejected", f"{base}/checkpoint",
                                _schema(spark, data_dir, "planet_payloads"))


def relay_consume_messages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arriving relay messages decoded once per message id and loaded as readings."""
    base = fresh_path(spark, "relay_consume")
    return consume_stream(spark, table_glob(data_dir, "relay_messages"), f"{base}/readings",
                          f"{base}/quarantine", f"{base}/checkpoint",
                          _schema(spark, data_dir, "relay_messages"), keep=["message_id"])


def relay_publish_files_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arriving relay files published as one message each to a topic folder."""
    base = fresh_path(spark, "relay_publish")
    return publish_stream(spark, table_glob(data_dir, "relay_files"), f"{base}/topic",
                          f"{base}/checkpoint", _schema(spark, data_dir, "relay_files"))


def relay_files_to_table_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-to-end relay: a publishing stream writes messages to a topic folder, a
    consuming stream (its own checkpoint) loads them; returns the readings table."""
    base = fresh_path(spark, "relay_e2e")
    topic = publish_stream(spark, table_glob(data_dir, "relay_files"), f"{base}/topic",
                           f"{base}/publish_checkpoint", _schema(spark, data_dir, "relay_files"))
    return consume_stream(spark, f"{base}/topic", f"{base}/readings", f"{base}/quarantine",
                          f"{base}/consume_checkpoint", topic.schema,
                          keep=["file_name", "arrived_at"], dedup_key=None)

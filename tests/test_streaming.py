"""Streams survive restarts: two runs on one checkpoint with a file added in between
load every row exactly once and equal the batch result."""

import datetime as dt
from tessera.operators.timeseries import daily_mean
from tessera.streaming.jobs import daily_mean_stream

TICKS = "series string, Timestamp long, Weighted_Price double"


def test_daily_mean_stream_restart(spark, tmp_path):
    src, out, ck = tmp_path / "in", tmp_path / "out", tmp_path / "ck"
    first = [("a", 0, 1.0), ("a", 10, 3.0), ("b", 86400, float("nan"))]
    late = [("a", 20, 5.0), ("b", 86401, 2.0), ("a", -1, None)]
    schema = spark.createDataFrame([], TICKS).schema
    spark.createDataFrame(first, TICKS).write.parquet(str(src / "f1"))
    daily_mean_stream(spark, f"{src}/*", str(out), str(ck), schema)
    spark.createDataFrame(late, TICKS).write.parquet(str(src / "f2"))
    got = daily_mean_stream(spark, f"{src}/*", str(out), str(ck), schema)
    again = daily_mean_stream(spark, f"{src}/*", str(out), str(ck), schema)
    want = daily_mean(spark.createDataFrame(first + late, TICKS))
    as_set = lambda df: sorted(tuple(r) for r in df.select("series", "day", "mean_price", "n_rows", "n_values").collect())
    assert as_set(got) == as_set(want) == as_set(again)
    assert dict(((r.series, r.day), r.mean_price) for r in got.collect())[("a", dt.date(1970, 1, 1))] == 3.0
    # Late ticks replaced their days in the table itself.
    assert spark.read.parquet(str(out)).groupBy("series", "day").count().where("count > 1").isEmpty()


def test_relay_consume_restart_ignores_redelivery(spark, tmp_path):
    import base64
    import json

    from tessera.streaming.jobs import consume_stream

    def msg(mid, lines):
        return (mid, base64.b64encode(json.dumps(lines).encode()).decode())

    # Made-up relay messages for the test; m1 is redelivered after a restart.
    one = ['{"operateur": "A", "annee": 2020, "code_naf": "x", "conso": 1.5, "pdl": 3}', "", "[1]"]
    two = ['{"operateur": "B", "conso": "7", "pdl": 2.5}']
    schema = "message_id string, data string"
    src = tmp_path / "in"
    spark.createDataFrame([msg("m1", one)], schema).write.parquet(str(src / "f1"))
    args = (str(tmp_path / "t"), str(tmp_path / "q"), str(tmp_path / "ck"),
            spark.createDataFrame([], schema).schema)
    consume_stream(spark, f"{src}/*", *args, keep=["message_id"])
    spark.createDataFrame([msg("m1", one), msg("m2", two), ("m3", "not base64!")], schema) \
        .write.parquet(str(src / "f2"))
    got = consume_stream(spark, f"{src}/*", *args, keep=["message_id"])
    rows = sorted(tuple(r) for r in got.select("message_id", "pos", "operateur", "annee", "conso", "pdl").collect())
    assert rows == [("m1", 0, "A", "2020", 1.5, 3), ("m2", 0, "B", None, None, None)]
    quarantined = spark.read.parquet(str(tmp_path / "q" / "messages")).collect()
    assert [(r.message_id, r.reason) for r in quarantined] == [("m3", "base64")]
    assert spark.read.parquet(str(tmp_path / "q" / "lines")).count() == 1

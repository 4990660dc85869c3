"""Cases at the edges of the jobs: very long values, odd numbers, missing parts, late parts."""

import base64
import json
import random

import pytest
from pyspark.sql import functions as F
from tessera.operators.classify import classifier_pipeline, score
from tessera.operators.delimited import parse_report
from tessera.operators.envelopes import column_name
from tessera.operators.metrics import roc_auc
from tessera.streaming.jobs import conso_enrich_stream, forecast_serve_stream

LINES = "source_file string, line_no long, line string"
NAF = "ligne string, code_naf string, int_v2_40c string"


def test_roc_area_of_many_distinct_scores(spark):
    rng = random.Random(3)
    rows = [(rng.random(), int(rng.random() < 0.4)) for _ in range(100_000)]
    below = wins = 0
    for _, label in sorted(rows):
        wins += below * label
        below += 1 - label
    df = spark.createDataFrame(rows, "s double, y int").repartition(7)
    for _ in range(2):
        found = roc_auc(df, "y", "s").first()
        assert found.auc == pytest.approx(wins / below / (len(rows) - below), abs=1e-9)


def test_long_quoted_field_is_one_field(spark):
    text = 'a;"' + 'x;\\"' * 30_000 + '";b'
    rows = [("f", 1, "p;q;r"), ("f", 2, text)]
    assert parse_report(spark.createDataFrame(rows, LINES)).first().n_ok == 1


def test_column_names_do_not_depend_on_other_keys():
    names = {k: column_name(k) for k in ("code", "Code", "recordid", "batch", "code__1")}
    assert names["code"] == "code" and len({n.lower() for n in names.values()}) == 5
    assert not {"recordid", "batch"} & set(names.values())


def test_stream_holds_lines_until_their_header_arrives(spark, tmp_path):
    naf = spark.createDataFrame([("9", "1", "one")], NAF)
    parts = [[("f", 2, "1;a"), ("g", 1, "operateur;code_naf")], [("f", 1, "code_naf;operateur"), ("g", 2, "b;1")], [("f", 3, "1;c")]]
    schema = spark.createDataFrame([], LINES).schema
    for i, part in enumerate(parts):
        spark.createDataFrame(part, LINES).coalesce(1).write.parquet(str(tmp_path / "in" / str(i)))
        got = conso_enrich_stream(spark, f"{tmp_path}/in/*", naf, str(tmp_path / "out"), str(tmp_path / "ck"), schema, max_files=1)
    assert sorted(r.operateur for r in got.collect()) == ["a", "b", "c"]


def test_repeated_request_is_answered_once(spark, tmp_path):
    schema = "request_id long, series string, instances array<double>"
    models = spark.createDataFrame([("s", 0.0, 1.0, [0.1] * 29)], "series string, lo double, hi double, params array<double>")
    for name in ("a", "b"):
        spark.createDataFrame([(1, "s", [0.5])], schema).write.parquet(str(tmp_path / "in" / name))
        got = forecast_serve_stream(spark, f"{tmp_path}/in/*", models, str(tmp_path / "out"), str(tmp_path / "ck"),
                                    spark.createDataFrame([], schema).schema)
    assert got.count() == 1


def test_classifier_scores_rows_with_missing_features(spark):
    rows = [(i, None if i % 7 == 0 else i % 28 + 1, i % 7 + 1, None if i % 11 == 0 else "AB"[i % 2], 10 + i % 30,
             None if i % 13 == 0 else i % 40, float(i % 50), int(i % 50 > 25)) for i in range(400)]
    df = spark.createDataFrame(rows, "flight_id long, DayofMonth int, DayOfWeek int, Carrier string, OriginAirportID int, "
                                     "DestAirportID int, DepDelay double, label int")
    scored = score(classifier_pipeline().fit(df.where("flight_id < 300")), df)
    assert scored.where(F.col("probability").isNotNull()).count() == 400

"""Small hand-built cases for the operators, including odd rows."""

import base64
import json
import math
import random
import struct

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.functions.dates import epoch_to_date
from tessera.operators.classify import index_strings, threshold_label
from tessera.operators.delimited import parse_by_header, parse_report, split_fields, split_fields_strict
from tessera.operators.forecast import fit_series, forecast, forward, loss_and_grad
from tessera.operators.metrics import classification_metrics, roc_auc
from tessera.operators.timeseries import holdout_tail, min_max_scale, next_step_pairs, scale_bounds

NAMES3 = ["a", "b", "c"]


def test_split_fields_by_position(spark):
    df = spark.createDataFrame([("1;01;a;extra",), ("1;01",), ("1;;",), ('1;"x;y"',), ("1;2;3\r",)], "line string")
    got = [tuple(r) for r in split_fields(df, NAMES3).collect()]
    assert got == [("1", "01", "a"), ("1", "01", None), ("1", "", ""), ("1", '"x', 'y"'), ("1", "2", "3")]


def test_strict_split_refuses_short_lines(spark):
    df = spark.createDataFrame([("1;2;3",), ("1;01",)], "line string")
    with pytest.raises(ValueError, match="1 lines"):
        split_fields_strict(df, NAMES3)
    assert split_fields_strict(df.limit(1), NAMES3).count() == 1


def test_parse_by_header_aligns_drifted_files(spark):
    rows = [("f1", 1, "a;b"), ("f1", 2, "1;2"), ("f1", 3, ""), ("f2", 1, "b;a;c\r"), ("f2", 2, '4;3;"5;6"'),
            ("f2", 3, "7;;8;9")]
    df = spark.createDataFrame(rows, "source_file string, line_no long, line string")
    got = sorted(tuple(r) for r in parse_by_header(df, standard=["a", "b", "c"]).collect())
    assert got == [("f1", 2, "1", "2", None), ("f2", 2, "3", "4", "5;6"), ("f2", 3, None, "7", "8")]


def test_parse_report_counts(spark):
    rows = [("f", 1, "a;b;c"), ("f", 2, "1;2;3"), ("f", 3, ""), ("f", 4, "1;2"), ("f", 5, '1;"2;x";3;4'),
            ("f", 6, '1;"2;x";3'), ("g", 1, "a")]
    df = spark.createDataFrame(rows, "source_file string, line_no long, line string")
    got = {r.source_file: tuple(r)[1:] for r in parse_report(df).collect()}
    assert got == {"f": (3, 6, 1, 1, 1, 2), "g": (1, 1, 0, 0, 0, 0)}


def test_epoch_to_date(spark):
    df = spark.createDataFrame([(-1,), (86399,), (86400,)], "t long")
    assert [str(r[0]) for r in df.select(epoch_to_date(F.col("t"))).collect()] == ["1969-12-31", "1970-01-01", "1970-01-02"]


def test_threshold_label(spark):
    df = spark.createDataFrame([(15.0,), (16.0,), (None,), (float("nan"),)], "d double")
    assert [r.label for r in threshold_label(df, "d").collect()] == [0, 1, None, None]


def test_metrics_and_exact_auc(spark):
    pairs = [(0.9, 1), (0.8, 0), (0.8, 1), (0.3, 0), (0.2, 1), (0.1, 0)]
    df = spark.createDataFrame(pairs, "score double, label int").withColumn(
        "prediction", (F.col("score") > 0.5).cast("int"))
    m = {r.metric: r.value for r in classification_metrics(df, "label", "prediction").collect()}
    assert (m["TP"], m["FP"], m["TN"], m["FN"]) == (2, 1, 2, 1)
    assert math.isclose(m["Precision"], 2 / 3) and math.isclose(m["F1"], 2 / 3)
    assert math.isclose(roc_auc(df, "label", "score", slices=3).first().auc, 13 / 18)


def test_auc_matches_brute_force(spark):
    rng = random.Random(7)
    rows = [(float(rng.randint(0, 30)), rng.randint(0, 1)) for _ in range(400)]
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    got = roc_auc(spark.createDataFrame(rows, "s double, y int"), "y", "s", slices=7).first().auc
    assert math.isclose(got, wins / (len(pos) * len(neg)))


def test_index_strings_order(spark):
    df = spark.createDataFrame([(c,) for c in "bbaacddd"], "c string")
    assert {r.c: r.idx for r in index_strings(df, "c").collect()} == {"d": 0, "a": 1, "b": 2, "c": 3}


def test_holdout_pairs_and_scaling(spark):
    import datetime as dt
    days = [("s", dt.date(2021, 1, 1) + dt.timedelta(days=i), float(i)) for i in range(35)]
    split = holdout_tail(spark.createDataFrame(days, "series string, day date, mean_price double"), 30)
    assert split.filter("split = 'train'").count() == 5
    bounds = scale_bounds(split)
    assert next_step_pairs(split, bounds).count() == 4
    v = spark.range(1).select(min_max_scale(F.lit(25.0), F.lit(10.0), F.lit(20.0))).first()[0]
    assert v == 1.5


def test_forecast_formula(spark):
    params = [0.0] * 24 + [1.0] * 4 + [0.0]
    models = spark.createDataFrame([("s", 10.0, 20.0, 3, params)], "series string, lo double, hi double, n_pairs long, params array<double>")
    req = spark.createDataFrame([("s", 12.0), ("s", None), ("t", 1.0)], "series string, v double")
    got = [r.prediction for r in forecast(req, models, "v").orderBy("v").collect()]
    assert got[0] is None and math.isclose(got[1], 21.24353, rel_tol=1e-6)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(3)
    p, x, y = rng.normal(size=29), rng.uniform(size=6), rng.uniform(size=6)
    _, g = loss_and_grad(p, x, y)
    num = np.array([(loss_and_grad(p + e, x, y)[0] - loss_and_grad(p - e, x, y)[0]) / 2e-6
                    for e in np.eye(29) * 1e-6])
    assert np.max(np.abs(num - g)) < 1e-6


def test_forecaster_learns_smooth_series():
    x = np.sin(np.linspace(0, 12, 300)) * 0.4 + 0.5
    y = np.roll(x, -1)[:-1]
    p = fit_series(x[:-1], y, seed=1)
    assert np.mean((forward(p, x[:-1]) - y) ** 2) < 0.5 * np.var(y)
    assert np.array_equal(p, fit_series(x[:-1], y, seed=1))

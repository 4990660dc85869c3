"""Reports and copies over the small tables against what their rows must satisfy."""

import os

import pytest
from pyspark.sql import functions as F
from tessera.plans import envelopes, flights, prices


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_model_comparison(spark, tables):
    found = {(r.model, r.metric): r.value for r in flights.flight_delay_model_comparison(spark, tables).collect()}
    test = flights.used_rows(spark.read.parquet(f"{tables}/flights.parquet")).where("split = 'test'")
    late = test.where("label = 1").count()
    for model in ("base", "tuned"):
        assert sum(found[model, m] for m in ("TP", "FP", "TN", "FN")) == test.count()
        assert found[model, "TP"] + found[model, "FN"] == late
        assert found[model, "AUR"] >= flights.flight_rule_auc(spark, tables).first().auc - 0.03


def test_current_records(spark, tables):
    usable = {(r.recordid, r.file_name) for r in envelopes.envelope_read_json_records(spark, tables).collect()}
    rows = [r for r in spark.read.parquet(f"{tables}/open_records.parquet").collect() if (r.recordid, r.file_name) in usable]
    latest = {}
    for r in rows:
        latest[r.recordid] = max(latest.get(r.recordid, r.arrived_at), r.arrived_at)
    found = envelopes.envelope_current_records(spark, tables).collect()
    assert {r.recordid: r.arrived_at for r in found} == latest and len(found) == len(latest)


def test_next_day_forecast(spark, tables):
    found = prices.price_next_day_forecast(spark, tables).collect()
    assert found and all(r.forecast is not None and r.price is not None for r in found)
    held = prices.price_forecast_holdout(spark, tables).groupBy("series").agg(F.avg(F.abs(F.col("actual") - F.col("predicted"))).alias("mae"))
    errors = {r.series: r.mae for r in held.collect()}
    for r in found:
        assert r.mae == pytest.approx(errors[r.series], rel=1e-6) if r.series in errors else r.mae is None

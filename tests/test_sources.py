"""File and database readers give back what the files and tables hold."""

import pytest
from tessera.plans.flights import flights_from_csv
from tessera.plans.prices import serve
from tessera.sources.jdbc import URL_SETTING, database_url


def test_flights_from_csv_files(spark, tmp_path):
    # Made-up carriers with every character that CSV treats specially.
    header = "flight_id,DayofMonth,DayOfWeek,Carrier,OriginAirportID,DestAirportID,DepDelay,ArrDelay\n"
    (tmp_path / "a.csv").write_bytes((header + '1,2,3," A,""\\\r\nb ",4,5,-6,\n1,2,3,NA,4,5,,0\n').encode())
    (tmp_path / "b.csv").write_bytes((header + '9,,,"",,,,\n9,,,null,,,,\n').encode())
    got = sorted((tuple(r) for r in flights_from_csv(spark, str(tmp_path)).collect()), key=str)
    assert got == sorted([(1, 2, 3, ' A,"\\\r\nb ', 4, 5, -6, None), (1, 2, 3, "NA", 4, 5, None, 0),
                          (9, None, None, None, None, None, None, None),
                          (9, None, None, "null", None, None, None, None)], key=str)


def test_database_comes_from_caller_then_session(spark):
    assert database_url(spark).startswith("jdbc:derby:memory:")
    spark.conf.set(URL_SETTING, "jdbc:session")
    try:
        assert database_url(spark) == "jdbc:session"
        assert database_url(spark, "jdbc:caller") == "jdbc:caller"
    finally:
        spark.conf.unset(URL_SETTING)


def test_requests_without_a_model_are_reported_whole(spark, tmp_path):
    zeros = ", ".join(["0D"] * 29)
    models = spark.sql(f"SELECT 'a' AS series, 0D AS lo, 10D AS hi, array({zeros}) AS params")
    requests = spark.createDataFrame(
        [(1, "a", [1.0, None]), (2, "b", []), (3, "b", None), (4, "c", [2.0])],
        "request_id long, series string, instances array<double>")
    got = serve(requests, models, str(tmp_path / "apart"))
    assert {(r.request_id, r.pos, r.prediction) for r in got.collect()} == {(1, 0, 0.0), (1, 1, None)}
    assert {r.request_id for r in spark.read.parquet(str(tmp_path / "apart")).collect()} == {2, 3, 4}

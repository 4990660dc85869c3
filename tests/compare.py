"""Compare a Spark result with rows computed by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime
from pathlib import Path

import duckdb

PLANS = Path(__file__).resolve().parent.parent / "tessera" / "plans"
TABLES = [
    "conso_lines", "naf_codes", "open_records", "relay_files", "relay_messages",
    "planet_payloads", "planet_rows", "flights", "price_ticks", "forecast_requests",
]


def oracle_text(name: str) -> str:
    return (PLANS / f"{name}.sql").read_text()


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(data_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) + 0.0
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, date):
        return v
    return v


def normalise(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same(spark_df, data_dir: str, sql: str, digits: int = 6) -> None:
    cols, expected = duck_rows(data_dir, sql)
    got = spark_df.select(*cols).collect()
    a, b = normalise(got, digits), normalise(expected, digits)
    if a != b:
        only_spark = list((a - b).elements())[:5]
        only_duck = list((b - a).elements())[:5]
        raise AssertionError(
            f"{sum(a.values())} spark rows vs {sum(b.values())} oracle rows;\n"
            f"only in spark: {only_spark}\nonly in oracle: {only_duck}"
        )

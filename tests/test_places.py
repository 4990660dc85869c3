"""Places and pieces of groups, one of which has half of all rows."""

import random

from pyspark.sql import functions as F

from tessera.operators.delimited import parse_by_header
from tessera.operators.places import cogroup_pieces, first_rows, with_places


def test_places_count_every_key_through(spark):
    keys = ["hot"] * 500 + [None] * 200 + [f"k{i % 90}" for i in range(300)]
    rows = [(k, i, None) for i, k in enumerate(keys)]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "key string, at long, row string").repartition(7)
    found = with_places(df, "key", ["at"], "n").collect()
    want, seen = {}, {}
    for i, k in enumerate(keys):
        want[i] = seen[k] = seen.get(k, -1) + 1
    assert {r["at"]: r.n for r in found} == want and len(found) == 1000
    assert with_places(df.where("false"), "key", ["at"]).isEmpty()


def test_groups_in_pieces(spark):
    facts = [("hot", i) for i in range(95)] + [("a", 1), (None, 7), (None, 7), ("only", 3)]
    look = [("hot", "y"), ("hot", "x"), ("a", "z"), ("free", "f")] + [("a", f"{i:02}") for i in range(12)]
    got = cogroup_pieces({"facts": (spark.createDataFrame(facts, "k string, place int").repartition(4), ["place"]),
                          "look": (spark.createDataFrame(look, "k string, label string"), ["label"])}, "k", rows=10).collect()
    pieces = {(r.k, r.piece): ([x.place for x in r.facts], [x.label for x in r.look]) for r in got}
    assert len(pieces) == len(got) and all(max(map(len, p)) <= 10 and any(p) for p in pieces.values())
    for side, rows in ((0, facts), (1, look)):
        for key in {k for k, _ in rows}:
            whole = [x for piece in range(20) for x in pieces.get((key, piece), ([], []))[side]]
            assert whole == sorted(v for k, v in rows if k == key)
    assert pieces["free", 0] == ([], ["f"]) and pieces["only", 0] == ([3], [])


def test_first_rows_break_ties_and_sort_nothing_else(spark):
    rows = [(i, i % 3 / 2) for i in range(90)]
    df = spark.createDataFrame(rows, "id int, score double").repartition(6)
    first = first_rows(df, 35, F.col("score").desc(), F.col("id"))
    want = sorted(rows, key=lambda r: (-r[1], r[0]))[:35]
    assert [tuple(r) for r in first.orderBy("rank").collect()] == [(k + 1, *r) for k, r in enumerate(want)]
    plan = first._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan
    assert first_rows(df, 500, F.col("id")).count() == 90


def test_file_delivered_twice_keeps_its_rows(spark):
    rows = [("f", 1, "a;b"), ("f", 2, "1;2")] * 2
    df = spark.createDataFrame(rows, "source_file string, line_no long, line string")
    assert [tuple(r) for r in parse_by_header(df, standard=["a", "b"]).collect()] == [("f", 2, "1", "2")] * 2

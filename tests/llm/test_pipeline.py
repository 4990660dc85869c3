"""The corpus pipeline over a small table with odd rows."""

from collections import Counter

import corpus_pipeline
import pytest

COLUMNS = "doc_id long, text string, source string, lang string, row_no string, slot string, size int"


def prose(seed: int, n: int = 90) -> str:
    return " ".join(f"w{(seed * 7919 + k * k * 31) % 9973}" if k % 4 else "of" for k in range(n)) + "."


@pytest.fixture(scope="module")
def rows():
    """Invented documents: prose, junk, copies, and rows with missing or repeated values."""
    texts = [(i, prose(i)) for i in range(120)]
    junk = [(i, " ".join(f"W{i * k % 89}O!!" for k in range(90))) for i in range(200, 230)]
    odd = [(1, prose(1)), (1, prose(1)), (2, prose(900)), (None, prose(3)), (None, prose(901)), (None, None),
           (300, None), (301, ""), (302, " \n"), (303, "one"), (304, prose(5) + " end"), (305, prose(902, 20_000))]
    return [(i, t, ("a", "b", None)[k % 3], None, "x", "y", None) for k, (i, t) in enumerate(texts + junk + odd)]


def test_one_row_of_each_group_of_copies_stays(spark, rows):
    docs = spark.createDataFrame(rows, COLUMNS).repartition(5)
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    found = Counter((r.doc_id, r.text) for r in kept.collect())
    expected = Counter((r[0], r[1]) for r in rows)
    expected[1, prose(1)] = 1
    # Of two equal texts, that without an id comes first; of two near ones, the smaller id.
    for copy in ((3, prose(3)), (304, prose(5) + " end")):
        del expected[copy]
    # The junk words follow a pattern, so some of these texts may be copies of each other.
    assert {k: n for k, n in found.items() if not 200 <= (k[0] or 0) < 230} == {
        k: n for k, n in expected.items() if not 200 <= (k[0] or 0) < 230}


def test_mixture_repeats_whole_documents_in_slot_order(spark, rows):
    docs = spark.createDataFrame(rows, COLUMNS).repartition(5)
    mixed = corpus_pipeline.mix_to_weights(spark, docs, "")
    assert mixed.columns == docs.columns
    found = mixed.collect()
    assert all((r.text or "").split() for r in found)
    given = Counter(r[:3] for r in rows)
    taken = Counter((r.doc_id, r.text, r.source) for r in found)
    assert all(n <= 2 * given[k] for k, n in taken.items())
    assert corpus_pipeline.mix_to_weights(spark, docs.where("text is null"), "").isEmpty()


def test_all_stages_over_odd_rows(spark, rows, tmp_path):
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 200)) for i in [*range(0, 120, 2), *range(200, 230, 2)]] + [(None, 1), (999, None)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert found and all(r.exact and len(r.token_ids) for r in found)
    ids = {r.doc_id for r in found}
    assert not ids & {300, 301, 302, 303, 304, *range(200, 230)}
    assert len(ids & set(range(120))) > 60

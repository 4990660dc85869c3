"""Web archives and vector search against plain versions."""

from base64 import b32encode
from hashlib import sha1

import numpy as np

from tessera.llm import topk, warc

PAGES = "page_id long, url string, html string, digest int, payload string"


def test_archives_give_back_every_page(spark):
    rows = [(5, "http://a/é b\r\nX: y", "<p>é</p>"), (2, None, "<p>é</p>"), (7, "u", None), (3, "u", ""), (9, "u", "x" * 300_000),
            (1, "v", "only\r\n\r\nonce"), (8, "w", "<p>é</p>")]
    pages = spark.createDataFrame([(*r, 1, None) for r in rows], PAGES).repartition(2)
    first = {}
    for i, _, html in sorted(rows, key=lambda r: r[0]):
        first.setdefault(html or "", i)
    index = warc.write_archives(pages)
    found = {r.page_id: r for r in warc.read_records(index).collect()}
    for i, url, html in rows:
        data, r, origin = (html or "").encode(), found[i], first[html or ""]
        assert (r.url, r.payload_bytes, r.payload_digest) == (url, len(data), b32encode(sha1(data).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if origin == i else ("revisit", origin))
        assert r.payload is None if r.refers_to else bytes(r.payload) == data
    assert warc.read_records(warc.write_archives(pages, min_bytes=5)).where("record_type = 'revisit'").count() == 2
    assert warc.read_records(index.where("page_id = 9")).count() == 1
    assert warc.read_records(warc.write_archives(pages.where("false"))).isEmpty()


def test_close_records_are_read_together():
    spots = [("a", 0, 10), ("a", 20, 10), ("a", 10**6, 10), ("b", 0, 5)]
    assert [(f, s, e, len(x)) for f, s, e, x in warc.ranges(spots)] == [("a", 0, 30, 2), ("a", 10**6, 10**6 + 10, 1), ("b", 0, 5, 1)]


def test_highest_scores_with_ties(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.integers(-3, 4, 4) / 4]) for i in range(300)]
    rows += [(i, [0.5, 0.5, 0.5, 0.5]) for i in range(300, 360)]
    odd = [(400, None), (401, [1.0, None, 0.0, 0.0]), (402, [float("nan")] * 4), (403, [float("inf")] * 4)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(4)
    found = topk.top_k(vectors, vectors.where("vec_id % 50 = 0")).collect()
    whole = {i: np.floor(256 * np.array(v)) for i, v in rows}
    want = [(q, rank + 1, i, -s) for q in whole if q % 50 == 0
            for rank, (s, i) in enumerate(sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5])]
    assert sorted(map(tuple, found)) == sorted(want)
    few = vectors.where("vec_id < 3")
    assert topk.top_k(few, few).count() == 6 and topk.top_k(few.where("false"), few).isEmpty()

"""Similarity join on word shingles: which documents are connected by a Jaccard similarity
at or above a threshold.

Shingles are put into several global orders, all of which begin with those that only one
text has. Of two similar texts, each must have one of the other's shingles among its first
few in every order (prefix filter), so texts whose first shingles are all their own drop out
at once. In the groups that remain, every text is compared with the group's most central
one, the pivot. Two texts that are not both similar to the pivot can only be similar to each
other if they differ from it in the same shingles, so the rest of the comparisons needs just
the differences, and only pairs that really are similar leave the join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.dealing import BUCKET_ENTRIES, PACKED, joined, pack, unpack
from tessera.llm.hashing import mixed, shingles, word_hashes
from tessera.session import materialize

ORDERS = 3


def shingle_sets(texts: Iterable[str | None], width: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, sorted."""
    for words in word_hashes(texts):
        yield np.unique(shingles(words, width))


def set_id(found: np.ndarray) -> int:
    """A 64-bit name of a set of shingles; among 10^9 sets two share a name once in 40 runs."""
    with np.errstate(over="ignore"):
        return int((mixed(found + np.uint64(len(found))).sum(dtype=np.uint64)).astype(np.int64))


def describe_sets(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``set_id`` and ``n_shingles`` of every document, empty ones included."""
    schema = pa.schema([("set_id", pa.int64()), ("n_shingles", pa.int64())])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(set_id(s), len(s)) for s in shingle_sets((t.as_py() for t in batch.column(1)), width)]
            names, sizes = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, schema.types[0]), pa.array(sizes, schema.types[1])],
                names=["doc_id", *schema.names])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(describe, f"doc_id {kind}, set_id long, n_shingles long")


def deal_shingles(docs: DataFrame, width: int, n_buckets: int) -> DataFrame:
    """The shingles of all documents, packed by bucket; equal sets of a task count once."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = {}, 0
        for batch in batches:
            for found in shingle_sets((t.as_py() for t in batch.column(0)), width):
                name = set_id(found)
                if len(found) and name not in held:
                    held[name] = found
                    size += len(found)
                if size >= BUCKET_ENTRIES // 2:
                    yield pack(list(held), list(held.values()), n_buckets)
                    held, size = {}, 0
        if held:
            yield pack(list(held), list(held.values()), n_buckets)

    return docs.select("text").mapInArrow(deal, PACKED)


def count_owners(n_buckets: int):
    """Function of one bucket: the shingles that several sets have, told to each of these sets.

    A row has, for the sets of one group, their shared shingles and in how many sets each is.
    Shingles of one set only are not sent on, as their number follows from the set's size.
    """

    def count(table: pa.Table) -> pa.Table:
        owner, token, _ = unpack(table)
        _, place, sizes = np.unique(token, return_inverse=True, return_counts=True)
        freq = sizes[place]
        owner, token, freq = owner[freq > 1], token[freq > 1], freq[freq > 1]
        group = owner % n_buckets
        order = np.lexsort((owner, group))
        owner, token, freq, group = owner[order], token[order], np.minimum(freq[order], 2**31).astype("<u4"), group[order]
        parts, low = np.unique(group, return_index=True)
        packed = lambda values: pa.array([values[i:j].tobytes() for i, j in zip(low, np.append(low[1:], len(group)))], pa.binary())
        return pa.table({"part": pa.array(parts, pa.int64()), "owners": packed(owner), "tokens": packed(token), "freqs": packed(freq)})

    return count


def first_shingles(percent: int):
    """Function of one group of sets, from their shared shingles and their sizes: those that can
    have a partner, with their prefixes.

    A set of n shingles shares at least ``percent`` of them with any partner; so of its first
    n - needed + 1 shingles in any order, one is shared.
    """

    def choose(table: pa.Table, sets: pa.Table) -> pa.Table:
        names, owner = np.unique(joined(table.column("owners"), "<i8"), return_inverse=True)
        token, freq = joined(table.column("tokens"), "<i8"), joined(table.column("freqs"), "<u4")
        order = np.argsort(owner, kind="stable")
        owner, token, freq = owner[order], token[order], freq[order]
        bounds = np.searchsorted(owner, np.arange(len(names) + 1))
        out = {k: [] for k in ("set_id", "n", "alone", "tokens", *[f"prefix{i}" for i in range(ORDERS)])}
        known = np.argsort(sets.column("set_id").to_numpy())
        known = known[np.searchsorted(sets.column("set_id").to_numpy(), names, sorter=known)]
        sizes = sets.column("n_shingles").to_numpy()[known]
        alone = sizes - np.diff(bounds)
        open_places = sizes - (percent * sizes + 99) // 100 + 1 - alone
        for i in np.flatnonzero(open_places > 0):
            mine = slice(bounds[i], bounds[i + 1])
            t, f, n = token[mine], freq[mine], open_places[i]
            out["set_id"].append(int(names[i]))
            out["n"].append(int(sizes[i]))
            out["alone"].append(int(alone[i]))
            out["tokens"].append(np.sort(t))
            for k in range(ORDERS):
                dice = mixed(t.view(np.uint64) ^ np.uint64(k * 0x51ED2701))
                # The first order puts rare shingles first, the others any shared ones.
                out[f"prefix{k}"].append(t[(np.lexsort((dice, f)) if k == 0 else np.argsort(dice))[:n]])
        kinds = [pa.int64()] * 3 + [pa.list_(pa.int64())] * (1 + ORDERS)
        return pa.Table.from_arrays([pa.array(v, k) for v, k in zip(out.values(), kinds)], names=list(out))

    return choose


def similar_sets(candidates: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all sets connected by similar pairs."""
    spark = candidates.sparkSession
    needed = 100 + percent  # similar: needed * shared >= percent * (sum of both sizes)
    posts = candidates.select(F.explode("prefix0").alias("token"), "set_id",
                              F.struct((F.col("alone") / F.col("n")).alias("own"), "set_id").alias("rank"))
    pivots = materialize(spark, posts.groupBy("token").agg(
        F.min("rank")["set_id"].alias("pivot"), F.count("*").alias("size")).where("size > 1"), "jaccard-pivots")
    members = posts.join(pivots, "token").select("pivot", "set_id").distinct()

    centre = candidates.select(F.col("set_id").alias("pivot"), F.col("n").alias("pivot_n"),
                               F.col("alone").alias("pivot_alone"), F.col("tokens").alias("pivot_tokens"))
    shared = F.size(F.array_intersect("tokens", "pivot_tokens"))
    compared = (members.join(candidates, "set_id").join(centre, "pivot")
                .withColumn("shared", shared)
                .select("pivot", "pivot_alone", "set_id", "n", *[f"prefix{k}" for k in range(1, ORDERS)],
                        (F.col("n") + F.col("pivot_n") - 2 * F.col("shared")).alias("apart"),
                        (needed * F.col("shared") >= percent * (F.col("n") + F.col("pivot_n"))).alias("similar"),
                        F.concat(F.array_except("tokens", "pivot_tokens"),
                                 F.array_except("pivot_tokens", "tokens")).alias("changes")))
    compared = materialize(spark, compared, "jaccard-compared")

    x, y = compared.where("not similar").alias("x"), compared.alias("y")
    sizes = (100 - percent) * (F.col("x.n") + F.col("y.n"))
    apart = F.col("x.apart") + F.col("y.apart")
    # Both lack the shingles that only the pivot has, which ``changes`` leaves out.
    common = lambda n: sizes >= needed * (apart - 2 * (n + F.col("x.pivot_alone")))
    pairs = x.join(y, (F.col("x.pivot") == F.col("y.pivot")) & (F.col("x.set_id") != F.col("y.set_id"))
                   & (F.col("y.similar") | (F.col("x.set_id") < F.col("y.set_id")))
                   & common(F.least(F.size("x.changes"), F.size("y.changes")))
                   & F.arrays_overlap("x.prefix1", "y.prefix1") & F.arrays_overlap("x.prefix2", "y.prefix2")
                   & common(F.size(F.array_intersect("x.changes", "y.changes"))))
    return (compared.where("similar and pivot <> set_id").select(F.col("pivot").alias("a"), F.col("set_id").alias("b"))
            .union(pairs.select("x.set_id", "y.set_id")))


def jaccard_components(docs: DataFrame, width: int = 4, percent: int = 85) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Two documents are linked if their sets of ``width``-word shingles share at least
    ``percent`` hundredths of their union; a component is named after its smallest
    ``doc_id``. A text of fewer words is one shingle; null texts and texts without words
    have none and stay alone. Equal texts are compared as one. No pair is left out, however
    large a group of copies or however common a passage is.
    """
    spark = docs.sparkSession
    sets = materialize(spark, describe_sets(docs, width), "jaccard-sets")
    total = sets.agg(F.sum("n_shingles")).first()[0] or 0
    n_buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // BUCKET_ENTRIES))
    counted = deal_shingles(docs, width, n_buckets).groupBy("bucket").applyInArrow(
        count_owners(n_buckets), "part long, owners binary, tokens binary, freqs binary")
    sizes = sets.where("n_shingles > 0").select(F.pmod("set_id", F.lit(n_buckets)).alias("of"), "set_id", "n_shingles").distinct()
    prefixes = ", ".join(f"prefix{k} array<long>" for k in range(ORDERS))
    candidates = materialize(spark, counted.groupBy("part").cogroup(sizes.groupBy("of")).applyInArrow(
        first_shingles(percent), f"set_id long, n long, alone long, tokens array<long>, {prefixes}"), "jaccard-candidates")
    found = connected_components(similar_sets(candidates, percent))

    smallest = sets.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first"))
    placed = (smallest.join(found, smallest["set_id"] == found["node"], "left")
              .select("set_id", F.coalesce("component", "set_id").alias("component"), "first"))
    placed = materialize(spark, placed, "jaccard-placed")
    names = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    named = materialize(spark, placed.join(names, "component").select("set_id", "component_id"), "jaccard-names")
    return sets.join(named, "set_id", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))

"""Exact search for the highest-scoring vectors of each query, by histogram selection.

All vectors are scored against all queries, block by block. Histograms of the scores, summed
over all blocks, narrow down where each query's k-th highest score lies, ever finer until its
value is known. A last pass keeps what scores as high, and equal scores go to smaller ids.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import materialize

BINS = 1024
BLOCK_ROWS = 8192
QUERY_ROWS = 512


def blocks(rows: DataFrame, id: str, vector: str, scale: float, n_rows: int, name: str) -> DataFrame:
    """Rows of up to ``n_rows`` vectors: packed ids, and components times ``scale`` rounded down.

    Vectors that are null or hold a null or non-finite component are left out.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable = [(i, v) for i, v in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                      if i is not None and v is not None and None not in v and all(map(math.isfinite, v))]
            for at in range(0, len(usable), n_rows):
                ids, vectors = zip(*usable[at:at + n_rows])
                wide = max(map(len, vectors))
                table = np.zeros((len(ids), wide))
                for row, v in zip(table, vectors):
                    row[:len(v)] = v
                table = np.floor(table * scale)
                yield pa.RecordBatch.from_pydict({
                    "ids": pa.array([np.array(ids, "<i8").tobytes()], pa.binary()),
                    "vectors": pa.array([table.astype("<f8").tobytes()], pa.binary()),
                    "longest": pa.array([float(np.sqrt((table ** 2).sum(1).max()))])})

    dealt = rows.select(F.col(id).cast("long"), F.col(vector).cast("array<double>"))
    dealt = dealt.repartition(max(1, -(-rows.count() // n_rows)))
    packed = dealt.mapInArrow(pack, "ids binary, vectors binary, longest double")
    return materialize(rows.sparkSession, packed.withColumn("block", F.monotonically_increasing_id()), name)


def scored(vectors: DataFrame, asked: DataFrame, found: Callable, schema: str, k: int) -> DataFrame:
    """Score every query block against every vector block; rows are what ``found`` makes of it."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, queries = np.frombuffer(row["ids"], "<i8"), np.frombuffer(row["query_ids"], "<i8")
                a = np.frombuffer(row["query_vectors"], "<f8").reshape(len(queries), -1)
                b = np.frombuffer(row["vectors"], "<f8").reshape(len(ids), -1)
                wide = min(a.shape[1], b.shape[1])
                scores = a[:, :wide] @ b[:, :wide].T
                scores[queries[:, None] == ids[None, :]] = -np.inf
                out = found(scores, queries, ids, np.array(row["low"]), min(k, len(ids)))
                out["query_block"] = np.full(len(out["place"]), row["query_block"])
                yield pa.RecordBatch.from_pydict(out)

    return vectors.crossJoin(asked).mapInArrow(score, schema + ", query_block long")


def kth_best(scores: np.ndarray, k: int) -> np.ndarray:
    return np.partition(scores, scores.shape[1] - k, axis=1)[:, scores.shape[1] - k]


def top_k(candidates: DataFrame, queries: DataFrame, k: int = 5, id: str = "vec_id",
          vector: str = "embedding", scale: float = 256.0) -> DataFrame:
    """``query_id``, ``rank`` from 1, the candidate's id and its integer inner ``score``.

    Each query gets its ``k`` highest scores among all candidates but those with its own id,
    or all if there are fewer. Missing components of shorter vectors count as 0. Scores are
    exact while they stay below 2^53. Repeated rows are candidates in their own right.
    """
    spark = candidates.sparkSession
    vectors = blocks(candidates, id, vector, scale, BLOCK_ROWS, "topk-vectors")
    asked = blocks(queries, id, vector, scale, QUERY_ROWS, "topk-queries").select(
        F.col("block").alias("query_block"), F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"),
        F.col("longest").alias("query_longest"))
    bound = (vectors.agg(F.max("longest")).first()[0] or 0) * (asked.agg(F.max("query_longest")).first()[0] or 0)
    # No score lies outside the product of the longest vectors' lengths.
    low, width = -float(math.ceil(bound)) - 1, 2.0 * math.ceil(bound) + 3

    lows = asked.select("query_block", F.transform(
        F.sequence(F.lit(1), (F.length("query_ids") / 8).cast("int")), lambda _: F.lit(low)).alias("low"))
    while width > 1:
        step = float(math.ceil(width / BINS))
        top = math.ceil(width / step)

        def histogram(scores, ids, _, low, k, step=step, top=top):
            """Scores in each bin that may hold the k-th best of all; bin ``top`` is all above."""
            place = np.clip(np.floor((scores - low[:, None]) / step), -1, top)
            least = np.clip(np.floor((kth_best(scores, k) - low) / step), 0, top)
            row, column = np.nonzero(place >= least[:, None])
            cells, n = np.unique(row * (top + 1) + place[row, column].astype(np.int64), return_counts=True)
            every = np.arange(len(ids)) * (top + 1)  # a query without scores still has a row
            cells, n = np.concatenate([cells, every]), np.concatenate([n, 0 * every])
            return {"place": cells // (top + 1), "bin": cells % (top + 1), "n": n}

        query = ["query_block", "place"]
        counts = (scored(vectors, asked.join(lows, "query_block"), histogram, "place long, bin long, n long", k)
                  .groupBy(*query, "bin").agg(F.sum("n").alias("n")))
        above = F.sum("n").over(Window.partitionBy(*query).orderBy(F.desc("bin")))
        reached = (counts.withColumn("above", above).groupBy(*query)
                   .agg(F.coalesce(F.max(F.when(F.col("above") >= k, F.col("bin"))), F.lit(0)).alias("bin"))
                   .groupBy("query_block").agg(F.array_sort(F.collect_list(F.struct("place", "bin"))).alias("bins")))
        lows = materialize(spark, lows.join(reached, "query_block").select("query_block", F.zip_with(
            "low", "bins", lambda low, found: low + found["bin"] * step).alias("low")), "topk-lows")
        width = step

    def highest(scores, ids, others, low, k):
        """Scores at or above the k-th best of all; of those equal to it, the k smallest ids."""
        keep = (scores >= low[:, None]) & np.isfinite(scores)
        out = [(np.zeros(0, np.int64),) * 4]
        for q in np.flatnonzero(keep.any(1)):
            at = np.flatnonzero(keep[q])
            at = at[np.lexsort((others[at], -scores[q, at]))][:k]
            out.append((np.full(len(at), q), np.full(len(at), ids[q]), others[at], scores[q, at].astype(np.int64)))
        return dict(zip(("place", "query_id", "other", "score"), map(np.concatenate, zip(*out))))

    best = scored(vectors, asked.join(lows, "query_block"), highest, "place long, query_id long, other long, score long", k)
    order = Window.partitionBy("query_block", "place").orderBy(F.desc("score"), "other")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("other").alias(id), "score"))

"""Language-model scores of documents: a context-tree model over bytes, and a word unigram
model with add-one smoothing as the base to compare it with."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tessera.llm.context_tree import (BRANCH, DEPTH, Level, branch_of, byte_grams, counted, fit_levels,
                                      log10_chances, prepared, shortened)
from tessera.llm.dealing import BUCKET_ENTRIES, PACKED, joined, pack, packed_tokens, unpack
from tessera.llm.hashing import LOWER, mixed, word_hashes
from tessera.session import materialize

# Words, and runs of six bytes, with a larger share than one in this many are sent to every task,
# so there are fewer. All others are looked up in buckets.
COMMON_SHARE = 1 << 14
COMMON_GRAMS = 1 << 22
RUN_BYTES = 1 << 20
RUN_TEXTS = 1 << 15


def runs(texts: list[str | None]) -> Iterator[tuple[list[bytes], list[np.ndarray]]]:
    """Prepared bytes and word hashes of the texts, in runs of bounded size."""
    hashes = word_hashes(texts)
    coded, words, size = [], [], 0
    for text in texts:
        coded.append(prepared((text or "").encode("utf-8", "replace").translate(LOWER).split()))
        words.append(next(hashes))
        size += len(coded[-1])
        if size >= RUN_BYTES or len(coded) == RUN_TEXTS:
            yield coded, words
            coded, words, size = [], [], 0
    if coded:
        yield coded, words


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, place = np.unique(keys, return_inverse=True)
    return found, np.bincount(place, counts, len(found)).astype(np.int64)


def with_kind(rows: pa.RecordBatch, kind: int) -> pa.RecordBatch:
    return rows.append_column("kind", pa.array([kind] * len(rows), pa.int32()))


def gram_buckets(grams: np.ndarray, n_buckets: int) -> np.ndarray:
    """Buckets that hold whole branches of the context tree."""
    return mixed(branch_of(grams)) % np.uint64(n_buckets)


def count_corpus(docs: DataFrame, n_buckets: int) -> DataFrame:
    """Words and six-byte runs of all ``docs`` with their counts, packed by bucket.

    Rows with ``kind`` 0 hold words by hash, rows with ``kind`` 1 runs of bytes.
    """

    def flush(keys: list, counts: list, kind: int) -> Iterator[pa.RecordBatch]:
        found, n = summed(np.concatenate(keys), np.concatenate(counts))
        if kind == 0:
            yield with_kind(pack([0], [found], n_buckets, [n]), 0)
            return
        bucket = gram_buckets(found, n_buckets).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        at, cut = np.unique(bucket[order], return_index=True)
        split = lambda x, form: [y.astype(form).tobytes() for y in np.split(x[order], cut[1:])]
        none = pa.array([b""] * len(at), pa.binary())
        yield pa.RecordBatch.from_arrays(
            [pa.array(at, pa.int32()), none, none, pa.array(split(found, "<u8"), pa.binary()), none,
             pa.array(split(n, "<i8"), pa.binary()), pa.array([1] * len(at), pa.int32())],
            names=["bucket", "owners", "runs", "low", "high", "times", "kind"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = {0: ([], []), 1: ([], [])}, {0: 0, 1: 0}
        for batch in batches:
            for coded, words in runs(batch.column(0).to_pylist()):
                for kind, keys in ((0, np.concatenate(words)), (1, byte_grams(coded)[0])):
                    found, n = np.unique(keys, return_counts=True)
                    held[kind][0].append(found)
                    held[kind][1].append(n)
                    size[kind] += len(found)
                    if size[kind] >= 2 * BUCKET_ENTRIES:
                        yield from flush(*held[kind], kind)
                        held[kind], size[kind] = ([], []), 0
        for kind in (0, 1):
            if size[kind]:
                yield from flush(*held[kind], kind)

    def merge(table: pa.Table) -> pa.Table:
        kind = table.column("kind")[0].as_py()
        if kind == 0:
            keys, n = packed_tokens(table), joined(table.column("times"), "<u4")
        else:
            keys, n = joined(table.column("low"), "<i8"), joined(table.column("times"), "<i8")
        keys, n = summed(keys, n)
        return pa.table({"kind": pa.array([kind], pa.int32()), "bucket": table.column("bucket")[:1],
                         "keys": pa.array([keys.astype("<i8").tobytes()], pa.binary()),
                         "counts": pa.array([n.astype("<i8").tobytes()], pa.binary()),
                         "distinct": [len(keys)], "total": [int(n.sum())]})

    packed = docs.select("text").mapInArrow(count, PACKED + ", kind int")
    return packed.groupBy("kind", "bucket").applyInArrow(
        merge, "kind int, bucket int, keys binary, counts binary, distinct long, total long")


def listed(packed: DataFrame, above: int = 0) -> DataFrame:
    """``key`` and ``n`` of packed counts, one row for each with ``n`` over ``above``."""

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, counts in zip(*[c.to_pylist() for c in batch.columns]):
                k, n = np.frombuffer(keys, "<i8"), np.frombuffer(counts, "<i8")
                yield pa.RecordBatch.from_pydict({"key": k[n > above], "n": n[n > above]})

    return packed.select("keys", "counts").mapInArrow(unpacked, "key long, n long")


def branch_levels(keys: np.ndarray, counts: np.ndarray) -> list[Level]:
    return fit_levels(counted(keys, counts), DEPTH, BRANCH)[0]


def fit_top(grams: DataFrame) -> list[Level]:
    """The levels above the branches, from packed counts of six-byte runs.

    There are at most 65,536 contexts of two bytes, so these levels fit in the driver.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, counts in zip(*[c.to_pylist() for c in batch.columns]):
                found = fit_levels(counted(np.frombuffer(keys, "<i8"), np.frombuffer(counts, "<i8")), DEPTH, BRANCH)[1]
                keys, place = np.unique(shortened(found[0], BRANCH - 1), return_inverse=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys), *[pa.array(np.bincount(place, v, len(keys)).astype(float)) for v in found[1:]]],
                    names=["key", "zeros", "ones", "longer"])

    parts = grams.select("keys", "counts").mapInArrow(sums, "key long, zeros double, ones double, longer double")
    found = parts.groupBy("key").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "longer")]).toPandas()
    return fit_levels(tuple(found[c].to_numpy() for c in ("key", "zeros", "ones", "longer")), BRANCH - 1, 0)[0]


def common_chances(grams: DataFrame, top: list[Level], above: int) -> tuple[np.ndarray, np.ndarray]:
    """Six-byte runs counted more than ``above`` times, rarest first, and their log10 chances."""

    def chances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, counts in zip(*[c.to_pylist() for c in batch.columns]):
                keys, n = np.frombuffer(keys, "<i8"), np.frombuffer(counts, "<i8")
                often = n > above
                value = log10_chances(branch_levels(keys, n) + top, keys[often])
                yield pa.RecordBatch.from_pydict({"key": keys[often], "n": n[often], "value": value})

    found = grams.select("keys", "counts").mapInArrow(chances, "key long, n long, value double").toPandas()
    found = found.sort_values(["n", "key"])
    return found["key"].to_numpy(np.uint64), found["value"].to_numpy(float)


class ChanceTable:
    """Chances of common byte runs by hash; of runs with the same place the most common is held."""

    def __init__(self, grams: np.ndarray, values: np.ndarray):
        bits = max(10, (2 * len(grams)).bit_length())
        self.shift = np.uint64(64 - bits)
        self.grams = np.full(1 << bits, 2**64 - 1, dtype=np.uint64)
        self.values = np.zeros(1 << bits)
        place = mixed(grams) >> self.shift
        self.grams[place], self.values[place] = grams, values

    def score(self, coded: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Sum of the held chances of each text; then text, run and times of all other runs."""
        grams, starts = byte_grams(coded)
        place = mixed(grams) >> self.shift
        held = self.grams[place] == grams
        missed = np.flatnonzero(~held)
        text = (np.searchsorted(starts, missed, side="right") - 1).astype(np.uint64)
        found, times = np.unique(text << np.uint64(48) | grams[missed], return_counts=True)
        return (np.add.reduceat(np.where(held, self.values[place], 0), starts),
                (found >> np.uint64(48)).astype(np.int64), found & np.uint64((1 << 48) - 1), times)


def named(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """The names that packed words have after unpacking."""
    bucket = (hashes >> np.uint64(40)) % np.uint64(n_buckets)
    return (bucket << np.uint64(40) | hashes & np.uint64((1 << 40) - 1)).astype(np.int64)


def score_documents(docs: DataFrame, training: Column) -> DataFrame:
    """Score all ``docs`` with models of those for which ``training`` holds.

    Per document: ``doc_id``, ``n_tokens`` (its words, lower-cased, and an end), ``n_known`` of
    them that occur in the training texts, ``train_tokens`` of these, ``base_score`` and
    ``score``: the log10 probabilities that the unigram and the context-tree model give to its
    words. A null or empty text is just the end. Repeated rows are counted and scored alike.

    Counts cover all training texts, and the tree has every context that occurs in them. Common
    words and byte runs, of which there can only be few, are looked up where the text is; the
    others meet their counts in buckets, so none gathers all documents in one task.
    """
    spark = docs.sparkSession
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    chosen = docs.where(training)
    corpus = materialize(spark, count_corpus(chosen, n_buckets), "lm-counts")
    sums = {r["kind"]: r for r in corpus.groupBy("kind").agg(F.sum("distinct").alias("v"), F.sum("total").alias("n")).collect()}
    n_words, n_distinct = (sums[0]["n"], sums[0]["v"]) if 0 in sums else (0, 0)
    n_texts = chosen.count()
    n_train = n_words + n_texts
    grams = corpus.where("kind = 1")
    top = fit_top(grams)
    chances = common_chances(grams, top, sums[1]["n"] // COMMON_GRAMS if 1 in sums else 0)
    common = listed(corpus.where("kind = 0"), n_words // COMMON_SHARE).toPandas().sort_values("key")
    top = spark.sparkContext.broadcast(top)
    shared = spark.sparkContext.broadcast((chances, common["key"].to_numpy(np.int64), common["n"].to_numpy(np.int64)))

    id_type = docs.schema["doc_id"].dataType.simpleString()
    id_kind = to_arrow_type(docs.schema["doc_id"].dataType)
    facts = [("text_key", pa.int64()), ("n_tokens", pa.int64()), ("score", pa.float64()),
             ("common_sum", pa.float64()), ("common_known", pa.int64())]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chances, keys, counts = shared.value
        table = ChanceTable(*chances)
        logs = np.append(np.log10(counts + 1.0), 0.0)
        names, rare, times, size = [], [], [], 0
        owners, runs_left, often, n_left = [], [], [], 0
        for batch in batches:
            at = 0
            for coded, words in runs(batch.column(1).to_pylist()):
                rows = []
                values, *left = table.score(coded)
                for text, found, value in zip(coded, words, values):
                    key = int.from_bytes(blake2b(text, digest_size=8).digest(), "little", signed=True)
                    token, n = np.unique(found, return_counts=True)
                    name = named(token, n_buckets)
                    place = np.searchsorted(keys, name)
                    hit = keys[np.minimum(place, len(keys) - 1)] == name if len(keys) else np.zeros(len(name), bool)
                    rows.append((key, len(found) + 1, value, float(logs[place[hit]] @ n[hit]), int(n[hit].sum())))
                    if not hit.all():
                        names.append(key)
                        rare.append(token[~hit])
                        times.append(n[~hit])
                        size += len(rare[-1])
                text_keys = np.array([r[0] for r in rows], dtype=np.int64)
                for held, new in zip((owners, runs_left, often), (text_keys[left[0]], *left[1:])):
                    held.append(new)
                n_left += len(left[0])
                if n_left >= BUCKET_ENTRIES:
                    yield combined(None, None, packed_grams(owners, runs_left, often))
                    owners, runs_left, often, n_left = [], [], [], 0
                part = batch.column(0).slice(at, len(rows))
                at += len(rows)
                yield combined(part, rows, None)
                if size >= BUCKET_ENTRIES:
                    yield combined(None, None, with_kind(pack(names, rare, n_buckets, times), 0))
                    names, rare, times, size = [], [], [], 0
        if size:
            yield combined(None, None, with_kind(pack(names, rare, n_buckets, times), 0))
        if n_left:
            yield combined(None, None, packed_grams(owners, runs_left, often))

    packed_names = ["bucket", "owners", "runs", "low", "high", "times", "kind"]
    packed_kinds = [pa.int32()] + [pa.binary()] * 5 + [pa.int32()]

    def packed_grams(owners: list, grams: list, times: list) -> pa.RecordBatch:
        owner, gram = np.concatenate(owners), np.concatenate(grams)
        cut = np.flatnonzero(owner[1:] != owner[:-1]) + 1
        names = owner[np.append(0, cut)]
        return with_kind(pack(names, np.split(gram, cut), n_buckets, times, gram_buckets(gram, n_buckets)), 1)

    def combined(ids: pa.Array | None, rows: list | None, packed: pa.RecordBatch | None) -> pa.RecordBatch:
        """A batch of documents, or of packed words; the columns of the other are null."""
        n = len(rows) if packed is None else len(packed)
        left = ([ids, *[pa.array(c, k) for c, (_, k) in zip(zip(*rows), facts)]] if packed is None
                else [pa.nulls(n, id_kind), *[pa.nulls(n, k) for _, k in facts]])
        right = packed.columns if packed is not None else [pa.nulls(n, k) for k in packed_kinds]
        return pa.RecordBatch.from_arrays([*left, *right], names=["doc_id", *[f for f, _ in facts], *packed_names])

    both = materialize(spark, docs.select("doc_id", "text").mapInArrow(
        score, f"doc_id {id_type}, text_key long, n_tokens long, score double, common_sum double, common_known long, {PACKED}, kind int"), "lm-scored")

    def meet(entries: pa.Table, counts: pa.Table) -> pa.Table:
        """Sums over the words or byte runs of one bucket, packed by group of texts."""
        out = {"part": [], "keys": [], "sums": [], "known": [], "scores": []}
        kind = entries.column("kind")[0].as_py() if len(entries) else None
        if kind == 1 or len(entries) and len(counts):
            owner, token, times = unpack(entries, whole=kind == 1)
            keys, n = (joined(counts.column(c), "<i8") for c in ("keys", "counts"))
            if kind == 1:
                wanted, at = np.unique(token, return_inverse=True)
                value, known = log10_chances(branch_levels(keys, n) + top.value, wanted)[at] * times, 0 * times
            else:
                place = np.minimum(np.searchsorted(keys, token), len(keys) - 1)
                known = times * (keys[place] == token)
                value = np.log10(n[place] + 1.0) * known
            names, at = np.unique(owner, return_inverse=True)
            total = np.bincount(at, value, len(names))
            known = np.bincount(at, known, len(names)).astype(np.int64)
            none = np.zeros(len(names))
            sums, scores = (none, total) if kind == 1 else (total, none)
            part = names.view(np.uint64) % np.uint64(n_buckets)
            for p in np.unique(part):
                mine = part == p
                for column, value in zip(out, (int(p), *[x[mine].tobytes() for x in (names, sums, known, scores)])):
                    out[column].append(value)
        return pa.table(list(map(pa.array, out.values(), [pa.int32()] + [pa.binary()] * 4)), names=list(out))

    def add_up(table: pa.Table) -> pa.Table:
        keys, place = np.unique(joined(table.column("keys"), "<i8"), return_inverse=True)
        total = lambda column, kind: np.bincount(place, joined(table.column(column), kind), len(keys))
        return pa.table({"text_key": keys, "rare_sum": total("sums", "<f8"),
                         "rare_known": total("known", "<i8").astype(np.int64), "rare_score": total("scores", "<f8")})

    entries = both.where("bucket is not null").select(*packed_names).groupBy("kind", "bucket")
    counts = corpus.select("kind", "bucket", "keys", "counts").groupBy("kind", "bucket")
    rare = (entries.cogroup(counts).applyInArrow(meet, "part int, keys binary, sums binary, known binary, scores binary")
            .groupBy("part").applyInArrow(add_up, "text_key long, rare_sum double, rare_known long, rare_score double"))
    rare = materialize(spark, rare, "lm-rare")
    zero = lambda c: F.coalesce(c, F.lit(0))
    space = float(np.log10(n_train + n_distinct + (n_texts > 0) + 1))
    return both.where("bucket is null").join(rare, "text_key", "left").select(
        "doc_id", "n_tokens",
        (F.col("common_known") + zero("rare_known") + int(n_texts > 0)).alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"),
        (F.col("common_sum") + zero("rare_sum") + float(np.log10(n_texts + 1)) - F.col("n_tokens") * space).alias("base_score"),
        (F.col("score") + zero("rare_score")).alias("score"))

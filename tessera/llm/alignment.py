"""Alignment of two tokenizers: which tokens of one cover the same bytes as tokens of the other.

Both tokenizers spell the same bytes. Where a token of each ends, the text can be cut, and each
stretch between two cuts is a group of tokens that stand for each other. Inside a group tokens are
linked where they overlap. How many documents link a pair of ids says which translation of a token
is the usual one.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import cache, cached_property
from itertools import chain, compress, count, groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.bpe import BytePairCodec
from tessera.session import materialize

# How byte-level vocabularies cut a text before merging.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The faster encoder cannot backtrack over white space as long as this.
SPACES = 5000
LONG_SPACE = re.compile(rf"\s{{{SPACES}}}")
# Neither tokenizer has a token that reaches from a word over the single space behind it.
WORD_START = re.compile(r"(?<=\S)(?= \S)")
# A space that is not alone between two words.
ODD_SPACE = re.compile(r" (?:(?<=\s\s)|\s|\Z)")
# Tokens of aligned words that a worker remembers.
MAX_TOKENS = 1_000_000
SLICE_ROWS = 50
# Links of the documents that are counted together before the counts are shuffled.
CHUNK_LINKS = 1_000_000


class Alignment(NamedTuple):
    """Both tokenizers' ids, how many of each the groups hold in order, and the links.

    A link is a pair of ids as one number, that of the first tokenizer in the upper 32 bits.
    Everything is empty if a tokenizer does not give back the text's bytes.
    """

    a_ids: np.ndarray
    b_ids: np.ndarray
    a_sizes: np.ndarray
    b_sizes: np.ndarray
    links: np.ndarray

    def groups(self) -> str:
        """The groups in order as text, such as ``5,17|9;3|4,8``."""
        texts, ids, place = marked_ids(), [], []
        for side, (own, sizes) in enumerate(((self.a_ids, self.a_sizes), (self.b_ids, self.b_sizes))):
            # Every id with the mark behind it, and its group and side as one number.
            ids.append(own * len(MARKS))
            ids[side][np.cumsum(sizes) - 1] += 1 + side
            place.append(np.repeat(np.arange(side, 2 * len(sizes), 2), sizes))
        order = np.argsort(np.concatenate(place), kind="stable")
        return "".join(map(texts.__getitem__, np.concatenate(ids)[order].tolist()))[:-1]


MARKS = ",|;"


class MarkedIds(dict):
    """Texts of ids with a mark behind them, each made when it is first needed."""

    def __missing__(self, key: int) -> str:
        self[key] = text = f"{key // len(MARKS)}{MARKS[key % len(MARKS)]}"
        return text


@cache
def marked_ids() -> MarkedIds:
    return MarkedIds()


ARRAYS = {name: "long" if name == "links" else "int" for name in Alignment._fields}


class Segments:
    """Arrays of any lengths behind one another, numbered from 0."""

    def __init__(self, kind: str):
        self.values, self.stops = array(kind), array("q", [0])

    def __len__(self) -> int:
        return len(self.stops) - 1

    def add(self, values: np.ndarray, stops: np.ndarray) -> None:
        """Append the arrays that end at ``stops`` in ``values``."""
        self.stops.frombytes((stops + len(self.values)).astype("q").tobytes())
        self.values.frombytes(values.astype(self.values.typecode).tobytes())

    def sizes(self, numbers: np.ndarray) -> np.ndarray:
        stops = np.frombuffer(self.stops, "q")
        return stops[numbers + 1] - stops[numbers]

    def take(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The arrays with these numbers as one, and the places where they begin and end in it."""
        sizes = self.sizes(numbers)
        ends = np.append(0, np.cumsum(sizes))
        moved = np.repeat(np.frombuffer(self.stops, "q")[numbers] - ends[:-1], sizes)
        return np.frombuffer(self.values, self.values.typecode)[moved + np.arange(ends[-1])], ends


class TokenAligner:
    """Two tokenizers, loaded by each worker from the contents of their files."""

    def __init__(self, byte_level: str, pieces: str):
        with open(byte_level, encoding="utf-8") as a, open(pieces, "rb") as b:
            self.files = a.read(), b.read()
        codec = BytePairCodec.load(byte_level)
        # Single bytes come first, then every merge; each has the id that the vocabulary gives it.
        spelled = [t for t in codec.tokens if len(t) == 1] + [a + b for a, b in codec.merges]
        self.ranks = {token: rank for rank, token in enumerate(spelled)}
        self.ids = np.array([codec.tokens[token] for token in self.ranks], dtype=np.int32)

    def __getstate__(self) -> dict:
        return {k: self.__dict__[k] for k in ("files", "ranks", "ids")}

    @cached_property
    def fast(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens={})

    @cached_property
    def patient(self) -> Tokenizer:
        known = Tokenizer.from_str(self.files[0])
        known.encode_special_tokens = True
        return known

    @cached_property
    def rank_of(self) -> dict[int, int]:
        return dict(zip(self.ids.tolist(), count()))

    @cached_property
    def a_lengths(self) -> np.ndarray:
        return np.array(list(map(len, self.ranks)))

    @cached_property
    def pieces(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.files[1])

    @cached_property
    def b_bytes(self) -> list[bytes]:
        model = self.pieces
        return [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
                else model.id_to_piece(i).replace("▁", " ").encode() for i in range(len(model))]

    @cached_property
    def b_lengths(self) -> np.ndarray:
        return np.array(list(map(len, self.b_bytes)))

    @cached_property
    def word_by_word(self) -> bool:
        """Whether spaces stand only at the start of pieces, so that words are encoded apart."""
        return all("▁" not in self.pieces.id_to_piece(i).lstrip("▁") for i in range(len(self.pieces)))

    @cached_property
    def known(self) -> defaultdict[str, int]:
        """Numbers of the words that were met before."""
        return defaultdict(count().__next__)

    @cached_property
    def stored(self) -> Alignment:
        """The alignments of known words, by their numbers."""
        return Alignment(*[Segments("q" if kind == "long" else "i") for kind in ARRAYS.values()])

    def words(self, text: str) -> list[str]:
        """Parts of a text that are aligned apart, each without the space in front of it."""
        if not self.word_by_word:
            return [text]
        spaced = " " + text
        return [part[1:] for part in WORD_START.split(spaced)] if ODD_SPACE.search(spaced) else text.split(" ")

    def byte_level_ranks(self, words: list[str]) -> list[int]:
        """Ranks of the first tokenizer's tokens for a space and each word, one after the other."""
        ranks = []
        for apart, run in groupby(words, lambda word: word != word.strip()):
            for text in run if apart else [" ".join(run)]:
                if len(text) > SPACES and LONG_SPACE.search(text):
                    ranks += map(self.rank_of.__getitem__, self.patient.encode(" " + text, add_special_tokens=False).ids)
                else:
                    ranks += self.fast.encode_ordinary(" " + text)
        return ranks

    def learn(self, words: list[str]) -> None:
        """Align new words, all in one go, as both tokenizers have an end wherever a word ends.

        Words whose bytes would be lost get no tokens.
        """
        b_bytes, spelled = self.b_bytes, [b" " + word.encode() for word in words]
        # The second tokenizer adds the first space itself.
        found = self.pieces.encode(words, num_threads=1)
        # The first leaves every byte as it is, so only the second can differ.
        same = [b"".join([b_bytes[i] for i in ids]) == word for ids, word in zip(found, spelled)]
        ranks = np.array(self.byte_level_ranks(list(compress(words, same))), np.int32)
        a, b = self.ids[ranks], np.array(list(chain.from_iterable(compress(found, same))), np.int32)
        a_ends, b_ends = np.cumsum(self.a_lengths[ranks]), np.cumsum(self.b_lengths[b])
        at = np.searchsorted(b_ends, a_ends)
        cut = b_ends[at] == a_ends
        # In a group, every stretch up to the next end of either tokenizer is the overlap of two tokens.
        ends = np.union1d(a_ends, b_ends)
        links = a[np.searchsorted(a_ends, ends)].astype(np.int64) << 32 | b[np.searchsorted(b_ends, ends)]
        sizes = [np.diff(index + 1, prepend=0) for index in (np.flatnonzero(cut), at[cut])]
        word_ends = np.cumsum(np.array(list(map(len, spelled))) * same)
        places = a_ends, b_ends, a_ends[cut], a_ends[cut], ends
        for part, values, ends in zip(self.stored, (a, b, *sizes, links), places):
            part.add(values, np.searchsorted(ends, word_ends, side="right"))

    def align(self, texts: list[str | None]) -> list[Alignment]:
        """Align whole texts; words that were met before are not aligned again."""
        words = [self.words(t) if t else [] for t in texts]
        numbers = np.fromiter(map(self.known.__getitem__, chain.from_iterable(words)), np.int64)
        if fresh := list(islice(reversed(self.known), len(self.known) - len(self.stored.a_ids))):
            self.learn(fresh[::-1])
        # A text has no tokens if one of its words has none.
        owner = np.repeat(np.arange(len(texts)), list(map(len, words)))
        kept = ~np.isin(owner, owner[self.stored.a_ids.sizes(numbers) == 0])
        stops = np.searchsorted(owner[kept], np.arange(len(texts) + 1))
        columns = [(values, ends[stops]) for values, ends in (part.take(numbers[kept]) for part in self.stored)]
        if len(self.stored.a_ids.values) > MAX_TOKENS:
            # Frequent words come back with the next texts.
            del self.known, self.stored
        return [Alignment(*[values[ends[i]:ends[i + 1]] for values, ends in columns]) for i in range(len(texts))]


def load_aligner(byte_level: str | None, pieces: str | None) -> TokenAligner:
    """Paths default to ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR."""
    return TokenAligner(byte_level or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
                        pieces or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def rows_and_texts(docs: DataFrame, text: str) -> DataFrame:
    return docs.select(F.struct(*[docs[c] for c in docs.columns if c != text] or [F.lit(None).alias("_")]).alias("row"), docs[text].alias("text"))


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, SLICE_ROWS) for batch in batches for at in range(0, len(batch), SLICE_ROWS))


def align_documents(docs: DataFrame, byte_level: str | None = None, pieces: str | None = None,
                    text: str = "text") -> DataFrame:
    """Align the tokens of two vocabularies in every text of ``docs``.

    Gives each row's other columns as the struct ``row`` with the arrays of ``Alignment``. The
    first vocabulary reads a space and the text, as the second adds that space itself. Null and
    empty texts, and those that a vocabulary cannot give back, have empty arrays.
    """
    shared = docs.sparkSession.sparkContext.broadcast(load_aligner(byte_level, pieces))
    given = rows_and_texts(docs, text)
    kinds = ", ".join(f"{name} array<{kind}>" for name, kind in ARRAYS.items())

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = zip(*shared.value.align(part.column(1).to_pylist()))
            columns = [list_column(x, kind) for x, kind in zip(found, ARRAYS.values())]
            yield pa.RecordBatch.from_arrays([part.column(0), *columns], names=["row", *ARRAYS])

    return given.mapInArrow(align, f"row {given.schema['row'].dataType.simpleString()}, {kinds}")


def list_column(arrays: Sequence[np.ndarray], kind: str) -> pa.Array:
    values = np.concatenate(arrays).astype(np.int64 if kind == "long" else np.int32)
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, arrays)]), pa.int32()), pa.array(values))


def chunk_of(rows: list[pa.Array], links: list[np.ndarray]) -> pa.RecordBatch:
    """One row for some documents: their columns, the distinct pairs that they link with the number
    of documents that do, and for each document its pairs, by position, and how often it has each."""
    owner = np.repeat(np.arange(len(links)), list(map(len, links)))
    pairs, at = np.unique(np.concatenate(links), return_inverse=True)
    held, times = np.unique(owner * max(len(pairs), 1) + at, return_counts=True)
    owner, at = np.divmod(held, max(len(pairs), 1))
    found, sizes = np.bincount(at, minlength=len(pairs)), np.bincount(owner, minlength=len(links))
    packed = lambda values: pa.array([values.astype("<u4").tobytes()])
    return pa.RecordBatch.from_pydict({
        "rows": pa.ListArray.from_arrays([0, len(links)], pa.concat_arrays(rows)),
        "pairs": list_column([pairs], "long"), "found": list_column([found], "long"),
        "sizes": packed(sizes), "held": packed(at), "times": packed(times)})


def rate_links(docs: DataFrame, describe: Callable[[Alignment], tuple], columns: dict[str, pa.DataType],
               byte_level: str | None = None, pieces: str | None = None, text: str = "text") -> DataFrame:
    """Align every text of ``docs`` and say how usual its links are in all of them.

    The count of a pair of ids is the number of documents that link it. Gives each row's other
    columns as the struct ``row``, the values that ``describe`` makes of its alignment under the
    names ``columns``, and ``n_links``, ``n_best`` (links whose count is the highest of all pairs
    with the same first id, ties included) and ``count_sum`` (over all links). Repeated rows count
    like others; documents without tokens have zeros.

    Documents are counted in chunks that name each pair once, so even a pair that every document
    has is shuffled once for a chunk.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(load_aligner(byte_level, pieces))
    given = rows_and_texts(docs, text)
    known = "".join(f", `{name}` {'long' if kind == pa.int64() else kind}" for name, kind in columns.items())
    row = f"struct<row: {given.schema['row'].dataType.simpleString()}{known.replace('` ', '`: ')}>"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, links, n = [], [], 0
        for part in slices(batches):
            found = shared.value.align(part.column(1).to_pylist())
            described = [pa.array(x, kind) for x, kind in zip(zip(*map(describe, found)), columns.values())]
            rows.append(pa.StructArray.from_arrays([part.column(0), *described], names=["row", *columns]))
            links += [x.links for x in found]
            n += sum(len(x.links) + 1 for x in found)
            if n >= CHUNK_LINKS:
                yield chunk_of(rows, links)
                rows, links, n = [], [], 0
        if rows:
            yield chunk_of(rows, links)

    packed = given.mapInArrow(pack, f"rows array<{row}>, pairs array<long>, found array<long>, sizes binary, held binary, times binary")
    chunks = materialize(spark, packed.withColumn("chunk", F.monotonically_increasing_id()), "alignment-chunks")
    pairs = chunks.select("chunk", F.posexplode(F.arrays_zip("pairs", "found"))).select("chunk", "pos", "col.pairs", "col.found")
    counts = pairs.groupBy("pairs").agg(F.sum("found").alias("n"))
    highest = F.max("n").over(Window.partitionBy(F.shiftright("pairs", 32)))
    counts = materialize(spark, counts.withColumn("best", F.col("n") == highest), "alignment-counts")
    rated = pairs.join(counts, "pairs").select(F.col("chunk").alias("of"), "pos", "n", "best")

    def add_up(chunk: pa.Table, rated: pa.Table) -> pa.Table:
        unpacked = lambda name: np.frombuffer(chunk[name][0].as_py(), "<u4").astype(np.int64)
        order = np.argsort(rated["pos"].to_numpy())
        n, best = rated["n"].to_numpy()[order], rated["best"].to_numpy()[order]
        held, times, ends = unpacked("held"), unpacked("times"), np.cumsum(unpacked("sizes"))
        total = lambda values: np.diff(np.append(0, np.cumsum(values))[ends], prepend=0)
        return pa.table({"row": chunk["rows"].combine_chunks().flatten(), "n_links": total(times),
                         "n_best": total(times * best[held]), "count_sum": total(times * n[held])})

    summed = (chunks.select("chunk", "rows", "sizes", "held", "times").groupBy("chunk").cogroup(rated.groupBy("of"))
              .applyInArrow(add_up, f"row {row}, n_links long, n_best long, count_sum long"))
    return summed.select("row.*", "n_links", "n_best", "count_sum")

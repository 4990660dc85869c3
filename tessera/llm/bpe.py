"""Byte-pair encoding and decoding with the ids of a given vocabulary file.

A text is encoded without replaying merges. For every prefix of a pre-token there is exactly
one token that can end its encoding. An automaton finds the tokens that end at each byte; of
these, the one that may follow the last token of the shorter prefix is stored, and following
the stored tokens back from the end gives the ids.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import cached_property
from hashlib import sha256

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# How byte-level vocabularies cut a text before merging.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SPACE_RUN = re.compile(r" (?:\s|$)")
NEVER = 1 << 60
# Pieces of text and pairs of tokens that a worker remembers.
MAX_PIECES = 150_000
MAX_PAIRS = 500_000
SLICE_ROWS = 500


def byte_letters() -> dict[str, int]:
    """The printable letter with which vocabulary files write each byte: printable Latin-1
    characters stand for themselves, the others for letters from 256 on, in order."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    moved = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(moved)}


class BytePairCodec:
    """Encoder and decoder of one vocabulary; it travels to the workers as plain tables."""

    n_pairs = 0

    def __init__(self, tokens: dict[bytes, int], merges: list[tuple[bytes, bytes]], special: dict[str, int]):
        self.tokens, self.special = tokens, special
        self.rank = {a + b: i for i, (a, b) in reversed(list(enumerate(merges)))}
        self.merges = merges

    @staticmethod
    def load(path: str) -> BytePairCodec:
        """Read a ``tokenizers`` JSON file with a byte-level BPE model."""
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters = byte_letters()
        raw = lambda token: bytes(letters[c] for c in token)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        tokens = {raw(t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        return BytePairCodec(tokens, [(raw(a), raw(b)) for a, b in pairs], special)

    def __getstate__(self) -> dict:
        return {k: self.__dict__[k] for k in ("tokens", "merges", "special", "rank")}

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Finds every token that ends at a byte, the longest first."""
        found = ahocorasick.Automaton()
        for token, i in self.tokens.items():
            found.add_word(token.decode("latin-1"), (i, len(token)))
        found.make_automaton()
        return found

    @cached_property
    def made(self) -> dict[int, tuple[int, int, int]]:
        """Rank of the merge that makes a token, and the ids of its two parts."""
        ids = self.tokens
        return {ids[a + b]: (i, ids[a], ids[b]) for i, (a, b) in enumerate(self.merges)
                if self.rank[a + b] == i}

    @cached_property
    def pair_rank(self) -> dict[tuple[int, int], int]:
        return {(self.tokens[a], self.tokens[b]): i for i, (a, b) in enumerate(self.merges)}

    @cached_property
    def may_follow(self) -> dict[int, dict[int, bool]]:
        """Of a token, the tokens tested so far and whether they may follow it."""
        return defaultdict(dict)

    @cached_property
    def encoded(self) -> dict[str, bytes]:
        return {}

    @cached_property
    def older(self) -> dict[str, bytes]:
        return {}

    @cached_property
    def special_text(self) -> re.Pattern | None:
        found = sorted(self.special, key=len, reverse=True)
        return re.compile("(" + "|".join(map(re.escape, found)) + ")") if found else None

    @cached_property
    def spelled(self) -> dict[int, bytes]:
        return {i: t for t, i in self.tokens.items()} | {i: t.encode() for t, i in self.special.items()}

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens gives just these two tokens.

        It runs the merges backwards from the finished tokens. At each moment the pieces that
        meet at the border would have merged, had the rule for that pair come before the rules
        that used the pieces up. Of equal rules the one further left comes first.
        """
        left_used = right_used = NEVER
        while True:
            rule = self.pair_rank.get((left, right), NEVER)
            if rule < left_used and rule <= right_used and rule != NEVER:
                return False
            left_made, right_made = self.made.get(left), self.made.get(right)
            if left_made is None and right_made is None:
                return True
            if right_made is None or left_made is not None and left_made[0] > right_made[0]:
                left_used, _, left = left_made
            else:
                right_used, right, _ = right_made

    def encode_pre_token(self, word: bytes) -> list[int]:
        """Ids of one pre-token, from the last token of each of its prefixes."""
        whole = self.tokens.get(word)
        if whole is not None and (len(word) == 1 or whole in self.made):
            return [whole]
        if self.n_pairs > MAX_PAIRS:
            self.may_follow.clear()
            self.n_pairs = 0
        # Of each prefix: its last token, where that starts, and what is known to follow it.
        size = len(word) + 1
        last, starts, follows = [-1] * size, [0] * size, [None] * size
        for end, (token, length) in self.automaton.iter(word.decode("latin-1")):
            end += 1
            if follows[end] is not None:
                continue
            start = end - length
            if start:
                known = follows[start]
                if known is None:
                    continue
                fits = known.get(token)
                if fits is None:
                    fits = known[token] = self.compatible(last[start], token)
                    self.n_pairs += 1
                if not fits:
                    continue
            last[end], starts[end], follows[end] = token, start, self.may_follow[token]
        ids, end = [], len(word)
        while end:
            ids.append(last[end])
            end = starts[end]
        ids.reverse()
        return ids

    def encode_piece(self, piece: str) -> bytes:
        """Packed ids of a piece of text; those of a single short pre-token are kept for its next
        occurrence.

        Two generations of pieces are kept: when the younger is full it replaces the older, so
        memory is bounded and frequent pieces stay.
        """
        packed = self.older.get(piece)
        if packed is None:
            words = [piece] if piece[1:].isalpha() and piece[0] == " " else PRE_TOKEN.findall(piece)
            if len(words) > 1:
                known = self.encoded
                return b"".join([known.get(w) or self.encode_piece(w) for w in words])
            packed = array("I", [i for w in words for i in self.encode_pre_token(w.encode())]).tobytes()
        if len(piece) <= 64:
            if len(self.encoded) >= MAX_PIECES:
                self.older.clear()
                self.older.update(self.encoded)
                self.encoded.clear()
            self.encoded[piece] = packed
        return packed

    def pieces(self, text: str) -> list[str]:
        """Cut before each space that a word follows; no pre-token reaches across such a cut."""
        first, *rest = text.split(" ")
        if SPACE_RUN.search(text) is None:
            return [first, *[" " + p for p in rest]]
        found = [[first]]
        for p in rest:
            if p and not p[0].isspace():
                found.append([" " + p])
            else:
                found[-1].append(" " + p)
        return ["".join(p) for p in found]

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers."""
        parts = self.special_text.split(text) if self.special_text else [text]
        done, known = [], self.encoded
        for k, part in enumerate(parts):
            if k % 2:
                done.append(np.array([self.special[part]], dtype="<u4").tobytes())
            elif part:
                done += [known.get(p) or self.encode_piece(p) for p in self.pieces(part)]
        return b"".join(done)

    def decode(self, ids: list[int] | np.ndarray) -> str:
        """Text of ids, special tokens included; bytes that are not UTF-8 are replaced."""
        return spell(self.spelled, ids)


def spell(spelled: dict[int, bytes], ids: list[int] | np.ndarray) -> str:
    """Text of ids whose bytes are given."""
    found = ids.tolist() if isinstance(ids, np.ndarray) else ids
    return b"".join(map(spelled.__getitem__, found)).decode("utf-8", "replace")


def in_slices(run: Callable[[pa.Array], pa.Array], column: pa.Array) -> pa.Array:
    """``run`` over a column, with only a few rows held as Python objects at a time."""
    starts = range(0, max(len(column), 1), SLICE_ROWS)
    return pa.concat_arrays([run(column.slice(i, SLICE_ROWS)) for i in starts])


def id_lists(ids: pa.Array) -> list[np.ndarray]:
    """The id arrays of an Arrow list column; a null is an empty array."""
    values, starts = ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_numpy()
    known = ids.is_valid().to_numpy(zero_copy_only=False)
    return [values[a:b] if k else values[:0] for a, b, k in zip(starts, starts[1:], known)]


def encode_rows(codec: BytePairCodec, texts: pa.Array) -> pa.Array:
    """The ids of each text; null and empty texts have none."""
    packed = [codec.encode(t) if t else b"" for t in texts.to_pylist()]
    ends = np.cumsum([0, *map(len, packed)]) // 4
    values = pa.array(np.frombuffer(b"".join(packed), dtype="<i4"))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)


def decode_rows(spelled: dict[int, bytes], ids: pa.Array) -> pa.Array:
    return pa.array([spell(spelled, x) for x in id_lists(ids)], pa.string())


def digest_rows(ids: pa.Array) -> pa.Array:
    return pa.array([sha256(x.astype("<u4").tobytes()).hexdigest() for x in id_lists(ids)], pa.string())


def encoder(spark: SparkSession, codec: BytePairCodec):
    """Column function from text to its array of ids; null and empty texts have none."""
    shared = spark.sparkContext.broadcast(codec)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return in_slices(lambda part: encode_rows(shared.value, part), texts)

    # Else the optimizer repeats the encoding for every later use of the ids.
    return encode.asNondeterministic()


def decoder(spark: SparkSession, codec: BytePairCodec):
    """Column function from an array of ids to its text."""
    shared = spark.sparkContext.broadcast(codec.spelled)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return in_slices(lambda part: decode_rows(shared.value, part), ids)

    return decode


def encode_documents(docs: DataFrame, vocabulary: str | None = None, text: str = "text",
                     ids: str = "token_ids") -> DataFrame:
    """``docs`` with the array column ``ids``, which replaces one of that name.

    ``vocabulary`` is the path of the vocabulary file, by default ``byte_bpe_50k.json`` in the
    folder that the environment variable TOKENIZER_DIR names.
    """
    codec = BytePairCodec.load(vocabulary or default_vocabulary())
    return docs.withColumn(ids, encoder(docs.sparkSession, codec)(docs[text]))


def decode_documents(docs: DataFrame, vocabulary: str | None = None, ids: str = "token_ids",
                     text: str = "decoded") -> DataFrame:
    """``docs`` with the column ``text`` decoded from the array column ``ids``."""
    codec = BytePairCodec.load(vocabulary or default_vocabulary())
    return docs.withColumn(text, decoder(docs.sparkSession, codec)(docs[ids]))


def recode_documents(docs: DataFrame, vocabulary: str | None = None, text: str = "text", ids: str = "token_ids",
                     digest: str = "ids_sha256", decoded: str = "decoded") -> DataFrame:
    """``docs`` with the ids of each text, their SHA-256 and the text decoded from them.

    Gives what encoding, ``ids_sha256`` and decoding give one after the other, but each task needs
    one Python worker for it instead of two, and that holds the results of a few rows at a time.
    """
    shared = docs.sparkSession.sparkContext.broadcast(BytePairCodec.load(vocabulary or default_vocabulary()))
    packed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    new = {ids: T.ArrayType(T.IntegerType()), digest: T.StringType(), decoded: T.StringType()}
    schema = T.StructType([packed.schema["row"], *[T.StructField(name, kind) for name, kind in new.items()]])
    place = docs.columns.index(text)

    def recode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared.value
        for batch in batches:
            for at in range(0, len(batch), SLICE_ROWS):
                rows = batch.slice(at, SLICE_ROWS).column(0)
                found = encode_rows(codec, rows.field(place))
                yield pa.RecordBatch.from_arrays(
                    [rows, found, digest_rows(found), decode_rows(codec.spelled, found)], names=schema.names)

    return packed.mapInArrow(recode, schema).select(*[f"row.`{c}`" for c in docs.columns if c not in new], *new)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@F.arrow_udf(T.StringType())
def ids_sha256(ids: pa.Array) -> pa.Array:
    """SHA-256 of an array of ids, each as a little-endian unsigned 32-bit integer."""
    return digest_rows(ids)


def text_sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)

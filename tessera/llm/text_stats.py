"""Per-document text statistics shared by the quality operators, computed in Arrow batches."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters that separate words: space, tab, line feed, vertical tab, form feed, return.
SPACES = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
SENTENCE_MARKS = b".!?"
LETTERS_UPPER = bytes(range(65, 91))
DIGITS = b"0123456789"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SHAPES = ("symbol_share", "repeat_share", "dup_line_share", "upper_share", "digit_share",
          "mark_share", "exclaim_share", "distinct_share", "short_share", "stutter_share",
          "word_length", "line_words")

ASCII_UPPER_RUN = re.compile(rb"[A-Z]{2,}")


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words found at least twice in ``words``."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    last, repeated = {}, set()
    for i, window in enumerate(windows):
        if window in last:
            repeated.add(last[window])
            repeated.add(i)
        last[window] = i
    return len(repeated | {i + 1 for i in repeated} | {i + 2 for i in repeated})


def text_counts(text: str | None) -> tuple[int, ...]:
    """The values of ``COUNTS`` and then of ``SHAPES`` for one text; a null counts as empty.

    Shapes are shares between 0 and 1 or logarithms, so that they do not depend on how long
    the text is; all are 0 for a text without words.
    """
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    n = len(words)
    if not n:
        return (0,) * len(COUNTS) + (0.0,) * len(SHAPES)
    solid = data.translate(None, SPACES)
    chars = len(solid.decode("utf-8", "replace")) if not solid.isascii() else len(solid)
    without = solid.translate(None, SYMBOLS)
    symbols = len(solid) - len(without)
    lines = [line for line in data.split(b"\n") if line.strip()]
    dup_lines = len(lines) - len(set(lines))
    repeats = repeated_words(words)
    upper = sum(map(len, ASCII_UPPER_RUN.findall(data)))
    digits = len(solid) - len(solid.translate(None, DIGITS))
    marks = len(solid) - len(solid.translate(None, SENTENCE_MARKS))
    return (n, chars, symbols, dup_lines, repeats,
            symbols / chars, repeats / n, dup_lines / len(lines), upper / len(solid), digits / chars,
            min(marks / n, 1.0), min(data.count(b"!") / n, 1.0), len(set(words)) / n,
            sum(len(w) < 4 and w.isalpha() for w in words) / n,
            sum(map(bytes.__eq__, words, words[1:])) / n,
            float(np.log(chars / n)), float(np.log(n / len(lines))))


def with_text_stats(docs: DataFrame, text: str = "text",
                    score: Callable[[dict[str, np.ndarray]], np.ndarray] | None = None) -> DataFrame:
    """The rows of ``docs`` as a struct column ``row``, with the counts and shapes of their text.

    One pass over the documents without a shuffle. As the row's own columns are inside the
    struct, they may have any name and type. Select the columns needed before the call.
    ``score`` may give each row a number from the arrays of its statistics; it becomes the column
    ``text_score``, worked out in the same pass.
    """
    packed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    schema = T.StructType([packed.schema["row"]]
                          + [T.StructField(c, T.LongType()) for c in COUNTS]
                          + [T.StructField(c, T.DoubleType()) for c in SHAPES]
                          + [T.StructField("text_score", T.DoubleType())] * (score is not None))
    kinds = [pa.int64()] * len(COUNTS) + [pa.float64()] * len(SHAPES)
    place = docs.columns.index(text)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_counts(t.as_py()) for t in batch.column(0).field(place)]
            found = list(zip(*rows)) if rows else [()] * len(kinds)
            columns = [pa.array(v, k) for v, k in zip(found, kinds)]
            if score:
                stats = {name: c.to_numpy(zero_copy_only=False) for name, c in zip((*COUNTS, *SHAPES), columns)}
                columns.append(pa.array(score(stats), pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=schema.names)

    return packed.mapInArrow(measure, schema)

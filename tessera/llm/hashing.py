"""Stable 64-bit hashes of the words and word shingles of texts, computed on whole arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
# Texts are hashed in runs of about this many bytes, which bounds the size of the arrays.
RUN_BYTES = 1 << 20


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that close values become unrelated."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))
BASE = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """For each text the hashes of its words in order, with A-Z as a-z; a null has none."""
    run, size = [], 0
    for text in texts:
        data = (text or "").encode("utf-8", "replace").translate(LOWER)
        run.append(data)
        size += len(data) + 1
        if size >= RUN_BYTES:
            yield from _run_hashes(run)
            run, size = [], 0
    yield from _run_hashes(run)


def _run_hashes(run: list[bytes]) -> Iterator[np.ndarray]:
    if not run:
        return
    data = np.frombuffer(b" " + b" ".join(run) + b" ", dtype=np.uint8)
    space = IS_SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    ends_of_texts = np.cumsum([len(d) + 1 for d in run])
    bounds = np.searchsorted(starts, ends_of_texts, side="right")
    if len(starts):
        lengths = ends - starts
        letters = np.flatnonzero(~space)
        place = np.arange(len(letters)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        powers = np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(int(lengths.max()), BASE))])
        values = BYTE_VALUES[data[letters]] * powers[place]
        hashes = mixed(np.add.reduceat(values, np.cumsum(lengths) - lengths) + lengths.astype(np.uint64))
    else:
        hashes = np.zeros(0, np.uint64)
    low = 0
    for high in bounds:
        yield hashes[low:high]
        low = high


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words; of a shorter text, the one run of all its words."""
    n = min(width, len(words))
    if not n:
        return words
    total = np.full(len(words) - n + 1, n, dtype=np.uint64)
    for i in range(n):
        total = mixed(total ^ words[i:len(words) - n + 1 + i]) * BASE
    return total

"""Context-tree weighting over bytes: a mixture of the predictions of all context lengths.

A byte is eight binary decisions, and each decision has a tree of contexts, the bytes before
it, up to five. Every context estimates its decisions as Krichevsky and Trofimov do; a
context's weight against its longer ones is how well it would have coded the counts alone.
Every context that occurs is kept, however rare. Where no longer context has been met, the
estimate of the longest one that has stands for them.

Contexts that end in the same ``BRANCH`` bytes are a branch of the tree. Branches are fitted
apart from each other; the few contexts above them are fitted on the branches' sums.
"""

from __future__ import annotations

import numpy as np

DEPTH = 5
BRANCH = 3
END = b"\n"
# Keys of decisions, zeros, ones, and the log probability that longer contexts give to them.
Decisions = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
# For a context length: its number of bytes, keys of decisions, weights and estimates of a one.
Level = tuple[int, np.ndarray, np.ndarray, np.ndarray]


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for positive values, by Stirling's series."""
    shift = np.zeros_like(x)
    for i in range(8):
        shift += np.log(x + i)
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - shift


def code_length(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the estimator gives to the counts, decision by decision."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1) - np.log(np.pi)


def next_one(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return (ones + 0.5) / (zeros + ones + 1)


def byte_decisions(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys and outcomes of the eight decisions of each byte run, decision by decision.

    A key is the context, latest byte lowest, then the decision: ``j`` leads to ``2j`` and
    ``2j + 1``.
    """
    grams = grams.astype(np.int64)
    node, context = grams & 255 | 256, grams & ~255
    return (np.concatenate([context | node >> k for k in range(1, 9)]),
            np.concatenate([node >> k & 1 for k in range(8)]))


def counted(grams: np.ndarray, counts: np.ndarray) -> Decisions:
    """The decisions of byte runs with their counts, as ``fit_levels`` takes them."""
    keys, bits = byte_decisions(grams)
    times = np.tile(counts, 8)
    return keys, times * (1 - bits), times * bits, np.zeros(len(keys))


def shortened(keys: np.ndarray, length: int) -> np.ndarray:
    """The same decisions after only the latest ``length`` bytes."""
    return keys & ((1 << 8 * (length + 1)) - 1)


def fit_levels(found: Decisions, longest: int, shortest: int) -> tuple[list[Level], Decisions]:
    """Levels from the ``longest`` contexts to the ``shortest``, and the sums for those above."""
    levels = []
    for length in range(longest, shortest - 1, -1):
        keys, place = np.unique(shortened(found[0], length), return_inverse=True)
        zeros, ones, longer = (np.bincount(place, v, len(keys)).astype(float) for v in found[1:])
        best = alone = code_length(zeros, ones)
        weight = np.ones(len(keys))
        if length < DEPTH:
            best = np.logaddexp(alone, longer) - np.log(2)
            weight = np.exp(alone - np.log(2) - best)
        levels.append((length, keys, weight, next_one(zeros, ones)))
        found = keys, zeros, ones, best
    return levels, found


def log10_chances(levels: list[Level], grams: np.ndarray) -> np.ndarray:
    """Log10 probability of the last byte of each run, from ``levels`` with the longest first."""
    keys, bits = byte_decisions(grams)
    one = np.full(len(keys), np.nan)
    for length, known, weight, own in levels:
        if len(known):
            wanted = shortened(keys, length)
            at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
            mixture = np.where(np.isnan(one), own[at], weight[at] * own[at] + (1 - weight[at]) * one)
            one = np.where(known[at] == wanted, mixture, one)
    one = np.nan_to_num(one, nan=0.5)
    return np.log10(np.where(bits == 1, one, 1 - one)).reshape(8, -1).sum(axis=0)


def branch_of(grams: np.ndarray) -> np.ndarray:
    """The latest ``BRANCH`` bytes before the last of each run."""
    return grams.astype(np.uint64) >> np.uint64(8) & np.uint64((1 << 8 * BRANCH) - 1)


def prepared(words: list[bytes]) -> bytes:
    """The bytes that stand for a text: each word with a space, then the end mark."""
    return b" ".join([*words, END])


def byte_grams(coded: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte with the five before it as one number, and where each text starts.

    The byte is lowest, then the latest before it. Before its first byte a text has end marks.
    """
    data = np.frombuffer(b"".join([END * DEPTH + text for text in coded]), dtype=np.uint8).astype(np.uint64)
    grams = data[DEPTH:].copy()
    for d in range(1, DEPTH + 1):
        grams |= data[DEPTH - d:len(data) - d] << np.uint64(8 * d)
    sizes = np.array(list(map(len, coded)))
    starts = np.cumsum(sizes) - sizes
    between = (np.cumsum(sizes + DEPTH)[:-1, None] - DEPTH + np.arange(DEPTH)).reshape(-1)
    return np.delete(grams, between), starts

"""Packing of many small (owner, token) entries into few rows, dealt into buckets by token.

A task that needs all owners of a token gets them from one bucket. Whole arrays travel through
the shuffle, at about six bytes an entry, where a row for each would take ten times that.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

PACKED = "bucket int, owners binary, runs binary, low binary, high binary, times binary"
# Entries that a task packs at once, and that a bucket should hold.
BUCKET_ENTRIES = 1_000_000
LOW = np.uint64((1 << 40) - 1)
HIGH = np.uint64(40)


def joined(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind)


def pack(names: list[int], tokens: list[np.ndarray], n_buckets: int,
         times: list[np.ndarray] | None = None, buckets: np.ndarray | None = None) -> pa.RecordBatch:
    """A row for each bucket with the 64-bit tokens that the owners ``names`` have there.

    ``times`` may say how often an owner has each token, where that matters. Where ``buckets``
    are given for all tokens in turn, tokens have 48 bits and keep them.
    """
    owner = np.repeat(np.arange(len(tokens), dtype=np.int64), list(map(len, tokens)))
    token = np.concatenate(tokens)
    high = "u1" if buckets is None else "<u2"
    if buckets is None:
        buckets, token = (token >> HIGH) % np.uint64(n_buckets), token & LOW
    bucket = buckets.astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    bucket, owner, low = bucket[order], owner[order], token[order]
    heads = np.flatnonzero(np.diff(bucket, prepend=-1) | np.diff(owner, prepend=-1))
    cut = np.append(heads, len(low))
    runs, owners = np.diff(cut).astype("<u4"), np.array(names, dtype="<i8")[owner[heads]]
    first = np.flatnonzero(np.diff(bucket[heads], prepend=-1))
    last = np.append(first[1:], len(heads))
    often = np.concatenate(times)[order].astype("<u4") if times else np.zeros(0, "<u4")
    part = lambda values, kind: [values[cut[a]:cut[b]].astype(kind).tobytes() for a, b in zip(first, last)]
    return pa.RecordBatch.from_pydict({
        "bucket": pa.array(bucket[heads[first]], pa.int32()),
        "owners": pa.array([owners[a:b].tobytes() for a, b in zip(first, last)], pa.binary()),
        "runs": pa.array([runs[a:b].tobytes() for a, b in zip(first, last)], pa.binary()),
        "low": pa.array(part(low & np.uint64(2**32 - 1), "<u4"), pa.binary()),
        "high": pa.array(part(low >> np.uint64(32), high), pa.binary()),
        "times": pa.array(part(often, "<u4"), pa.binary())})


def packed_tokens(table: pa.Table, whole: bool = False) -> np.ndarray:
    """The token of every entry of one bucket, in the order of ``times``.

    Tokens are named by bucket and 40 more bits, so names of different buckets differ; those
    packed with given buckets are ``whole``.
    """
    token = joined(table.column("low"), "<u4").astype(np.int64)
    if whole:
        return token | joined(table.column("high"), "<u2").astype(np.int64) << 32
    token |= joined(table.column("high"), "u1").astype(np.int64) << 32
    return token | table.column("bucket")[0].as_py() << 40


def unpack(table: pa.Table, whole: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owners, tokens and times of one bucket, by token and owner; equal pairs count once."""
    owner = np.repeat(joined(table.column("owners"), "<i8"), joined(table.column("runs"), "<u4"))
    token = packed_tokens(table, whole)
    times = joined(table.column("times"), "<u4")
    order = np.lexsort((owner, token))
    owner, token = owner[order], token[order]
    keep = (np.diff(token, prepend=-1) != 0) | (np.diff(owner, prepend=0) != 0)
    return owner[keep], token[keep], times[order][keep] if len(times) else times

"""Deterministic hash buckets for reproducible, partition-independent splits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_bucket(key: Column, seed: int = 42, buckets: int = 100) -> Column:
    """``int(first 8 hex digits of md5('<seed>:<key>'), 16) % buckets``.

    Depends only on the key, so copies of a row always land in the same bucket.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % buckets).cast("int")

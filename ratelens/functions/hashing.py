"""Repeatable per-row hashes, independent of partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_key(seed: int, *parts: str | Column) -> Column:
    """``seed|part1|part2...`` as text; the key a split hashes."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    return F.concat_ws("|", F.lit(str(seed)), *[c.cast("string") for c in cols])


def seeded_hash(seed: int, *parts: str | Column) -> Column:
    """First 8 hex digits of the md5 of the split key, as an unsigned 32-bit integer.

    For seed 1 and the single part ``abc`` this is 3252930695.
    """
    return F.conv(F.substring(F.md5(split_key(seed, *parts)), 1, 8), 16, 10).cast("bigint")


def unit_interval(h: Column) -> Column:
    """A 32-bit hash scaled into [0, 1)."""
    return h / F.lit(4294967296.0)

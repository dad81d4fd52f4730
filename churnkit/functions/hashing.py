"""Deterministic per-key random numbers for reproducible splits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unit_hash(key: Column, seed: int) -> Column:
    """A number in [0, 1) fixed by the key and seed.

    The first eight hexadecimal digits of md5('<seed>:<key>') read as an unsigned 32-bit
    integer and divided by 2^32. It depends on nothing but the key, so a split built on it is
    the same under any partitioning, file order or retry.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint").cast("double") / F.lit(
        4294967296.0
    )

"""Keyed randomness.

``keyed_uniform(tag, seed, id)`` is a number in [0, 1) computed from the text
``"tag:seed:id"``: the first 8 hex digits of its MD5, read as an unsigned 32-bit
integer and divided by 2^32. It depends only on the purpose tag, the seed and the
row's own id, never on partitioning, batch edges or execution order, so every
split, shuffle, shard and dropout mask built on it is repeatable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def keyed_uniform(tag: str, seed: int | str, *keys: Column | str) -> Column:
    """Uniform draw in [0, 1) keyed by (tag, seed, keys...)."""
    parts = [F.lit(str(tag)), F.lit(str(seed))]
    for key in keys:
        col = F.col(key) if isinstance(key, str) else key
        parts.append(col.cast("string"))
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(TWO_POW_32)

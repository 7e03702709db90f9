"""Repeatable pseudo-random draws keyed on data, not on partitioning.

``F.rand(seed)`` depends on how rows fall into partitions, so a rerun on a different cluster
layout would mark other rows. A draw here is a hash of the seed, a purpose and the row's key, so
the same row always gets the same value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPAN = float(2**32)


def draw_int(seed: int, purpose: str, key: Column) -> Column:
    """A repeatable integer in [0, 2**32) from the first 8 hex digits of an md5."""
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(purpose), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def draw_unit(seed: int, purpose: str, key: Column) -> Column:
    """A repeatable double in [0, 1)."""
    return draw_int(seed, purpose, key).cast("double") / F.lit(_SPAN)

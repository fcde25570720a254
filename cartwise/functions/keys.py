"""Seeded, engine-independent hashing of keys.

The split and the dashboard sample order users by
``h(user) = first 15 hex digits of md5('<seed>:<user_id>')`` read as an
integer. The value fits in a signed 64-bit integer and is the same in any
engine that has MD5, so the assignment never depends on partitioning or
row order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(key: Column, seed: int = 42) -> Column:
    """``h`` as a bigint for a key column (formatted as decimal text)."""
    text = F.concat(F.lit(f"{seed}:"), key.cast("string"))
    hex15 = F.substring(F.md5(text), 1, 15)
    return F.conv(hex15, 16, 10).cast("bigint")

"""Category-code helpers.

A category code is a dotted path such as ``electronics.audio.headphone``.
Levels are split on a literal dot; a missing level reads as ``unknown``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"


def category_level(code: Column, level: int, missing: str = UNKNOWN) -> Column:
    """The ``level``-th part (1-based) of the dotted code, ``missing`` if absent."""
    part = F.get(F.split(code, r"[.]"), level - 1)
    return F.coalesce(part, F.lit(missing))


def raw_category_level(code: Column, level: int) -> Column:
    """The ``level``-th part of a non-null code, null when the code is shorter."""
    return F.get(F.split(code, r"[.]"), level - 1)

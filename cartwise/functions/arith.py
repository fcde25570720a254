"""Guarded arithmetic and statistics as Column expressions.

Sessions run with ANSI mode on, where ``x / 0`` raises. Every ratio here is
either epsilon-guarded (as the feature definitions require) or a
``try_divide`` that yields null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epsilon of the feature ratios: sd(a, b) = a / (b + 1e-6).
FEATURE_EPS = 1e-6


def safe_divide(a: Column, b: Column, eps: float = FEATURE_EPS) -> Column:
    """``a / (b + eps)`` as a double, the feature table's guarded ratio."""
    return a.cast("double") / (b.cast("double") + F.lit(eps))


def ratio(a: Column, b: Column) -> Column:
    """``a / b`` as a double, null when ``b`` is 0 or null."""
    return F.try_divide(a.cast("double"), b.cast("double"))


def ratio_or_zero(a: Column, b: Column) -> Column:
    """``a / b`` as a double, 0 when ``b`` is 0 (metric convention)."""
    return F.coalesce(ratio(a, b), F.lit(0.0))


def clip(c: Column, lo: float | Column, hi: float | Column) -> Column:
    """Clamp to ``[lo, hi]``; null stays null (``least``/``greatest`` would not)."""
    lo_c = lo if isinstance(lo, Column) else F.lit(float(lo))
    hi_c = hi if isinstance(hi, Column) else F.lit(float(hi))
    return F.when(c < lo_c, lo_c).when(c > hi_c, hi_c).otherwise(c)


def pearson(a: Column, b: Column) -> Column:
    """Pearson correlation aggregate over rows where both are set.

    Null when either column is constant (``corr`` would divide by zero).
    """
    both = a.isNotNull() & b.isNotNull()
    a2 = F.when(both, a.cast("double"))
    b2 = F.when(both, b.cast("double"))
    denom = F.stddev_pop(a2) * F.stddev_pop(b2)
    return F.when(denom > 0, F.try_divide(F.covar_pop(a2, b2), denom))


def log_clip(p: Column, eps: float) -> Column:
    """Probability clipped to ``[eps, 1 - eps]``."""
    return clip(p, eps, 1.0 - eps)

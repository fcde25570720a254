"""Cleaning of the raw event log into the clean event log.

Every input row is kept. Times are parsed (invalid becomes null), brand and
category code are filled with ``unknown`` and category id with 0, three
category levels are split off, and rare values of the levels and of the code
become ``other``. A value is frequent when it holds at least
m = floor(N * min_frac) rows, so there are at most 1 / min_frac frequent values
per column: that bound is what makes broadcasting them safe.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.category import category_level
from cartwise.functions.time import parse_event_time
from cartwise.schema import EVENT_COLUMNS

RARE_COLUMNS = ["category_level1", "category_level2", "category_level3", "category_code"]
CLEAN_COLUMNS = EVENT_COLUMNS + ["category_level1", "category_level2", "category_level3"]
OTHER = "other"


def split_category(ev: DataFrame, levels: int = 3, code: str = "category_code") -> DataFrame:
    """Add ``category_level1..levels`` from the dotted code, ``unknown`` where missing."""
    return ev.select("*", *(category_level(F.col(code), k).alias(f"category_level{k}")
                            for k in range(1, levels + 1)))


def fill_brand_category(ev: DataFrame) -> DataFrame:
    """Brand and category code null → ``unknown``, category id null → 0."""
    return ev.fillna({"brand": "unknown", "category_code": "unknown", "category_id": 0})


def collapse_rare(ev: DataFrame, cols: list[str] | None = None, min_frac: float = 1e-4) -> DataFrame:
    """Values holding fewer than floor(N * min_frac) rows become ``other``.

    Counts are over all rows, before any replacement, separately per column.
    """
    cols = cols or RARE_COLUMNS
    n = ev.count()
    m = math.floor(n * min_frac)
    if m <= 0:
        return ev
    long = ev.select(F.inline(F.array(*(F.struct(F.lit(c).alias("_col"), F.col(c).alias("_value"))
                                        for c in cols))))
    frequent = (long.groupBy("_col", "_value").agg(F.count("*").alias("_n"))
                .filter(F.col("_n") >= m).select("_col", "_value"))
    rows = frequent.collect()
    spark = ev.sparkSession
    out = ev
    for c in cols:
        keep = [r["_value"] for r in rows if r["_col"] == c and r["_value"] is not None]
        table = spark.createDataFrame([(v,) for v in keep], f"_keep_{c} string")
        out = (out.join(F.broadcast(table), out[c] == table[f"_keep_{c}"], "left")
               .withColumn(c, F.when(F.col(f"_keep_{c}").isNotNull(), F.col(c))
                           .when(F.col(c).isNull(), F.col(c)).otherwise(F.lit(OTHER)))
               .drop(f"_keep_{c}"))
    return out


def keep_finite(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is set, finite and not negative (NaN and infinities drop out)."""
    c = F.col(col)
    return df.filter((c >= 0) & (c < float("inf")))


def select_by_type(df: DataFrame, kind: str = "numeric", exclude: list[str] | None = None) -> DataFrame:
    """The numeric or the non-numeric columns of ``df``, in schema order, minus ``exclude``."""
    from pyspark.sql.types import NumericType
    exclude = set(exclude or [])
    want_numeric = kind == "numeric"
    cols = [f.name for f in df.schema.fields
            if isinstance(f.dataType, NumericType) == want_numeric and f.name not in exclude]
    return df.select(*cols)


def fill_features(df: DataFrame, key: str = "user_id", category: str = "top_category") -> DataFrame:
    """Numeric nulls become 0 and the category becomes ``unknown``; the key is left alone."""
    from pyspark.sql.types import NumericType
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name != key]
    out = df.fillna(0, subset=numeric)
    return out.fillna({category: "unknown"}) if category in df.columns else out


def order_events(ev: DataFrame) -> DataFrame:
    """Sort by user then time (null times last); the other columns break ties so reruns agree."""
    rest = [c for c in ev.columns if c not in ("user_id", "event_time")]
    return ev.orderBy(F.col("user_id").asc(), F.col("event_time").asc_nulls_last(),
                      *(F.col(c).asc_nulls_last() for c in rest))


def clean_events(raw: DataFrame, min_frac: float = 1e-4) -> DataFrame:
    """The twelve-column clean log, not yet ordered."""
    timed = raw.withColumn("event_time", parse_event_time(F.col("event_time")))
    filled = split_category(fill_brand_category(timed))
    return collapse_rare(filled.select(*CLEAN_COLUMNS), RARE_COLUMNS, min_frac)

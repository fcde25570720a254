"""Typed views of the raw event log.

The raw log keeps event_time as text. ``with_event_time`` parses it (valid
layout only) and keeps the text, so audits can still tell a missing time from
a malformed one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.time import parse_event_time
from cartwise.schema import EVENT_COLUMNS


def with_event_time(raw: DataFrame, out: str = "event_time") -> DataFrame:
    """Replace the text event_time by its timestamp (null when invalid)."""
    return raw.withColumn(out, parse_event_time(F.col("event_time")))


def event_indicators(ev: DataFrame) -> DataFrame:
    """Add ``is_view``, ``is_cart``, ``is_purchase`` 0/1 flags (case-sensitive)."""
    return ev.select(
        "*",
        (F.col("event_type") == "view").cast("int").alias("is_view"),
        (F.col("event_type") == "cart").cast("int").alias("is_cart"),
        (F.col("event_type") == "purchase").cast("int").alias("is_purchase"),
    )


def drop_incomplete(ev: DataFrame) -> DataFrame:
    """Rows with event_type, product_id, price, user_id and a valid time.

    Written as plain IS NOT NULL conjunctions so the raw-column checks reach
    the Parquet scan as pushed filters.
    """
    cond = None
    for c in ["event_type", "product_id", "price", "user_id", "event_time"]:
        term = F.col(c).isNotNull()
        cond = term if cond is None else cond & term
    return ev.filter(cond)


def filter_event_types(ev: DataFrame, types: list[str], columns: list[str] | None = None) -> DataFrame:
    """Rows whose type is one of ``types``, optionally projected."""
    out = ev.filter(F.col("event_type").isin(types))
    return out.select(*columns) if columns else out


def event_columns(ev: DataFrame) -> DataFrame:
    """Only the nine event columns, in header order."""
    return ev.select(*EVENT_COLUMNS)

"""Keyed joins between the user-level tables.

All joins are equi-joins on ``user_id`` (or a category key). Tables that
are small by construction are broadcast; user-level tables join by shuffle,
and when both sides come out of an aggregation on ``user_id`` they are
already hash-partitioned on it, so the join adds no exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_features(left: DataFrame, right: DataFrame, key: str = "user_id",
                  suffixes: tuple[str, str] = ("", "_event")) -> DataFrame:
    """Left join on ``key``; columns present on both sides get the suffixes."""
    clash = (set(left.columns) & set(right.columns)) - {key}
    lsuf, rsuf = suffixes
    left2 = left.select(*(F.col(c).alias(c + lsuf) if c in clash else F.col(c) for c in left.columns))
    right2 = right.select(*(F.col(c).alias(c + rsuf) if c in clash else F.col(c) for c in right.columns))
    return left2.join(right2, key, "left")


def attach_label(df: DataFrame, users: DataFrame, key: str = "user_id", label: str = "purchased") -> DataFrame:
    """Inner join that adds the label column from the user table."""
    return df.join(users.select(key, label), key, "inner")


def lookup_category_stats(events: DataFrame, stats: DataFrame, event_key: str = "category_level1",
                          stats_key: str = "category_level1") -> DataFrame:
    """Left join of rows to a per-category table; Spark picks the join by the table's measured size."""
    renamed = stats.withColumnRenamed(stats_key, "_stats_key")
    out = events.join(renamed, events[event_key] == renamed["_stats_key"], "left")
    return out.drop("_stats_key")


def enrich_split(split: DataFrame, features: DataFrame, cols: list[str], key: str = "user_id") -> DataFrame:
    """Add feature columns to the table that carries ``split`` by key, so every configuration
    sees the same users."""
    return split.join(features.select(key, *cols), key, "left")

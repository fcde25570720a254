"""The user table: one row per shopper, 20 columns, with the purchase label.

All twenty columns come from a single ``groupBy("user_id").agg``: counts,
price moments and hour moments are algebraic, so the map side pre-aggregates
every partition before the shuffle and a shopper holding a large share of the
log costs one buffer per map task, not one huge task. Distinct weekdays are a
7-bit mask (``bit_or``), distinct products and categories are sets bounded by
the catalog size.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.functions.time import utc_hour, utc_weekday
from cartwise.operators.events import drop_incomplete, with_event_time
from cartwise.schema import USER_TABLE_COLUMNS

COUNT_COLUMNS = ["total_views", "total_carts", "total_purchases", "total_events",
                 "active_days", "num_categories", "num_products"]
DOUBLE_COLUMNS = ["avg_price", "max_price", "min_price", "price_std", "cart_rate",
                  "purchase_rate", "avg_hour", "hour_std"]
FLAG_COLUMNS = ["purchased", "has_carted", "high_activity", "multi_category"]


def _count_type(t: str) -> Column:
    return F.count_if(F.col("event_type") == t)


def user_table_events(raw: DataFrame) -> DataFrame:
    """Raw rows that take part in the user table: parsed, complete, repeats kept."""
    return drop_incomplete(with_event_time(raw))


def user_aggregates(ev: DataFrame) -> DataFrame:
    """Per-user counts, price and hour statistics, before fills."""
    hour = utc_hour(F.col("event_time"))
    weekday_bit = F.pow(F.lit(2), utc_weekday(F.col("event_time"))).cast("int")
    return (ev.groupBy("user_id").agg(
        _count_type("view").alias("total_views"),
        _count_type("cart").alias("total_carts"),
        _count_type("purchase").alias("total_purchases"),
        F.avg("price").alias("avg_price"),
        F.max("price").alias("max_price"),
        F.min("price").alias("min_price"),
        F.stddev_samp("price").alias("price_std"),
        F.avg(hour).alias("avg_hour"),
        F.stddev_samp(hour).alias("hour_std"),
        F.bit_count(F.bit_or(weekday_bit)).cast("bigint").alias("active_days"),
        F.size(F.collect_set("category_id")).cast("bigint").alias("num_categories"),
        F.size(F.collect_set("product_id")).cast("bigint").alias("num_products"),
    ))


def finish_user_table(agg: DataFrame) -> DataFrame:
    """Derived columns, null → 0, and the fixed column order."""
    views, carts, purchases = F.col("total_views"), F.col("total_carts"), F.col("total_purchases")
    out = agg.select(
        "*",
        (views + carts + purchases).alias("total_events"),
        (carts / (views + 1)).alias("cart_rate"),
        (purchases / (views + 1)).alias("purchase_rate"),
        (purchases > 0).cast("int").alias("purchased"),
        (carts > 0).cast("int").alias("has_carted"),
        (views > 10).cast("int").alias("high_activity"),
        (F.col("num_categories") > 1).cast("int").alias("multi_category"),
    )
    cols = []
    for c in USER_TABLE_COLUMNS:
        if c == "user_id":
            cols.append(F.col(c))
        elif c in COUNT_COLUMNS:
            cols.append(F.coalesce(F.col(c).cast("bigint"), F.lit(0).cast("bigint")).alias(c))
        elif c in DOUBLE_COLUMNS:
            cols.append(F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c))
        else:
            cols.append(F.coalesce(F.col(c).cast("int"), F.lit(0)).alias(c))
    return out.select(*cols)


def user_table(raw: DataFrame) -> DataFrame:
    """The 20-column user table from the raw event log."""
    return finish_user_table(user_aggregates(user_table_events(raw)))


def user_table_from_typed(ev: DataFrame) -> DataFrame:
    """The user table from already-typed events (event_time a timestamp)."""
    return finish_user_table(user_aggregates(drop_incomplete(ev)))


def forecast_input(raw: DataFrame, cutoff: datetime, days: int = 7) -> DataFrame:
    """The user table as of ``cutoff``, and whether each user purchased in the ``days`` from then on.

    Only rows before the cutoff shape the twenty columns, so nothing that is
    to be predicted can leak into them. ``cutoff`` carries its time zone.
    """
    events, start = user_table_events(raw), F.lit(cutoff)
    bought = events.where((F.col("event_type") == "purchase") & (F.col("event_time") >= start)
                          & (F.col("event_time") < F.lit(cutoff + timedelta(days=days))))
    bought = bought.select("user_id", F.lit(1).alias("purchased_next")).distinct()
    known = finish_user_table(user_aggregates(events.where(F.col("event_time") < start)))
    return known.join(bought, "user_id", "left").withColumn("purchased_next", F.coalesce("purchased_next", F.lit(0)))

"""The per-user event feature table (46 columns) and its blocks.

Input is the *feature log*: rows with a valid time, exact repeats kept once
(before any fill), then brand and category code filled with ``unknown``,
category id with 0 and session with ``unknown_session``.

Every block is a plain aggregation keyed by the user (or by the user and one
more column, then by the user), so each shuffle is preceded by map-side
partial aggregation and a shopper holding a large share of the log never
lands whole on one task. The blocks read the log several times, so a large
log should be stored first. Event gaps need consecutive times; they are taken
inside (user, hour) buckets and between consecutive non-empty buckets, so
no window holds more than one user-hour of rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.arith import safe_divide
from cartwise.functions.category import category_level
from cartwise.functions.time import parse_event_time
from cartwise.schema import EVENT_COLUMNS

GAP_BUCKET_SECONDS = 3600
DEDUPE_ROWS = 1 << 20  # rows that one task compares to find exact repeats
SMOOTHING_ALPHA = 20.0
HIGH_CONVERSION_QUANTILE = 0.75
FAST_PURCHASE_SECONDS = 1800

# The 46 columns of the event feature table and their order.
EVENT_FEATURE_COLUMNS = [
    "user_id", "total_events", "num_products", "num_categories", "num_sessions",
    "active_duration", "mean_delta_time", "min_delta_time", "max_delta_time",
    "std_delta_time", "median_delta_time", "view", "cart", "purchase", "remove_from_cart",
    "view_to_cart_rate", "cart_to_purchase_rate", "remove_to_view_rate", "purchase_per_event",
    "avg_session_len", "max_session_len", "std_session_len", "median_session_len",
    "time_to_first_purchase", "fast_purchase", "top_category", "entropy",
    "avg_repeat_view", "max_repeat_view", "median_repeat_view",
    "avg_price", "max_price", "min_price", "std_price", "median_price",
    "user_avg_category_conversion", "user_max_category_conversion",
    "user_min_category_conversion", "user_std_category_conversion",
    "user_avg_category_view_volume", "top_category_conversion",
    "high_conversion_category_ratio", "avg_l2_category_count", "max_l2_category_count",
    "zero_price_ratio", "unknown_category_ratio",
]

LONG_FEATURES = {"user_id", "total_events", "num_products", "num_categories", "num_sessions",
                 "view", "cart", "purchase", "remove_from_cart", "max_session_len",
                 "max_repeat_view", "max_l2_category_count"}
INT_FEATURES = {"fast_purchase"}
STRING_FEATURES = {"top_category"}

FEATURE_FILLS = {"brand": "unknown", "category_code": "unknown", "category_id": 0,
                 "user_session": "unknown_session"}


def dedupe_events(ev: DataFrame, rows: int = 0) -> DataFrame:
    """Keep one of each set of rows equal in all nine event columns (nulls equal).

    Each hour of a user lands in one task, so that later counts per user and
    key shrink before they are shuffled, however many tasks there are. Where
    ``rows``, the size of the log, is too much for the session's shuffle
    partitions, there are more tasks instead of larger ones.
    """
    hour = F.floor(F.unix_seconds("event_time") / GAP_BUCKET_SECONDS)
    tasks = -(-rows // DEDUPE_ROWS)
    more = [tasks] if tasks > int(ev.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []
    return ev.withColumn("_hour", hour).repartition(*more, "user_id", "_hour").dropDuplicates([*EVENT_COLUMNS, "_hour"]).drop("_hour")


def fill_defaults(ev: DataFrame) -> DataFrame:
    """Fill brand, category code, category id and session; user_id is untouched."""
    return ev.fillna(FEATURE_FILLS)


def feature_log(raw: DataFrame) -> DataFrame:
    """Valid-time rows, exact repeats once, nulls filled, with levels 1 and 2."""
    timed = raw.withColumn("event_time", parse_event_time(F.col("event_time")))
    timed = timed.filter(F.col("event_time").isNotNull())
    filled = fill_defaults(dedupe_events(timed, raw.count()))
    return filled.select(*EVENT_COLUMNS,
                         category_level(F.col("category_code"), 1).alias("category_level1"),
                         category_level(F.col("category_code"), 2).alias("category_level2"))


def _count_type(t: str, extra: Column | None = None) -> Column:
    cond = F.col("event_type") == t
    if extra is not None:
        cond = cond & extra
    return F.count_if(cond)


def _zero(c: str, kind: str = "double") -> Column:
    if kind == "long":
        return F.coalesce(F.col(c).cast("bigint"), F.lit(0).cast("bigint")).alias(c)
    if kind == "int":
        return F.coalesce(F.col(c).cast("int"), F.lit(0)).alias(c)
    return F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)


def event_gaps(fl: DataFrame) -> DataFrame:
    """Seconds between each row and the user's previous row in time (all sessions).

    Within an hour bucket a window supplies the previous time; the first row
    of a bucket takes the last time of the user's previous non-empty bucket
    from a per-bucket summary (at most one row per user-hour).
    """
    us = F.unix_micros(F.col("event_time"))
    rows = fl.select("user_id", us.alias("_us"),
                     F.floor(F.unix_seconds(F.col("event_time")) / GAP_BUCKET_SECONDS).alias("_bucket"))
    in_bucket = Window.partitionBy("user_id", "_bucket").orderBy("_us")
    within = (rows.withColumn("_prev", F.lag("_us").over(in_bucket))
              .filter(F.col("_prev").isNotNull())
              .select("user_id", ((F.col("_us") - F.col("_prev")) / 1e6).alias("gap")))
    buckets = rows.groupBy("user_id", "_bucket").agg(F.min("_us").alias("_first"), F.max("_us").alias("_last"))
    by_bucket = Window.partitionBy("user_id").orderBy("_bucket")
    across = (buckets.withColumn("_prev", F.lag("_last").over(by_bucket))
              .filter(F.col("_prev").isNotNull())
              .select("user_id", ((F.col("_first") - F.col("_prev")) / 1e6).alias("gap")))
    return within.unionByName(across)


def gap_stats(fl: DataFrame) -> DataFrame:
    """``{mean,min,max,std,median}_delta_time`` per user with at least two rows."""
    g = F.col("gap")
    return event_gaps(fl).groupBy("user_id").agg(
        F.avg(g).alias("mean_delta_time"), F.min(g).alias("min_delta_time"),
        F.max(g).alias("max_delta_time"), F.stddev_samp(g).alias("std_delta_time"),
        F.median(g).alias("median_delta_time"))


def user_base(fl: DataFrame) -> DataFrame:
    """One pass of algebraic per-user aggregates (counts, times, prices, shares)."""
    t = F.col("event_time")
    pid = F.col("product_id").isNotNull()
    return fl.groupBy("user_id").agg(
        F.count("*").alias("total_events"),
        F.min(t).alias("_first"), F.max(t).alias("_last"),
        F.min(F.when(F.col("event_type") == "purchase", t)).alias("_first_purchase"),
        _count_type("view", pid).alias("view"), _count_type("cart", pid).alias("cart"),
        _count_type("purchase", pid).alias("purchase"),
        _count_type("remove_from_cart", pid).alias("remove_from_cart"),
        F.avg("price").alias("avg_price"), F.max("price").alias("max_price"),
        F.min("price").alias("min_price"), F.stddev_samp("price").alias("std_price"),
        F.median("price").alias("median_price"),
        F.avg(F.when(F.col("price") == 0, 1.0).otherwise(0.0)).alias("zero_price_ratio"),
        F.avg((F.col("category_level1") == "unknown").cast("double")).alias("unknown_category_ratio"),
    )


def _seconds(a: str, b: str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.col(a), F.col(b)) / 1e6


def category_conversion(fl: DataFrame, alpha: float = SMOOTHING_ALPHA) -> DataFrame:
    """Per level-1 category with a view: view and purchase rows, raw and smoothed rate.

    The global rate g comes from a one-row total joined by broadcast.
    """
    is_view = F.col("event_type") == "view"
    is_buy = F.col("event_type") == "purchase"
    per = fl.groupBy("category_level1").agg(F.count_if(is_view).alias("cat_view_count"),
                                            F.count_if(is_buy).alias("cat_purchase_count"))
    total = per.agg(F.sum("cat_view_count").alias("_V"), F.sum("cat_purchase_count").alias("_P"))
    g = safe_divide(F.col("_P"), F.col("_V"))
    v, p = F.col("cat_view_count"), F.col("cat_purchase_count")
    return (per.filter(v > 0).crossJoin(F.broadcast(total))
            .select("category_level1", v.cast("bigint").alias("cat_view_count"),
                    p.cast("bigint").alias("cat_purchase_count"),
                    safe_divide(p, v).alias("cat_conversion_rate"),
                    ((p + F.lit(alpha) * g) / (v + F.lit(alpha))).alias("cat_conversion_rate_smooth")))


def user_conversion(fl: DataFrame, stats: DataFrame, top: DataFrame,
                    q: float = HIGH_CONVERSION_QUANTILE) -> DataFrame:
    """Per user, statistics of the smoothed rate over the user's view rows.

    Each view row looks up its category's rate; Spark broadcasts the category
    table if its measured size allows. The per-user statistics then aggregate
    partially before the shuffle on user_id.
    """
    small = stats.select("category_level1", F.col("cat_conversion_rate_smooth").alias("_r"),
                         F.col("cat_view_count").alias("_v"))
    cutoff = stats.agg(F.percentile("cat_conversion_rate_smooth", q).alias("_q"))
    views = fl.filter(F.col("event_type") == "view").select("user_id", "category_level1")
    joined = views.join(small, "category_level1", "inner").crossJoin(F.broadcast(cutoff))
    r = F.col("_r")
    agg = joined.groupBy("user_id").agg(
        F.avg(r).alias("user_avg_category_conversion"), F.max(r).alias("user_max_category_conversion"),
        F.min(r).alias("user_min_category_conversion"), F.stddev_samp(r).alias("user_std_category_conversion"),
        F.avg(F.col("_v").cast("double")).alias("user_avg_category_view_volume"),
        F.avg((r >= F.col("_q")).cast("double")).alias("high_conversion_category_ratio"))
    top_rate = (top.select("user_id", F.col("top_category").alias("category_level1"))
                .join(small, "category_level1", "inner")
                .select("user_id", F.col("_r").alias("top_category_conversion")))
    return agg.join(top_rate, "user_id", "full_outer")


KEYED_KINDS = {
    "product": "product_id",
    "category_id": "category_id",
    "session": "user_session",
    "level1": "category_level1",
    "level2": "category_level2",
}


def keyed_counts(fl: DataFrame) -> DataFrame:
    """Rows and view rows per (user, kind, value) for the five per-user keys.

    Each kind is counted apart, so that no task holds the keys of all five at
    once: together they outnumber the log's rows several times.
    """
    counts = [F.count("*").alias("n"), F.count_if(F.col("event_type") == "view").alias("views")]
    return reduce(DataFrame.unionAll, [
        fl.where(F.col(c).isNotNull()).groupBy("user_id", c).agg(*counts)
        .select("user_id", F.lit(kind).alias("kind"), F.col(c).cast("string").alias("value"), "n", "views")
        for kind, c in KEYED_KINDS.items()])


def user_key_stats(fl: DataFrame) -> DataFrame:
    """Per user: distinct products, categories and sessions, session lengths, repeat
    views, top level-1 category and entropy, level-2 depth - one aggregation over
    ``keyed_counts``."""
    kc = keyed_counts(fl)
    kind, n = F.col("kind"), F.col("n")

    def of(k: str, value=None):
        return F.when(kind == k, n if value is None else value)

    rv = F.when((kind == "product") & (F.col("views") > 0), F.col("views"))
    l1_total = F.sum(of("level1"))
    agg = kc.groupBy("user_id").agg(
        F.count(of("product")).alias("num_products"),
        F.avg(rv).alias("avg_repeat_view"), F.max(rv).alias("max_repeat_view"),
        F.median(rv).alias("median_repeat_view"),
        F.count(of("category_id")).alias("num_categories"),
        F.count(of("session")).alias("num_sessions"),
        F.avg(of("session")).alias("avg_session_len"), F.max(of("session")).alias("max_session_len"),
        F.stddev_samp(of("session")).alias("std_session_len"), F.median(of("session")).alias("median_session_len"),
        F.min_by(of("level1", F.col("value")),
                 of("level1", F.struct((-n).alias("neg"), F.col("value")))).alias("top_category"),
        l1_total.alias("_l1_total"), F.collect_list(of("level1")).alias("_l1_counts"),
        F.avg(of("level2")).alias("avg_l2_category_count"), F.max(of("level2")).alias("max_l2_category_count"))
    total = F.col("_l1_total").cast("double")
    entropy = F.aggregate("_l1_counts", F.lit(0.0),
                          lambda acc, c: acc - (c / total) * F.log(c / total + F.lit(1e-9)))
    return agg.withColumn("entropy", entropy).drop("_l1_total", "_l1_counts")


def activity_features(fl: DataFrame, base: DataFrame | None = None, keys: DataFrame | None = None) -> DataFrame:
    """Counts, duration, gaps, type counts and funnel ratios."""
    base = base if base is not None else user_base(fl)
    keys = keys if keys is not None else user_key_stats(fl)
    out = (base.join(keys.select("user_id", "num_products", "num_categories", "num_sessions"), "user_id", "left")
           .join(gap_stats(fl), "user_id", "left"))
    view, cart, buy, rem, tot = (F.col(c) for c in ["view", "cart", "purchase", "remove_from_cart", "total_events"])
    return out.select(
        "user_id", _zero("total_events", "long"), _zero("num_products", "long"),
        _zero("num_categories", "long"), _zero("num_sessions", "long"),
        _seconds("_first", "_last").alias("active_duration"),
        *(_zero(c) for c in ["mean_delta_time", "min_delta_time", "max_delta_time",
                             "std_delta_time", "median_delta_time"]),
        _zero("view", "long"), _zero("cart", "long"), _zero("purchase", "long"),
        _zero("remove_from_cart", "long"),
        safe_divide(cart, view).alias("view_to_cart_rate"),
        safe_divide(buy, cart).alias("cart_to_purchase_rate"),
        safe_divide(rem, view).alias("remove_to_view_rate"),
        safe_divide(buy, tot).alias("purchase_per_event"))


def session_features(fl: DataFrame, base: DataFrame | None = None, keys: DataFrame | None = None) -> DataFrame:
    """Session lengths, purchase timing and repeat views."""
    base = base if base is not None else user_base(fl)
    keys = keys if keys is not None else user_key_stats(fl)
    out = base.select("user_id", "_first", "_first_purchase").join(keys, "user_id", "left")
    ttfp = _seconds("_first", "_first_purchase")
    fast = F.when(F.col("_first_purchase").isNotNull() & (ttfp < FAST_PURCHASE_SECONDS), 1).otherwise(0)
    return out.select(
        "user_id", _zero("avg_session_len"), _zero("max_session_len", "long"),
        _zero("std_session_len"), _zero("median_session_len"),
        F.coalesce(ttfp, F.lit(0.0)).alias("time_to_first_purchase"), fast.cast("int").alias("fast_purchase"),
        _zero("avg_repeat_view"), _zero("max_repeat_view", "long"), _zero("median_repeat_view"))


def category_features(fl: DataFrame, base: DataFrame | None = None, keys: DataFrame | None = None) -> DataFrame:
    """Top category, entropy, level-2 depth, price statistics and shares."""
    base = base if base is not None else user_base(fl)
    keys = keys if keys is not None else user_key_stats(fl)
    out = base.join(keys.select("user_id", "top_category", "entropy", "avg_l2_category_count",
                                "max_l2_category_count"), "user_id", "left")
    return out.select(
        "user_id", F.coalesce(F.col("top_category"), F.lit("unknown")).alias("top_category"),
        _zero("entropy"), _zero("avg_l2_category_count"), _zero("max_l2_category_count", "long"),
        _zero("zero_price_ratio"), _zero("unknown_category_ratio"),
        *(_zero(c) for c in ["avg_price", "max_price", "min_price", "std_price", "median_price"]))


CONVERSION_COLUMNS = ["user_avg_category_conversion", "user_max_category_conversion",
                      "user_min_category_conversion", "user_std_category_conversion",
                      "user_avg_category_view_volume", "top_category_conversion",
                      "high_conversion_category_ratio"]


def conversion_features(fl: DataFrame, base: DataFrame | None = None, keys: DataFrame | None = None) -> DataFrame:
    """Conversion-rate statistics of the viewed categories and the top category."""
    users = (base if base is not None else user_base(fl)).select("user_id")
    keys = keys if keys is not None else user_key_stats(fl)
    top = keys.select("user_id", "top_category")
    conv = user_conversion(fl, category_conversion(fl), top)
    return users.join(conv, "user_id", "left").select("user_id", *(_zero(c) for c in CONVERSION_COLUMNS))


def event_features(fl: DataFrame, base: DataFrame | None = None, keys: DataFrame | None = None) -> DataFrame:
    """All 46 columns, nulls filled. Store ``base`` and ``keys`` first for a large log: every block reads them."""
    base = base if base is not None else user_base(fl)
    keys = keys if keys is not None else user_key_stats(fl)
    act = activity_features(fl, base, keys)
    ses = session_features(fl, base, keys)
    cat = category_features(fl, base, keys)
    conv = conversion_features(fl, base, keys)
    joined = act.join(ses, "user_id").join(cat, "user_id").join(conv, "user_id")
    return joined.select(*EVENT_FEATURE_COLUMNS)


def category_interactions(fl: DataFrame) -> DataFrame:
    """What each user did in each level-1 category they touched.

    Products are counted in two steps, so that a user with very many rows is
    aggregated in every task before the shuffle.
    """
    of_type = {name: _count_type(kind, F.col("product_id").isNotNull()).alias(name)
               for name, kind in (("views", "view"), ("carts", "cart"), ("purchases", "purchase"))}
    products = fl.groupBy("user_id", F.col("category_level1").alias("category"), "product_id").agg(
        F.count("*").alias("events"), *of_type.values(), F.max("event_time").alias("last_event_time"))
    rows = products.groupBy("user_id", "category").agg(
        *(F.sum(c).alias(c) for c in ["events", *of_type]), F.count("product_id").alias("products"),
        F.max("last_event_time").alias("last_event_time"))
    share = F.col("events") / F.sum("events").over(Window.partitionBy("user_id"))
    return rows.select("user_id", "category", "events", share.alias("event_share"), *of_type, "products", "last_event_time")


def known_categories(fl: DataFrame) -> DataFrame:
    """(user_id, top_category): the known level-1 category with most rows of each user, the smallest on ties."""
    counts = fl.where("category_level1 <> 'unknown'").groupBy("user_id", "category_level1").agg(F.count("*").alias("n"))
    order = F.struct(-F.col("n"), "category_level1")
    return counts.groupBy("user_id").agg(F.min_by("category_level1", order).alias("top_category"))

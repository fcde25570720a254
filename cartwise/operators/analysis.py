"""Conversion analyses over the user table and the session log.

Each function returns the small table behind one chart. Group-level
aggregates run as ordinary partial + final aggregations. Global quantiles
and ranks use the distributed helpers of ``ordered``, so no step gathers
the users on one task.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.operators.ordered import count_below, exact_quantiles, row_ranks, value_ranks


def _rates():
    return [
        F.count("*").alias("users"),
        F.avg((F.col("total_carts") > 0).cast("double")).alias("cart_rate"),
        F.avg(F.col("purchased").cast("double")).alias("purchase_rate"),
    ]


def label_distribution(u: DataFrame) -> DataFrame:
    """Users and share per purchase label."""
    counts = u.groupBy("purchased").agg(F.count("*").alias("users"))
    total = F.sum("users").over(Window.partitionBy())
    return counts.select("purchased", "users", (F.col("users") / total).alias("share"))


def cart_participation(u: DataFrame) -> DataFrame:
    """Users per (purchased, has_carted) and the share within each label."""
    counts = u.groupBy("purchased", "has_carted").agg(F.count("*").alias("users"))
    within = F.sum("users").over(Window.partitionBy("purchased"))
    return counts.select("purchased", "has_carted", "users", (F.col("users") / within).alias("share"))


def cart_participation_wide(u: DataFrame) -> DataFrame:
    """The same counts pivoted: one row per label, one column per cart use."""
    return u.groupBy("purchased").pivot("has_carted", [0, 1]).agg(F.count("*"))


FUNNEL_OUTCOMES = ["cart_purchase", "cart_dropoff", "direct_purchase", "exit", "converted"]


def session_flags(raw: DataFrame) -> DataFrame:
    """Per session with a view: whether it carted and whether it purchased.

    Order and time are ignored; repeated rows change nothing. The flags are
    ``max`` aggregates, so a hot session pre-aggregates map-side.
    """
    rows = raw.filter(F.col("user_session").isNotNull()
                      & F.col("event_type").isin("view", "cart", "purchase"))
    flags = rows.groupBy("user_session").agg(
        F.max((F.col("event_type") == "view").cast("int")).alias("has_view"),
        F.max((F.col("event_type") == "cart").cast("int")).alias("has_cart"),
        F.max((F.col("event_type") == "purchase").cast("int")).alias("has_purchase"),
    )
    return flags.filter(F.col("has_view") == 1)


def funnel_counts(flags: DataFrame) -> DataFrame:
    """One row: sessions per outcome plus view and cart session totals."""
    c, p = F.col("has_cart") == 1, F.col("has_purchase") == 1
    return flags.agg(
        F.count("*").alias("view_sessions"),
        F.count_if(c).alias("cart_sessions"),
        F.count_if(c & p).alias("cart_purchase"),
        F.count_if(c & ~p).alias("cart_dropoff"),
        F.count_if(~c & p).alias("direct_purchase"),
        F.count_if(~c & ~p).alias("exit"),
    )


def session_funnel_from_counts(counts: DataFrame) -> DataFrame:
    """Long form: outcome, sessions, share of view sessions and of cart sessions."""
    long = counts.select(
        "view_sessions", "cart_sessions",
        F.inline(F.array(
            *(F.struct(F.lit(o).alias("outcome"), F.col(o).alias("sessions"))
              for o in ["cart_purchase", "cart_dropoff", "direct_purchase", "exit"]),
            F.struct(F.lit("converted").alias("outcome"),
                     (F.col("cart_purchase") + F.col("direct_purchase")).alias("sessions")),
        )))
    cart_share = F.when(F.col("outcome").isin("cart_purchase", "cart_dropoff"),
                        F.try_divide(F.col("sessions").cast("double"), F.col("cart_sessions")))
    return long.select(
        "outcome", F.col("sessions").cast("bigint").alias("sessions"),
        F.try_divide(F.col("sessions").cast("double"), F.col("view_sessions")).alias("share_of_view_sessions"),
        cart_share.alias("share_of_cart_sessions"))


def session_funnel(raw: DataFrame) -> DataFrame:
    """Session outcomes of the funnel."""
    return session_funnel_from_counts(funnel_counts(session_flags(raw)))


def funnel_edges(raw: DataFrame) -> DataFrame:
    """The five flows of the funnel diagram."""
    counts = funnel_counts(session_flags(raw))
    edges = [
        ("view", "cart", F.col("cart_purchase") + F.col("cart_dropoff")),
        ("view", "purchase", F.col("direct_purchase")),
        ("view", "exit", F.col("exit")),
        ("cart", "purchase", F.col("cart_purchase")),
        ("cart", "dropoff", F.col("cart_dropoff")),
    ]
    return counts.select(F.inline(F.array(*(
        F.struct(F.lit(s).alias("source"), F.lit(t).alias("target"), v.cast("bigint").alias("sessions"))
        for s, t, v in edges))))


def _finite(c):
    return c.isNotNull() & ~F.isnan(c) & (c != float("inf")) & (c != float("-inf"))


def box_stats(df: DataFrame, metrics: dict[str, object], by: str = "purchased") -> DataFrame:
    """Quartiles, whiskers and outlier counts per (metric, label).

    ``metrics`` maps a metric name to a Column expression; rows whose value
    is null or not finite are skipped for that metric.
    """
    long = df.select(by, F.inline(F.array(*(
        F.struct(F.lit(name).alias("metric"), expr.cast("double").alias("value"))
        for name, expr in metrics.items()))))
    long = long.filter(_finite(F.col("value")))
    keys = ["metric", by]
    q = exact_quantiles(long, "value", [0.25, 0.5, 0.75], keys)
    quart = q.groupBy(*keys).agg(*(F.max(F.when(F.col("q_index") == i, F.col("value"))).alias(n)
                                   for i, n in enumerate(["q1", "median", "q3"])))
    iqr = F.col("q3") - F.col("q1")
    fences = quart.select("*", (F.col("q1") - 1.5 * iqr).alias("lo_fence"),
                          (F.col("q3") + 1.5 * iqr).alias("hi_fence"))
    v = F.col("value")
    stats = long.join(F.broadcast(fences), keys, "inner").groupBy(*keys).agg(
        F.first("q1").alias("q1"), F.first("median").alias("median"), F.first("q3").alias("q3"),
        F.min(F.when(v >= F.col("lo_fence"), v)).alias("whisker_low"),
        F.max(F.when(v <= F.col("hi_fence"), v)).alias("whisker_high"),
        F.count_if((v < F.col("lo_fence")) | (v > F.col("hi_fence"))).alias("outliers"),
        F.count("*").alias("users"),
    )
    return stats.select("metric", F.col(by).cast("int").alias(by), "q1", "median", "q3",
                        "whisker_low", "whisker_high", "outliers", "users")


def letter_values(u: DataFrame, col: str = "num_categories", by: str = "purchased") -> DataFrame:
    """Letter-value pairs of ``col`` per label, depth 1 (quartiles) to K.

    K = max(1, floor(log2(n)) - 3) for a label with n users.
    """
    spark = u.sparkSession
    sizes = {r[by]: r["n"] for r in u.groupBy(by).agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return spark.createDataFrame([], f"{by} int, depth int, lower double, upper double, users bigint")
    max_depth = max(max(1, int(math.floor(math.log2(n))) - 3) for n in sizes.values())
    probs = []
    for k in range(1, max_depth + 1):
        probs += [2.0 ** -(k + 1), 1 - 2.0 ** -(k + 1)]
    q = exact_quantiles(u, col, probs, [by])
    depth = (F.floor(F.col("q_index") / 2) + 1).cast("int")
    pairs = (q.withColumn("depth", depth)
             .groupBy(by, "depth").agg(
                 F.max(F.when(F.col("q_index") % 2 == 0, F.col("value"))).alias("lower"),
                 F.max(F.when(F.col("q_index") % 2 == 1, F.col("value"))).alias("upper"),
                 F.first("n").alias("users")))
    k_max = F.greatest(F.lit(1), F.floor(F.log2(F.col("users"))).cast("int") - 3)
    return (pairs.filter(F.col("depth") <= k_max)
            .select(F.col(by).cast("int").alias(by), "depth", "lower", "upper",
                    F.col("users").cast("bigint").alias("users")))


def quantile_edges(df: DataFrame, col: str, q: int) -> DataFrame:
    """One row with ``edges``: the distinct quantiles at k/q, k = 0..q, ascending."""
    probs = [k / q for k in range(q + 1)]
    qs = exact_quantiles(df, col, probs)
    return qs.agg(F.array_distinct(F.sort_array(F.collect_list("value"))).alias("edges"))


def rates_by_bins(u: DataFrame, col: str, edges: DataFrame) -> DataFrame:
    """Rates per right-closed bin of ``col`` given a one-row ``edges`` table.

    Bin j is (e_j, e_j+1], the first also holding the minimum; ``bin_id``
    numbers the non-empty bins from 0.
    """
    inner = F.slice(F.col("edges"), 2, F.greatest(F.size("edges") - 2, F.lit(0)))
    binned = (u.crossJoin(F.broadcast(edges))
              .withColumn("_bin", count_below(inner, F.col(col).cast("double")))
              .withColumn("lower", F.get(F.col("edges"), F.col("_bin")))
              .withColumn("upper", F.get(F.col("edges"), F.col("_bin") + 1)))
    agg = binned.groupBy("_bin", "lower", "upper").agg(*_rates())
    bin_id = (F.row_number().over(Window.orderBy("_bin")) - 1).cast("int")
    return agg.select(bin_id.alias("bin_id"), F.col("lower").cast("double"), F.col("upper").cast("double"),
                      "users", "cart_rate", "purchase_rate")


def rates_by_quantile_bins(u: DataFrame, col: str, q: int = 25) -> DataFrame:
    """Cart and purchase rates per exact quantile bin of ``col``."""
    return rates_by_bins(u, col, quantile_edges(u, col, q))


def approx_quantile_edges(df: DataFrame, col: str, q: int, accuracy: int = 10000) -> DataFrame:
    """Like ``quantile_edges`` but from ``percentile_approx``.

    With ``accuracy`` A each edge is a value of the column whose rank is
    within n/A of the exact rank; the sketch merges map-side, so it scales
    to any number of users.
    """
    probs = [k / q for k in range(q + 1)]
    return df.agg(F.array_distinct(F.sort_array(
        F.percentile_approx(F.col(col).cast("double"), probs, accuracy))).alias("edges"))


def _edge_label(x: float) -> str:
    return f"{x:g}"


def rates_by_price_segment(u: DataFrame, edges: tuple[float, float, float] = (20.0, 400.0, 2000.0)) -> DataFrame:
    """Rates for four average-price segments, in long form."""
    a, b, c = edges
    p = F.col("avg_price")
    segment = (F.when((p >= 0) & (p <= a), F.lit(f"0-{_edge_label(a)}"))
               .when((p > a) & (p <= b), F.lit(f"{_edge_label(a)}-{_edge_label(b)}"))
               .when((p > b) & (p <= c), F.lit(f"{_edge_label(b)}-{_edge_label(c)}"))
               .when(p > c, F.lit(f"{_edge_label(c)}+")))
    agg = (u.withColumn("segment", segment).filter(F.col("segment").isNotNull())
           .groupBy("segment").agg(*_rates()))
    return agg.select("segment", F.inline(F.array(
        F.struct(F.lit("cart_rate").alias("metric"), F.col("users"), F.col("cart_rate").alias("rate")),
        F.struct(F.lit("purchase_rate").alias("metric"), F.col("users"), F.col("purchase_rate").alias("rate")),
    )))


SESSION_LENGTH_BANDS = [("≤1", 0.0, 1.0), ("1–2", 1.0, 2.0), ("2–4", 2.0, 4.0), ("4–6", 4.0, 6.0)]


def rate_by_session_length(df: DataFrame, col: str = "avg_session_len") -> DataFrame:
    """Users, purchase rate and median per band of average session length."""
    x = F.col(col)
    band = F.when((x >= 0) & (x <= 1), F.lit("≤1"))
    for name, lo, hi in SESSION_LENGTH_BANDS[1:]:
        band = band.when((x > lo) & (x <= hi), F.lit(name))
    band = band.when(x > 6, F.lit("6+"))
    banded = df.withColumn("session_len_group", band).filter(F.col("session_len_group").isNotNull())
    agg = banded.groupBy("session_len_group").agg(
        F.count("*").alias("users"), F.avg(F.col("purchased").cast("double")).alias("purchase_rate"))
    med = exact_quantiles(banded, col, [0.5], ["session_len_group"]).select(
        "session_len_group", F.col("value").alias("median_session_len"))
    return agg.join(med, "session_len_group", "left").select(
        "session_len_group", "users", "purchase_rate", "median_session_len")


def rates_by_diversity(u: DataFrame, min_users: int = 500) -> DataFrame:
    """Rates per distinct-category count, for groups of at least ``min_users``."""
    agg = u.groupBy("num_categories").agg(*_rates())
    return agg.filter(F.col("users") >= min_users).select(
        "num_categories", "users", "cart_rate", "purchase_rate")


def rate_by_hour(u: DataFrame) -> DataFrame:
    """Purchase rate per typical hour: avg_hour rounded half to even, 0-23 kept."""
    hour = F.bround(F.col("avg_hour"), 0).cast("int")
    return (u.withColumn("hour", hour).filter((F.col("hour") >= 0) & (F.col("hour") <= 23))
            .groupBy("hour").agg(F.count("*").alias("users"),
                                 F.avg(F.col("purchased").cast("double")).alias("purchase_rate")))


def kth_by_composite(df: DataFrame, group_cols: list[str], primary: str, secondary: str,
                     ks: DataFrame) -> DataFrame:
    """The row at 1-based rank ``k`` in (primary, secondary) order, per group and k.

    ``ks`` holds ``group_cols``, ``k_id`` and ``k``. Ranks come from counts per
    distinct primary value; only rows tied on a selected primary value are
    ranked again by ``secondary`` (which must be unique within ties). Returns
    ``group_cols``, ``k_id``, ``primary``, ``secondary``.
    """
    vr = value_ranks(df, primary, group_cols)
    cond = (F.col("k") > F.col("first_rank")) & (F.col("k") <= F.col("first_rank") + F.col("cnt"))
    if group_cols:
        hit = vr.join(F.broadcast(ks), group_cols, "inner").filter(cond)
    else:
        hit = vr.crossJoin(F.broadcast(ks)).filter(cond)
    hit = hit.select(*group_cols, "k_id", primary, (F.col("k") - F.col("first_rank")).alias("_within"))
    cand = df.select(*group_cols, primary, secondary).join(F.broadcast(hit), [*group_cols, primary], "inner")
    ranked = row_ranks(cand, [*group_cols, "k_id"], secondary, "_r")
    return ranked.filter(F.col("_r") == F.col("_within")).select(*group_cols, "k_id", primary, secondary)


DURATION_LABELS = {1: "Shortest", 2: "Shorter", 3: "Longer", 4: "Longest"}


def duration_quartiles(df: DataFrame, col: str = "active_duration", key: str = "user_id") -> DataFrame:
    """Rank quartile of ``col`` per row, ranks by (col, key) ascending.

    q = max(1, ceil(4(r-1)/(n-1))), 1 when n = 1. Rank r is at most
    R_q = floor(q(n-1)/4) + 1 exactly when the quartile is at most q, so the
    quartile is 1 plus the number of the three boundary rows that sort before
    the row: three order statistics, no global window.
    """
    spark = df.sparkSession
    n = df.count()
    if n == 0:
        return df.withColumn("quartile", F.lit(None).cast("int"))
    ks = spark.createDataFrame([(q, (q * (n - 1)) // 4 + 1) for q in (1, 2, 3)], "k_id int, k bigint")
    bounds = kth_by_composite(df, [], col, key, ks).collect()
    quart = F.lit(1)
    for b in bounds:
        later = (F.col(col) > F.lit(b[col])) | ((F.col(col) == F.lit(b[col])) & (F.col(key) > F.lit(b[key])))
        quart = quart + later.cast("int")
    return df.withColumn("quartile", quart.cast("int"))


def rate_by_duration_quartile(df: DataFrame, col: str = "active_duration") -> DataFrame:
    """Users, purchase rate and median duration per rank quartile."""
    q = duration_quartiles(df, col)
    labels = F.create_map(*[x for k, v in DURATION_LABELS.items() for x in (F.lit(k), F.lit(v))])
    q = q.withColumn("duration_quartile", F.element_at(labels, F.col("quartile")))
    agg = q.groupBy("duration_quartile").agg(
        F.count("*").alias("users"), F.avg(F.col("purchased").cast("double")).alias("purchase_rate"))
    med = exact_quantiles(q, col, [0.5], ["duration_quartile"]).select(
        "duration_quartile", F.col("value").alias("median_duration"))
    return agg.join(med, "duration_quartile", "left").select(
        "duration_quartile", "users", "purchase_rate", "median_duration")


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson r for every ordered pair of ``cols`` in long form.

    One aggregation computes all pair moments; r is null when either column
    is constant over the pair's complete rows.
    """
    from cartwise.functions.arith import pearson

    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    def r_expr(a: str, b: str):
        r = pearson(F.col(a), F.col(b))
        return F.when(r.isNotNull(), F.lit(1.0)) if a == b else r

    agg = df.agg(*(r_expr(a, b).alias(f"{i}") for i, (a, b) in enumerate(pairs)))
    structs = []
    for i, (a, b) in enumerate(pairs):
        structs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"{i}").alias("r")))
        if a != b:
            structs.append(F.struct(F.lit(b).alias("col_a"), F.lit(a).alias("col_b"), F.col(f"{i}").alias("r")))
    return agg.select(F.inline(F.array(*structs)))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)

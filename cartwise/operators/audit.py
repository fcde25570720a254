"""Data-quality audits of the event log, the user table and their join.

Scalar checks of one table fuse into a single aggregation; only the checks
that need their own shuffle (duplicates, stored order, keys) run apart.
Every audit returns rows, never prints.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.arith import pearson, ratio
from cartwise.functions.category import raw_category_level
from cartwise.functions.time import parse_event_time
from cartwise.operators.ordered import exact_quantiles, running_sums
from cartwise.operators.stored_order import previous_in_order, with_row_numbers
from cartwise.schema import EVENT_COLUMNS, EVENT_TYPES

DUPLICATE_KEY = ["user_id", "event_time", "event_type", "product_id", "user_session"]


# ---------------------------------------------------------------- event log

def audit_schema(df: DataFrame, required: list[str] | None = None) -> DataFrame:
    """Columns with their type and whether they are required, present or extra."""
    required = required or EVENT_COLUMNS
    spark = df.sparkSession
    present = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    rows = [(c, present.get(c), c in required, c in present) for c in dict.fromkeys(required + list(present))]
    return spark.createDataFrame(rows, "column_name string, data_type string, required boolean, present boolean")


def timestamp_audit(raw: DataFrame) -> DataFrame:
    """Missing event times before and after parsing; earliest and latest valid time."""
    t = parse_event_time(F.col("event_time"))
    return raw.agg(
        F.count_if(F.col("event_time").isNull()).alias("null_before"),
        F.count_if(t.isNull()).alias("null_after"),
        F.min(t).alias("earliest"), F.max(t).alias("latest"))


def null_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Nulls per column (one aggregation), in long form with the share of rows."""
    columns = columns or df.columns
    agg = df.agg(F.count("*").alias("_rows"),
                 *(F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)))
    long = agg.select("_rows", F.inline(F.array(*(
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"))
        for i, c in enumerate(columns)))))
    return long.select("column_name", "null_count",
                       ratio(F.col("null_count"), F.col("_rows")).alias("null_share"))


def event_type_audit(raw: DataFrame, allowed: list[str] | None = None) -> DataFrame:
    """Rows per event type (null included) and whether the type is allowed."""
    allowed = allowed or EVENT_TYPES
    counts = raw.groupBy("event_type").agg(F.count("*").alias("events"))
    ok = F.coalesce(F.col("event_type").isin(allowed), F.lit(False))
    return counts.select("event_type", "events", ok.alias("allowed"))


def price_audit(raw: DataFrame) -> DataFrame:
    """Price summary with exact quartiles, negative and zero counts."""
    p = F.col("price")
    base = raw.agg(F.count("*").alias("rows"), F.count(p).alias("priced"), F.avg(p).alias("mean"),
                   F.stddev_samp(p).alias("std"), F.min(p).alias("min"), F.max(p).alias("max"),
                   F.count_if(p < 0).alias("negative_count"), F.count_if(p == 0).alias("zero_count"))
    q = exact_quantiles(raw, "price", [0.25, 0.5, 0.75])
    qs = q.agg(*(F.max(F.when(F.col("q_index") == i, F.col("value"))).alias(n)
                 for i, n in enumerate(["q25", "median", "q75"])))
    return base.crossJoin(qs).select("rows", "priced", "mean", "std", "min", "q25", "median", "q75", "max",
                                     "negative_count", "zero_count")


def category_audit(raw: DataFrame) -> DataFrame:
    """Category-code profile: nulls, distinct codes and levels, dotted share, 'unknown'."""
    code = F.col("category_code")
    return raw.agg(
        F.count_if(code.isNull()).alias("null_codes"),
        F.count_distinct(code).alias("distinct_codes"),
        ratio(F.count_if(code.contains(".")), F.count(code)).alias("dotted_share"),
        F.count_if(F.lower(code) == "unknown").alias("unknown_codes"),
        *(F.count_distinct(raw_category_level(code, k)).alias(f"distinct_level{k}") for k in (1, 2, 3)))


def sample_values(raw: DataFrame, col: str, n: int = 10) -> DataFrame:
    """The ``n`` smallest distinct non-null values of a column (a stable sample)."""
    return raw.select(col).filter(F.col(col).isNotNull()).distinct().orderBy(col).limit(n)


def brand_audit(raw: DataFrame) -> DataFrame:
    """Nulls, distinct values and branded rows."""
    b = F.col("brand")
    return raw.agg(F.count_if(b.isNull()).alias("null_brands"), F.count_distinct(b).alias("distinct_brands"),
                   F.count(b).alias("branded_rows"))


def scale_audit(raw: DataFrame) -> DataFrame:
    """Users, events, sessions and rows per user and per session."""
    agg = raw.agg(F.count_distinct("user_id").alias("users"), F.count("*").alias("events"),
                  F.count_distinct("user_session").alias("sessions"))
    return agg.select("users", "events", "sessions",
                      ratio(F.col("events"), F.col("users")).alias("events_per_user"),
                      ratio(F.col("events"), F.col("sessions")).alias("events_per_session"))


def approx_scale_audit(raw: DataFrame, rsd: float = 0.005) -> DataFrame:
    """As ``scale_audit`` with HyperLogLog++ distinct counts (mergeable sketches)."""
    agg = raw.agg(F.count("*").alias("events"),
                  F.approx_count_distinct("user_id", rsd).alias("users"),
                  F.approx_count_distinct("user_session", rsd).alias("sessions"))
    return agg.select("events", F.col("users").cast("bigint").alias("users"),
                      F.col("sessions").cast("bigint").alias("sessions"),
                      ratio(F.col("events"), F.col("users")).alias("events_per_user"),
                      ratio(F.col("events"), F.col("sessions")).alias("events_per_session"))


def duplicate_audit(raw: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Surplus rows over all nine columns and over the event key (nulls equal)."""
    key = key or DUPLICATE_KEY
    return raw.agg(F.count("*").alias("rows"),
                   (F.count("*") - F.count_distinct(F.struct(*EVENT_COLUMNS))).alias("full_duplicates"),
                   (F.count("*") - F.count_distinct(F.struct(*key))).alias("key_duplicates"))


def purchase_audit(raw: DataFrame) -> DataFrame:
    """Purchase rows, purchasing users and their share of all users."""
    buy = F.col("event_type") == "purchase"
    agg = raw.agg(F.count_if(buy).alias("purchase_events"),
                  F.count_distinct(F.when(buy, F.col("user_id"))).alias("purchasing_users"),
                  F.count_distinct("user_id").alias("_users"))
    return agg.select("purchase_events", "purchasing_users",
                      ratio(F.col("purchasing_users"), F.col("_users")).alias("purchase_user_share"))


def ordering_audit(positioned: DataFrame, top_users: int = 10) -> DataFrame:
    """Is the stored log ordered by (user, time)? Do the busiest users' times never decrease?

    ``positioned`` is the raw log with ``file_path`` and ``row_index``. A null
    or invalid time fails both checks.
    """
    ev = with_row_numbers(positioned).select(
        "row_no", "user_id", parse_event_time(F.col("event_time")).alias("t"))
    prev = previous_in_order(ev, ["user_id", "t"])
    pu, pt, u, t = F.col("prev_user_id"), F.col("prev_t"), F.col("user_id"), F.col("t")
    pair_ok = pu.isNull() | (pu < u) | ((pu == u) & (pt <= t))
    overall = prev.agg(
        (F.count_if(t.isNull()) == 0).alias("_no_null"),
        F.coalesce(F.bool_and(pair_ok), F.lit(True)).alias("_pairs"))
    overall = overall.select(F.lit("sorted_by_user_time").alias("check"),
                             (F.col("_no_null") & F.coalesce(F.col("_pairs"), F.lit(False))).alias("passed"))
    busiest = (ev.groupBy("user_id").agg(F.count("*").alias("_n"))
               .orderBy(F.col("_n").desc(), F.col("user_id").asc()).limit(top_users))
    mine = ev.join(F.broadcast(busiest.select("user_id")), "user_id", "inner")
    mine_prev = previous_in_order(mine, ["t"], ["user_id"])
    step_ok = F.col("prev_t").isNull() | (F.col("prev_t") <= F.col("t"))
    per_user = mine_prev.groupBy("user_id").agg(
        ((F.count_if(F.col("t").isNull()) == 0) & F.bool_and(step_ok)).alias("passed"))
    per_user = per_user.select(F.concat(F.lit("user_"), F.col("user_id").cast("string"),
                                        F.lit("_time_nondecreasing")).alias("check"),
                               F.coalesce(F.col("passed"), F.lit(False)).alias("passed"))
    return overall.unionByName(per_user)


def audit_event_log(raw: DataFrame, positioned: DataFrame, stored_columns: list[str]) -> DataFrame:
    """Verdict rows: columns present, times parse, types valid, prices >= 0, sorted.

    ``stored_columns`` are those of the files: a schema laid over them would
    show a missing column as one of nulls.
    """
    spark = raw.sparkSession
    cols_ok = set(EVENT_COLUMNS) <= set(stored_columns)
    t = parse_event_time(F.col("event_time"))
    scalar = raw.agg(
        (F.count_if(t.isNull()) == 0).alias("times_parse"),
        (F.count_if(~F.coalesce(F.col("event_type").isin(EVENT_TYPES), F.lit(False))) == 0).alias("types_valid"),
        (F.count_if(F.col("price") < 0) == 0).alias("prices_non_negative"))
    long = scalar.select(F.inline(F.array(*(F.struct(F.lit(c).alias("check"), F.col(c).alias("passed"))
                                            for c in ["times_parse", "types_valid", "prices_non_negative"]))))
    sorted_row = ordering_audit(positioned).filter(F.col("check") == "sorted_by_user_time")
    present = spark.createDataFrame([("columns_present", cols_ok)], "check string, passed boolean")
    return present.unionByName(long).unionByName(sorted_row)


# -------------------------------------------------------------- user table

def _pearson_with(df: DataFrame, cols: list[str], target: str) -> DataFrame:
    agg = df.agg(*(pearson(F.col(c), F.col(target)).alias(f"_r{i}") for i, c in enumerate(cols)))
    return agg.select(F.inline(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(f"_r{i}").alias("r"))
                                         for i, c in enumerate(cols)))))


def audit_user_table(u: DataFrame) -> DataFrame:
    """One (check, value, status) row per user-table check."""
    r_tp = pearson(F.col("total_purchases"), F.col("purchased"))
    r_pr = pearson(F.col("purchase_rate"), F.col("purchased"))
    agg = u.agg(
        (F.count("*") - F.count_distinct("user_id")).cast("double").alias("unique_user_id"),
        F.avg(F.col("purchased").cast("double")).alias("positive_share"),
        F.max("cart_rate").alias("max_cart_rate"), F.max("purchase_rate").alias("max_purchase_rate"),
        r_tp.alias("leak_total_purchases"), r_pr.alias("leak_purchase_rate"),
        F.count_if((F.col("purchased") == 1) & (F.col("has_carted") == 0)).cast("double").alias("buyers_without_cart"))

    def leak(c: str) -> Column:
        return F.when(F.abs(F.col(c)) > 0.7, "leak").otherwise("ok")

    statuses = {
        "unique_user_id": F.when(F.col("unique_user_id") == 0, "ok").otherwise("fail"),
        "positive_share": F.when(F.col("positive_share") < 0.05, "severe")
                           .when(F.col("positive_share") < 0.2, "mild").otherwise("fine"),
        "max_cart_rate": F.when(F.col("max_cart_rate") > 1, "warn").otherwise("ok"),
        "max_purchase_rate": F.lit("ok"),
        "leak_total_purchases": leak("leak_total_purchases"),
        "leak_purchase_rate": leak("leak_purchase_rate"),
        "buyers_without_cart": F.lit("ok"),
    }
    return agg.select(F.inline(F.array(*(
        F.struct(F.lit(c).alias("check"), F.col(c).cast("double").alias("value"), s.alias("status"))
        for c, s in statuses.items()))))


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of numeric columns, in schema order."""
    from pyspark.sql.types import NumericType
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def _long_values(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select(F.inline(F.array(*(F.struct(F.lit(c).alias("column_name"),
                                                 F.col(c).cast("double").alias("value")) for c in cols))))


def describe(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max per numeric column."""
    cols = cols or numeric_columns(df)
    long = _long_values(df, cols)
    v = F.col("value")
    base = long.groupBy("column_name").agg(F.count(v).alias("count"), F.avg(v).alias("mean"),
                                           F.stddev_samp(v).alias("std"), F.min(v).alias("min"),
                                           F.max(v).alias("max"))
    q = exact_quantiles(long, "value", [0.25, 0.5, 0.75], ["column_name"])
    qs = q.groupBy("column_name").agg(*(F.max(F.when(F.col("q_index") == i, F.col("value"))).alias(n)
                                        for i, n in enumerate(["q25", "median", "q75"])))
    return base.join(qs, "column_name", "left").select(
        "column_name", "count", "mean", "std", "min", "q25", "median", "q75", "max")


def approx_describe(df: DataFrame, cols: list[str] | None = None, accuracy: int = 10000) -> DataFrame:
    """As ``describe`` with quartiles from ``percentile_approx`` (rank error n/accuracy)."""
    cols = cols or numeric_columns(df)
    long = _long_values(df, cols)
    v = F.col("value")
    agg = long.groupBy("column_name").agg(
        F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"), F.max(v).alias("max"),
        F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias("_q"))
    return agg.select("column_name", "count", "mean", "std", "min",
                      F.get(F.col("_q"), 0).alias("q25"), F.get(F.col("_q"), 1).alias("median"),
                      F.get(F.col("_q"), 2).alias("q75"), "max")


def iqr_outliers(df: DataFrame, cols: list[str] | None = None, k: float = 3.0) -> DataFrame:
    """Values strictly outside [q1 - k*iqr, q3 + k*iqr] per column; columns with any."""
    cols = cols or numeric_columns(df)
    long = _long_values(df, cols)
    q = exact_quantiles(long, "value", [0.25, 0.75], ["column_name"])
    qs = q.groupBy("column_name").agg(F.max(F.when(F.col("q_index") == 0, F.col("value"))).alias("q1"),
                                      F.max(F.when(F.col("q_index") == 1, F.col("value"))).alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    bounds = qs.select("column_name", "q1", "q3", (F.col("q1") - k * iqr).alias("lower"),
                       (F.col("q3") + k * iqr).alias("upper"))
    v = F.col("value")
    counts = long.join(F.broadcast(bounds), "column_name", "inner").groupBy(
        "column_name", "q1", "q3", "lower", "upper").agg(
        F.count_if((v < F.col("lower")) | (v > F.col("upper"))).alias("outliers"))
    return counts.filter(F.col("outliers") > 0).select("column_name", "q1", "q3", "lower", "upper", "outliers")


def high_correlation_pairs(df: DataFrame, cols: list[str], threshold: float = 0.9) -> DataFrame:
    """Ordered pairs of different columns with abs(r) > threshold."""
    from cartwise.operators.analysis import correlation_matrix
    m = correlation_matrix(df, cols)
    return m.filter((F.col("col_a") != F.col("col_b")) & (F.abs(F.col("r")) > threshold))


def leakage_screen(df: DataFrame, cols: list[str], label: str = "purchased", threshold: float = 0.7) -> DataFrame:
    """Correlation of each column with the label; leak when abs(r) > threshold."""
    r = _pearson_with(df, cols, label)
    return r.select("column_name", "r", F.coalesce(F.abs(F.col("r")) > threshold, F.lit(False)).alias("leak"))


def value_distribution(u: DataFrame, col: str, populations: dict[str, Column]) -> DataFrame:
    """Users per value of ``col`` and their share, for each named population."""
    frames = []
    for name, cond in populations.items():
        counts = u.filter(cond).groupBy(col).agg(F.count("*").alias("users"))
        frames.append(counts.select(F.lit(name).alias("population"), col, "users"))
    both = reduce(lambda a, b: a.unionByName(b), frames)
    total = F.sum("users").over(Window.partitionBy("population"))
    return both.select("population", col, "users", (F.col("users") / total).alias("share"))


def buyer_cart_profile(u: DataFrame) -> DataFrame:
    """Cart-count distribution among all users and among buyers."""
    return value_distribution(u, "total_carts", {"all": F.lit(True), "buyers": F.col("purchased") == 1})


def crosstab(u: DataFrame, a: str = "purchased", b: str = "has_carted") -> DataFrame:
    """Counts of ``a`` x ``b`` with row shares."""
    counts = u.groupBy(a, b).agg(F.count("*").alias("users"))
    return counts.select(a, b, "users", (F.col("users") / F.sum("users").over(Window.partitionBy(a))).alias("row_share"))


def smallest_values(profile: DataFrame, population: str = "buyers", n: int = 20) -> DataFrame:
    """The ``n`` smallest cart-count rows of a population (a top-k report)."""
    return profile.filter(F.col("population") == population).orderBy("total_carts").limit(n)


# --------------------------------------------------------------- join audit

def _key_text(df: DataFrame, key: str) -> DataFrame:
    return df.select(F.col(key).cast("string").alias("_key"))


def _z(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint")


def join_key_checks(left: DataFrame, right: DataFrame, key: str = "user_id") -> DataFrame:
    """Counts of a left join's readiness, one (check, value) row each."""
    lk = _key_text(left, key).groupBy("_key").agg(F.count("*").alias("_nl"))
    rk = _key_text(right, key).groupBy("_key").agg(F.count("*").alias("_nr"))
    both = lk.filter(F.col("_key").isNotNull()).join(rk.filter(F.col("_key").isNotNull()), "_key", "full_outer")
    nl, nr = F.coalesce(F.col("_nl"), F.lit(0)), F.coalesce(F.col("_nr"), F.lit(0))
    keyed = both.agg(
        F.sum(nl).alias("_lrows_keyed"), F.sum(nr).alias("_rrows_keyed"),
        F.count_if(F.col("_nl").isNotNull()).alias("left_distinct_keys"),
        F.count_if(F.col("_nr").isNotNull()).alias("right_distinct_keys"),
        F.count_if(F.col("_nl").isNotNull() & F.col("_nr").isNotNull()).alias("shared_keys"),
        F.count_if(F.col("_nl").isNotNull() & F.col("_nr").isNull()).alias("left_only_keys"),
        F.count_if(F.col("_nl").isNull() & F.col("_nr").isNotNull()).alias("right_only_keys"),
        F.sum(nl * F.greatest(nr, F.lit(1))).alias("_joined_keyed"))
    nulls_l = lk.filter(F.col("_key").isNull()).agg(F.coalesce(F.sum("_nl"), F.lit(0)).alias("left_null_keys"))
    nulls_r = rk.filter(F.col("_key").isNull()).agg(F.coalesce(F.sum("_nr"), F.lit(0)).alias("right_null_keys"))
    allc = keyed.crossJoin(nulls_l).crossJoin(nulls_r)
    vals = {
        "left_rows": _z("_lrows_keyed") + _z("left_null_keys"),
        "right_rows": _z("_rrows_keyed") + _z("right_null_keys"),
        "left_distinct_keys": _z("left_distinct_keys"),
        "right_distinct_keys": _z("right_distinct_keys"),
        "left_duplicate_rows": _z("_lrows_keyed") - _z("left_distinct_keys"),
        "right_duplicate_rows": _z("_rrows_keyed") - _z("right_distinct_keys"),
        "left_null_keys": _z("left_null_keys"),
        "right_null_keys": _z("right_null_keys"),
        "shared_keys": _z("shared_keys"),
        "left_only_keys": _z("left_only_keys"),
        "right_only_keys": _z("right_only_keys"),
        "joined_rows": _z("_joined_keyed") + _z("left_null_keys"),
    }
    row = allc.select(*(v.alias(k) for k, v in vals.items()))
    one = ((F.col("left_duplicate_rows") == 0) & (F.col("right_duplicate_rows") == 0)
           & (F.col("left_only_keys") == 0) & (F.col("right_only_keys") == 0)
           & (F.col("joined_rows") == F.col("left_rows"))).cast("bigint")
    row = row.withColumn("one_to_one", one)
    names = list(vals) + ["one_to_one"]
    return row.select(F.inline(F.array(*(F.struct(F.lit(n).alias("check"), F.col(n).alias("value"))
                                         for n in names))))


def unmatched_keys(left: DataFrame, right: DataFrame, key: str = "user_id", left_name: str = "left", right_name: str = "right") -> DataFrame:
    """Every key found on one side only, with the name of that side."""
    sides = key_sets(left, right, key, "_left", "_right").where("NOT (_left AND _right)")
    return sides.select(key, F.when(F.col("_left"), left_name).otherwise(right_name).alias("side"))


def missing_after_join(left: DataFrame, right: DataFrame, key: str = "user_id") -> DataFrame:
    """Null share of every right-side column after a left join, highest first.

    Right-side columns that clash with left names are read from the right side.
    """
    rcols = [c for c in right.columns if c != key]
    r = right.select(key, *(F.col(c).alias(f"_r_{c}") for c in rcols))
    j = left.select(key).join(r, key, "left")
    prof = null_profile(j, [f"_r_{c}" for c in rcols])
    prof = prof.withColumn("column_name", F.regexp_replace("column_name", "^_r_", ""))
    return prof.orderBy(F.col("null_share").desc(), "column_name")


def key_sets(a: DataFrame, b: DataFrame, key: str = "user_id", a_name: str = "in_a",
             b_name: str = "in_b") -> DataFrame:
    """Every key of either side with membership flags."""
    ka = a.select(key).filter(F.col(key).isNotNull()).distinct().withColumn(a_name, F.lit(True))
    kb = b.select(key).filter(F.col(key).isNotNull()).distinct().withColumn(b_name, F.lit(True))
    j = ka.join(kb, key, "full_outer")
    return j.select(key, F.coalesce(F.col(a_name), F.lit(False)).alias(a_name),
                    F.coalesce(F.col(b_name), F.lit(False)).alias(b_name))


def stored_schemas(tables: dict[str, DataFrame], required: list[str] | None = None) -> DataFrame:
    """For each table, read without a schema of our own: its columns and the required ones, with their status."""
    required, rows = required or EVENT_COLUMNS, []
    for name, table in tables.items():
        n, stored = table.count(), dict(table.dtypes)
        for column in dict.fromkeys([*required, *stored]):
            status = "missing" if column not in stored else "present" if column in required else "extra"
            rows.append((name, column, stored.get(column), status, n))
    first = next(iter(tables.values()))
    return first.sparkSession.createDataFrame(
        rows, "table_name string, column_name string, stored_type string, status string, table_rows long")


def distribution_drift(before: DataFrame, after: DataFrame, columns: list[str], decimals: int = 6) -> DataFrame:
    """Means of each column in both tables and the largest distance between its two distributions.

    The distance is that of Kolmogorov and Smirnov: the largest gap, over all
    values, between the shares of rows that reach at most that value. Rows are
    counted per distinct rounded value first; running sums over blocks of
    values then give the shares.
    """
    def long(df: DataFrame, side: str) -> DataFrame:
        pairs = F.array(*(F.struct(F.lit(c).alias("column_name"), F.round(F.col(c).cast("double"), decimals).alias("value"),
                                   F.col(c).cast("double").alias("exact")) for c in columns))
        return df.select(F.inline(pairs)).where("value IS NOT NULL").withColumn("side", F.lit(side))

    rows = long(before, "before").unionByName(long(after, "after"))
    sides = {side: F.col("side") == side for side in ("before", "after")}
    counts = rows.groupBy("column_name", "value").agg(
        *(F.count_if(is_side).alias(side) for side, is_side in sides.items()),
        *(F.sum(F.when(is_side, F.col("exact"))).alias(f"{side}_sum") for side, is_side in sides.items())).checkpoint()
    totals = counts.groupBy("column_name").agg(*(F.sum(c).alias(f"_{c}") for c in ("before", "after", "before_sum", "after_sum")))
    through = running_sums(counts.select("column_name", "value", "before", "after"), ["column_name"], "value", ["before", "after"])
    gap = F.abs(F.col("before_through") / F.col("_before") - F.col("after_through") / F.col("_after"))
    return through.join(F.broadcast(totals), "column_name").groupBy("column_name").agg(
        F.max(F.col("_before_sum") / F.col("_before")).alias("before_mean"),
        F.max(F.col("_after_sum") / F.col("_after")).alias("after_mean"), F.max(gap).alias("distance"))

"""Data-quality audit jobs over the event log, the user table and their join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.operators import audit as AU
from cartwise.operators.analysis import correlation_matrix
from cartwise.plans.cleaning import refresh_user_table
from cartwise.plans.features import ACTIVITY_CTES, user_activity_features
from cartwise.plans.forecasting import november_user_table
from cartwise.plans.inputs import materialized, stored_user_table, user_table_of
from cartwise.plans.sql_common import FEATURE_LOG_CTES, PARSED_EVENTS_CTE, USER_TABLE_CTES, with_ctes
from cartwise.schema import ACTIVITY_COLUMNS, EVENT_COLUMNS, USER_TABLE_COLUMNS
from cartwise.sources.tables import read_event_log, read_event_log_with_position, read_parquet, table_path

# ------------------------------------------------------------------ event log


def timestamp_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event times missing before and after parsing; earliest and latest valid time."""
    return AU.timestamp_audit(read_event_log(spark, data_dir))


TIMESTAMP_AUDIT_SQL = with_ctes(PARSED_EVENTS_CTE, body="""
SELECT (SELECT count(*) FROM event_log WHERE event_time IS NULL)::BIGINT AS null_before,
       count(*) FILTER (WHERE event_time IS NULL)::BIGINT AS null_after,
       min(event_time) AS earliest, max(event_time) AS latest
FROM parsed_events""")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls in every column of the event log."""
    return AU.null_profile(read_event_log(spark, data_dir), EVENT_COLUMNS)


NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS null_count, "
    f"count(*) FILTER (WHERE {c} IS NULL) / count(*) AS null_share FROM event_log" for c in EVENT_COLUMNS)


def event_type_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per event type, null included, flagging types outside the four allowed."""
    return AU.event_type_audit(read_event_log(spark, data_dir))


EVENT_TYPE_AUDIT_SQL = """
SELECT event_type, count(*)::BIGINT AS events,
       coalesce(event_type IN ('view', 'cart', 'remove_from_cart', 'purchase'), false) AS allowed
FROM event_log GROUP BY event_type"""


def price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price summary with exact quartiles and negative and zero counts."""
    return AU.price_audit(read_event_log(spark, data_dir))


PRICE_AUDIT_SQL = """
SELECT count(*)::BIGINT AS rows, count(price)::BIGINT AS priced, avg(price) AS mean, stddev_samp(price) AS std,
  min(price) AS min, quantile_cont(price, 0.25) AS q25, quantile_cont(price, 0.5) AS median,
  quantile_cont(price, 0.75) AS q75, max(price) AS max,
  count(*) FILTER (WHERE price < 0)::BIGINT AS negative_count, count(*) FILTER (WHERE price = 0)::BIGINT AS zero_count
FROM event_log"""


def category_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category-code profile: nulls, distinct values and levels, dotted share, 'unknown'."""
    return AU.category_audit(read_event_log(spark, data_dir))


def category_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten sample category codes (the smallest distinct non-null values)."""
    return AU.sample_values(read_event_log(spark, data_dir), "category_code")


CATEGORY_AUDIT_SQL = """
SELECT count(*) FILTER (WHERE category_code IS NULL)::BIGINT AS null_codes,
  count(DISTINCT category_code)::BIGINT AS distinct_codes,
  CASE WHEN count(category_code) > 0
       THEN count(*) FILTER (WHERE contains(category_code, '.')) / count(category_code) END AS dotted_share,
  count(*) FILTER (WHERE lower(category_code) = 'unknown')::BIGINT AS unknown_codes,
  count(DISTINCT string_split(category_code, '.')[1])::BIGINT AS distinct_level1,
  count(DISTINCT string_split(category_code, '.')[2])::BIGINT AS distinct_level2,
  count(DISTINCT string_split(category_code, '.')[3])::BIGINT AS distinct_level3
FROM event_log"""


def brand_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand nulls, distinct values and branded rows."""
    return AU.brand_audit(read_event_log(spark, data_dir))


def brand_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten sample brands (the smallest distinct non-null values)."""
    return AU.sample_values(read_event_log(spark, data_dir), "brand")


BRAND_AUDIT_SQL = """
SELECT count(*) FILTER (WHERE brand IS NULL)::BIGINT AS null_brands, count(DISTINCT brand)::BIGINT AS distinct_brands,
       count(brand)::BIGINT AS branded_rows
FROM event_log"""


def scale_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, events and sessions, with events per user and per session."""
    return AU.scale_audit(read_event_log(spark, data_dir))


SCALE_AUDIT_SQL = """
SELECT count(DISTINCT user_id)::BIGINT AS users, count(*)::BIGINT AS events,
  count(DISTINCT user_session)::BIGINT AS sessions,
  CASE WHEN count(DISTINCT user_id) > 0 THEN count(*) / count(DISTINCT user_id) END AS events_per_user,
  CASE WHEN count(DISTINCT user_session) > 0 THEN count(*) / count(DISTINCT user_session) END AS events_per_session
FROM event_log"""


def approx_scale_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct users and sessions from mergeable sketches."""
    return AU.approx_scale_audit(read_event_log(spark, data_dir))


def ordering_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Is the stored log sorted by user and time; do the ten busiest users' times never decrease?"""
    return AU.ordering_audit(read_event_log_with_position(spark, data_dir))


ORDERING_AUDIT_SQL = with_ctes(PARSED_EVENTS_CTE.replace("FROM event_log", "FROM (SELECT *, row_number() OVER () AS rn FROM event_log)"), """
prev AS (SELECT *, lag(user_id) OVER (ORDER BY rn) AS pu, lag(event_time) OVER (ORDER BY rn) AS pt FROM parsed_events),
top AS (SELECT user_id FROM parsed_events GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 10),
mine AS (
  SELECT user_id, event_time, lag(event_time) OVER (PARTITION BY user_id ORDER BY rn) AS pt
  FROM parsed_events WHERE user_id IN (SELECT user_id FROM top)
)""", body="""
SELECT 'sorted_by_user_time' AS "check",
  (count(*) FILTER (WHERE event_time IS NULL) = 0
   AND coalesce(bool_and(pu IS NULL OR pu < user_id OR (pu = user_id AND pt <= event_time)), true)) AS passed
FROM prev
UNION ALL
SELECT 'user_' || user_id || '_time_nondecreasing',
  count(*) FILTER (WHERE event_time IS NULL) = 0 AND coalesce(bool_and(pt IS NULL OR pt <= event_time), true)
FROM mine GROUP BY user_id""")


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus repeated rows over all columns and over the event key."""
    return AU.duplicate_audit(read_event_log(spark, data_dir))


DUPLICATE_AUDIT_SQL = """
SELECT count(*)::BIGINT AS rows,
  (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM event_log)))::BIGINT AS full_duplicates,
  (count(*) - (SELECT count(*) FROM (SELECT DISTINCT user_id, event_time, event_type, product_id, user_session
                                     FROM event_log)))::BIGINT AS key_duplicates
FROM event_log"""


def purchase_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase events and purchasing users."""
    return AU.purchase_audit(read_event_log(spark, data_dir))


PURCHASE_AUDIT_SQL = """
SELECT count(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS purchase_events,
  count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase')::BIGINT AS purchasing_users,
  count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') / count(DISTINCT user_id) AS purchase_user_share
FROM event_log"""


def late_arrivals(spark: SparkSession, data_dir: str, allowed_seconds: int = 3600) -> DataFrame:
    """Rows more than an hour behind the latest time already seen, in stored order."""
    from pyspark.sql import functions as F

    from cartwise.functions.time import parse_event_time
    from cartwise.operators.stored_order import running_max_before, with_row_numbers

    ev = with_row_numbers(read_event_log_with_position(spark, data_dir))
    valid = ev.select("row_no", "user_id", parse_event_time(F.col("event_time")).alias("event_time")) \
        .filter(F.col("event_time").isNotNull())
    seen = running_max_before(valid, "event_time")
    lateness = F.unix_seconds(F.col("max_seen")) - F.unix_seconds(F.col("event_time"))
    return (seen.withColumn("lateness_seconds", lateness.cast("bigint"))
            .filter(F.col("lateness_seconds") > allowed_seconds)
            .select("row_no", "event_time", "max_seen", "lateness_seconds", "user_id"))


LATE_ARRIVALS_SQL = with_ctes(PARSED_EVENTS_CTE.replace(
    "FROM event_log", "FROM (SELECT *, row_number() OVER () AS row_no FROM event_log)"), """
seen AS (
  SELECT row_no, event_time, user_id,
    max(event_time) OVER (ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen
  FROM parsed_events WHERE event_time IS NOT NULL
)""", body="""
SELECT row_no::BIGINT AS row_no, event_time, max_seen, (epoch(max_seen) - epoch(event_time))::BIGINT AS lateness_seconds,
       user_id
FROM seen WHERE epoch(max_seen) - epoch(event_time) > 3600""")


def audit_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass/fail verdict of the event log: columns, times, types, prices, order."""
    return AU.audit_event_log(read_event_log(spark, data_dir), read_event_log_with_position(spark, data_dir),
                              read_parquet(spark, table_path(data_dir, "event_log")).columns)


# ----------------------------------------------------------------- user table

USER_NUMERIC = USER_TABLE_COLUMNS
USER_FEATURES_NO_KEY = [c for c in USER_TABLE_COLUMNS if c != "user_id"]
LEAK_CANDIDATES = [c for c in USER_TABLE_COLUMNS if c not in ("user_id", "purchased")]


def audit_user_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of each user-table check: key, imbalance, rate ranges, leakage."""
    return AU.audit_user_table(user_table_of(spark, data_dir))


def audit_user_table_report(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The user-table audit with its companion tables."""
    u = stored_user_table(spark, data_dir)
    profile = AU.buyer_cart_profile(u)
    return {
        "checks": AU.audit_user_table(u),
        "describe": AU.describe(u, USER_NUMERIC),
        "iqr_outliers": AU.iqr_outliers(u, USER_NUMERIC),
        "high_correlation_pairs": AU.high_correlation_pairs(u, USER_FEATURES_NO_KEY),
        "buyer_cart_profile": profile,
        "purchase_by_cart": AU.crosstab(u),
        "buyer_smallest_cart_counts": AU.smallest_values(profile),
    }


def _user_sql(body: str, *ctes: str) -> str:
    return with_ctes(PARSED_EVENTS_CTE, USER_TABLE_CTES, *ctes, body=body)


def _corr_sql(a: str, b: str) -> str:
    return (f"CASE WHEN stddev_pop({a}) > 0 AND stddev_pop({b}) > 0 "
            f"THEN covar_pop({a}, {b}) / (stddev_pop({a}) * stddev_pop({b})) END")


AUDIT_USER_TABLE_SQL = _user_sql(f"""
SELECT * FROM (
  SELECT 'unique_user_id' AS "check", (count(*) - count(DISTINCT user_id))::DOUBLE AS value,
         CASE WHEN count(*) = count(DISTINCT user_id) THEN 'ok' ELSE 'fail' END AS status FROM user_table
  UNION ALL SELECT 'positive_share', avg(purchased::DOUBLE),
         CASE WHEN avg(purchased::DOUBLE) < 0.05 THEN 'severe' WHEN avg(purchased::DOUBLE) < 0.2 THEN 'mild'
              ELSE 'fine' END FROM user_table
  UNION ALL SELECT 'max_cart_rate', max(cart_rate), CASE WHEN max(cart_rate) > 1 THEN 'warn' ELSE 'ok' END
         FROM user_table
  UNION ALL SELECT 'max_purchase_rate', max(purchase_rate), 'ok' FROM user_table
  UNION ALL SELECT 'leak_total_purchases', r, CASE WHEN abs(r) > 0.7 THEN 'leak' ELSE 'ok' END
         FROM (SELECT {_corr_sql('total_purchases', 'purchased')} AS r FROM user_table)
  UNION ALL SELECT 'leak_purchase_rate', r, CASE WHEN abs(r) > 0.7 THEN 'leak' ELSE 'ok' END
         FROM (SELECT {_corr_sql('purchase_rate', 'purchased')} AS r FROM user_table)
  UNION ALL SELECT 'buyers_without_cart', count(*) FILTER (WHERE purchased = 1 AND has_carted = 0)::DOUBLE, 'ok'
         FROM user_table
)""")


def describe_user_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, min, exact quartiles and max of every user-table column."""
    return AU.describe(stored_user_table(spark, data_dir), USER_NUMERIC)


def approx_describe_user_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """As describe_user_table with sketch quartiles for very large tables."""
    return AU.approx_describe(user_table_of(spark, data_dir), USER_NUMERIC)


def _long_user_sql() -> str:
    return " UNION ALL ".join(f"SELECT '{c}' AS column_name, {c}::DOUBLE AS value FROM user_table"
                              for c in USER_NUMERIC)


DESCRIBE_USER_TABLE_SQL = _user_sql(f"""
SELECT column_name, count(value)::BIGINT AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
  quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q75,
  max(value) AS max
FROM ({_long_user_sql()}) GROUP BY column_name""")


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside three interquartile ranges per user-table column."""
    return AU.iqr_outliers(stored_user_table(spark, data_dir), USER_NUMERIC)


IQR_OUTLIERS_SQL = _user_sql(f"""
SELECT column_name, q1, q3, lower, upper, outliers FROM (
  SELECT column_name, any_value(q1) AS q1, any_value(q3) AS q3, any_value(lo) AS lower, any_value(hi) AS upper,
         count(*) FILTER (WHERE value < lo OR value > hi)::BIGINT AS outliers
  FROM (
    SELECT l.*, q.q1, q.q3, q.q1 - 3 * (q.q3 - q.q1) AS lo, q.q3 + 3 * (q.q3 - q.q1) AS hi
    FROM long_values l JOIN (
      SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
      FROM long_values GROUP BY column_name) q USING (column_name)
  ) GROUP BY column_name
) WHERE outliers > 0""", f"long_values AS ({_long_user_sql()})")


def _pairs_sql(cols: list[str], self_pairs: bool) -> str:
    parts = []
    for a in cols:
        for b in cols:
            if a == b and not self_pairs:
                continue
            r = (f"CASE WHEN stddev_pop({a}) > 0 THEN 1.0 END" if a == b else _corr_sql(a, b))
            parts.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, {r} AS r FROM user_table")
    return " UNION ALL ".join(parts)


def activity_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson matrix of the ten activity columns in long form (100 rows)."""
    return correlation_matrix(user_table_of(spark, data_dir), ACTIVITY_COLUMNS)


ACTIVITY_CORRELATION_MATRIX_SQL = _user_sql(_pairs_sql(ACTIVITY_COLUMNS, True))


def high_correlation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered pairs of user-table columns with absolute correlation above 0.9."""
    return AU.high_correlation_pairs(user_table_of(spark, data_dir), USER_FEATURES_NO_KEY)


HIGH_CORRELATION_PAIRS_SQL = _user_sql(
    f"SELECT * FROM ({_pairs_sql(USER_FEATURES_NO_KEY, False)}) WHERE abs(r) > 0.9")


def leakage_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of each column with the purchase label; leak above 0.7."""
    return AU.leakage_screen(user_table_of(spark, data_dir), LEAK_CANDIDATES)


LEAKAGE_SCREEN_SQL = _user_sql(" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, r, coalesce(abs(r) > 0.7, false) AS leak FROM "
    f"(SELECT {_corr_sql(c, 'purchased')} AS r FROM user_table)" for c in LEAK_CANDIDATES))


def buyer_cart_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cart-count distribution among all users and among buyers."""
    return AU.buyer_cart_profile(stored_user_table(spark, data_dir))


BUYER_CART_PROFILE_SQL = _user_sql("""
SELECT population, total_carts, users, users / sum(users) OVER (PARTITION BY population) AS share FROM (
  SELECT 'all' AS population, total_carts, count(*)::BIGINT AS users FROM user_table GROUP BY total_carts
  UNION ALL
  SELECT 'buyers', total_carts, count(*)::BIGINT FROM user_table WHERE purchased = 1 GROUP BY total_carts
)""")


# ---------------------------------------------------------------- join audit

def audit_feature_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-to-one readiness of the user table and the activity features on user_id."""
    return AU.join_key_checks(user_table_of(spark, data_dir), user_activity_features(spark, data_dir))


AUDIT_FEATURE_MERGE_SQL = with_ctes(PARSED_EVENTS_CTE, USER_TABLE_CTES, FEATURE_LOG_CTES, ACTIVITY_CTES, """
lk AS (SELECT user_id::VARCHAR AS k, count(*) AS n FROM user_table GROUP BY 1),
rk AS (SELECT user_id::VARCHAR AS k, count(*) AS n FROM activity GROUP BY 1),
j AS (SELECT lk.n AS nl, rk.n AS nr FROM lk FULL OUTER JOIN rk USING (k) WHERE k IS NOT NULL),
s AS (
  SELECT coalesce(sum(nl), 0) AS left_rows, coalesce(sum(nr), 0) AS right_rows,
    count(nl) AS left_distinct_keys, count(nr) AS right_distinct_keys,
    count(*) FILTER (WHERE nl IS NOT NULL AND nr IS NOT NULL) AS shared_keys,
    count(*) FILTER (WHERE nl IS NOT NULL AND nr IS NULL) AS left_only_keys,
    count(*) FILTER (WHERE nl IS NULL AND nr IS NOT NULL) AS right_only_keys,
    coalesce(sum(nl * greatest(coalesce(nr, 0), 1)), 0) AS joined_rows
  FROM j
)""", body="""
SELECT "check", value::BIGINT AS value FROM (
  SELECT 'left_rows' AS "check", left_rows AS value FROM s
  UNION ALL SELECT 'right_rows', right_rows FROM s
  UNION ALL SELECT 'left_distinct_keys', left_distinct_keys FROM s
  UNION ALL SELECT 'right_distinct_keys', right_distinct_keys FROM s
  UNION ALL SELECT 'left_duplicate_rows', left_rows - left_distinct_keys FROM s
  UNION ALL SELECT 'right_duplicate_rows', right_rows - right_distinct_keys FROM s
  UNION ALL SELECT 'left_null_keys', 0 FROM s
  UNION ALL SELECT 'right_null_keys', 0 FROM s
  UNION ALL SELECT 'shared_keys', shared_keys FROM s
  UNION ALL SELECT 'left_only_keys', left_only_keys FROM s
  UNION ALL SELECT 'right_only_keys', right_only_keys FROM s
  UNION ALL SELECT 'joined_rows', joined_rows FROM s
  UNION ALL SELECT 'one_to_one', (left_rows = left_distinct_keys AND right_rows = right_distinct_keys
                                  AND left_only_keys = 0 AND right_only_keys = 0 AND joined_rows = left_rows)::INT
            FROM s
)""")


# ------------------------------------------------- between months and tables

def stored_schema_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which stored tables hold the nine event columns; types and names come from the files themselves."""
    names = ("event_log", "event_deliveries", "export_lines")
    return AU.stored_schemas({name: read_parquet(spark, table_path(data_dir, name)) for name in names})


def _merge_sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return refresh_user_table(spark, data_dir), user_activity_features(spark, data_dir)


def unmatched_merge_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user that only the refreshed user table or only October's event features hold."""
    return AU.unmatched_keys(*_merge_sides(spark, data_dir), left_name="user_table", right_name="event_features")


def merge_null_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each event feature is missing after the join with the refreshed user table."""
    missing = AU.missing_after_join(*_merge_sides(spark, data_dir))
    return missing.select("column_name", F.col("null_count").alias("null_rows"), "null_share")


def monthly_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each user feature moved from October to November."""
    drift = AU.distribution_drift(stored_user_table(spark, data_dir), materialized(november_user_table(spark, data_dir)),
                                  [c for c in USER_TABLE_COLUMNS if c != "user_id"])
    return drift.select("column_name", F.col("before_mean").alias("october_mean"), F.col("after_mean").alias("november_mean"),
                        F.col("distance").alias("ks_distance"))

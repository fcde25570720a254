"""Conversion analyses: the tables behind the engagement, price, session and
timing charts. Each reads the raw event log and derives what it needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.operators import analysis as A
from cartwise.plans.inputs import materialized, stored_user_table, user_table_of
from cartwise.plans.sql_common import PARSED_EVENTS_CTE, USER_TABLE_CTES, with_ctes
from cartwise.sources.tables import read_event_log


def _probs_sql(q: int) -> str:
    return "[" + ", ".join(repr(k / q) for k in range(q + 1)) + "]"


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of users per purchase label."""
    return A.label_distribution(user_table_of(spark, data_dir))


LABEL_DISTRIBUTION_SQL = with_ctes(PARSED_EVENTS_CTE, USER_TABLE_CTES, body="""
SELECT purchased, count(*)::BIGINT AS users, count(*) / sum(count(*)) OVER () AS share
FROM user_table GROUP BY purchased""")


def cart_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per purchase label and cart use, with the share within each label."""
    return A.cart_participation(user_table_of(spark, data_dir))


CART_PARTICIPATION_SQL = with_ctes(PARSED_EVENTS_CTE, USER_TABLE_CTES, body="""
SELECT purchased, has_carted, count(*)::BIGINT AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY purchased) AS share
FROM user_table GROUP BY purchased, has_carted""")


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions with a view classified by cart and purchase, with shares."""
    return A.session_funnel(read_event_log(spark, data_dir))


SESSION_FLAGS_CTE = """
session_flags AS (
  SELECT user_session, bool_or(event_type = 'view') AS has_view,
         bool_or(event_type = 'cart') AS has_cart, bool_or(event_type = 'purchase') AS has_purchase
  FROM event_log
  WHERE user_session IS NOT NULL AND event_type IN ('view', 'cart', 'purchase')
  GROUP BY user_session
),
funnel_counts AS (
  SELECT count(*) AS view_sessions,
    count(*) FILTER (WHERE has_cart) AS cart_sessions,
    count(*) FILTER (WHERE has_cart AND has_purchase) AS cart_purchase,
    count(*) FILTER (WHERE has_cart AND NOT has_purchase) AS cart_dropoff,
    count(*) FILTER (WHERE NOT has_cart AND has_purchase) AS direct_purchase,
    count(*) FILTER (WHERE NOT has_cart AND NOT has_purchase) AS exit_sessions
  FROM session_flags WHERE has_view
)"""

SESSION_FUNNEL_SQL = with_ctes(SESSION_FLAGS_CTE, body="""
SELECT outcome, sessions::BIGINT AS sessions,
  CASE WHEN view_sessions > 0 THEN sessions / view_sessions END AS share_of_view_sessions,
  CASE WHEN outcome IN ('cart_purchase', 'cart_dropoff') AND cart_sessions > 0
       THEN sessions / cart_sessions END AS share_of_cart_sessions
FROM (
  SELECT 'cart_purchase' AS outcome, cart_purchase AS sessions, view_sessions, cart_sessions FROM funnel_counts
  UNION ALL SELECT 'cart_dropoff', cart_dropoff, view_sessions, cart_sessions FROM funnel_counts
  UNION ALL SELECT 'direct_purchase', direct_purchase, view_sessions, cart_sessions FROM funnel_counts
  UNION ALL SELECT 'exit', exit_sessions, view_sessions, cart_sessions FROM funnel_counts
  UNION ALL SELECT 'converted', cart_purchase + direct_purchase, view_sessions, cart_sessions FROM funnel_counts
)""")


def funnel_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five session flows of the funnel diagram."""
    return A.funnel_edges(read_event_log(spark, data_dir))


FUNNEL_EDGES_SQL = with_ctes(SESSION_FLAGS_CTE, body="""
SELECT 'view' AS source, 'cart' AS target, (cart_purchase + cart_dropoff)::BIGINT AS sessions FROM funnel_counts
UNION ALL SELECT 'view', 'purchase', direct_purchase::BIGINT FROM funnel_counts
UNION ALL SELECT 'view', 'exit', exit_sessions::BIGINT FROM funnel_counts
UNION ALL SELECT 'cart', 'purchase', cart_purchase::BIGINT FROM funnel_counts
UNION ALL SELECT 'cart', 'dropoff', cart_dropoff::BIGINT FROM funnel_counts""")


def letter_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Letter-value statistics of categories per user, by purchase label."""
    return A.letter_values(stored_user_table(spark, data_dir))


def _bins_sql(col: str, q: int) -> str:
    return with_ctes(PARSED_EVENTS_CTE, USER_TABLE_CTES, f"""
edges AS (SELECT list_sort(list_distinct(quantile_cont({col}::DOUBLE, {_probs_sql(q)}))) AS e FROM user_table),
binned AS (
  SELECT u.*, len(list_filter(e[2:len(e) - 1], lambda x: x < u.{col}::DOUBLE)) AS j, e FROM user_table u, edges
),
grouped AS (
  SELECT j, any_value(e[j + 1]) AS lower, any_value(e[j + 2]) AS upper, count(*)::BIGINT AS users,
         avg((total_carts > 0)::INT::DOUBLE) AS cart_rate, avg(purchased::DOUBLE) AS purchase_rate
  FROM binned GROUP BY j
)""", body="""
SELECT (row_number() OVER (ORDER BY j) - 1)::INT AS bin_id, lower::DOUBLE AS lower, upper::DOUBLE AS upper,
       users, cart_rate, purchase_rate FROM grouped""")


def rates_by_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cart and purchase rates per exact quantile bin (25) of total views."""
    return A.rates_by_quantile_bins(stored_user_table(spark, data_dir), "total_views", 25)


RATES_BY_ENGAGEMENT_SQL = _bins_sql("total_views", 25)


def rates_by_price_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cart and purchase rates per exact quantile bin (25) of average price."""
    return A.rates_by_quantile_bins(stored_user_table(spark, data_dir), "avg_price", 25)


RATES_BY_PRICE_QUANTILE_SQL = _bins_sql("avg_price", 25)


def approx_rates_by_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """As rates_by_engagement, with edges from a mergeable quantile sketch."""
    u = stored_user_table(spark, data_dir)
    return A.rates_by_bins(u, "total_views", A.approx_quantile_edges(u, "total_views", 25))


def rates_by_price_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cart and purchase rates for the four fixed average-price segments."""
    return A.rates_by_price_segment(user_table_of(spark, data_dir))


RATES_BY_PRICE_SEGMENT_SQL = with_ctes(PARSED_EVENTS_CTE, USER_TABLE_CTES, """
seg AS (
  SELECT *, CASE WHEN avg_price >= 0 AND avg_price <= 20 THEN '0-20'
                 WHEN avg_price > 20 AND avg_price <= 400 THEN '20-400'
                 WHEN avg_price > 400 AND avg_price <= 2000 THEN '400-2000'
                 WHEN avg_price > 2000 THEN '2000+' END AS segment
  FROM user_table
),
g AS (
  SELECT segment, count(*)::BIGINT AS users, avg((total_carts > 0)::INT::DOUBLE) AS cart_rate,
         avg(purchased::DOUBLE) AS purchase_rate
  FROM seg WHERE segment IS NOT NULL GROUP BY segment
)""", body="""
SELECT segment, 'cart_rate' AS metric, users, cart_rate AS rate FROM g
UNION ALL SELECT segment, 'purchase_rate', users, purchase_rate FROM g""")


def rates_by_diversity(spark: SparkSession, data_dir: str, min_users: int = 500) -> DataFrame:
    """Cart and purchase rates per number of categories, groups of >= 500 users."""
    return A.rates_by_diversity(user_table_of(spark, data_dir), min_users)


RATES_BY_DIVERSITY_SQL = with_ctes(PARSED_EVENTS_CTE, USER_TABLE_CTES, body="""
SELECT num_categories, count(*)::BIGINT AS users, avg((total_carts > 0)::INT::DOUBLE) AS cart_rate,
       avg(purchased::DOUBLE) AS purchase_rate
FROM user_table GROUP BY num_categories HAVING count(*) >= 500""")


def rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase rate by each user's typical (rounded average) hour."""
    return A.rate_by_hour(user_table_of(spark, data_dir))


RATE_BY_HOUR_SQL = with_ctes(PARSED_EVENTS_CTE, USER_TABLE_CTES, body="""
SELECT round_even(avg_hour, 0)::INT AS hour, count(*)::BIGINT AS users, avg(purchased::DOUBLE) AS purchase_rate
FROM user_table WHERE round_even(avg_hour, 0) BETWEEN 0 AND 23 GROUP BY 1""")


def user_table_long_sql(body: str) -> str:
    """Reference SQL over the user table with a custom final SELECT."""
    return with_ctes(PARSED_EVENTS_CTE, USER_TABLE_CTES, body=body)


def _users_with_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    from cartwise.plans.features import user_session_features
    return materialized(user_table_of(spark, data_dir).join(user_session_features(spark, data_dir), "user_id",
                                                            "inner"))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics by label for log views, log average price and log session length."""
    df = _users_with_sessions(spark, data_dir)
    metrics = {
        "log_views": F.log(F.col("total_views").cast("double") + 1),
        "log_avg_price": F.when(F.col("avg_price") > -1, F.log(F.col("avg_price") + 1)),
        "log_avg_session_len": F.when(F.col("avg_session_len") > -1, F.log(F.col("avg_session_len") + 1)),
    }
    return A.box_stats(df, metrics)


def rate_by_session_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, purchase rate and median per band of average session length."""
    return A.rate_by_session_length(_users_with_sessions(spark, data_dir))


def rate_by_duration_quartile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, purchase rate and median duration per rank quartile of active duration."""
    from cartwise.plans.features import user_activity_features
    df = user_table_of(spark, data_dir).select("user_id", "purchased").join(
        user_activity_features(spark, data_dir).select("user_id", "active_duration"), "user_id", "inner")
    return A.rate_by_duration_quartile(materialized(df))


def _session_join_sql(*ctes: str, body: str) -> str:
    from cartwise.plans.features import SESSION_FEATURE_CTES
    from cartwise.plans.sql_common import FEATURE_LOG_CTES
    return with_ctes(PARSED_EVENTS_CTE, USER_TABLE_CTES, FEATURE_LOG_CTES, SESSION_FEATURE_CTES, *ctes, body=body)


BOX_STATS_SQL = _session_join_sql("""
j AS (SELECT * FROM user_table JOIN session_features USING (user_id)),
long AS (
  SELECT 'log_views' AS metric, purchased, ln(1 + total_views) AS value FROM j
  UNION ALL SELECT 'log_avg_price', purchased, CASE WHEN avg_price > -1 THEN ln(1 + avg_price) END FROM j
  UNION ALL SELECT 'log_avg_session_len', purchased,
                   CASE WHEN avg_session_len > -1 THEN ln(1 + avg_session_len) END FROM j
),
ok AS (SELECT * FROM long WHERE value IS NOT NULL AND isfinite(value)),
q AS (
  SELECT metric, purchased, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.75) AS q3
  FROM ok GROUP BY ALL
)""", body="""
SELECT metric, purchased, any_value(q1) AS q1, any_value(median) AS median, any_value(q3) AS q3,
  min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
  max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
  count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1))::BIGINT AS outliers,
  count(*)::BIGINT AS users
FROM ok JOIN q USING (metric, purchased) GROUP BY metric, purchased""")

RATE_BY_SESSION_LENGTH_SQL = _session_join_sql("""
j AS (
  SELECT *, CASE WHEN avg_session_len >= 0 AND avg_session_len <= 1 THEN '≤1'
                 WHEN avg_session_len > 1 AND avg_session_len <= 2 THEN '1–2'
                 WHEN avg_session_len > 2 AND avg_session_len <= 4 THEN '2–4'
                 WHEN avg_session_len > 4 AND avg_session_len <= 6 THEN '4–6'
                 WHEN avg_session_len > 6 THEN '6+' END AS session_len_group
  FROM user_table JOIN session_features USING (user_id)
)""", body="""
SELECT session_len_group, count(*)::BIGINT AS users, avg(purchased::DOUBLE) AS purchase_rate,
       quantile_cont(avg_session_len, 0.5) AS median_session_len
FROM j WHERE session_len_group IS NOT NULL GROUP BY session_len_group""")


def _activity_join_sql(*ctes: str, body: str) -> str:
    from cartwise.plans.features import ACTIVITY_CTES
    from cartwise.plans.sql_common import FEATURE_LOG_CTES
    return with_ctes(PARSED_EVENTS_CTE, USER_TABLE_CTES, FEATURE_LOG_CTES, ACTIVITY_CTES, *ctes, body=body)


RATE_BY_DURATION_QUARTILE_SQL = _activity_join_sql("""
j AS (
  SELECT u.user_id, u.purchased, a.active_duration,
         row_number() OVER (ORDER BY a.active_duration, u.user_id) AS r, count(*) OVER () AS n
  FROM user_table u JOIN activity a USING (user_id)
),
q AS (
  SELECT *, CASE WHEN n = 1 THEN 1 ELSE greatest(1, ceil(4 * (r - 1) / (n - 1)))::INT END AS quart FROM j
)""", body="""
SELECT CASE quart WHEN 1 THEN 'Shortest' WHEN 2 THEN 'Shorter' WHEN 3 THEN 'Longer' ELSE 'Longest' END
         AS duration_quartile,
       count(*)::BIGINT AS users, avg(purchased::DOUBLE) AS purchase_rate,
       quantile_cont(active_duration, 0.5)::DOUBLE AS median_duration
FROM q GROUP BY quart""")


LETTER_VALUES_SQL = with_ctes(PARSED_EVENTS_CTE, USER_TABLE_CTES, """
sizes AS (SELECT purchased, count(*) AS n FROM user_table GROUP BY purchased),
depths AS (
  SELECT purchased, n, k FROM sizes, range(1, 64) r(k) WHERE k <= greatest(1, floor(log2(n)) - 3)
),
ranked AS (
  SELECT purchased, num_categories::DOUBLE AS v,
         row_number() OVER (PARTITION BY purchased ORDER BY num_categories) - 1 AS i
  FROM user_table
),
pos AS (
  SELECT purchased, n, k, side, (n - 1) * CASE side WHEN 0 THEN 2 ^ -(k + 1) ELSE 1 - 2 ^ -(k + 1) END AS h
  FROM depths, (VALUES (0), (1)) s(side)
),
vals AS (
  SELECT p.purchased, p.n, p.k, p.side, lo.v + (hi.v - lo.v) * (p.h - floor(p.h)) AS q
  FROM pos p
  JOIN ranked lo ON lo.purchased = p.purchased AND lo.i = floor(p.h)
  JOIN ranked hi ON hi.purchased = p.purchased AND hi.i = ceil(p.h)
)""", body="""
SELECT purchased, k::INT AS depth, max(q) FILTER (WHERE side = 0) AS lower, max(q) FILTER (WHERE side = 1) AS upper,
       any_value(n)::BIGINT AS users
FROM vals GROUP BY purchased, k""")

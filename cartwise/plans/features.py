"""Jobs of the per-user event feature table and its blocks."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cartwise.operators import features as FE
from cartwise.plans.inputs import materialized
from cartwise.plans.sql_common import FEATURE_LOG_CTES, PARSED_EVENTS_CTE, with_ctes
from cartwise.session import output_dir
from cartwise.sources.tables import read_event_log, write_table


def feature_log_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.feature_log(read_event_log(spark, data_dir))


def user_activity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity counts, type counts, gap statistics and funnel ratios per user."""
    return FE.activity_features(stored_feature_log(spark, data_dir))


def user_session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session length, purchase timing and repeat-view statistics per user."""
    return FE.session_features(stored_feature_log(spark, data_dir))


def user_category_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top category, entropy, subcategory depth, prices and shares per user."""
    return FE.category_features(stored_feature_log(spark, data_dir))


def category_conversion_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per level-1 category: view and purchase rows, raw and smoothed conversion."""
    return FE.category_conversion(feature_log_of(spark, data_dir))


def user_conversion_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed conversion statistics of the viewed and the top category per user."""
    return FE.conversion_features(stored_feature_log(spark, data_dir))


def user_category_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, types, products and latest time per user and level-1 category."""
    return FE.category_interactions(feature_log_of(spark, data_dir))


USER_CATEGORY_INTERACTIONS_SQL = with_ctes(PARSED_EVENTS_CTE, FEATURE_LOG_CTES, body="""
SELECT user_id, level1 AS category, count(*)::BIGINT AS events,
  count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS event_share,
  count(product_id) FILTER (WHERE event_type = 'view')::BIGINT AS views,
  count(product_id) FILTER (WHERE event_type = 'cart')::BIGINT AS carts,
  count(product_id) FILTER (WHERE event_type = 'purchase')::BIGINT AS purchases,
  count(DISTINCT product_id)::BIGINT AS products, max(event_time) AS last_event_time
FROM feature_log GROUP BY user_id, level1""")


def event_features_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 46-column table without writing it."""
    return FE.event_features(feature_log_of(spark, data_dir))


def stored_feature_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature log written once as Parquet under the shared folder and read back.

    Jobs that combine several feature blocks read it, so the dedupe shuffle
    runs a single time, each block's scan is column-pruned, and the blocks'
    lineage starts at a stored table. Every call writes a folder of its own,
    so results that still read an earlier one stay valid.
    """
    log_path = output_dir(spark, data_dir, f"feature_log/{uuid.uuid4().hex}")
    write_table(feature_log_of(spark, data_dir), log_path)
    return spark.read.parquet(log_path)


def build_event_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 46-column event feature table from the stored feature log and write it as Parquet."""
    fl = stored_feature_log(spark, data_dir)
    path = output_dir(spark, data_dir, "event_features")
    write_table(FE.event_features(fl, materialized(FE.user_base(fl)), materialized(FE.user_key_stats(fl))), path)
    return spark.read.parquet(path)


ACTIVITY_CTES = """
gaps AS (
  SELECT user_id, (epoch_us(event_time) - lag(epoch_us(event_time)) OVER (PARTITION BY user_id ORDER BY event_time)) / 1e6 AS d
  FROM feature_log
),
gap_stats AS (
  SELECT user_id, avg(d) AS mean_d, min(d) AS min_d, max(d) AS max_d, stddev_samp(d) AS std_d,
         quantile_cont(d, 0.5) AS med_d
  FROM gaps WHERE d IS NOT NULL GROUP BY user_id
),
activity AS (
  SELECT user_id, count(*) AS total_events,
    count(DISTINCT product_id) AS num_products, count(DISTINCT category_id) AS num_categories,
    count(DISTINCT user_session) AS num_sessions,
    (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 1e6 AS active_duration,
    count(*) FILTER (WHERE event_type = 'view' AND product_id IS NOT NULL) AS view,
    count(*) FILTER (WHERE event_type = 'cart' AND product_id IS NOT NULL) AS cart,
    count(*) FILTER (WHERE event_type = 'purchase' AND product_id IS NOT NULL) AS purchase,
    count(*) FILTER (WHERE event_type = 'remove_from_cart' AND product_id IS NOT NULL) AS remove_from_cart
  FROM feature_log GROUP BY user_id
)"""

USER_ACTIVITY_FEATURES_SQL = with_ctes(PARSED_EVENTS_CTE, FEATURE_LOG_CTES, ACTIVITY_CTES, body="""
SELECT a.user_id, total_events::BIGINT AS total_events, num_products::BIGINT AS num_products,
  num_categories::BIGINT AS num_categories, num_sessions::BIGINT AS num_sessions,
  active_duration::DOUBLE AS active_duration,
  coalesce(mean_d, 0)::DOUBLE AS mean_delta_time, coalesce(min_d, 0)::DOUBLE AS min_delta_time,
  coalesce(max_d, 0)::DOUBLE AS max_delta_time, coalesce(std_d, 0)::DOUBLE AS std_delta_time,
  coalesce(med_d, 0)::DOUBLE AS median_delta_time,
  view::BIGINT AS view, cart::BIGINT AS cart, purchase::BIGINT AS purchase,
  remove_from_cart::BIGINT AS remove_from_cart,
  cart / (view + 0.000001) AS view_to_cart_rate, purchase / (cart + 0.000001) AS cart_to_purchase_rate,
  remove_from_cart / (view + 0.000001) AS remove_to_view_rate,
  purchase / (total_events + 0.000001) AS purchase_per_event
FROM activity a LEFT JOIN gap_stats g USING (user_id)""")

SESSION_FEATURE_CTES = """
sess AS (
  SELECT user_id, avg(n) AS a, max(n) AS m, stddev_samp(n) AS s, quantile_cont(n, 0.5) AS med
  FROM (SELECT user_id, user_session, count(*) AS n FROM feature_log GROUP BY ALL) GROUP BY user_id
),
rep AS (
  SELECT user_id, avg(n) AS a, max(n) AS m, quantile_cont(n, 0.5) AS med
  FROM (SELECT user_id, product_id, count(*) AS n FROM feature_log
        WHERE event_type = 'view' AND product_id IS NOT NULL GROUP BY ALL) GROUP BY user_id
),
timing AS (
  SELECT user_id, min(event_time) AS t0, min(event_time) FILTER (WHERE event_type = 'purchase') AS tp
  FROM feature_log GROUP BY user_id
),
session_features AS (
  SELECT t.user_id, coalesce(s.a, 0)::DOUBLE AS avg_session_len, coalesce(s.m, 0)::BIGINT AS max_session_len,
    coalesce(s.s, 0)::DOUBLE AS std_session_len, coalesce(s.med, 0)::DOUBLE AS median_session_len,
    coalesce((epoch_us(tp) - epoch_us(t0)) / 1e6, 0)::DOUBLE AS time_to_first_purchase,
    (tp IS NOT NULL AND (epoch_us(tp) - epoch_us(t0)) / 1e6 < 1800)::INT AS fast_purchase,
    coalesce(r.a, 0)::DOUBLE AS avg_repeat_view, coalesce(r.m, 0)::BIGINT AS max_repeat_view,
    coalesce(r.med, 0)::DOUBLE AS median_repeat_view
  FROM timing t LEFT JOIN sess s USING (user_id) LEFT JOIN rep r USING (user_id)
)"""

USER_SESSION_FEATURES_SQL = with_ctes(PARSED_EVENTS_CTE, FEATURE_LOG_CTES, SESSION_FEATURE_CTES,
                                      body="SELECT * FROM session_features")

CATEGORY_CTES = """
l1 AS (SELECT user_id, level1, count(*) AS n FROM feature_log GROUP BY ALL),
l1_stats AS (
  SELECT user_id, arg_min(level1, (-n, level1)) AS top_category,
         sum(-(n / t) * ln(n / t + 1e-9)) AS entropy
  FROM (SELECT *, sum(n) OVER (PARTITION BY user_id) AS t FROM l1) GROUP BY user_id
),
l2_stats AS (
  SELECT user_id, avg(n) AS a, max(n) AS m
  FROM (SELECT user_id, level2, count(*) AS n FROM feature_log GROUP BY ALL) GROUP BY user_id
),
price_stats AS (
  SELECT user_id, avg(price) AS ap, max(price) AS xp, min(price) AS np, stddev_samp(price) AS sp,
         quantile_cont(price, 0.5) AS mp,
         avg(CASE WHEN price = 0 THEN 1.0 ELSE 0.0 END) AS zr,
         avg(CASE WHEN level1 = 'unknown' THEN 1.0 ELSE 0.0 END) AS ur
  FROM feature_log GROUP BY user_id
)"""

USER_CATEGORY_FEATURES_SQL = with_ctes(PARSED_EVENTS_CTE, FEATURE_LOG_CTES, CATEGORY_CTES, body="""
SELECT p.user_id, coalesce(top_category, 'unknown') AS top_category, coalesce(entropy, 0)::DOUBLE AS entropy,
  coalesce(l2.a, 0)::DOUBLE AS avg_l2_category_count, coalesce(l2.m, 0)::BIGINT AS max_l2_category_count,
  zr::DOUBLE AS zero_price_ratio, ur::DOUBLE AS unknown_category_ratio,
  coalesce(ap, 0)::DOUBLE AS avg_price, coalesce(xp, 0)::DOUBLE AS max_price, coalesce(np, 0)::DOUBLE AS min_price,
  coalesce(sp, 0)::DOUBLE AS std_price, coalesce(mp, 0)::DOUBLE AS median_price
FROM price_stats p LEFT JOIN l1_stats USING (user_id) LEFT JOIN l2_stats l2 USING (user_id)""")

CATEGORY_CONVERSION_CTES = """
cat_counts AS (
  SELECT level1 AS category_level1, count(*) FILTER (WHERE event_type = 'view') AS v,
         count(*) FILTER (WHERE event_type = 'purchase') AS p
  FROM feature_log GROUP BY level1
),
cat_stats AS (
  SELECT category_level1, v::BIGINT AS cat_view_count, p::BIGINT AS cat_purchase_count,
         p / (v + 0.000001) AS cat_conversion_rate,
         (p + 20 * (SELECT sum(p) / (sum(v) + 0.000001) FROM cat_counts)) / (v + 20) AS cat_conversion_rate_smooth
  FROM cat_counts WHERE v > 0
)"""

CATEGORY_CONVERSION_STATS_SQL = with_ctes(PARSED_EVENTS_CTE, FEATURE_LOG_CTES, CATEGORY_CONVERSION_CTES,
                                          body="SELECT * FROM cat_stats")

USER_CONVERSION_FEATURES_SQL = with_ctes(PARSED_EVENTS_CTE, FEATURE_LOG_CTES, CATEGORY_CTES,
                                         CATEGORY_CONVERSION_CTES, """
cutoff AS (SELECT quantile_cont(cat_conversion_rate_smooth, 0.75) AS q FROM cat_stats),
view_rates AS (
  SELECT f.user_id, s.cat_conversion_rate_smooth AS r, s.cat_view_count AS v
  FROM feature_log f JOIN cat_stats s ON f.level1 = s.category_level1 WHERE f.event_type = 'view'
),
conv AS (
  SELECT user_id, avg(r) AS a, max(r) AS x, min(r) AS n, stddev_samp(r) AS s, avg(v) AS vv,
         avg(CASE WHEN r >= (SELECT q FROM cutoff) THEN 1.0 ELSE 0.0 END) AS hi
  FROM view_rates GROUP BY user_id
),
users AS (SELECT DISTINCT user_id FROM feature_log)""", body="""
SELECT u.user_id, coalesce(c.a, 0)::DOUBLE AS user_avg_category_conversion,
  coalesce(c.x, 0)::DOUBLE AS user_max_category_conversion, coalesce(c.n, 0)::DOUBLE AS user_min_category_conversion,
  coalesce(c.s, 0)::DOUBLE AS user_std_category_conversion, coalesce(c.vv, 0)::DOUBLE AS user_avg_category_view_volume,
  coalesce(s.cat_conversion_rate_smooth, 0)::DOUBLE AS top_category_conversion,
  coalesce(c.hi, 0)::DOUBLE AS high_conversion_category_ratio
FROM users u LEFT JOIN conv c USING (user_id) LEFT JOIN l1_stats t USING (user_id)
LEFT JOIN cat_stats s ON t.top_category = s.category_level1""")

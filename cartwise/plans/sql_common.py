"""Shared pieces of the DuckDB reference SQL used to test the jobs.

Each job module keeps the reference SQL of what it computes as a top-level
constant; these fragments are the common table expressions they build on.
The SQL reads tables registered as views under their own names
(``event_log``, ``export_lines``, ``scored_users``, ``model_runs``).
"""

# Valid event times: exactly 'yyyy-MM-dd HH:mm:ss UTC', read as UTC.
PARSED_EVENTS_CTE = """
parsed_events AS (
  SELECT * REPLACE (
    CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} UTC')
         THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') END AS event_time)
  FROM event_log
)"""

# The 20-column user table over the parsed raw log.
USER_TABLE_CTES = """
user_rows AS (
  SELECT * FROM parsed_events
  WHERE event_time IS NOT NULL AND event_type IS NOT NULL AND product_id IS NOT NULL
    AND price IS NOT NULL AND user_id IS NOT NULL
),
user_agg AS (
  SELECT user_id,
    count(*) FILTER (WHERE event_type = 'view') AS v,
    count(*) FILTER (WHERE event_type = 'cart') AS c,
    count(*) FILTER (WHERE event_type = 'purchase') AS p,
    avg(price) AS avg_price, max(price) AS max_price, min(price) AS min_price,
    stddev_samp(price) AS price_std,
    avg(hour(event_time)) AS avg_hour, stddev_samp(hour(event_time)) AS hour_std,
    count(DISTINCT isodow(event_time)) AS active_days,
    count(DISTINCT category_id) AS num_categories,
    count(DISTINCT product_id) AS num_products
  FROM user_rows GROUP BY user_id
),
user_table AS (
  SELECT user_id,
    v::BIGINT AS total_views, c::BIGINT AS total_carts, p::BIGINT AS total_purchases,
    (v + c + p)::BIGINT AS total_events, active_days::BIGINT AS active_days,
    num_categories::BIGINT AS num_categories, num_products::BIGINT AS num_products,
    coalesce(avg_price, 0)::DOUBLE AS avg_price, coalesce(max_price, 0)::DOUBLE AS max_price,
    coalesce(min_price, 0)::DOUBLE AS min_price, coalesce(price_std, 0)::DOUBLE AS price_std,
    (c / (v + 1))::DOUBLE AS cart_rate, (p / (v + 1))::DOUBLE AS purchase_rate,
    coalesce(avg_hour, 0)::DOUBLE AS avg_hour, coalesce(hour_std, 0)::DOUBLE AS hour_std,
    (p > 0)::INT AS purchased, (c > 0)::INT AS has_carted, (v > 10)::INT AS high_activity,
    (num_categories > 1)::INT AS multi_category
  FROM user_agg
)"""

# Rows of the feature log: valid times, exact repeats kept once, nulls filled,
# with the first two category levels ('unknown' where a level is missing).
FEATURE_LOG_CTES = """
feature_log AS (
  SELECT event_time, event_type, product_id,
    coalesce(category_id, 0) AS category_id,
    coalesce(category_code, 'unknown') AS category_code,
    coalesce(brand, 'unknown') AS brand, price, user_id,
    coalesce(user_session, 'unknown_session') AS user_session,
    coalesce(string_split(coalesce(category_code, 'unknown'), '.')[1], 'unknown') AS level1,
    coalesce(string_split(coalesce(category_code, 'unknown'), '.')[2], 'unknown') AS level2
  FROM (SELECT DISTINCT * FROM parsed_events WHERE event_time IS NOT NULL)
)"""


def with_ctes(*ctes: str, body: str) -> str:
    """Join CTE texts and a final SELECT into one statement."""
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n" + body

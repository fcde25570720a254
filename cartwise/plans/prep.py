"""Jobs that build the model input table and fit its preparation steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.operators import features as FE
from cartwise.operators import prep as P
from cartwise.plans.features import (
    ACTIVITY_CTES,
    CATEGORY_CTES,
    SESSION_FEATURE_CTES,
    feature_log_of,
    stored_feature_log,
)
from cartwise.plans.inputs import materialized, stored_user_table
from cartwise.plans.sql_common import FEATURE_LOG_CTES, PARSED_EVENTS_CTE, USER_TABLE_CTES, with_ctes
from cartwise.schema import BASELINE_FEATURES, EVENT_FEATURES, SELECTION_CANDIDATES
from cartwise.session import output_dir
from cartwise.sources.tables import write_table

MODEL_INPUT_COLUMNS = ["user_id", "split", "purchased", *BASELINE_FEATURES, *EVENT_FEATURES, "top_category"]
NUMERIC_FEATURES = [*BASELINE_FEATURES, *EVENT_FEATURES]
CAPPED_COLUMNS = ["price_std", "std_price", "median_price"]
LONG_MODEL_COLUMNS = {"total_views", "total_carts", "active_days", "num_categories", "num_products",
                      "num_sessions", "max_session_len", "max_repeat_view", "max_l2_category_count"}
INT_MODEL_COLUMNS = {"has_carted", "high_activity", "multi_category"}


def _feature_tables(spark: SparkSession, data_dir: str):
    fl = stored_feature_log(spark, data_dir)
    base, keys = materialized(FE.user_base(fl)), materialized(FE.user_key_stats(fl))
    return (FE.activity_features(fl, base, keys), FE.session_features(fl, base, keys),
            FE.category_features(fl, base, keys))


def user_feature_table(spark: SparkSession, data_dir: str, u: DataFrame | None = None) -> DataFrame:
    """The user table left-joined with the activity, session and category features."""
    u = u if u is not None else stored_user_table(spark, data_dir)
    act, ses, cat = _feature_tables(spark, data_dir)
    feats = act.join(ses, "user_id", "full_outer").join(cat.drop("avg_price", "max_price", "min_price"),
                                                         "user_id", "full_outer")
    feats = feats.drop("num_products", "num_categories", "total_events")
    return u.join(feats, "user_id", "left")


def model_input_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table every model reads: key, split, label, 30 numeric features and top_category."""
    u = stored_user_table(spark, data_dir)
    joined = user_feature_table(spark, data_dir, u)
    split = P.stratified_split(u)
    out = joined.join(split.select("user_id", "split"), "user_id", "inner")
    cols = []
    for c in MODEL_INPUT_COLUMNS:
        if c in ("user_id", "split"):
            cols.append(F.col(c))
        elif c == "top_category":
            cols.append(F.coalesce(F.col(c), F.lit("unknown")).alias(c))
        elif c in LONG_MODEL_COLUMNS:
            cols.append(F.coalesce(F.col(c).cast("bigint"), F.lit(0).cast("bigint")).alias(c))
        elif c in INT_MODEL_COLUMNS or c == "purchased":
            cols.append(F.coalesce(F.col(c).cast("int"), F.lit(0)).alias(c))
        else:
            cols.append(F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c))
    return out.select(*cols)


def build_model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join user table and features, drop leaks, add the split, and write the model input."""
    path = output_dir(spark, data_dir, "model_input")
    write_table(model_input_of(spark, data_dir), path)
    return spark.read.parquet(path)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded (42), stratified 80/20 split of the user table's users."""
    return P.stratified_split(stored_user_table(spark, data_dir))


def impute_top_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's known top category, else the one most training users have."""
    split = P.stratified_split(stored_user_table(spark, data_dir)).select("user_id", "split")
    users = materialized(split.join(FE.known_categories(feature_log_of(spark, data_dir)), "user_id", "left"))
    modes = P.fit_modes(users.where(F.col("split") == P.TRAIN), ["top_category"])
    filled = P.impute_mode(users.withColumn("known", F.col("top_category").isNotNull()), modes)
    return filled.select("user_id", "split", "top_category",
                         (~F.col("known") & F.col("top_category").isNotNull()).cast("int").alias("imputed"))


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, feature count and positive rate per side of the split."""
    mi = model_input_of(spark, data_dir)
    return P.split_summary(mi, len(MODEL_INPUT_COLUMNS) - 3)


def train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialized(model_input_of(spark, data_dir).filter(F.col("split") == P.TRAIN))


def _capping_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    fl = stored_feature_log(spark, data_dir)
    cat = FE.category_features(fl).select("user_id", "std_price", "median_price")
    u = stored_user_table(spark, data_dir)
    split = P.stratified_split(u).select("user_id", "split")
    return materialized(u.select("user_id", "price_std").join(cat, "user_id", "left").join(split, "user_id", "inner"))


def winsorize_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training 1st/99th percentile caps of the price-spread columns and the values they clip."""
    df = _capping_frame(spark, data_dir)
    caps = P.fit_caps(df.filter(F.col("split") == P.TRAIN), CAPPED_COLUMNS)
    rows = []
    for c in CAPPED_COLUMNS:
        lo, hi = caps.bounds[c]
        out = (F.col(c) < F.lit(lo)) | (F.col(c) > F.lit(hi))
        rows.append(F.struct(F.lit(c).alias("column_name"), F.lit(lo).cast("double").alias("lower"),
                             F.lit(hi).cast("double").alias("upper"),
                             F.count_if(out & (F.col("split") == P.TRAIN)).alias("train_clipped"),
                             F.count_if(out & (F.col("split") == P.TEST)).alias("test_clipped")))
    return df.agg(F.array(*rows).alias("_r")).select(F.inline("_r"))


def scaling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training medians, means and population-std scales of the 30 numeric features."""
    sc = P.fit_scaling(train_rows(spark, data_dir), NUMERIC_FEATURES)
    rows = [(c, *sc.stats[c]) for c in NUMERIC_FEATURES]
    return spark.createDataFrame(rows, "column_name string, median double, mean double, scale double")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced and positive-class weights from the training rows."""
    return P.class_weights(train_rows(spark, data_dir))


def selection_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training users with the 34 candidates, price spreads capped at the training bounds."""
    u = stored_user_table(spark, data_dir)
    joined = user_feature_table(spark, data_dir, u)
    split = P.stratified_split(u).select("user_id", "split")
    df = joined.join(split, "user_id", "inner")
    train = df.filter(F.col("split") == P.TRAIN).select("user_id", "purchased", *SELECTION_CANDIDATES)
    train = materialized(train.fillna(0.0, subset=[c for c in SELECTION_CANDIDATES]))
    caps = P.fit_caps(train, CAPPED_COLUMNS)
    return caps.transform(train)


def prune_correlated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates dropped for correlating above 0.95 with an earlier candidate (training users)."""
    return P.prune_correlated(selection_frame(spark, data_dir), SELECTION_CANDIDATES)


def one_hot_top_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot top category with the training vocabulary (code-point order)."""
    mi = materialized(model_input_of(spark, data_dir))
    vocab = P.fit_vocabulary(mi.filter(F.col("split") == P.TRAIN), "top_category")
    return P.one_hot(mi.select("user_id", "split", "top_category"), "top_category", vocab)


def ordinal_encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal codes of the top category fitted on training rows; unseen is -1."""
    mi = materialized(model_input_of(spark, data_dir).select(
        "user_id", "split", F.coalesce(F.col("top_category"), F.lit("unknown")).alias("top_category")))
    vocab = P.fit_vocabulary(mi.filter(F.col("split") == P.TRAIN), "top_category")
    return P.ordinal_encode(mi, "top_category", vocab).select("user_id", "split", "top_category", "code")


def vocab_encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embedding vocabulary codes in first-seen training order; unseen is 0."""
    mi = materialized(model_input_of(spark, data_dir).select("user_id", "split", "top_category"))
    vocab = P.first_seen_vocabulary(mi.filter(F.col("split") == P.TRAIN), "top_category")
    return P.vocab_encode(mi, "top_category", vocab).select("user_id", "split", "top_category", "code",
                                                            "cardinality")


def preprocess_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One double array per user: imputed, standardised numerics then the one-hot top category."""
    mi = materialized(model_input_of(spark, data_dir))
    train = mi.filter(F.col("split") == P.TRAIN)
    sc = P.fit_scaling(train, NUMERIC_FEATURES)
    vocab = P.fit_vocabulary(train, "top_category")
    encoded = P.one_hot(mi, "top_category", vocab)
    return P.assemble(encoded, sc, NUMERIC_FEATURES, "one_hot").select("user_id", "split", "purchased", "features")


# ---------------------------------------------------------------- reference SQL

SPLIT_CTE = """
split AS (
  SELECT user_id, purchased,
    CASE WHEN row_number() OVER (PARTITION BY purchased ORDER BY
              ('0x' || substr(md5('42:' || user_id::VARCHAR), 1, 15))::BIGINT, user_id)
              <= floor(0.2 * count(*) OVER (PARTITION BY purchased) + 0.5)
         THEN 'test' ELSE 'train' END AS split
  FROM user_table
)"""

CATEGORY_FEATURE_CTE = """
category_features AS (
  SELECT p.user_id, coalesce(top_category, 'unknown') AS top_category, coalesce(entropy, 0)::DOUBLE AS entropy,
    coalesce(l2.a, 0)::DOUBLE AS avg_l2_category_count, coalesce(l2.m, 0)::BIGINT AS max_l2_category_count,
    zr::DOUBLE AS zero_price_ratio, ur::DOUBLE AS unknown_category_ratio,
    coalesce(sp, 0)::DOUBLE AS std_price, coalesce(mp, 0)::DOUBLE AS median_price
  FROM price_stats p LEFT JOIN l1_stats USING (user_id) LEFT JOIN l2_stats l2 USING (user_id)
)"""

ACTIVITY_FEATURE_CTE = """
activity_features AS (
  SELECT a.user_id, num_sessions::BIGINT AS num_sessions, active_duration::DOUBLE AS active_duration,
    coalesce(mean_d, 0)::DOUBLE AS mean_delta_time, coalesce(std_d, 0)::DOUBLE AS std_delta_time,
    coalesce(med_d, 0)::DOUBLE AS median_delta_time, cart / (view + 0.000001) AS view_to_cart_rate,
    remove_from_cart / (view + 0.000001) AS remove_to_view_rate, remove_from_cart::BIGINT AS remove_from_cart
  FROM activity a LEFT JOIN gap_stats g USING (user_id)
)"""

MODEL_INPUT_CTE = """
model_input AS (
  SELECT u.user_id, s.split, u.purchased, u.total_views, u.total_carts, u.active_days, u.num_categories,
    u.num_products, u.avg_price, u.price_std, u.min_price, u.avg_hour, u.hour_std, u.has_carted, u.high_activity,
    u.multi_category,
    coalesce(a.num_sessions, 0)::BIGINT AS num_sessions, coalesce(a.active_duration, 0)::DOUBLE AS active_duration,
    coalesce(a.mean_delta_time, 0)::DOUBLE AS mean_delta_time, coalesce(a.std_delta_time, 0)::DOUBLE AS std_delta_time,
    coalesce(a.median_delta_time, 0)::DOUBLE AS median_delta_time,
    coalesce(f.avg_session_len, 0)::DOUBLE AS avg_session_len, coalesce(f.max_session_len, 0)::BIGINT AS max_session_len,
    coalesce(f.std_session_len, 0)::DOUBLE AS std_session_len,
    coalesce(a.view_to_cart_rate, 0)::DOUBLE AS view_to_cart_rate, coalesce(c.entropy, 0)::DOUBLE AS entropy,
    coalesce(f.avg_repeat_view, 0)::DOUBLE AS avg_repeat_view, coalesce(f.max_repeat_view, 0)::BIGINT AS max_repeat_view,
    coalesce(f.median_repeat_view, 0)::DOUBLE AS median_repeat_view,
    coalesce(c.avg_l2_category_count, 0)::DOUBLE AS avg_l2_category_count,
    coalesce(c.max_l2_category_count, 0)::BIGINT AS max_l2_category_count,
    coalesce(c.zero_price_ratio, 0)::DOUBLE AS zero_price_ratio,
    coalesce(c.unknown_category_ratio, 0)::DOUBLE AS unknown_category_ratio,
    coalesce(c.top_category, 'unknown') AS top_category
  FROM user_table u JOIN split s USING (user_id) LEFT JOIN activity_features a USING (user_id)
  LEFT JOIN session_features f USING (user_id) LEFT JOIN category_features c USING (user_id)
)"""

ALL_MODEL_CTES = (PARSED_EVENTS_CTE, USER_TABLE_CTES, FEATURE_LOG_CTES, ACTIVITY_CTES, SESSION_FEATURE_CTES,
                  CATEGORY_CTES, SPLIT_CTE, CATEGORY_FEATURE_CTE, ACTIVITY_FEATURE_CTE, MODEL_INPUT_CTE)

STRATIFIED_SPLIT_SQL = with_ctes(PARSED_EVENTS_CTE, USER_TABLE_CTES, SPLIT_CTE, body="SELECT * FROM split")

BUILD_MODEL_INPUT_SQL = with_ctes(*ALL_MODEL_CTES, body="SELECT * FROM model_input")

SPLIT_SUMMARY_SQL = with_ctes(*ALL_MODEL_CTES, body="""
SELECT split, count(*)::BIGINT AS rows, 31::INT AS features, avg(purchased::DOUBLE) AS positive_rate
FROM model_input GROUP BY split""")

CLASS_WEIGHTS_SQL = with_ctes(*ALL_MODEL_CTES, """
t AS (SELECT purchased, count(*) AS n FROM model_input WHERE split = 'train' GROUP BY purchased)""", body="""
SELECT purchased, n::BIGINT AS train_rows, (SELECT sum(n) FROM t) / (2 * n) AS balanced_weight,
  coalesce((SELECT sum(n) FROM t WHERE purchased = 0), 0) / greatest(coalesce((SELECT sum(n) FROM t WHERE purchased = 1), 0), 1)
    AS scale_pos_weight
FROM t""")

SCALING_STATS_SQL = with_ctes(*ALL_MODEL_CTES, "long AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c}::DOUBLE AS value FROM model_input WHERE split = 'train'"
    for c in NUMERIC_FEATURES) + ")", body="""
SELECT column_name, median, mean, CASE WHEN sd = 0 OR sd IS NULL THEN 1.0 ELSE sd END AS scale FROM (
  SELECT column_name, quantile_cont(value, 0.5) AS median, avg(value) AS mean, stddev_pop(value) AS sd
  FROM long GROUP BY column_name)""")

WINSORIZE_BOUNDS_SQL = with_ctes(*ALL_MODEL_CTES, """
cap AS (
  SELECT u.user_id, s.split, u.price_std, c.std_price, c.median_price
  FROM user_table u JOIN split s USING (user_id) LEFT JOIN category_features c USING (user_id)
),
long AS (
  SELECT split, 'price_std' AS column_name, price_std AS value FROM cap
  UNION ALL SELECT split, 'std_price', std_price FROM cap
  UNION ALL SELECT split, 'median_price', median_price FROM cap
),
b AS (
  SELECT column_name, quantile_cont(value, 0.01) AS lower, quantile_cont(value, 0.99) AS upper
  FROM long WHERE split = 'train' GROUP BY column_name
)""", body="""
SELECT column_name, any_value(lower) AS lower, any_value(upper) AS upper,
  count(*) FILTER (WHERE split = 'train' AND (value < lower OR value > upper))::BIGINT AS train_clipped,
  count(*) FILTER (WHERE split = 'test' AND (value < lower OR value > upper))::BIGINT AS test_clipped
FROM long JOIN b USING (column_name) GROUP BY column_name""")

ONE_HOT_TOP_CATEGORY_SQL = with_ctes(*ALL_MODEL_CTES, """
vocab AS (SELECT list(DISTINCT top_category ORDER BY top_category) AS v FROM model_input WHERE split = 'train')""",
                                     body="""
SELECT user_id, split, top_category, list_transform(v, lambda x: (x = top_category)::INT) AS one_hot
FROM model_input, vocab""")

ORDINAL_ENCODE_CATEGORIES_SQL = with_ctes(*ALL_MODEL_CTES, """
vocab AS (
  SELECT top_category, (row_number() OVER (ORDER BY top_category) - 1)::INT AS code
  FROM (SELECT DISTINCT top_category FROM model_input WHERE split = 'train')
)""", body="""
SELECT m.user_id, m.split, m.top_category, coalesce(v.code, -1)::INT AS code
FROM model_input m LEFT JOIN vocab v USING (top_category)""")

VOCAB_ENCODE_CATEGORIES_SQL = with_ctes(*ALL_MODEL_CTES, """
vocab AS (
  SELECT top_category, row_number() OVER (ORDER BY first_user, top_category)::INT AS code
  FROM (SELECT top_category, min(user_id) AS first_user FROM model_input WHERE split = 'train' GROUP BY 1)
)""", body="""
SELECT m.user_id, m.split, m.top_category, coalesce(v.code, 0)::INT AS code,
  ((SELECT count(*) FROM vocab) + 1)::INT AS cardinality
FROM model_input m LEFT JOIN vocab v USING (top_category)""")

IMPUTE_TOP_CATEGORY_SQL = with_ctes(
    f"split AS (SELECT user_id, split FROM ({STRATIFIED_SPLIT_SQL}))", PARSED_EVENTS_CTE, FEATURE_LOG_CTES, """
counts AS (SELECT user_id, level1, count(*) AS n FROM feature_log WHERE level1 <> 'unknown' GROUP BY ALL),
users AS (
  SELECT user_id, split, (SELECT arg_min(level1, (-n, level1)) FROM counts c WHERE c.user_id = s.user_id) AS known FROM split s
),
fill AS (SELECT known FROM users WHERE split = 'train' AND known IS NOT NULL GROUP BY known ORDER BY count(*) DESC, known LIMIT 1)""", body="""
SELECT user_id, split, coalesce(known, (SELECT known FROM fill)) AS top_category,
  (known IS NULL AND (SELECT known FROM fill) IS NOT NULL)::INT AS imputed FROM users""")

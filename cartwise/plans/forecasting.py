"""Jobs that look ahead: the forecasting table, a forecast of buyers, and October's model on November's users."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.models import spark_ml as ML
from cartwise.models.store import fitted_dir, load_or_fit_pipeline
from cartwise.operators import prep as P
from cartwise.operators.users import forecast_input, user_table_from_typed
from cartwise.plans.cleaning import ingest_event_export
from cartwise.plans.modeling import linear_model
from cartwise.plans.sql_common import PARSED_EVENTS_CTE, USER_TABLE_CTES, with_ctes
from cartwise.session import output_dir
from cartwise.sources.tables import read_event_log, write_table

CUTOFF = datetime(2023, 10, 25, tzinfo=timezone.utc)

# Counts of a user's past; their logarithms keep a crawler's millions of views from setting the scale.
HISTORY = ["total_views", "total_carts", "total_purchases", "active_days", "num_categories", "num_products"]

# Reference SQL: the user table over rows before the cutoff, with the purchases of the week after it.
FORECAST_INPUT_SQL = with_ctes(
    PARSED_EVENTS_CTE.replace("parsed_events", "all_events"),
    "parsed_events AS (SELECT * FROM all_events WHERE event_time < TIMESTAMP '2023-10-25')", USER_TABLE_CTES, body="""
SELECT *, (user_id IN (
  SELECT user_id FROM all_events WHERE event_type = 'purchase' AND product_id IS NOT NULL AND price IS NOT NULL
    AND event_time >= TIMESTAMP '2023-10-25' AND event_time < TIMESTAMP '2023-11-01'))::INT AS purchased_next
FROM user_table""")


def build_forecast_input(spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF) -> DataFrame:
    """What each user did before the cutoff and whether they bought in the week after it; replaces earlier output."""
    path = output_dir(spark, data_dir, f"forecast_input/{cutoff:%Y%m%dT%H%M%S}")
    write_table(forecast_input(read_event_log(spark, data_dir), cutoff), path)
    return spark.read.parquet(path)


def forecast_purchases(spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF, force: bool = False) -> DataFrame:
    """Test users' probability of a purchase in the week after the cutoff, from what they did before it.

    The saved model is fitted anew if the event log changed or ``force`` asks for it.
    """
    users = build_forecast_input(spark, data_dir, cutoff)
    split = P.stratified_split(users, "purchased_next")
    history = users.select("user_id", *(F.log1p(c).alias(c) for c in HISTORY)).join(split, "user_id").checkpoint()

    def fit():
        train = history.where(F.col("split") == P.TRAIN)
        return ML.fit_logistic(train, HISTORY, P.fit_scaling(train, HISTORY), "purchased_next")

    name = f"forecast_{cutoff:%Y%m%dT%H%M%S}"
    model = load_or_fit_pipeline(fitted_dir(spark, data_dir, f"models/{name}"), fit, force)
    scored = ML.probability_scores(model, history.where(F.col("split") == P.TEST))
    path = output_dir(spark, data_dir, f"predictions/{name}")
    write_table(scored.select("user_id", F.col("purchased_next").alias("actual"), "pred_score",
                              (F.col("pred_score") >= 0.5).cast("int").alias("pred_label")), path)
    return spark.read.parquet(path)


def november_user_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user table over the good rows of the November export alone."""
    return user_table_from_typed(ingest_event_export(spark, data_dir))


def score_november_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase scores of November's users by the saved October model, which holds its own standardisation."""
    scored = ML.linear_scores(linear_model(spark, data_dir), november_user_table(spark, data_dir))
    path = output_dir(spark, data_dir, "predictions/november_linear")
    write_table(scored.select("user_id", "pred_score", (F.col("pred_score") >= 0.5).cast("int").alias("pred_label")), path)
    return spark.read.parquet(path)

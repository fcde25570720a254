"""Common inputs of the jobs, derived from the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwise.operators.users import user_table
from cartwise.sources.tables import read_event_log


def user_table_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user table over the raw event log in ``data_dir`` (lazy)."""
    return user_table(read_event_log(spark, data_dir))


def materialized(df: DataFrame) -> DataFrame:
    """``df`` checkpointed to the shared checkpoint folder.

    Operators that make several passes (sketch bounds, order statistics,
    fitted statistics, then the result) would otherwise recompute the whole
    upstream plan from the raw log on every pass; the checkpoint runs it once
    and survives the loss of an executor.
    """
    return df.checkpoint(eager=True)


def stored_user_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user table computed once and checkpointed, for multi-pass jobs."""
    return materialized(user_table_of(spark, data_dir))

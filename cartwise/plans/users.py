"""Jobs that build and maintain the user table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwise.plans.inputs import user_table_of
from cartwise.plans.sql_common import PARSED_EVENTS_CTE, USER_TABLE_CTES, with_ctes
from cartwise.session import output_dir
from cartwise.sources.tables import write_table

# Reference SQL: the 20-column user table.
USER_TABLE_SQL = with_ctes(PARSED_EVENTS_CTE, USER_TABLE_CTES, body="SELECT * FROM user_table")


def build_user_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the raw event log into the user table and write it as Parquet.

    The write replaces earlier output; the table is a deterministic function
    of the log, so a rerun after a stop writes the same rows.
    """
    path = output_dir(spark, data_dir, "user_table")
    write_table(user_table_of(spark, data_dir), path)
    return spark.read.parquet(path)


def user_table_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user table over ``data_dir`` without writing it."""
    return user_table_of(spark, data_dir)

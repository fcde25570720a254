"""Table readers and writers.

Every reader applies a fixed schema. Parquet scans keep Catalyst's column
pruning and filter pushdown; nothing here triggers a job.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.schema import (
    EVENT_DELIVERY_SCHEMA,
    EXPORT_LINE_SCHEMA,
    MODEL_RUNS_SCHEMA,
    RAW_EVENT_SCHEMA,
    SCORED_USERS_SCHEMA,
)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` stored as one Parquet dataset in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def files_version(spark: SparkSession, path: str) -> str:
    """A digest that changes when a file at or below ``path`` is added, removed or written anew.

    It covers names, sizes and times of change; no file is opened.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    state = F.xxhash64("path", "length", "modificationTime").cast("decimal(20,0)")
    return hashlib.sha1(repr(tuple(files.agg(F.count("*"), F.sum(state)).first())).encode()).hexdigest()[:12]


def read_parquet(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """CSV files with a header line, plain or gzipped, read with a fixed schema.

    An empty field is null and a quoted empty one an empty text; quotes are
    doubled inside quoted fields, which may hold line breaks. A gzipped file
    cannot be split, so each is one task: large exports should come in many.
    """
    # Unless another text stands for null, the reader takes quoted empty fields for null too.
    return (spark.read.schema(schema).option("header", True).option("multiLine", True).option("escape", '"').option("nullValue", "\0")
            .option("enforceSchema", False).csv(path))


def read_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table at ``path`` by its name: ``.csv`` or ``.csv.gz`` as CSV, else Parquet."""
    if path.rstrip("/").endswith((".csv", ".csv.gz")):
        return read_csv(spark, path, schema)
    return read_parquet(spark, path, schema)


def write_table(df: DataFrame, path: str, fmt: str = "parquet",
                partition_by: list[str] | None = None) -> None:
    """Overwrite ``path`` with ``df`` (CSV with a header, or Parquet)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.parquet(path)


def read_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw event log (nine columns, event_time as text)."""
    return read_parquet(spark, table_path(data_dir, "event_log"), RAW_EVENT_SCHEMA)


def read_event_log_with_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw event log with its stored position.

    ``file_path`` and ``row_index`` come from the Parquet reader's metadata,
    so the stored order is known without relying on how Spark splits files.
    """
    return (read_event_log(spark, data_dir)
            .select("*", F.col("_metadata.file_path").alias("file_path"),
                    F.col("_metadata.row_index").alias("row_index")))


def read_event_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw events with their row and delivery numbers."""
    return read_parquet(spark, table_path(data_dir, "event_deliveries"), EVENT_DELIVERY_SCHEMA)


def read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, "export_lines"), EXPORT_LINE_SCHEMA)


def read_scored_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, "scored_users"), SCORED_USERS_SCHEMA)


def read_model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, "model_runs"), MODEL_RUNS_SCHEMA)


def export_predictions(scored: DataFrame, path: str, feature_cols: list[str] | None = None,
                       key: str = "user_id") -> None:
    """Write ``actual, pred_score, pred_label`` with the key (and features if given), replacing earlier output."""
    cols = [key, "actual", "pred_score", "pred_label", *(feature_cols or [])]
    write_table(scored.select(*cols), path)

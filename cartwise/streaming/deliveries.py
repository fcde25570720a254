"""Events that come in numbered deliveries, judged against what earlier deliveries held.

Each delivery is a file stream of its own with its own checkpoint, and
deliveries are taken by number. What must outlive a delivery, the latest
event time it held, is written beside the rows left out. Both outputs lie in
one folder per delivery and micro-batch, which a batch that runs again after
a stop overwrites, so rows are neither lost nor repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwise.functions.time import epoch_seconds, parse_event_time
from cartwise.models.store import read_saved_table
from cartwise.schema import EVENT_DELIVERY_SCHEMA
from cartwise.session import output_dir
from cartwise.sources.tables import files_version, read_event_deliveries, table_path

LATENESS_SECONDS = 3 * 86400
LATE_ROW_SCHEMA = T.StructType([
    *(EVENT_DELIVERY_SCHEMA[c] for c in ("row_id", "delivery_no", "user_id", "event_time")),
    T.StructField("reason", T.StringType()), T.StructField("lateness_seconds", T.LongType())])

# Reference SQL: rows with an invalid time, or over three days behind the latest time of earlier deliveries.
LATE_ROWS_SQL = """
WITH timed AS (
  SELECT *, CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} UTC')
                 THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') END AS t
  FROM event_deliveries
),
judged AS (
  SELECT r.*, date_diff('second', t, (SELECT max(t) FROM timed e WHERE e.delivery_no < r.delivery_no)) AS behind
  FROM timed r
)
SELECT row_id, delivery_no, user_id, event_time, CASE WHEN t IS NULL THEN 'invalid' ELSE 'late' END AS reason,
  CASE WHEN t IS NOT NULL THEN behind END::BIGINT AS lateness_seconds
FROM judged WHERE t IS NULL OR behind > 259200"""


def judge_delivery(spark: SparkSession, source: str, delivery_no: int, base: str,
                   max_files_per_trigger: int = 64) -> None:
    """Stream the files of one delivery in ``source``; write the rows that an hourly count leaves out.

    All deliveries with smaller numbers must have been judged. A delivery that
    was finished before is left as it is.
    """
    latest = read_saved_table(spark, f"{base}/latest")
    seen = latest.where(F.col("delivery_no") < delivery_no).agg(F.max("latest")).first()[0] if latest else None

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parts = {"delivery_no": F.lit(delivery_no).cast("long"), "batch_id": F.lit(batch_id).cast("long")}
        second = epoch_seconds(parse_event_time(F.col("event_time")))
        behind = F.lit(seen).cast("long") - second
        judged = batch.withColumn("reason", F.when(second.isNull(), "invalid").when(behind > LATENESS_SECONDS, "late"))
        left_out = judged.where("reason IS NOT NULL").select(
            "row_id", "user_id", "event_time", "reason", behind.alias("lateness_seconds"))
        for name, rows in (("left_out", left_out), ("latest", batch.agg(F.max(second).alias("latest")))):
            (rows.withColumns(parts).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(*parts).parquet(f"{base}/{name}"))

    events = (spark.readStream.schema(T.StructType([f for f in EVENT_DELIVERY_SCHEMA if f.name != "delivery_no"]))
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source))
    (events.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{base}/_checkpoints/{delivery_no}")
     .trigger(availableNow=True).start().awaitTermination())


def left_out_rows(spark: SparkSession, base: str) -> DataFrame:
    """The rows left out so far; none where every row of every delivery counts."""
    found = read_saved_table(spark, f"{base}/left_out")
    if found is None:
        return spark.createDataFrame([], LATE_ROW_SCHEMA)
    return found.select(*(F.col(f.name).cast(f.dataType) for f in LATE_ROW_SCHEMA))


def stream_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that the hourly counts leave out: invalid times, and rows over three days late.

    The stored table mixes all deliveries, so it is first laid out in one
    folder per delivery. Their numbers are saved once that is complete; a run
    after a stop then goes on with the same files.
    """
    version = files_version(spark, table_path(data_dir, "event_deliveries"))
    base = output_dir(spark, data_dir, f"streams/late_rows/{version}")
    numbers = read_saved_table(spark, f"{base}/numbers")
    if numbers is None:
        read_event_deliveries(spark, data_dir).write.mode("overwrite").partitionBy("delivery_no").parquet(f"{base}/landed")
        landed = spark.read.schema(EVENT_DELIVERY_SCHEMA).parquet(f"{base}/landed")
        landed.select("delivery_no").distinct().coalesce(1).write.mode("overwrite").parquet(f"{base}/numbers")
        numbers = spark.read.parquet(f"{base}/numbers")
    for row in numbers.orderBy("delivery_no").collect():
        judge_delivery(spark, f"{base}/landed/delivery_no={row['delivery_no']}", row["delivery_no"], base)
    return left_out_rows(spark, base)

"""Stored row order of a table, and checks that walk it.

The position of a row is ``(file_path, row_index)`` from the Parquet
reader's metadata, so it does not depend on how Spark splits the files.
Row numbers are ``offset(file) + row_index + 1`` with per-file offsets from
a table of one row per file.

Rows are cut into fixed blocks of consecutive row numbers. Comparisons with
the previous row, and running maxima, run as windows inside a block; a
block's first row takes its predecessor from a summary of one row per block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 1 << 20


def with_row_numbers(df: DataFrame, file_col: str = "file_path", index_col: str = "row_index",
                     out: str = "row_no") -> DataFrame:
    """Add 1-based ``row_no`` in (file, row index) order."""
    spark = df.sparkSession
    files = df.groupBy(file_col).agg(F.count("*").alias("_rows")).collect()
    offsets, total = [], 0
    for r in sorted(files, key=lambda r: r[file_col]):
        offsets.append((r[file_col], total))
        total += r["_rows"]
    off = spark.createDataFrame(offsets, f"{file_col} string, _offset bigint")
    return (df.join(F.broadcast(off), file_col, "inner")
            .withColumn(out, F.col("_offset") + F.col(index_col) + 1).drop("_offset"))


def _block(row_no: str = "row_no", block_rows: int = BLOCK_ROWS):
    return F.floor((F.col(row_no) - 1) / block_rows)


def previous_in_order(df: DataFrame, cols: list[str], partition_cols: list[str] | None = None,
                      row_no: str = "row_no", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``prev_<c>`` for each column: its value on the previous row in stored
    order (within ``partition_cols`` if given); null on the first row.

    Inside a block the previous row comes from ``lag``; the first row of a
    block takes the last row of the nearest earlier block of its partition.
    """
    parts = list(partition_cols or [])
    work = df.withColumn("_blk", _block(row_no, block_rows))
    w = Window.partitionBy(*parts, "_blk").orderBy(row_no)
    out = work.select("*", *(F.lag(c).over(w).alias(f"prev_{c}") for c in cols),
                      F.lag(row_no).over(w).alias("_prev_row"))
    last = work.groupBy(*parts, "_blk").agg(
        F.max_by(F.struct(*cols), F.col(row_no)).alias("_last"))
    wb = Window.partitionBy(*parts).orderBy("_blk")
    carry = last.select(*parts, "_blk", F.lag("_last").over(wb).alias("_carry"))
    out = out.join(carry, [*parts, "_blk"], "left")
    first_of_block = F.col("_prev_row").isNull()
    fixed = [F.when(first_of_block, F.col("_carry").getField(c)).otherwise(F.col(f"prev_{c}")).alias(f"prev_{c}")
             for c in cols]
    keep = [c for c in df.columns]
    return out.select(*keep, *fixed)


def running_max_before(df: DataFrame, value_col: str, row_no: str = "row_no",
                       block_rows: int = BLOCK_ROWS, out: str = "max_seen") -> DataFrame:
    """Add the largest ``value_col`` over all earlier rows in stored order."""
    work = df.withColumn("_blk", _block(row_no, block_rows))
    w = (Window.partitionBy("_blk").orderBy(row_no)
         .rowsBetween(Window.unboundedPreceding, -1))
    inner = work.withColumn("_in", F.max(value_col).over(w))
    per_block = work.groupBy("_blk").agg(F.max(value_col).alias("_bmax"))
    earlier = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_block.select("_blk", F.max("_bmax").over(earlier).alias("_before"))
    joined = inner.join(F.broadcast(prefix), "_blk", "left")
    best = F.greatest(F.col("_in"), F.col("_before"))
    return joined.select(*df.columns, best.alias(out))

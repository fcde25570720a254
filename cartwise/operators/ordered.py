"""Distributed running sums, ranks and exact quantiles.

A window with no partition (or partitioned by a two-valued label) puts all
rows on one task. Here the rows of each group are cut into value blocks at
approximate quantile bounds, windows run inside a (group, block), and the
totals of earlier blocks are added from a small table (groups x blocks rows,
broadcast). The results are exact; the approximate bounds only balance the
blocks, whose number grows with the rows. Bounds are computed once and
collected, so every branch of the plan assigns the same block to a row.

Exact quantiles need no order at all: rows are counted per value range, only
the ranges that hold a wanted rank are kept, and these are cut up and counted
again until single values are left.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK_ROWS = 1 << 20  # rows of a group that one task puts in order
MOST_BLOCKS = 1024
CUTS = 32  # pieces into which a range of values is cut before it is counted again
FEW_VALUES = 1 << 16  # once the wanted ranges hold no more rows than this, their values are collected
_GROUP = "_grp_all"


def _order_bounds(df: DataFrame, group_cols: list[str], order_col: str, blocks: int | None) -> DataFrame:
    """Per group, approximate quantile bounds of ``order_col`` between its blocks.

    The bounds are collected (at most groups x MOST_BLOCKS values) and
    re-created as a literal table, so the block of a row is a fixed function
    of its values.
    """
    spark = df.sparkSession
    fine = blocks or MOST_BLOCKS
    probs = [i / fine for i in range(1, fine)] or [0.5]
    sketches = (df.groupBy(*group_cols)
                .agg(F.percentile_approx(F.col(order_col).cast("double"), probs, 10000).alias("_bounds"), F.count("*").alias("_n")))
    rows = []
    for *key, bounds, n in sketches.collect():
        wanted = blocks or min(MOST_BLOCKS, n // BLOCK_ROWS + 1)
        rows.append((*key, [bounds[i * fine // wanted - 1] for i in range(1, wanted)] if bounds else []))
    schema = T.StructType([*(df.schema[c] for c in group_cols),
                           T.StructField("_bounds", T.ArrayType(T.DoubleType()))])
    return spark.createDataFrame(rows, schema)


def _with_blocks(df: DataFrame, group_cols: list[str], order_col: str, blocks: int | None,
                 descending: bool) -> DataFrame:
    bounds = _order_bounds(df, group_cols, order_col, blocks)
    x = F.col(order_col).cast("double")
    if descending:
        # Blocks numbered from the largest values down.
        block = F.size(F.filter("_bounds", lambda b: b >= x))
    else:
        block = F.size(F.filter("_bounds", lambda b: b < x))
    return (df.join(F.broadcast(bounds), group_cols, "inner")
            .withColumn("_block", block).drop("_bounds"))


def running_sums(df: DataFrame, group_cols: list[str], order_col: str, sum_cols: list[str],
                 descending: bool = False, blocks: int | None = None) -> DataFrame:
    """Add ``<c>_through`` (inclusive) and ``<c>_before`` running sums per group.

    ``(group_cols, order_col)`` must be unique (aggregate ties first). Rows
    are summed in ``order_col`` order, descending if asked.
    """
    grouped = list(group_cols)
    work = df
    if not grouped:
        work = work.withColumn(_GROUP, F.lit(0))
        grouped = [_GROUP]
    work = _with_blocks(work, grouped, order_col, blocks, descending)
    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    inner = (Window.partitionBy(*grouped, "_block").orderBy(order)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    totals = work.groupBy(*grouped, "_block").agg(*(F.sum(c).alias(f"_tot_{c}") for c in sum_cols))
    earlier = (Window.partitionBy(*grouped).orderBy("_block")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*grouped, "_block", *(
        F.coalesce(F.sum(f"_tot_{c}").over(earlier), F.lit(0)).alias(f"_off_{c}") for c in sum_cols))
    out = work.select("*", *(F.sum(c).over(inner).alias(f"_loc_{c}") for c in sum_cols))
    out = out.join(F.broadcast(offsets), [*grouped, "_block"], "inner")
    cols = []
    for c in sum_cols:
        through = F.col(f"_off_{c}") + F.col(f"_loc_{c}")
        cols += [through.alias(f"{c}_through"), (through - F.col(c)).alias(f"{c}_before")]
    out = out.select(*df.columns, *cols)
    return out


def row_ranks(df: DataFrame, group_cols: list[str], order_col: str, rank_col: str = "rank",
              descending: bool = False, blocks: int | None = None) -> DataFrame:
    """1-based row number per group in ``order_col`` order (keys must be unique)."""
    ones = df.withColumn("_one", F.lit(1).cast("bigint"))
    ranked = running_sums(ones, group_cols, order_col, ["_one"], descending, blocks)
    return ranked.withColumnRenamed("_one_through", rank_col).drop("_one", "_one_before")


def value_ranks(df: DataFrame, value_col: str, group_cols: list[str] | None = None,
                blocks: int | None = None) -> DataFrame:
    """Distinct values per group with their rank span.

    One row per (group, value): ``cnt`` rows hold it; their 0-based ranks in
    ascending order are ``first_rank .. first_rank + cnt - 1``; ``n`` is the
    group's non-null row count.
    """
    group_cols = list(group_cols or [])
    counts = (df.filter(F.col(value_col).isNotNull())
              .groupBy(*group_cols, value_col).agg(F.count("*").alias("cnt")))
    cum = running_sums(counts, group_cols, value_col, ["cnt"], blocks=blocks)
    totals = counts.groupBy(*group_cols).agg(F.sum("cnt").alias("n")) if group_cols else \
        counts.agg(F.sum("cnt").alias("n"))
    cum = cum.withColumnRenamed("cnt_before", "first_rank").drop("cnt_through")
    if group_cols:
        return cum.join(F.broadcast(totals), group_cols, "inner")
    return cum.crossJoin(F.broadcast(totals))


def _ranges(rows: DataFrame, keys: list[str], live: list[tuple]) -> DataFrame:
    """Rows that lie in a live range, with its number and the piece of it they fall into.

    ``live`` holds (group values, number, low, high, cuts). Piece 2k lies
    between two cuts, piece 2k + 1 holds rows equal to a cut.
    """
    schema = T.StructType([*(rows.schema[c] for c in keys), T.StructField("_range", T.IntegerType()), T.StructField("_low", T.DoubleType()),
                           T.StructField("_high", T.DoubleType()), T.StructField("_cuts", T.ArrayType(T.DoubleType()))])
    table = rows.sparkSession.createDataFrame([(*key, *rest) for key, *rest in live], schema)
    within = rows.join(F.broadcast(table), keys).where((F.col("_x") >= F.col("_low")) & (F.col("_x") <= F.col("_high")))
    piece = 2 * count_below(F.col("_cuts"), F.col("_x")) + F.array_contains("_cuts", F.col("_x")).cast("int")
    return within.select(*keys, "_range", piece.alias("_piece"), "_x")


def select_ranks(rows: DataFrame, keys: list[str], wanted) -> tuple[dict[tuple, int], dict[tuple, float]]:
    """The values at certain ranks of each group, found by repeated counting.

    ``rows`` has the ``keys`` and a double ``_x``, none null; ``wanted`` gives
    the 0-based ranks to find in a group of n rows. Returns the size of each
    group, and the value for each (group, rank). Every pass counts in all
    tasks that read the rows; only counts of ranges reach the driver.
    """
    cuts = F.percentile_approx("_x", [i / CUTS for i in range(1, CUTS)], 1000)
    measures = [F.count("*").alias("n"), F.min("_x").alias("low"), F.max("_x").alias("high"), cuts.alias("cuts")]
    found: dict[tuple, float] = {}
    pieces = [(tuple(r[k] for k in keys), 0, r) for r in rows.groupBy(*keys).agg(*measures).collect()]
    sizes = {key: r["n"] for key, _, r in pieces}
    ranks = {key: sorted(set(wanted(n))) for key, n in sizes.items()}
    while True:
        live, starts = [], []
        for key, start, r in pieces:
            inside = [k for k in ranks[key] if start <= k < start + r["n"]]
            if inside and (r["low"] == r["high"] or r["low"] != r["low"]):
                found |= {(key, k): r["low"] for k in inside}
            elif inside:
                live.append((key, len(live), r["low"], r["high"], list(set(r["cuts"]))))
                starts.append((start, r["n"]))
        if not live:
            return sizes, found
        within = _ranges(rows, keys, live)
        if sum(n for _, n in starts) <= FEW_VALUES:
            counted = within.groupBy("_range", "_x").agg(F.count("*").alias("n"), F.first("_x").alias("low"), F.first("_x").alias("high"))
        else:
            counted = within.groupBy("_range", "_piece").agg(*measures)
        pieces, at = [], [start for start, _ in starts]
        for r in counted.orderBy("_range", "low").collect():
            pieces.append((live[r["_range"]][0], at[r["_range"]], r))
            at[r["_range"]] += r["n"]


def exact_quantiles(df: DataFrame, value_col: str, probs: list[float],
                    group_cols: list[str] | None = None) -> DataFrame:
    """Linearly interpolated quantiles, one row per (group, prob).

    Same values as pandas ``quantile`` and Spark ``percentile``; null values
    and null groups are ignored. Columns: group columns, ``q_index``,
    ``prob``, ``value``, ``n``.
    """
    keys = list(group_cols or [])
    rows = df.select(*keys, F.lit(0).alias(_GROUP), F.col(value_col).cast("double").alias("_x")).where(
        reduce(Column.__and__, [F.col(c).isNotNull() for c in [*keys, "_x"]]))
    grouped = keys or [_GROUP]

    def places(n: int) -> list[int]:
        return [f((n - 1) * p) for p in probs for f in (math.floor, math.ceil)]

    sizes, found = select_ranks(rows, grouped, places)
    out = []
    for key, n in sizes.items():
        for i, p in enumerate(probs):
            place = (n - 1) * p
            low, high = found[key, math.floor(place)], found[key, math.ceil(place)]
            share = place - math.floor(place)
            out.append((*(key if keys else ()), i, float(p), low if share == 0 else low + (high - low) * share, n))
    schema = T.StructType([*(df.schema[c] for c in keys), T.StructField("q_index", T.IntegerType()), T.StructField("prob", T.DoubleType()),
                           T.StructField("value", T.DoubleType()), T.StructField("n", T.LongType())])
    return df.sparkSession.createDataFrame(out, schema)


def count_below(bounds: Column, x: Column) -> Column:
    """Number of array elements strictly below ``x`` (right-closed binning)."""
    return F.size(F.filter(bounds, lambda b: b < x))

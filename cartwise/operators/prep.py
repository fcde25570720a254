"""Splitting and feature preparation.

Every fitted statistic is computed on the training rows only and then
applied to all rows. Fitted state (quantile caps, medians, means, scales,
vocabularies) is small and is collected to the driver; the transforms are
plain column expressions, so applying them stays inside code generation.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.functions.arith import clip
from cartwise.functions.keys import seeded_hash
from cartwise.operators.ordered import exact_quantiles
from cartwise.schema import LABEL_DERIVED_USER_COLUMNS

TRAIN, TEST = "train", "test"


def stratified_split(u: DataFrame, label: str = "purchased", key: str = "user_id", test_size: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """Seeded, stratified split: per class of n rows, the round(test_size * n) rows with
    the smallest (h(key), key) are ``test``.

    The cut-off key of each class is an order statistic found by counting,
    so no task holds a whole class. Fails when the label is missing.
    """
    if label not in u.columns:
        raise ValueError(f"label column {label!r} is missing")
    from cartwise.operators.analysis import kth_by_composite

    keyed = u.select(key, label, seeded_hash(F.col(key), seed).alias("_h"))
    sizes = keyed.groupBy(label).agg(F.count("*").alias("_n")).collect()
    spark = u.sparkSession
    share = Fraction(test_size).limit_denominator(1_000_000)
    ks = []
    for r in sizes:
        k = math.floor(share * r["_n"] + Fraction(1, 2))
        if k > 0:
            ks.append((r[label], 1, k))
    if ks:
        k_df = spark.createDataFrame(ks, f"{label} int, k_id int, k bigint")
        cut = kth_by_composite(keyed, [label], "_h", key, k_df).select(
            label, F.col("_h").alias("_ch"), F.col(key).alias("_ck"))
        with_cut = keyed.join(F.broadcast(cut), label, "left")
    else:
        with_cut = keyed.withColumn("_ch", F.lit(None).cast("bigint")).withColumn("_ck", F.lit(None).cast("bigint"))
    is_test = F.coalesce((F.col("_h") < F.col("_ch")) | ((F.col("_h") == F.col("_ch")) & (F.col(key) <= F.col("_ck"))),
                         F.lit(False))
    return with_cut.select(key, F.col(label).cast("int").alias(label),
                           F.when(is_test, TEST).otherwise(TRAIN).alias("split"))


def split_summary(df: DataFrame, feature_count: int, label: str = "purchased") -> DataFrame:
    """Rows, feature count and positive rate per split."""
    return df.groupBy("split").agg(F.count("*").alias("rows"), F.lit(feature_count).cast("int").alias("features"),
                                   F.avg(F.col(label).cast("double")).alias("positive_rate"))


def uses_purchases(column: str) -> bool:
    """Whether a feature is computed from purchase rows, which its name then says."""
    return "purchase" in column or "conversion" in column


def assert_no_leaks(columns: list[str]) -> None:
    """Raise when any column that restates the label is still among ``columns``."""
    leaks = [c for c in columns if uses_purchases(c) or c in LABEL_DERIVED_USER_COLUMNS]
    if leaks:
        raise ValueError(f"leaky columns among the features: {leaks}")


@dataclass
class Caps:
    """Fitted winsorising bounds per column."""
    bounds: dict[str, tuple[float, float]]

    def transform(self, df: DataFrame) -> DataFrame:
        out = df
        for c, (lo, hi) in self.bounds.items():
            out = out.withColumn(c, clip(F.col(c), lo, hi))
        return out


def fit_caps(train: DataFrame, cols: list[str], lower_q: float = 0.01, upper_q: float = 0.99) -> Caps:
    """Quantile caps fitted on training rows."""
    missing = [c for c in cols if c not in train.columns]
    if missing:
        raise ValueError(f"unknown columns to cap: {missing}")
    long = train.select(F.inline(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double")
                                                    .alias("value")) for c in cols))))
    q = exact_quantiles(long, "value", [lower_q, upper_q], ["column_name"]).collect()
    b: dict[str, list] = {c: [None, None] for c in cols}
    for r in q:
        b[r["column_name"]][r["q_index"]] = r["value"]
    return Caps({c: (v[0], v[1]) for c, v in b.items()})


@dataclass
class Scaling:
    """Fitted medians, means and scales per numeric column."""
    stats: dict[str, tuple[float, float, float]]

    def column(self, c: str) -> Column:
        med, mean, scale = self.stats[c]
        return (F.coalesce(F.col(c).cast("double"), F.lit(med)) - F.lit(mean)) / F.lit(scale)

    def transform(self, df: DataFrame, cols: list[str] | None = None) -> DataFrame:
        cols = cols or list(self.stats)
        return df.select(*(self.column(c).alias(c) if c in cols else F.col(c) for c in df.columns))


def fit_scaling(train: DataFrame, cols: list[str], ddof: int = 0, impute: bool = True) -> Scaling:
    """Median imputation then z-scores, fitted on training rows.

    ``ddof`` 0 uses the population std, 1 the sample std; a zero std scales
    by 1. With ``impute`` False nulls are left for the caller (mean and std
    then skip them).
    """
    spark = train.sparkSession
    long = train.select(F.inline(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double")
                                                    .alias("value")) for c in cols))))
    meds = {c: 0.0 for c in cols}
    if impute:
        for r in exact_quantiles(long, "value", [0.5], ["column_name"]).collect():
            meds[r["column_name"]] = r["value"]
    med_df = spark.createDataFrame([(c, float(v) if v is not None else None) for c, v in meds.items()],
                                   "column_name string, med double")
    filled = long.join(F.broadcast(med_df), "column_name", "inner")
    v = F.coalesce(F.col("value"), F.col("med")) if impute else F.col("value")
    std = F.stddev_pop(v) if ddof == 0 else F.stddev_samp(v)
    rows = filled.groupBy("column_name").agg(F.avg(v).alias("mean"), std.alias("std")).collect()
    stats = {}
    for r in rows:
        s = r["std"]
        scale = 1.0 if s is None or s == 0 or (isinstance(s, float) and math.isnan(s)) else s
        stats[r["column_name"]] = (meds[r["column_name"]], r["mean"] if r["mean"] is not None else 0.0, scale)
    return Scaling({c: stats[c] for c in cols if c in stats})


def fit_modes(train: DataFrame, cols: list[str]) -> dict[str, str | None]:
    """Most frequent training value per categorical column, smallest on ties."""
    row = train.agg(*(F.mode(c, deterministic=True).alias(c) for c in cols)).collect()[0]
    return {c: row[c] for c in cols}


def impute_mode(df: DataFrame, modes: dict[str, str | None]) -> DataFrame:
    """Categorical nulls become the fitted training mode."""
    out = df
    for c, v in modes.items():
        if v is not None:
            out = out.withColumn(c, F.coalesce(F.col(c), F.lit(v)))
    return out


def class_weights(train: DataFrame, label: str = "purchased") -> DataFrame:
    """Balanced weights n / (2 n_c) and the positive weight n_0 / max(n_1, 1)."""
    counts = train.groupBy(label).agg(F.count("*").alias("train_rows"))
    tot = counts.agg(F.sum("train_rows").alias("_n"),
                     F.sum(F.when(F.col(label) == 0, F.col("train_rows")).otherwise(0)).alias("_n0"),
                     F.sum(F.when(F.col(label) == 1, F.col("train_rows")).otherwise(0)).alias("_n1"))
    return counts.crossJoin(F.broadcast(tot)).select(
        F.col(label).cast("int").alias(label), "train_rows",
        (F.col("_n") / (2 * F.col("train_rows"))).alias("balanced_weight"),
        (F.col("_n0") / F.greatest(F.col("_n1"), F.lit(1))).alias("scale_pos_weight"))


def weight_column(train: DataFrame, mode: str = "balanced", label: str = "purchased") -> Column:
    """A row-weight expression from the training class counts (collected, two numbers)."""
    counts = {r[label]: r["n"] for r in train.groupBy(label).agg(F.count("*").alias("n")).collect()}
    n0, n1 = counts.get(0, 0), counts.get(1, 0)
    n = n0 + n1
    if mode == "balanced":
        w0 = n / (2 * n0) if n0 else 0.0
        w1 = n / (2 * n1) if n1 else 0.0
    else:
        w0, w1 = 1.0, n0 / max(n1, 1)
    return F.when(F.col(label) == 1, F.lit(float(w1))).otherwise(F.lit(float(w0)))


def pair_correlations(train: DataFrame, cols: list[str]) -> dict[tuple[str, str], float | None]:
    """Pearson r for every pair of columns from one distributed Gram-matrix pass.

    Sums of x, x^2 and x*y for all pairs aggregate map-side; only the p x p
    moments reach the driver. r is None when either column is constant.
    """
    xs = [F.col(c).cast("double") for c in cols]
    # Shift each column by its mean first so the products do not lose precision.
    means = train.agg(*(F.avg(x).alias(f"_m{i}") for i, x in enumerate(xs))).collect()[0]
    centred = train.select(*((F.col(c).cast("double") - F.lit(means[f"_m{i}"] or 0.0)).alias(c)
                             for i, c in enumerate(cols)))
    xs = [F.col(c) for c in cols]
    aggs = [F.count("*").alias("_n")]
    aggs += [F.sum(x).alias(f"_s{i}") for i, x in enumerate(xs)]
    aggs += [F.sum(xs[i] * xs[j]).alias(f"_p{i}_{j}") for i in range(len(cols)) for j in range(i, len(cols))]
    row = centred.agg(*aggs).collect()[0]
    n = row["_n"]
    out: dict[tuple[str, str], float | None] = {}
    if not n:
        return {(a, b): None for a in cols for b in cols}
    mean = [row[f"_s{i}"] / n for i in range(len(cols))]
    cov = {}
    for i in range(len(cols)):
        for j in range(i, len(cols)):
            cov[(i, j)] = row[f"_p{i}_{j}"] / n - mean[i] * mean[j]
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            ii, jj = min(i, j), max(i, j)
            vi, vj = cov[(i, i)], cov[(j, j)]
            if vi <= 1e-300 or vj <= 1e-300:
                out[(a, b)] = None
            else:
                out[(a, b)] = max(-1.0, min(1.0, cov[(ii, jj)] / math.sqrt(vi * vj)))
    return out


def prune_correlated(train: DataFrame, cols: list[str], threshold: float = 0.95) -> DataFrame:
    """Keep a column unless an earlier column (kept or dropped) has abs(r) > threshold."""
    r = pair_correlations(train, cols)
    rows = []
    for i, c in enumerate(cols):
        first = next((cols[j] for j in range(i) if r[(cols[j], c)] is not None and abs(r[(cols[j], c)]) > threshold),
                     None)
        rows.append((c, i + 1, first is None, first))
    return train.sparkSession.createDataFrame(rows, "column_name string, position int, kept boolean, dropped_for string")


def fit_vocabulary(train: DataFrame, col: str) -> list[str]:
    """Distinct training values in code-point order (bounded by the category catalog)."""
    return [r[col] for r in train.select(col).distinct().orderBy(col).collect() if r[col] is not None]


def one_hot(df: DataFrame, col: str, vocab: list[str], out: str = "one_hot") -> DataFrame:
    """An int array with one element per vocabulary value; unseen values give all zeros."""
    arr = F.array(*((F.col(col) == F.lit(v)).cast("int") for v in vocab)) if vocab else F.array().cast("array<int>")
    return df.withColumn(out, F.coalesce(arr, F.array(*(F.lit(0) for _ in vocab))) if vocab else arr)


def ordinal_encode(df: DataFrame, col: str, vocab: list[str], out: str = "code") -> DataFrame:
    """Codes from 0 in vocabulary order; unseen values get -1."""
    spark = df.sparkSession
    table = spark.createDataFrame([(v, i) for i, v in enumerate(vocab)], "_v string, _code int")
    j = df.join(F.broadcast(table), df[col] == table["_v"], "left")
    return j.withColumn(out, F.coalesce(F.col("_code"), F.lit(-1))).drop("_v", "_code")


def first_seen_vocabulary(train: DataFrame, col: str, order_by: str = "user_id") -> list[str]:
    """Values ordered by their smallest ``order_by`` among training rows."""
    firsts = train.groupBy(col).agg(F.min(order_by).alias("_first")).orderBy("_first", col).collect()
    return [r[col] for r in firsts if r[col] is not None]


def vocab_encode(df: DataFrame, col: str, vocab: list[str], out: str = "code") -> DataFrame:
    """Codes from 1 in vocabulary order; unseen values get 0."""
    spark = df.sparkSession
    table = spark.createDataFrame([(v, i + 1) for i, v in enumerate(vocab)], "_v string, _code int")
    j = df.join(F.broadcast(table), df[col] == table["_v"], "left")
    return (j.withColumn(out, F.coalesce(F.col("_code"), F.lit(0)))
            .withColumn("cardinality", F.lit(len(vocab) + 1).cast("int")).drop("_v", "_code"))


def assemble(df: DataFrame, scaling: Scaling, numeric: list[str], one_hot_col: str | None = None,
             out: str = "features") -> DataFrame:
    """One double array per row: scaled numerics then the one-hot elements."""
    parts = F.array(*(scaling.column(c) for c in numeric))
    if one_hot_col:
        parts = F.concat(parts, F.transform(F.col(one_hot_col), lambda x: x.cast("double")))
    return df.withColumn(out, parts)

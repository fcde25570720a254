"""Evaluation of scored tables: confusion counts, ranking metrics, curves.

Every function takes a scored DataFrame with group columns (by default
``run_id``), a 0/1 label (``actual``) and a score (``pred_score``); a row is
predicted positive at threshold t when ``score >= t``. Ranking metrics
first count positives and negatives per (group, distinct score) - a table
bounded by the number of distinct scores - then take distributed running
sums over it, so no task sorts a whole run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.arith import clip, ratio, ratio_or_zero
from cartwise.functions.keys import seeded_hash
from cartwise.operators.ordered import count_below, exact_quantiles, running_sums

GROUP = ["run_id"]
LOG_LOSS_EPS = 2.220446049250313e-16


def _predicted(score: str, t: float | Column) -> Column:
    tc = t if isinstance(t, Column) else F.lit(float(t))
    return F.col(score) >= tc


def confusion_counts(s: DataFrame, t: float = 0.5, group: list[str] = GROUP,
                     label: str = "actual", score: str = "pred_score") -> DataFrame:
    """tp, fp, fn, tn per group at threshold t."""
    pred, y = _predicted(score, t), F.col(label) == 1
    return s.groupBy(*group).agg(
        F.count_if(y & pred).alias("tp"), F.count_if(~y & pred).alias("fp"),
        F.count_if(y & ~pred).alias("fn"), F.count_if(~y & ~pred).alias("tn"))


def mcc_expr(tp: Column, fp: Column, fn: Column, tn: Column) -> Column:
    """Matthews correlation in floating point; 0 when a margin is empty."""
    d = [c.cast("double") for c in (tp, fp, fn, tn)]
    prod = (d[0] + d[1]) * (d[0] + d[2]) * (d[3] + d[1]) * (d[3] + d[2])
    return F.when(prod > 0, (d[0] * d[3] - d[1] * d[2]) / F.sqrt(prod)).otherwise(0.0)


def metric_columns(tp: Column, fp: Column, fn: Column, tn: Column) -> dict[str, Column]:
    """accuracy, precision, recall, f1, mcc from confusion counts (0 on empty denominators)."""
    return {
        "accuracy": ratio_or_zero(tp + tn, tp + fp + fn + tn),
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
        "mcc": mcc_expr(tp, fp, fn, tn),
    }


def classification_metrics(s: DataFrame, t: float = 0.5, group: list[str] = GROUP, **kw) -> DataFrame:
    """Accuracy, precision, recall, F1 and MCC per group."""
    cm = confusion_counts(s, t, group, **kw)
    cols = metric_columns(*(F.col(c) for c in ["tp", "fp", "fn", "tn"]))
    return cm.select(*group, *(v.alias(k) for k, v in cols.items()))


def score_counts(s: DataFrame, group: list[str] = GROUP, label: str = "actual",
                 score: str = "pred_score") -> DataFrame:
    """Positives and negatives per (group, distinct score)."""
    y = F.col(label) == 1
    return s.groupBy(*group, score).agg(F.count_if(y).alias("pos"), F.count_if(~y).alias("neg"))


def cumulative_from_top(s: DataFrame, group: list[str] = GROUP, label: str = "actual",
                        score: str = "pred_score") -> DataFrame:
    """Per (group, distinct score): pos, neg, and ``tp``/``fp`` = rows with score >= s,
    plus the group totals ``P`` and ``N``."""
    counts = score_counts(s, group, label, score)
    cum = running_sums(counts, group, score, ["pos", "neg"], descending=True)
    totals = counts.groupBy(*group).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return (cum.join(F.broadcast(totals), group, "inner")
            .withColumnRenamed("pos_through", "tp").withColumnRenamed("neg_through", "fp")
            .drop("pos_before", "neg_before"))


def roc_auc(s: DataFrame, group: list[str] = GROUP, **kw) -> DataFrame:
    """Area under the ROC curve, ties counted half; null without both classes."""
    c = cumulative_from_top(s, group, **kw)
    part = F.col("neg").cast("double") * (F.col("tp") - F.col("pos") / 2.0)
    agg = c.groupBy(*group).agg(F.sum(part).alias("_area"), F.first("P").alias("P"), F.first("N").alias("N"))
    auc = F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_area") / (F.col("P").cast("double") * F.col("N")))
    return agg.select(*group, auc.alias("roc_auc"))


def average_precision(s: DataFrame, group: list[str] = GROUP, **kw) -> DataFrame:
    """Step-wise area under the precision-recall curve; null when P = 0."""
    c = cumulative_from_top(s, group, **kw)
    step = F.col("pos").cast("double") * F.col("tp") / (F.col("tp") + F.col("fp"))
    agg = c.groupBy(*group).agg(F.sum(step).alias("_s"), F.first("P").alias("P"))
    return agg.select(*group, F.when(F.col("P") > 0, F.col("_s") / F.col("P")).alias("average_precision"))


def log_loss(s: DataFrame, group: list[str] = GROUP, label: str = "actual", score: str = "pred_score",
             eps: float = LOG_LOSS_EPS) -> DataFrame:
    """Mean cross-entropy with scores clipped to [eps, 1 - eps]."""
    p = clip(F.col(score), eps, 1.0 - eps)
    y = F.col(label).cast("double")
    ll = -(y * F.log(p) + (1 - y) * F.log(1 - p))
    return s.groupBy(*group).agg(F.avg(ll).alias("log_loss"))


def regression_metrics(s: DataFrame, group: list[str] = GROUP, label: str = "actual",
                       score: str = "pred_score") -> DataFrame:
    """RMSE, MAE and R-squared of the score against the label."""
    e = F.col(score) - F.col(label)
    y = F.col(label).cast("double")
    agg = s.groupBy(*group).agg(F.avg(e * e).alias("_mse"), F.avg(F.abs(e)).alias("mae"),
                                F.sum(e * e).alias("_sse"), F.var_pop(y).alias("_vy"), F.count("*").alias("_n"))
    r2 = F.when(F.col("_vy") > 0, 1 - F.col("_sse") / (F.col("_vy") * F.col("_n")))
    return agg.select(*group, F.sqrt("_mse").alias("rmse"), "mae", r2.alias("r2"))


def classification_report(s: DataFrame, t: float = 0.5, group: list[str] = GROUP, **kw) -> DataFrame:
    """Per-class precision, recall, F1 and support with accuracy and averages."""
    cm = confusion_counts(s, t, group, **kw)
    tp, fp, fn, tn = (F.col(c) for c in ["tp", "fp", "fn", "tn"])

    def f1(p: Column, r: Column) -> Column:
        return ratio_or_zero(2 * p * r, p + r)

    p1, r1 = ratio_or_zero(tp, tp + fp), ratio_or_zero(tp, tp + fn)
    p0, r0 = ratio_or_zero(tn, tn + fn), ratio_or_zero(tn, tn + fp)
    s1, s0 = tp + fn, tn + fp
    n = tp + fp + fn + tn
    acc = ratio_or_zero(tp + tn, n)
    base = cm.select(*group, p1.alias("p1"), r1.alias("r1"), f1(p1, r1).alias("f1_1"), s1.alias("s1"),
                     p0.alias("p0"), r0.alias("r0"), f1(p0, r0).alias("f1_0"), s0.alias("s0"),
                     acc.alias("acc"), n.alias("n"))
    P1, R1, F11, S1, P0, R0, F10, S0, A, N = (F.col(c) for c in
                                              ["p1", "r1", "f1_1", "s1", "p0", "r0", "f1_0", "s0", "acc", "n"])

    def w(a: Column, b: Column) -> Column:
        return ratio_or_zero(a * S0 + b * S1, N)

    def row(lbl, p, r, f, sup):
        return F.struct(F.lit(lbl).alias("label"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
                        sup.cast("bigint").alias("support"))

    rows = F.array(
        row("0", P0, R0, F10, S0), row("1", P1, R1, F11, S1), row("accuracy", A, A, A, N),
        row("macro avg", (P0 + P1) / 2, (R0 + R1) / 2, (F10 + F11) / 2, N),
        row("weighted avg", w(P0, P1), w(R0, R1), w(F10, F11), N))
    return base.select(*group, F.inline(rows))


def roc_curve(s: DataFrame, group: list[str] = GROUP, score: str = "pred_score", **kw) -> DataFrame:
    """(threshold, fpr, tpr) per group from +infinity down every distinct score."""
    c = cumulative_from_top(s, group, score=score, **kw)
    pts = c.select(*group, F.col(score).cast("double").alias("threshold"),
                   ratio(F.col("fp"), F.col("N")).alias("fpr"), ratio(F.col("tp"), F.col("P")).alias("tpr"),
                   "P", "N")
    firsts = (pts.groupBy(*group).agg(F.first("P").alias("P"), F.first("N").alias("N"))
              .select(*group, F.lit(float("inf")).alias("threshold"),
                      F.when((F.col("P") > 0) & (F.col("N") > 0), F.lit(0.0)).alias("fpr"),
                      F.when((F.col("P") > 0) & (F.col("N") > 0), F.lit(0.0)).alias("tpr")))
    both = F.col("P") > 0
    pts = pts.select(*group, "threshold", F.when(both & (F.col("N") > 0), F.col("fpr")).alias("fpr"),
                     F.when(both & (F.col("N") > 0), F.col("tpr")).alias("tpr"))
    return firsts.unionByName(pts)


def pr_curve(s: DataFrame, group: list[str] = GROUP, score: str = "pred_score", operating_at: float = 0.5,
             **kw) -> DataFrame:
    """Precision and recall per distinct score, the prevalence baseline and the operating point."""
    c = cumulative_from_top(s, group, score=score, **kw)
    op = (c.filter(F.col(score) >= operating_at).groupBy(*group)
          .agg(F.min(score).alias("_op")))
    out = c.join(F.broadcast(op), group, "left")
    return out.select(
        *group, F.col(score).cast("double").alias("threshold"),
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        ratio(F.col("tp"), F.col("P")).alias("recall"),
        ratio(F.col("P"), F.col("P") + F.col("N")).alias("baseline"),
        F.coalesce(F.col(score) == F.col("_op"), F.lit(False)).alias("operating"))


def threshold_grid(spark, start: int = 0, stop: int = 100) -> DataFrame:
    """Thresholds k/100 for k = start..stop, exactly as doubles."""
    return spark.createDataFrame([(k, k / 100) for k in range(start, stop + 1)], "k int, threshold double")


def _grid_bucket(score: Column) -> Column:
    """The largest k in -1..100 with k/100 <= score (-1 if none), exact in doubles."""
    b0 = F.floor(score * 100)
    b = (F.when(((b0 + 1) / 100) <= score, b0 + 1)
         .when((b0 / 100) > score, b0 - 1).otherwise(b0))
    return F.least(F.greatest(b, F.lit(-1)), F.lit(100)).cast("int")


def threshold_sweep(s: DataFrame, group: list[str] = GROUP, label: str = "actual", score: str = "pred_score",
                    start: int = 0, stop: int = 100) -> DataFrame:
    """Confusion counts and metrics per group for t = k/100.

    Scores are bucketed once to the grid (at most 102 buckets per group);
    each threshold then sums the buckets at or above it.
    """
    spark = s.sparkSession
    y = F.col(label) == 1
    buckets = (s.withColumn("_b", _grid_bucket(F.col(score)))
               .groupBy(*group, "_b").agg(F.count_if(y).alias("_pos"), F.count_if(~y).alias("_neg")))
    grid = threshold_grid(spark, start, stop)
    above = F.col("_b") >= F.col("k")
    cm = (buckets.crossJoin(F.broadcast(grid)).groupBy(*group, "k", "threshold").agg(
        F.sum(F.when(above, F.col("_pos")).otherwise(0)).alias("tp"),
        F.sum(F.when(above, F.col("_neg")).otherwise(0)).alias("fp"),
        F.sum(F.when(~above, F.col("_pos")).otherwise(0)).alias("fn"),
        F.sum(F.when(~above, F.col("_neg")).otherwise(0)).alias("tn")))
    tp, fp, fn, tn = (F.col(c).cast("bigint") for c in ["tp", "fp", "fn", "tn"])
    m = metric_columns(tp, fp, fn, tn)
    return cm.select(*group, "threshold", tp.alias("tp"), fp.alias("fp"), fn.alias("fn"), tn.alias("tn"),
                     m["accuracy"].alias("accuracy"), m["precision"].alias("precision"),
                     m["recall"].alias("recall"), m["f1"].alias("f1"),
                     ratio_or_zero(fp, fp + tn).alias("fpr"), ratio_or_zero(tp, tp + fn).alias("tpr"),
                     m["mcc"].alias("mcc"))


def best_mcc_threshold(s: DataFrame, group: list[str] = GROUP, **kw) -> DataFrame:
    """Per group, the smallest t in 0.01..0.99 with the largest MCC."""
    sweep = threshold_sweep(s, group, start=1, stop=99, **kw)
    best = sweep.groupBy(*group).agg(
        F.max_by(F.struct("threshold", "mcc"), F.struct(F.col("mcc"), (-F.col("threshold")))).alias("_b"))
    return best.select(*group, F.col("_b.threshold").alias("best_threshold"), F.col("_b.mcc").alias("best_mcc"))


def calibration_curve(s: DataFrame, bins: int = 10, group: list[str] = GROUP, label: str = "actual",
                      score: str = "pred_score") -> DataFrame:
    """Mean score and positive share per quantile bin of the score.

    Bin = number of inner edges strictly below the score, so bins are
    right-closed and repeated edges leave empty bins, which are dropped.
    """
    q = exact_quantiles(s, score, [k / bins for k in range(bins + 1)], group)
    edges = q.filter((F.col("q_index") > 0) & (F.col("q_index") < bins)).groupBy(*group).agg(
        F.sort_array(F.collect_list(F.struct("q_index", "value"))).alias("_e"))
    edges = edges.select(*group, F.transform("_e", lambda x: x["value"]).alias("_inner"))
    binned = s.join(F.broadcast(edges), group, "inner").withColumn(
        "bin", count_below(F.col("_inner"), F.col(score).cast("double")))
    return binned.groupBy(*group, "bin").agg(
        F.count("*").alias("rows"), F.avg(score).alias("mean_score"),
        F.avg(F.col(label).cast("double")).alias("positive_share"))


def score_histogram(s: DataFrame, bins: int = 50, group: list[str] = GROUP, score: str = "pred_score") -> DataFrame:
    """Equal-width bins from each group's lowest to highest score, empty bins included."""
    spark = s.sparkSession
    rng = s.groupBy(*group).agg(F.min(score).alias("_lo"), F.max(score).alias("_hi"))
    same = F.col("_lo") == F.col("_hi")
    rng = rng.select(*group, F.when(same, F.col("_lo") - 0.5).otherwise(F.col("_lo")).alias("lo"),
                     F.when(same, F.col("_hi") + 0.5).otherwise(F.col("_hi")).alias("hi"))
    rng = rng.withColumn("width", (F.col("hi") - F.col("lo")) / bins)
    raw_bin = F.floor((F.col(score) - F.col("lo")) / F.col("width"))
    b = F.when(F.col(score) == F.col("hi"), bins - 1).otherwise(F.least(raw_bin, F.lit(bins - 1))).cast("int")
    counts = s.join(F.broadcast(rng), group, "inner").withColumn("bin", b).groupBy(*group, "bin").agg(
        F.count("*").alias("_rows"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    full = rng.crossJoin(F.broadcast(grid)).join(counts, [*group, "bin"], "left")
    return full.select(*group, "bin", (F.col("lo") + F.col("bin") * F.col("width")).alias("lower"),
                       (F.col("lo") + (F.col("bin") + 1) * F.col("width")).alias("upper"),
                       F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint").alias("rows"))


def score_sample(s: DataFrame, n: int = 555, seed: int = 42, bins: int = 45, t: float = 0.5,
                 group: list[str] = GROUP, key: str = "user_id", label: str = "actual",
                 score: str = "pred_score") -> DataFrame:
    """Per group, the ``n`` keys with the smallest (seeded hash, key), with score bin and error flag.

    The n-th smallest key per group is found by counting (no window over a
    group), then rows at or below it are kept.
    """
    from cartwise.operators.analysis import kth_by_composite

    rows = s.distinct().withColumn("_h", seeded_hash(F.col(key), seed))
    keys = rows.select(*group, key, "_h").distinct()
    sizes = keys.groupBy(*group).agg(F.count("*").alias("_n"))
    ks = sizes.select(*group, F.lit(1).alias("k_id"), F.least(F.col("_n"), F.lit(n)).cast("bigint").alias("k"))
    cut = kth_by_composite(keys, group, "_h", key, ks).select(
        *group, F.col("_h").alias("_cut_h"), F.col(key).alias("_cut_k"))
    kept = rows.join(F.broadcast(cut), group, "inner").filter(
        (F.col("_h") < F.col("_cut_h")) | ((F.col("_h") == F.col("_cut_h")) & (F.col(key) <= F.col("_cut_k"))))
    sb = F.least(F.lit(bins - 1), F.floor(F.col(score) * bins)).cast("int")
    err = (F.col(score) >= t) != (F.col(label) == 1)
    return kept.select(*group, key, label, score, sb.alias("score_bin"), err.alias("error"))


def binned_roc_auc(s: DataFrame, bins: int = 1 << 10, group: list[str] = GROUP, label: str = "actual",
                   score: str = "pred_score") -> DataFrame:
    """ROC-AUC from scores bucketed at approximate quantiles of each group.

    ``bins`` is a power of two. Scores equal to an edge have a cell of their
    own, so a frequent score is no loss. Only pairs in the same cell with
    different scores are miscounted (as ties). A cell between two edges holds
    about 1 / ``bins`` of the rows, which bounds the error by little more than
    that, however close the scores lie.
    """
    shares = [k / bins for k in range(1, bins)]
    edges = s.groupBy(*group).agg(F.percentile_approx(score, shares, 16 * bins).alias("_edges"))
    steps = F.array(*(F.lit(1 << k) for k in reversed(range(bins.bit_length() - 1))))
    # Binary search for the number of edges below the score.
    below = F.aggregate(steps, F.lit(0), lambda at, step: at + F.when(
        F.get("_edges", at + step - 1) < F.col(score), step).otherwise(0))
    binned = s.join(F.broadcast(edges), group, "inner").withColumn("_below", below).withColumn(
        "_cell", 2 * F.col("_below") + F.when(F.get("_edges", F.col("_below")) == F.col(score), 1).otherwise(0))
    auc = roc_auc(binned, group, label=label, score="_cell")
    rows = s.groupBy(*group).agg(F.count("*").alias("rows"))
    return auc.join(rows, group, "inner").filter(F.col("roc_auc").isNotNull()).select(
        *group, F.col("roc_auc").alias("roc_auc_approx"), "rows")


def evaluate(s: DataFrame, t: float = 0.5, group: list[str] = GROUP, digits: int = 4, **kw) -> DataFrame:
    """The eight leaderboard metrics per group, rounded."""
    cm = classification_metrics(s, t, group, **kw)
    out = (cm.join(roc_auc(s, group, **kw), group, "inner")
           .join(average_precision(s, group, **kw).withColumnRenamed("average_precision", "pr_auc"), group, "inner")
           .join(log_loss(s, group, **kw), group, "inner"))
    names = ["accuracy", "precision", "recall", "f1", "roc_auc", "pr_auc", "mcc", "log_loss"]
    return out.select(*group, *(F.round(F.col(c), digits).alias(c) for c in names))


def leaderboard(metrics: DataFrame, runs: DataFrame) -> DataFrame:
    """Metrics with each run's model and feature set, ordered by model, feature set, run."""
    j = metrics.join(runs.select("run_id", "model", "feature_set"), "run_id", "left")
    return j.select("run_id", "model", "feature_set", "accuracy", "precision", "recall", "f1", "roc_auc",
                    "pr_auc", "mcc", "log_loss").orderBy("model", "feature_set", "run_id")


HIGHER_IS_BETTER = ["accuracy", "precision", "recall", "f1", "roc_auc", "pr_auc", "mcc"]


def metrics_long(board: DataFrame) -> DataFrame:
    """One row per (run, metric)."""
    names = HIGHER_IS_BETTER + ["log_loss"]
    return board.select("run_id", "model", "feature_set", F.inline(F.array(*(
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("score")) for m in names))))


def best_per_metric(board: DataFrame) -> DataFrame:
    """The best run per metric; ties to the first by model, feature set, run_id."""
    long = metrics_long(board)
    signed = F.when(F.col("metric") == "log_loss", -F.col("score")).otherwise(F.col("score"))
    w = Window.partitionBy("metric").orderBy(signed.desc(), "model", "feature_set", "run_id")
    return (long.filter(F.col("score").isNotNull()).withColumn("_r", F.row_number().over(w))
            .filter(F.col("_r") == 1)
            .select("metric", "run_id", "model", "feature_set", F.col("score").alias("value")))


def best_within_model(board: DataFrame) -> DataFrame:
    """Every run tied for best within its model, per metric."""
    long = metrics_long(board)
    signed = F.when(F.col("metric") == "log_loss", -F.col("score")).otherwise(F.col("score"))
    w = Window.partitionBy("model", "metric")
    return long.withColumn("is_best", signed == F.max(signed).over(w))


def model_profile(board: DataFrame) -> DataFrame:
    """Runs and the mean of seven metrics per model."""
    return board.groupBy("model").agg(F.count("*").alias("runs"),
                                      *(F.avg(c).alias(c) for c in HIGHER_IS_BETTER))

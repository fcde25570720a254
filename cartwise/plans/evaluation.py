"""Evaluation jobs over exported model scores (``scored_users``) and runs (``model_runs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


from cartwise.operators import metrics as M
from cartwise.operators.audit import key_sets
from cartwise.session import output_dir
from cartwise.sources.tables import read_event_log, read_model_runs, read_scored_users, write_table

THRESHOLD = 0.5


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_scored_users(spark, data_dir)


def confusion_matrix(spark: SparkSession, data_dir: str, t: float = THRESHOLD) -> DataFrame:
    """True and false positives and negatives per run at threshold 0.5."""
    return M.confusion_counts(_scores(spark, data_dir), t)


def classification_metrics(spark: SparkSession, data_dir: str, t: float = THRESHOLD) -> DataFrame:
    """Accuracy, precision, recall, F1 and Matthews correlation per run."""
    return M.classification_metrics(_scores(spark, data_dir), t)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve per run, ties counted half."""
    return M.roc_auc(_scores(spark, data_dir))


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step-wise area under the precision-recall curve per run."""
    return M.average_precision(_scores(spark, data_dir))


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean clipped cross-entropy per run."""
    return M.log_loss(_scores(spark, data_dir))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE, MAE and R-squared of the scores per run."""
    return M.regression_metrics(_scores(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str, t: float = THRESHOLD) -> DataFrame:
    """Per-class precision, recall, F1 and support with averages, per run."""
    return M.classification_report(_scores(spark, data_dir), t)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points per run at every distinct score."""
    return M.roc_curve(_scores(spark, data_dir))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision-recall points per run with the prevalence baseline and operating point."""
    return M.pr_curve(_scores(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and metrics per run for thresholds 0.00 to 1.00."""
    return M.threshold_sweep(_scores(spark, data_dir)).drop("mcc")


def best_mcc_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The threshold in 0.01..0.99 with the highest MCC per run, with the run's model."""
    best = M.best_mcc_threshold(_scores(spark, data_dir))
    runs = read_model_runs(spark, data_dir).select("run_id", "model")
    return best.join(runs, "run_id", "left").select("run_id", "model", "best_threshold", "best_mcc")


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reliability curve per run over ten score-quantile bins."""
    return M.calibration_curve(_scores(spark, data_dir))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty equal-width score bins per run, empty bins included."""
    return M.score_histogram(_scores(spark, data_dir))


def score_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded sample of 555 users per run for the threshold dashboard."""
    s = _scores(spark, data_dir).select("run_id", "user_id", "actual", "pred_score")
    return M.score_sample(s)


def binned_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC-AUC per run from bucketed scores (bounded work per run)."""
    return M.binned_roc_auc(_scores(spark, data_dir))


def leaderboard_of(spark: SparkSession, data_dir: str, t: float = THRESHOLD) -> DataFrame:
    """One row per scored run: model, feature set and the eight rounded metrics."""
    return M.leaderboard(M.evaluate(_scores(spark, data_dir), t), read_model_runs(spark, data_dir))


def evaluate_score_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every exported run at 0.5 and write the leaderboard ordered by model and feature set."""
    path = output_dir(spark, data_dir, "leaderboard")
    write_table(leaderboard_of(spark, data_dir).coalesce(1), path)
    return spark.read.parquet(path).orderBy("model", "feature_set", "run_id")


def best_per_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best run for each leaderboard metric."""
    return M.best_per_metric(leaderboard_of(spark, data_dir))


def best_within_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaderboard in long form with every run tied for best within its model marked."""
    return M.best_within_model(leaderboard_of(spark, data_dir))


def metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leaderboard with one row per run and metric."""
    return M.metrics_long(leaderboard_of(spark, data_dir))


def model_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of seven metrics per model across its runs."""
    return M.model_profile(leaderboard_of(spark, data_dir))


def scored_user_key_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users of the score exports against users of the event log."""
    return key_sets(_scores(spark, data_dir), read_event_log(spark, data_dir), "user_id", "in_scores", "in_events")


# ---------------------------------------------------------------- reference SQL

CM_CTE = """
cm AS (
  SELECT run_id,
    count(*) FILTER (WHERE actual = 1 AND pred_score >= 0.5)::BIGINT AS tp,
    count(*) FILTER (WHERE actual <> 1 AND pred_score >= 0.5)::BIGINT AS fp,
    count(*) FILTER (WHERE actual = 1 AND pred_score < 0.5)::BIGINT AS fn,
    count(*) FILTER (WHERE actual <> 1 AND pred_score < 0.5)::BIGINT AS tn
  FROM scored_users GROUP BY run_id
),
cmx AS (
  SELECT *, tp::DOUBLE AS dtp, fp::DOUBLE AS dfp, fn::DOUBLE AS dfn, tn::DOUBLE AS dtn,
         (tp + fp)::DOUBLE * (tp + fn) * (tn + fp) * (tn + fn) AS prod FROM cm
)"""

CUM_CTE = """
sc AS (
  SELECT run_id, pred_score, count(*) FILTER (WHERE actual = 1) AS pos, count(*) FILTER (WHERE actual <> 1) AS neg
  FROM scored_users GROUP BY ALL
),
cum AS (
  SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
         sum(pos) OVER (PARTITION BY run_id) AS p_all, sum(neg) OVER (PARTITION BY run_id) AS n_all
  FROM sc WINDOW w AS (PARTITION BY run_id ORDER BY pred_score DESC ROWS UNBOUNDED PRECEDING)
)"""


def _with(*ctes: str, body: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n" + body


def _z(a: str, b: str) -> str:
    return f"CASE WHEN ({b}) = 0 THEN 0.0 ELSE ({a}) / ({b}) END"


CONFUSION_MATRIX_SQL = _with(CM_CTE, body="SELECT run_id, tp, fp, fn, tn FROM cm")

METRICS_SELECT = f"""
  {_z('dtp + dtn', 'dtp + dfp + dfn + dtn')} AS accuracy, {_z('dtp', 'dtp + dfp')} AS precision,
  {_z('dtp', 'dtp + dfn')} AS recall, {_z('2 * dtp', '2 * dtp + dfp + dfn')} AS f1,
  CASE WHEN prod > 0 THEN (dtp * dtn - dfp * dfn) / sqrt(prod) ELSE 0.0 END AS mcc"""

CLASSIFICATION_METRICS_SQL = _with(CM_CTE, body=f"SELECT run_id, {METRICS_SELECT} FROM cmx")

ROC_AUC_SQL = _with(CUM_CTE, body="""
SELECT run_id, CASE WHEN any_value(p_all) > 0 AND any_value(n_all) > 0
  THEN sum(neg * (tp - pos / 2.0)) / (any_value(p_all)::DOUBLE * any_value(n_all)) END AS roc_auc
FROM cum GROUP BY run_id""")

AVERAGE_PRECISION_SQL = _with(CUM_CTE, body="""
SELECT run_id, CASE WHEN any_value(p_all) > 0 THEN sum(pos * tp / (tp + fp)) / any_value(p_all) END
  AS average_precision
FROM cum GROUP BY run_id""")

LOG_LOSS_SQL = """
SELECT run_id, avg(-(actual * ln(p) + (1 - actual) * ln(1 - p))) AS log_loss FROM (
  SELECT run_id, actual::DOUBLE AS actual,
    CASE WHEN pred_score < 2.220446049250313e-16 THEN 2.220446049250313e-16
         WHEN pred_score > 1 - 2.220446049250313e-16 THEN 1 - 2.220446049250313e-16 ELSE pred_score END AS p
  FROM scored_users) GROUP BY run_id"""

REGRESSION_METRICS_SQL = """
SELECT run_id, sqrt(avg((pred_score - actual) ^ 2)) AS rmse, avg(abs(pred_score - actual)) AS mae,
  CASE WHEN var_pop(actual::DOUBLE) > 0
       THEN 1 - sum((pred_score - actual) ^ 2) / (var_pop(actual::DOUBLE) * count(*)) END AS r2
FROM scored_users GROUP BY run_id"""

CLASSIFICATION_REPORT_SQL = _with(CM_CTE, f"""
b AS (
  SELECT run_id, {_z('dtp', 'dtp + dfp')} AS p1, {_z('dtp', 'dtp + dfn')} AS r1, tp + fn AS s1,
         {_z('dtn', 'dtn + dfn')} AS p0, {_z('dtn', 'dtn + dfp')} AS r0, tn + fp AS s0,
         {_z('dtp + dtn', 'dtp + dfp + dfn + dtn')} AS acc, tp + fp + fn + tn AS n
  FROM cmx
),
c AS (SELECT *, {_z('2 * p1 * r1', 'p1 + r1')} AS f1_1, {_z('2 * p0 * r0', 'p0 + r0')} AS f1_0 FROM b)""", body="""
SELECT run_id, '0' AS label, p0 AS precision, r0 AS recall, f1_0 AS f1, s0::BIGINT AS support FROM c
UNION ALL SELECT run_id, '1', p1, r1, f1_1, s1::BIGINT FROM c
UNION ALL SELECT run_id, 'accuracy', acc, acc, acc, n::BIGINT FROM c
UNION ALL SELECT run_id, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n::BIGINT FROM c
UNION ALL SELECT run_id, 'weighted avg', (p0 * s0 + p1 * s1) / n, (r0 * s0 + r1 * s1) / n,
                 (f1_0 * s0 + f1_1 * s1) / n, n::BIGINT FROM c""")

ROC_CURVE_SQL = _with(CUM_CTE, body="""
SELECT run_id, 'inf'::DOUBLE AS threshold, CASE WHEN any_value(p_all) > 0 AND any_value(n_all) > 0 THEN 0.0 END AS fpr,
  CASE WHEN any_value(p_all) > 0 AND any_value(n_all) > 0 THEN 0.0 END AS tpr FROM cum GROUP BY run_id
UNION ALL
SELECT run_id, pred_score, CASE WHEN p_all > 0 AND n_all > 0 THEN fp / n_all END,
  CASE WHEN p_all > 0 AND n_all > 0 THEN tp / p_all END FROM cum""")

PR_CURVE_SQL = _with(CUM_CTE, body="""
SELECT run_id, pred_score AS threshold, tp / (tp + fp) AS precision,
  CASE WHEN p_all > 0 THEN tp / p_all END AS recall, p_all / (p_all + n_all) AS baseline,
  coalesce(pred_score = min(pred_score) FILTER (WHERE pred_score >= 0.5) OVER (PARTITION BY run_id), false)
    AS operating
FROM cum""")

THRESHOLD_SWEEP_SQL = f"""
WITH g AS (SELECT k, k / 100 AS t FROM range(0, 101) r(k)),
cm AS (
  SELECT run_id, t AS threshold,
    count(*) FILTER (WHERE actual = 1 AND pred_score >= t)::BIGINT AS tp,
    count(*) FILTER (WHERE actual <> 1 AND pred_score >= t)::BIGINT AS fp,
    count(*) FILTER (WHERE actual = 1 AND pred_score < t)::BIGINT AS fn,
    count(*) FILTER (WHERE actual <> 1 AND pred_score < t)::BIGINT AS tn
  FROM scored_users, g GROUP BY run_id, t
),
cmx AS (SELECT *, tp::DOUBLE AS dtp, fp::DOUBLE AS dfp, fn::DOUBLE AS dfn, tn::DOUBLE AS dtn FROM cm)
SELECT run_id, threshold, tp, fp, fn, tn, {_z('dtp + dtn', 'dtp + dfp + dfn + dtn')} AS accuracy,
  {_z('dtp', 'dtp + dfp')} AS precision, {_z('dtp', 'dtp + dfn')} AS recall,
  {_z('2 * dtp', '2 * dtp + dfp + dfn')} AS f1, {_z('dfp', 'dfp + dtn')} AS fpr, {_z('dtp', 'dtp + dfn')} AS tpr
FROM cmx"""

BEST_MCC_THRESHOLD_SQL = """
WITH g AS (SELECT k / 100 AS t FROM range(1, 100) r(k)),
cm AS (
  SELECT run_id, t,
    count(*) FILTER (WHERE actual = 1 AND pred_score >= t)::DOUBLE AS tp,
    count(*) FILTER (WHERE actual <> 1 AND pred_score >= t)::DOUBLE AS fp,
    count(*) FILTER (WHERE actual = 1 AND pred_score < t)::DOUBLE AS fn,
    count(*) FILTER (WHERE actual <> 1 AND pred_score < t)::DOUBLE AS tn
  FROM scored_users, g GROUP BY run_id, t
),
m AS (
  SELECT run_id, t, CASE WHEN (tp + fp) * (tp + fn) * (tn + fp) * (tn + fn) > 0
    THEN (tp * tn - fp * fn) / sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn)) ELSE 0.0 END AS mcc
  FROM cm
)
SELECT run_id, r.model, arg_max(t, (mcc, -t)) AS best_threshold, max(mcc) AS best_mcc
FROM m LEFT JOIN model_runs r USING (run_id) GROUP BY run_id, r.model"""

CALIBRATION_CURVE_SQL = """
WITH e AS (
  SELECT run_id, quantile_cont(pred_score, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS inner_edges
  FROM scored_users GROUP BY run_id
)
SELECT run_id, len(list_filter(inner_edges, lambda x: x < pred_score))::INT AS bin, count(*)::BIGINT AS rows,
  avg(pred_score) AS mean_score, avg(actual::DOUBLE) AS positive_share
FROM scored_users JOIN e USING (run_id) GROUP BY run_id, bin"""

SCORE_HISTOGRAM_SQL = """
WITH r AS (
  SELECT run_id, CASE WHEN min(pred_score) = max(pred_score) THEN min(pred_score) - 0.5 ELSE min(pred_score) END AS lo,
         CASE WHEN min(pred_score) = max(pred_score) THEN max(pred_score) + 0.5 ELSE max(pred_score) END AS hi
  FROM scored_users GROUP BY run_id
),
w AS (SELECT *, (hi - lo) / 50 AS width FROM r),
c AS (
  SELECT run_id, CASE WHEN pred_score = hi THEN 49 ELSE least(floor((pred_score - lo) / width), 49) END::INT AS bin,
         count(*) AS n
  FROM scored_users JOIN w USING (run_id) GROUP BY ALL
)
SELECT w.run_id, b.bin::INT AS bin, lo + b.bin * width AS lower, lo + (b.bin + 1) * width AS upper,
       coalesce(c.n, 0)::BIGINT AS rows
FROM w CROSS JOIN range(0, 50) b(bin) LEFT JOIN c ON c.run_id = w.run_id AND c.bin = b.bin"""

SCORE_SAMPLE_SQL = """
WITH d AS (SELECT DISTINCT run_id, user_id, actual, pred_score FROM scored_users),
h AS (
  SELECT *, ('0x' || substr(md5('42:' || user_id::VARCHAR), 1, 15))::BIGINT AS hk FROM d
),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY hk, user_id) AS rn FROM h)
SELECT run_id, user_id, actual, pred_score, least(44, floor(pred_score * 45))::INT AS score_bin,
       ((pred_score >= 0.5) <> (actual = 1)) AS error
FROM r WHERE rn <= 555"""

EVAL_CTE = _with(CM_CTE, CUM_CTE, f"""
cls AS (SELECT run_id, {METRICS_SELECT} FROM cmx),
auc AS (
  SELECT run_id, CASE WHEN any_value(p_all) > 0 AND any_value(n_all) > 0
    THEN sum(neg * (tp - pos / 2.0)) / (any_value(p_all)::DOUBLE * any_value(n_all)) END AS roc_auc,
    CASE WHEN any_value(p_all) > 0 THEN sum(pos * tp / (tp + fp)) / any_value(p_all) END AS pr_auc
  FROM cum GROUP BY run_id
),
ll AS ({LOG_LOSS_SQL}),
board AS (
  SELECT run_id, r.model, r.feature_set, round(accuracy, 4) AS accuracy, round(precision, 4) AS precision,
    round(recall, 4) AS recall, round(f1, 4) AS f1, round(roc_auc, 4) AS roc_auc, round(pr_auc, 4) AS pr_auc,
    round(mcc, 4) AS mcc, round(log_loss, 4) AS log_loss
  FROM cls JOIN auc USING (run_id) JOIN ll USING (run_id) LEFT JOIN model_runs r USING (run_id)
)""", body="")

EVALUATE_SCORE_EXPORTS_SQL = EVAL_CTE + "SELECT * FROM board"

METRICS_LONG_SQL = EVAL_CTE + " UNION ALL ".join(
    f"SELECT run_id, model, feature_set, '{m}' AS metric, {m}::DOUBLE AS score FROM board"
    for m in ["accuracy", "precision", "recall", "f1", "roc_auc", "pr_auc", "mcc", "log_loss"])

BEST_PER_METRIC_SQL = EVAL_CTE + """SELECT metric, run_id, model, feature_set, score AS value FROM (
  SELECT *, row_number() OVER (PARTITION BY metric ORDER BY CASE WHEN metric = 'log_loss' THEN -score ELSE score END
                               DESC, model, feature_set, run_id) AS rn
  FROM (""" + " UNION ALL ".join(
    f"SELECT run_id, model, feature_set, '{m}' AS metric, {m}::DOUBLE AS score FROM board"
    for m in ["accuracy", "precision", "recall", "f1", "roc_auc", "pr_auc", "mcc", "log_loss"]) + """)
  WHERE score IS NOT NULL
) WHERE rn = 1"""

MODEL_PROFILE_SQL = EVAL_CTE + """SELECT model, count(*)::BIGINT AS runs, avg(accuracy) AS accuracy,
  avg(precision) AS precision, avg(recall) AS recall, avg(f1) AS f1, avg(roc_auc) AS roc_auc, avg(pr_auc) AS pr_auc,
  avg(mcc) AS mcc FROM board GROUP BY model"""

SCORED_USER_KEY_SETS_SQL = """
SELECT coalesce(s.user_id, e.user_id) AS user_id, s.user_id IS NOT NULL AS in_scores, e.user_id IS NOT NULL AS in_events
FROM (SELECT DISTINCT user_id FROM scored_users) s FULL OUTER JOIN (SELECT DISTINCT user_id FROM event_log) e
  ON s.user_id = e.user_id"""


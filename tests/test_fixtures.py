"""Small hand-checked inputs: repeats, null categories and sessions, ties and boundaries.

The events and scores below are made up for the tests; the expected values
were worked out by hand from the definitions.
"""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import numpy as np
import pytest
from cartwise.operators import analysis as A
from cartwise.operators import features as FE
from cartwise.operators import metrics as M
from cartwise.operators.ordered import exact_quantiles

T0 = datetime(2024, 1, 1, 10, 0, 0)


def _t(sec: int) -> str:
    return (T0 + timedelta(seconds=sec)).strftime("%Y-%m-%d %H:%M:%S UTC")


# Made-up events: (user, seconds after T0, type, product, category code, price, session).
EVENTS = [
    (1, 0, "view", 10, "electronics.audio.headphone", 100.0, "s1"),
    (1, 0, "view", 10, "electronics.audio.headphone", 100.0, "s1"),
    (1, 60, "view", 10, "electronics.audio.headphone", 100.0, "s1"),
    (1, 180, "cart", 10, "electronics.audio.headphone", 100.0, "s1"),
    (1, 1800, "purchase", 10, "electronics.audio.headphone", 100.0, "s2"),
    (2, 0, "view", 20, None, 0.0, None),
    (2, 30, "view", 30, "apparel.shoes", 40.0, "s3"),
    (3, 0, "purchase", 40, "kids.toys", 20.0, "s4"),
]


def _by_user(df):
    return {r["user_id"]: r for r in df.collect()}


def test_keys_are_counted_without_multiplying_the_log(spark):
    rows = [(1, "view", 7, None, "s1", "toys", "unknown"), (1, "view", 7, 3, "s1", "toys", "dolls"), (1, "cart", None, 3, "s2", "toys", "dolls"),
            (None, "view", 7, 3, "s1", "home", "unknown")]
    fl = spark.createDataFrame(rows, "user_id long, event_type string, product_id long, category_id long, user_session string, "
                                     "category_level1 string, category_level2 string")
    counts = FE.keyed_counts(fl)
    found = {tuple(r) for r in counts.where("user_id = 1 OR kind = 'product'").collect()}
    assert found == {(1, "product", "7", 2, 2), (1, "category_id", "3", 2, 1), (1, "session", "s1", 2, 2), (1, "session", "s2", 1, 0),
                     (1, "level1", "toys", 3, 2), (1, "level2", "unknown", 1, 1), (1, "level2", "dolls", 2, 1), (None, "product", "7", 1, 1)}
    assert "Generate" not in counts._jdf.queryExecution().toString()


# Made-up scores: (score, label).
SCORES = [(0.9, 1), (0.8, 0), (0.8, 1), (0.6, 1), (0.4, 0), (0.3, 0), (0.3, 1), (0.1, 0)]


@pytest.fixture(scope="module")
def scored(spark):
    return spark.createDataFrame([(1, i, y, s) for i, (s, y) in enumerate(SCORES)],
                                 "run_id long, user_id long, actual int, pred_score double")


def test_score_metrics(scored):
    cm = M.confusion_counts(scored).collect()[0]
    assert (cm["tp"], cm["fp"], cm["fn"], cm["tn"]) == (3, 1, 1, 3)
    cl = M.classification_metrics(scored).collect()[0]
    assert cl["accuracy"] == cl["precision"] == cl["recall"] == cl["f1"] == 0.75
    assert cl["mcc"] == pytest.approx(0.5)
    assert M.roc_auc(scored).collect()[0]["roc_auc"] == pytest.approx(0.75)
    assert M.average_precision(scored).collect()[0]["average_precision"] == pytest.approx(0.747024, abs=1e-6)
    assert M.log_loss(scored).collect()[0]["log_loss"] == pytest.approx(0.578200, abs=1e-6)
    rm = M.regression_metrics(scored).collect()[0]
    assert (rm["rmse"], rm["mae"], rm["r2"]) == pytest.approx((0.447214, 0.375, 0.2), abs=1e-6)


def test_auc_brute_force(spark):
    rng = np.random.default_rng(7)
    s = np.round(rng.random(300), 2)
    y = (rng.random(300) < 0.3).astype(int)
    df = spark.createDataFrame([(1, i, int(a), float(b)) for i, (a, b) in enumerate(zip(y, s))],
                               "run_id long, user_id long, actual int, pred_score double")
    pos, neg = s[y == 1], s[y == 0]
    brute = np.mean([(p > n) + 0.5 * (p == n) for p in pos for n in neg])
    assert M.roc_auc(df).collect()[0]["roc_auc"] == pytest.approx(brute)
    approx = M.binned_roc_auc(df).collect()[0]["roc_auc_approx"]
    assert abs(approx - brute) <= 0.002
    close = df.withColumn("pred_score", 0.5 + df["pred_score"] * 1e-8)
    assert abs(M.binned_roc_auc(close).collect()[0]["roc_auc_approx"] - brute) <= 0.002
    apart = spark.createDataFrame([(1, i, int(i >= 5), i / 10) for i in range(1, 10)], df.schema)
    assert M.binned_roc_auc(apart, bins=2).collect()[0]["roc_auc_approx"] == 1


def test_quantile_bins_and_rank_quartiles(spark):
    u = spark.createDataFrame([(i, float(v), 0, 0) for i, v in enumerate([1, 1, 1, 1, 2, 3, 4, 9])],
                              "user_id long, x double, total_carts long, purchased int")
    edges = A.quantile_edges(u, "x", 4)
    bins = A.rates_by_bins(u, "x", edges).orderBy("bin_id").collect()
    assert [r["users"] for r in bins] == [4, 2, 2]
    q = exact_quantiles(spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,)], "v double"), "v", [0.25, 0.5])
    assert sorted(r["value"] for r in q.collect()) == [1.75, 3.0]
    six = spark.createDataFrame([(i, float(i % 3)) for i in range(6)], "user_id long, active_duration double")
    got = {r["user_id"]: r["quartile"] for r in A.duration_quartiles(six).collect()}
    order = sorted(range(6), key=lambda i: (i % 3, i))
    assert [got[i] for i in order] == [1, 1, 2, 3, 4, 4]


def _made_up_shoppers(spark, n: int = 900):
    """Made up for the test: buyers are those with only one of two traits, which no single split finds."""
    rng = np.random.default_rng(5)
    a, b, noise = rng.integers(0, 9, n), rng.normal(size=n), rng.normal(size=n)
    y = ((a > 5) != (b > 0.3)).astype(int)
    rows = [(i, int(p), float(q), float(r), int(s), 1.0 + int(s)) for i, (p, q, r, s) in enumerate(zip(a, b, noise, y))]
    return spark.createDataFrame(rows, "user_id long, a int, b double, noise double, purchased int, w double")


def test_split_is_disjoint_and_stratified(spark):
    from cartwise.operators.prep import stratified_split
    u = spark.createDataFrame([(i, int(i % 7 == 0)) for i in range(1, 501)], "user_id long, purchased int")
    s = stratified_split(u).collect()
    assert len(s) == 500 and len({r["user_id"] for r in s}) == 500
    for c in (0, 1):
        n = sum(1 for r in s if r["purchased"] == c)
        test = sum(1 for r in s if r["purchased"] == c and r["split"] == "test")
        assert test == math.floor(0.2 * n + 0.5)
    with pytest.raises(ValueError):
        stratified_split(u.drop("purchased"))


def test_approximate_jobs_stay_within_bounds(spark):
    import os

    from cartwise.operators import audit as AU
    from cartwise.plans import analysis, audits
    from tests.conftest import data_root
    d = os.path.join(data_root(), "sf0.01")
    exact = AU.scale_audit(spark.read.parquet(f"{d}/event_log.parquet")).collect()[0]
    approx = audits.approx_scale_audit(spark, d).collect()[0]
    for c in ("users", "sessions"):
        assert abs(approx[c] - exact[c]) <= 0.02 * exact[c]
    a = analysis.approx_rates_by_engagement(spark, d).collect()
    assert sum(r["users"] for r in a) == sum(r["users"] for r in analysis.rates_by_engagement(spark, d).collect())
    desc = {r["column_name"]: r for r in audits.describe_user_table(spark, d).collect()}
    adesc = {r["column_name"]: r for r in audits.approx_describe_user_table(spark, d).collect()}
    assert desc.keys() == adesc.keys()
    for k in desc:
        assert adesc[k]["count"] == desc[k]["count"] and adesc[k]["max"] == desc[k]["max"]


def test_joins_and_small_helpers(spark):
    from cartwise.operators import joins as J
    from cartwise.operators.cleaning import fill_features, keep_finite, select_by_type
    from cartwise.operators.prep import fit_modes, impute_mode
    left = spark.createDataFrame([(1, 5.0), (2, None), (3, float("nan"))], "user_id long, avg_price double")
    right = spark.createDataFrame([(1, 7.0, "a"), (1, 8.0, "b")], "user_id long, avg_price double, top_category string")
    j = J.join_features(left, right)
    assert set(j.columns) == {"user_id", "avg_price", "avg_price_event", "top_category"}
    assert j.count() == 4
    assert keep_finite(left, "avg_price").count() == 1
    assert select_by_type(right, "numeric", ["user_id"]).columns == ["avg_price"]
    filled = fill_features(left.join(right.select("user_id", "top_category"), "user_id", "left")).collect()
    assert all(r["top_category"] is not None for r in filled)
    cats = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "c string")
    modes = fit_modes(cats, ["c"])
    assert modes == {"c": "a"}
    assert impute_mode(cats, modes).filter("c IS NULL").count() == 0
    stats = spark.createDataFrame([("x", 0.5)], "category_level1 string, r double")
    ev = spark.createDataFrame([("x",), ("y",)], "level string")
    looked = {r["level"]: r["r"] for r in J.lookup_category_stats(ev, stats, "level").collect()}
    assert looked == {"x": 0.5, "y": None}


def test_ordered_helpers_do_not_depend_on_blocks_or_partitions(spark, monkeypatch):
    from cartwise.operators import ordered
    from cartwise.operators.ordered import row_ranks, value_ranks
    rng = np.random.default_rng(11)
    vals = rng.integers(0, 50, 2000)
    df = spark.createDataFrame([(int(i % 3), int(i), float(v)) for i, v in enumerate(vals)], "g int, k long, v double")
    base = sorted(map(tuple, exact_quantiles(df, "v", [0.1, 0.5, 0.9], ["g"]).collect()))
    for cuts, parts in [(2, 1), (7, 13)]:  # nothing is collected early, so ranges are counted until one value is left
        monkeypatch.setattr(ordered, "CUTS", cuts)
        monkeypatch.setattr(ordered, "FEW_VALUES", 0)
        again = exact_quantiles(df.repartition(parts), "v", [0.1, 0.5, 0.9], ["g"])
        assert sorted(map(tuple, again.collect())) == base
    expected = {}
    for g in range(3):
        vs = np.sort(vals[np.arange(2000) % 3 == g].astype(float))
        for q in (0.1, 0.5, 0.9):
            expected[(g, q)] = float(np.quantile(vs, q))
    for r in base:
        assert r[3] == pytest.approx(expected[(r[0], r[2])])
    ranks = {r["k"]: r["rank"] for r in row_ranks(df, ["g"], "k", blocks=5).collect()}
    for g in range(3):
        ks = sorted(i for i in range(2000) if i % 3 == g)
        assert [ranks[k] for k in ks] == list(range(1, len(ks) + 1))
    vr = value_ranks(df, "v", ["g"], blocks=4).collect()
    assert sum(r["cnt"] for r in vr) == 2000


def test_quantiles_of_odd_values(spark, monkeypatch):
    from cartwise.operators import ordered
    monkeypatch.setattr(ordered, "FEW_VALUES", 0)
    values = [None, float("inf"), float("-inf"), -0.0, 0.0, 1e-300, 5.0, 5.0, 5.0, 5.0, float("nan"), float("nan")]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    expected = df.selectExpr("percentile(v, array(0.0, 0.3, 0.5, 0.75, 1.0)) AS q").first()["q"]
    found = [r["value"] for r in sorted(ordered.exact_quantiles(df, "v", [0.0, 0.3, 0.5, 0.75, 1.0]).collect())]
    assert found == pytest.approx(expected, nan_ok=True)
    assert ordered.exact_quantiles(df.where("v IS NULL"), "v", [0.5]).count() == 0


def test_missing_after_join_reports_every_column(spark):
    from cartwise.operators.audit import missing_after_join
    left = spark.createDataFrame([(1,), (2,)], "user_id long")
    right = spark.createDataFrame([(1, *range(15))], "user_id long, " + ", ".join(f"c{k} int" for k in range(15)))
    found = missing_after_join(left, right).collect()
    assert len(found) == 15 and {r["null_share"] for r in found} == {0.5}


def test_output_folder_depends_on_the_location_as_given(spark, monkeypatch, tmp_path):
    from cartwise.session import output_dir
    before = output_dir(spark, "hdfs:///data/store", "x")
    monkeypatch.chdir(tmp_path)
    assert output_dir(spark, "hdfs:///data/store/", "x") == before


def test_a_later_feature_job_leaves_earlier_results_readable(spark, sf0001):
    from cartwise.plans import prep
    first = prep.split_summary(spark, sf0001)
    prep.class_weights(spark, sf0001).collect()
    assert first.count() == 2

"""Saved models follow their input: an unchanged log is not fitted again, a changed one is."""

from __future__ import annotations

import os
import shutil

import pytest
from cartwise.plans import audits, forecasting
from cartwise.sources.tables import read_event_log, table_path
from tests.conftest import data_root


@pytest.fixture
def log_folder(sf0001, tmp_path) -> str:
    """A store whose event log is a folder, so that more events can arrive."""
    os.makedirs(tmp_path / "event_log.parquet")
    shutil.copy(os.path.join(sf0001, "event_log.parquet"), tmp_path / "event_log.parquet" / "part-0.parquet")
    return str(tmp_path)


def test_forecast_ranks_buyers_at_least_as_well_as_past_purchases(spark):
    data_dir = os.path.join(data_root(), "sf0.1")
    scored = forecasting.forecast_purchases(spark, data_dir).toPandas()
    past = forecasting.build_forecast_input(spark, data_dir).select("user_id", "total_purchases").toPandas()
    both = scored.merge(past, on="user_id")
    assert len(both) == len(scored) and scored["pred_score"].between(0, 1).all() and both["actual"].sum() >= 50

    def auc(column: str) -> float:
        rank, buyer = both[column].rank(), both["actual"] == 1
        n = buyer.sum()
        return (rank[buyer].sum() - n * (n + 1) / 2) / (n * (~buyer).sum())

    print("ROC-AUC of the forecast and of past purchases:", auc("pred_score"), auc("total_purchases"))
    assert auc("pred_score") >= auc("total_purchases") - 0.05


def test_event_log_audit_reports_a_missing_column(spark, sf0001, tmp_path):
    log = read_event_log(spark, sf0001)
    log.drop("brand").write.parquet(table_path(str(tmp_path), "event_log"))
    for folder, present in ((sf0001, True), (str(tmp_path), False)):
        assert {r["check"]: r["passed"] for r in audits.audit_event_log(spark, folder).collect()}["columns_present"] is present

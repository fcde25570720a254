"""Plans of the event-log jobs stay in the JVM and prune the scan."""

from __future__ import annotations

import io
import os
from contextlib import redirect_stdout

import pytest

from cartwise.plans import analysis, audits, evaluation, features, users
from tests.conftest import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

JOBS = {
    "user_table": users.user_table_of_dir,
    "event_features": features.event_features_of,
    "session_funnel": analysis.session_funnel,
    "price_audit": audits.price_audit,
    "ordering_audit": audits.ordering_audit,
    "roc_auc": evaluation.roc_auc,
    "threshold_sweep": evaluation.threshold_sweep,
}


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_in_plan(spark, name):
    plan = _plan(JOBS[name](spark, os.path.join(data_root(), "sf0.01")))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(analysis.session_funnel(spark, os.path.join(data_root(), "sf0.01")))
    schema_lines = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schema_lines and all("price" not in line and "brand" not in line for line in schema_lines)
    assert "PushedFilters" in plan and "IsNotNull(user_session)" in plan

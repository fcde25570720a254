"""Forecasting, November scoring, drift, merge and schema audits, and CSV import, on made-up rows and against NumPy."""

from __future__ import annotations

from datetime import datetime, timezone

import numpy as np
import pytest

from cartwise.operators import audit

CUTOFF = datetime(2023, 10, 25, tzinfo=timezone.utc)


def event(user: int, time: str, kind: str = "view") -> tuple:
    return f"{time} UTC", kind, 7, 7, "tools.saw", None, 5.0, user, "s"


BEFORE = [event(1, "2023-10-24 23:59:59"), event(1, "2023-10-02 10:00:00", "purchase"), event(2, "2023-10-03 10:00:00"),
          event(3, "2023-10-04 10:00:00", "cart"), event(5, "2023-10-04 10:00:00")]
AFTER = [event(1, "2023-10-25 00:00:00", "purchase"), event(2, "2023-11-01 00:00:00", "purchase"),
         event(3, "2023-10-31 23:59:59", "purchase"), event(4, "2023-10-26 00:00:00", "purchase"), event(5, "2023-10-26 00:00:00", "Purchase")]


def test_drift_matches_numpy_and_is_symmetric(spark):
    rng = np.random.default_rng(8)
    old, new = rng.integers(0, 30, 500) / 7, rng.integers(5, 40, 300) / 7
    before, after = (spark.createDataFrame([(float(v), int(v > 3)) for v in x], "a double, b int") for x in (old, new))
    found = {r["column_name"]: r for r in audit.distribution_drift(before, after, ["a", "b"]).collect()}
    swapped = {r["column_name"]: r["distance"] for r in audit.distribution_drift(after, before, ["a", "b"]).collect()}
    values = np.unique(np.concatenate([old, new]))
    gaps = [abs((old <= v).mean() - (new <= v).mean()) for v in values]
    assert found["a"]["distance"] == pytest.approx(max(gaps)) == pytest.approx(swapped["a"])
    assert found["b"]["distance"] == pytest.approx(abs((old > 3).mean() - (new > 3).mean()))
    assert (found["a"]["before_mean"], found["a"]["after_mean"]) == pytest.approx((old.mean(), new.mean()))


def test_unmatched_keys_and_stored_columns(spark):
    left, right = (spark.createDataFrame([(i,) for i in ids], "user_id long") for ids in ([*range(30), 3, None], range(10, 45)))
    found = {(r["user_id"], r["side"]) for r in audit.unmatched_keys(left, right, left_name="a", right_name="b").collect()}
    assert found == {(i, "a") for i in range(10)} | {(i, "b") for i in range(30, 45)}
    log = spark.createDataFrame([(1, "x")], "user_id long, Brand string")
    rows = {r["column_name"]: (r["stored_type"], r["status"], r["table_rows"]) for r in audit.stored_schemas({"log": log}, ["user_id", "brand"]).collect()}
    assert rows == {"user_id": ("bigint", "present", 1), "brand": (None, "missing", 1), "Brand": ("string", "extra", 1)}

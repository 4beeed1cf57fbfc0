"""Ordered track operators: rank merge, interpolated positions, drift, windows."""

from __future__ import annotations

import datetime as dt

import pytest
from floeflow.plans.floats import drift_rows, gap_screen

T0 = dt.datetime(2022, 9, 1)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def test_drift_central_difference(spark):
    good = spark.createDataFrame(
        [("F1", at(1000 * k), 70.0 + 0.001 * k, -150.0) for k in range(5)]
        + [("F2", at(1000 * k), 70.0, -150.0) for k in range(3)],
        "platform_id string, ts timestamp, lat double, lon double",
    )
    out = {(r["platform_id"], r["ts"]): r for r in drift_rows(good).collect()}
    speeds = [out[("F1", at(1000 * k))]["drift_speed"] for k in range(5)]
    assert speeds[0] is None and speeds[4] is None
    assert speeds[1:4] == pytest.approx([0.111195] * 3, rel=1e-4)
    assert out[("F1", at(2000))]["drift_dir"] == pytest.approx(0.0, abs=1e-9)
    assert all(out[("F2", at(1000 * k))]["drift_speed"] is None for k in range(3))


def test_gap_screen(spark):
    hour = 3600
    good = spark.createDataFrame(
        [("F1", at(t), 70.0 + 0.001 * i, -150.0) for i, t in enumerate([0, 2 * hour, 4 * hour, 7 * hour, 10 * hour])],
        "platform_id string, ts timestamp, lat double, lon double",
    )
    out = {r["ts"]: r for r in gap_screen(drift_rows(good)).collect()}
    assert out[at(2 * hour)]["drift_speed"] is not None
    assert out[at(2 * hour)]["drift_north"] == pytest.approx(out[at(2 * hour)]["drift_speed"])
    assert out[at(7 * hour)]["drift_speed"] is None

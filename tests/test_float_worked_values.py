"""Float jobs on messages made up for the test, with values worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from floeflow.plans import floats
from test_float_messages import battery, ct, f32, met, record, waves

FILES = "file_name string, received_ts timestamp, content binary"


def run(spark, folder, job, messages, *args):
    """Rows of a job over one message an hour, by platform and hour."""
    rows = [
        (f"buoy-{name}-01Sep2022_{hour:02}0000.sbd", dt.datetime(2022, 9, 1), bytearray(b"7" + body))
        for (name, hour), body in messages.items()
    ]
    spark.createDataFrame(rows, FILES).write.mode("overwrite").parquet(folder + "/float_messages.parquet")
    found = {}
    for r in job(spark, folder, *args).collect():
        found.setdefault((r["platform_id"], r["ts"].hour), []).append(r)
    return found


def wind(u, v, energy, freq):
    return record(11, f32(0.2, 1e-4, u, v, 0.0, 1.0, 0.5, 1.0, *freq, *energy))


def test_wind_stress_from_the_inertial_range(spark, scratch_dir):
    # Only bins between 1.5 and 3 Hz count: energy * freq^(5/3) is 0.5 in two of them, 2 in
    # the third, and far off outside.
    freq = [1.5, 1.6, 2.0, 2.9, 3.0] + [0.1] * 111
    energy = [9.0] + [0.5 / 1.6 ** (5 / 3), 0.5 / 2 ** (5 / 3), 2.0 / 2.9 ** (5 / 3)] + [9.0] * 112
    messages = {("F1", 0): wind(3.0, 4.0, energy, freq), ("F1", 1): wind(0.0, 0.0, energy, freq),
                ("F1", 2): wind(3.0, 4.0, energy, [0.1] * 116), ("F1", 3): battery(12.0)}
    found = run(spark, scratch_dir, floats.wind_stress_inertial, messages)
    assert sorted(h for _, h in found) == [0, 1, 2]
    # level 1; epsilon = (1 / (0.55 * (5 / 2pi)^(2/3)))^1.5 = 0.55^-1.5 * 2pi / 5 = 3.08083
    (row,) = found["F1", 0]
    assert (row["level"], row["epsilon"]) == pytest.approx((1.0, 3.08083), rel=1e-5)
    assert row["ustar"] == pytest.approx((0.4 * 3.08083 * 0.95) ** (1 / 3) / 2, rel=1e-5)
    assert found["F1", 1][0]["epsilon"] is None and found["F1", 1][0]["level"] == pytest.approx(1.0)
    assert found["F1", 2][0]["level"] is None and found["F1", 2][0]["ustar"] is None


def profile(*eps):
    return record(9, len(eps).to_bytes(2, "little") + f32(*eps) + (0).to_bytes(2, "little"))


def test_dissipation_of_either_profile(spark, scratch_dir):
    unit = 10 ** (8 / 3)
    up = record(0, f32(*[2e-6] * 15, float("nan")))
    messages = {
        ("F1", 0): up + profile(1e-9, 1e-9),  # the uplooking profile comes first
        ("F1", 1): record(0, f32(*[0.0] * 16)) + profile(3e-9, float("nan"), 1e-9),
        ("F1", 2): profile(0.0, 0.0),
    }
    total = run(spark, scratch_dir, floats.integrated_dissipation, messages)
    # 15 cells of 4 cm with 2e-6 m2/s3 in water of 1030 kg/m3
    assert total["F1", 0][0]["dissipation_w_m2"] == pytest.approx(15 * 2e-6 * 0.04 * 1030)
    assert total["F1", 1][0]["dissipation_w_m2"] == pytest.approx(4e-9 * unit * 0.04 * 1030)
    assert [total["F1", h][0]["source"] for h in (0, 1)] == ["up", "hr"] and ("F1", 2) not in total
    cells = run(spark, scratch_dir, floats.turbulence_profile_long, messages)
    first, *_, last = sorted(cells["F1", 0], key=lambda r: r["cell"])
    assert (first["source"], first["z"], first["eps"]) == ("up", pytest.approx(0.62), pytest.approx(2e-6))
    assert first["log_eps"] == pytest.approx(math.log10(2e-6), rel=1e-6)
    assert (last["cell"], last["z"], last["eps"], last["log_eps"]) == (15, pytest.approx(0.02), None, None)
    assert [r["z"] for r in sorted(cells["F1", 1], key=lambda r: r["cell"])] == pytest.approx([0.12, 0.16, 0.20])


def test_compiled_track(spark, scratch_dir):
    """A float that drifts north by 0.036 degrees an hour, with one fault in each burst."""
    fix = lambda hour, **more: waves(lat=72.0 + 0.036 * hour, lon=-150.0, **more)
    messages = {("F1", h): fix(h) + met() + ct(1.0, 30.0) + battery(12.0) for h in range(8)}
    messages["F1", 1] = fix(1) + met(wind_speed=31.0, wind_dir=90.0)  # too much wind
    messages["F1", 2] = fix(2) + met(air_temp=-21.0, wind_speed=5.0)  # no such air
    messages["F1", 5] = fix(5) + met(drift_speed=1.6)  # on deck
    messages["F2", 0] = fix(0) + met(wind_speed=31.0, wind_dir=90.0)  # the only burst of its float
    track = run(spark, scratch_dir, floats.float_track_compile, messages, scratch_dir + "/out")
    assert all(len(rows) == 1 for rows in track.values())
    track = {key: rows[0] for key, rows in track.items()}
    assert set(track) == set(messages) - {("F1", 5)}
    # 0.036 degrees of latitude are 4003 m, in 3600 s
    for hour in (1, 2, 3, 4, 6):
        row = track["F1", hour]
        assert row["drift_speed"] == pytest.approx(1.112, abs=2e-3) and row["drift_north"] == pytest.approx(1.112, abs=2e-3)
        assert min(row["drift_dir"], 360 - row["drift_dir"]) == pytest.approx(0, abs=1e-6)
    assert track["F1", 0]["drift_speed"] is None and track["F1", 7]["drift_speed"] is None
    assert (track["F1", 1]["wind_speed"], track["F1", 1]["wind_dir"], track["F1", 1]["air_temp"]) == (None, None, 2.0)
    assert (track["F1", 2]["wind_speed"], track["F1", 2]["air_temp"]) == (None, None)
    assert (track["F1", 3]["wind_speed"], track["F1", 3]["battery"]) == (5.0, 12.0)
    assert track["F2", 0]["wind_speed"] == 31.0

"""Wave records of newer floats, compact floats and gliders, on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import struct

import pytest

from floeflow.plans import waves

RECEIVED = dt.datetime(2022, 9, 1)
BINS = 42


def record(kind: int, *fields) -> bytes:
    """One message record; lists are arrays of float32, whole numbers unsigned integers."""
    body = b""
    for f in fields:
        if isinstance(f, int):
            body += struct.pack("<I", f)
        elif isinstance(f, list):
            body += struct.pack(f"<{len(f)}f", *f)
        elif isinstance(f, bytes):
            body += f
        else:
            body += struct.pack("<f", f)
    return struct.pack("<BBH", kind, 0, len(body)) + body


def arrays(a1: float = 0.5) -> list[list[float]]:
    """Energy, frequency, a1, b1, a2, b2."""
    return [[2.0] * BINS, [0.25] * BINS, [a1] * BINS, [0.5] * BINS, [0.0] * BINS, [0.0] * BINS]


CT = record(4, 30.0, 1.5, 28.0)
MET = record(2, 0.0, 0.0, 5.0, 0.0, 7230.0, 15015.0)
TAIL = [1.5, 12.0, 3.0, 4.0, 0.0]  # water temperature, battery, east, north, altitude
CHECK = [0.0] * BINS

MESSAGES = {
    "buoy-N1-01Sep2022_000000.sbd": b"6" + record(10, 1.5, 8.0, 200.0, *arrays(), CHECK, 72.0, -150.0) + CT,
    "buoy-N1-01Sep2022_010000.sbd": b"6" + record(10, 9999.0, 8.0, 20.0, *arrays(), CHECK, 0.0, -150.0) + MET,
    "buoy-N1-01Sep2022_020000.sbd": b"6" + record(10, 1.5, 8.0, 20.0, *arrays(a1=-1.5), CHECK, 72.0, -150.0) + 2 * CT,
    "buoy-N2-01Sep2022_000000.sbd": b"6"
    + record(51, 1.0, 4.0, 9999.0, [2.0] * BINS, 0.5, 21.0, 0.5, 0.0, -150.0, *TAIL, 2022, 9, 1, 0, 30, 59)
    + CT,
    "buoy-N2-01Sep2022_010000.sbd": b"6"
    + record(50, 1.0, 4.0, 90.0, *arrays(), CHECK, 71.0, -149.0, *TAIL, 2022, 13, 1, 0, 0, 0)
    + record(7, b"picture"),
    "buoy-N3-01Sep2022_000000.sbd": b"6" + record(7, b"old") + record(7, b"new") + b"\x03\x00",
    "buoy-N3-01Sep2022_010000.sbd": b"5" + record(7, b"refused"),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("waves"))
    columns = "file_name string, received_ts timestamp, content binary"
    newer = [(name, RECEIVED, bytearray(content)) for name, content in MESSAGES.items()]
    spark.createDataFrame(newer + newer[:2], columns).write.parquet(f"{path}/newer_float_messages.parquet")
    usual = b"7" + record(3, 2.0, 9.0, 10.0, *arrays(), 73.0, -151.0) + CT
    rows = [("buoy-F1-01Sep2022_000000.sbd", RECEIVED, bytearray(usual))]
    spark.createDataFrame(rows, columns).write.parquet(f"{path}/float_messages.parquet")
    return path


def by_key(df) -> dict:
    rows = df.collect()
    found = {(r["platform_id"], r["ts"].hour): r for r in rows}
    assert len(found) == len(rows)
    return found


def test_burst_waves_take_the_record_a_burst_carries(spark, folder):
    found = by_key(waves.float_burst_waves(spark, folder))
    summary = {k: (r["record_type"], r["hs"], r["tp"], r["dp"], r["lat"], r["lon"], r["ctdepth"]) for k, r in found.items()}
    assert summary == {
        ("F1", 0): (3, 2.0, 9.0, 190.0, 73.0, -151.0, [0.66]),
        ("N1", 0): (10, 1.5, 8.0, 20.0, 72.0, -150.0, [0.18]),
        ("N1", 1): (10, None, None, None, 72.5, -150.25, []),
        ("N1", 2): (10, 1.5, 8.0, None, 72.0, -150.0, [0.66, 1.22]),
        ("N2", 0): (51, 1.0, 4.0, None, None, None, [None]),
        ("N2", 1): (50, 1.0, 4.0, 270.0, 71.0, -149.0, []),
    }
    assert found["N2", 0]["freq"] == [0.5 * (k + 1) for k in range(BINS)]
    assert found["N1", 0]["freq"] == [0.25] * BINS
    assert all(r["energy"] == [2.0] * BINS for r in found.values())


def test_compact_records_with_pictures_and_errors(spark, folder, scratch_dir):
    found = by_key(waves.float_compact_records(spark, folder, scratch_dir))
    assert set(found) == {("N2", 0), ("N2", 1), ("N3", 0)}
    short, full, picture = found["N2", 0], found["N2", 1], found["N3", 0]
    assert (short["record_type"], short["dp"], short["lat"], short["lon"]) == (51, None, None, None)
    assert short["payload_ts"] == dt.datetime(2022, 9, 1, 0, 30, 59)
    assert (full["record_type"], full["dp"], full["lat"], full["payload_ts"]) == (50, 90.0, 71.0, None)
    assert (full["drift_speed"], round(full["drift_dir"], 6)) == (5.0, 36.869898)
    assert (full["water_temp"], full["battery"], full["n_bytes"]) == (1.5, 12.0, 7)
    assert (picture["record_type"], picture["hs"], bytes(picture["picture"])) == (None, None, b"new")
    with open(f"{scratch_dir}/compact_float_pictures/N3/20220901T000000.jpg", "rb") as f:
        assert f.read() == b"new"
    damaged = spark.read.parquet(f"{scratch_dir}/compact_float_errors").collect()
    assert [r["file_name"] for r in damaged] == ["buoy-N3-01Sep2022_000000.sbd"]


def test_glider_waves_keep_the_first_record(spark, tmp_path, scratch_dir):
    def item(ts: str, hs, dp, lat: str = "72.5") -> str:
        return (
            f'{{"timeStamp": "{ts}", "latitude": "{lat}", "longitude": "-150", '
            f'"wave height (m)": {hs}, "peak period (s)": 5, "peak direction (deg)": {dp}}}'
        )

    bodies = {
        1: f'[{item("2022-09-01T00:00:00", "null", 10)}, {item("2022-09-01T00:00:00", 3, 10)}]',
        2: f'[{item("2022-09-01T00:00:00", 4, 10)}, {item("2022-09-01T01:00:00", 9999, 10, "")}]',
        3: f'[{item("2022-09-01T02:00:00", 1.5, 9999)}, {item("soon", 1, 1)}]',
        4: "[]",
        5: f'[{item("2022-09-01T03:00:00", 1, 1)}, {{"timeSt',
        6: item("2022-09-01T04:00:00", 1, 1),
    }
    rows = [(i, "g", RECEIVED, RECEIVED, body) for i, body in bodies.items()]
    schema = "report_id long, vehicle string, window_start timestamp, window_end timestamp, body string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/glider_wave_reports.parquet")
    found = waves.glider_wave_records(spark, str(tmp_path), scratch_dir).orderBy("ts").collect()
    assert [(r["ts"].hour, *r[2:]) for r in found] == [
        (0, None, 5.0, 10.0, 72.5, -150.0),
        (1, None, None, None, None, -150.0),
        (2, 1.5, 5.0, None, 72.5, -150.0),
    ]
    bad = spark.read.parquet(f"{scratch_dir}/glider_wave_quarantine").collect()
    assert sorted(r["report_id"] for r in bad) == [5, 6]

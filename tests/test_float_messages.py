"""Binary float messages: bytes packed here, decoded, compared field by field."""

from __future__ import annotations

import datetime as dt
import os
import struct

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from floeflow.operators.float_decode import DECODED_AT_ONCE, _decode_batches
from floeflow.plans import floats


def record(rtype: int, payload: bytes, port: int = 0) -> bytes:
    return struct.pack("<BBH", rtype, port, len(payload)) + payload


def f32(*values) -> bytes:
    return struct.pack(f"<{len(values)}f", *values)


def met(lat_raw=7234.5, lon_raw=15015.0, wind_dir=90.0, wind_speed=5.0, air_temp=2.0, drift_speed=0.3,
        hhmmss=123456) -> bytes:
    return record(
        2,
        f32(wind_dir, 1.0, wind_speed, 0.5, lat_raw, lon_raw)
        + struct.pack("<4I", 2022, 9, 1, hhmmss)
        + f32(air_temp, 0.1, 1010.0, 0.2, 45.0, 1.0, drift_speed, 0.1),
    )


def waves(hs=1.5, tp=8.0, dp=200.0, lat=72.0, lon=-150.0, a1=0.5, energy=None, histogram=False) -> bytes:
    energy = energy or [0.1 * (k + 1) for k in range(42)]
    freq = [0.04 + 0.01 * k for k in range(42)]
    body = f32(hs, tp, dp) + f32(*energy) + f32(*freq) + f32(*([a1] * 42)) + f32(*([0.1] * 42))
    body += f32(*([0.2] * 42)) + f32(*([0.3] * 42)) + f32(lat, lon)
    if histogram:
        body += f32(*([1.0] * (6 * 32)))
    return record(3, body)


def ct(temp, sal, cond=3.0) -> bytes:
    return record(4, f32(cond, temp, sal))


def battery(v) -> bytes:
    return record(6, f32(v))


def signature(n=4, m=3, empty=False) -> bytes:
    if empty:
        return record(9, b"")
    body = struct.pack("<H", n) + f32(*([1e-6] * n)) + struct.pack("<H", m)
    body += f32(*([0.1] * m)) + f32(*([0.2] * m))
    return record(9, body)


def turbulence(ustar=1.0, eps=1e-4, u=3.0, v=4.0) -> bytes:
    freq = [0.1 * (k + 1) for k in range(116)]
    energy = [0.01] * 116
    return record(11, f32(ustar, eps, u, v, 0.0, 1.0, 0.5, 1.0) + f32(*freq) + f32(*energy))


def write_messages(spark, folder, files):
    # Message files made up for the test: name, arrival time, bytes.
    rows = [(name, dt.datetime(2022, 9, 1, 12) + dt.timedelta(minutes=i), content)
            for i, (name, content) in enumerate(files)]
    spark.createDataFrame(rows, "file_name string, received_ts timestamp, content binary").write.parquet(
        f"{folder}/float_messages.parquet"
    )


def test_decode_job_positions_and_copies(spark, scratch_dir):
    files = [
        ("buoy-F01-01Sep2022_000000.sbd", b"7" + met() + waves(lat=0.0) + battery(11.0)),
        ("buoy-F01-01Sep2022_001000.sbd", b"7" + met() + battery(11.5)),
        ("buoy-F01-01Sep2022_002000.sbd", b"7" + waves(lat=71.0, lon=-151.0)),
        ("buoy-F01-01Sep2022_002000.sbd", b"7" + waves(lat=71.0, lon=-151.0)),
        ("buoy-F01-01Sep2022_003000.sbd", b"5" + waves()),
        ("buoy-F01-01Sep2022_004000.sbd", b"7" + waves(hs=9999.0)),
        ("buoy-F01-01Sep2022_005000.sbd", b"7" + waves(dp=9999.0)),
    ]
    write_messages(spark, scratch_dir, files)
    pos = {r["ts"].minute: r for r in floats.backup_position(spark, scratch_dir).collect()}
    assert pos[0]["lat"] == pytest.approx(72.575) and pos[0]["source"] == "backup"
    assert pos[10]["lat"] == pytest.approx(72.575) and pos[10]["lon"] == pytest.approx(-150.25)
    assert pos[20]["lat"] == pytest.approx(71.0) and pos[20]["source"] == "primary"
    names = {r["file_name"]: r["n_copies"] for r in floats.float_name_parse(spark, scratch_dir).collect()}
    assert names["buoy-F01-01Sep2022_002000.sbd"] == 2
    decoded = {r["ts"].minute: r for r in floats.float_message_decode(spark, scratch_dir,
                                                                        out_dir=scratch_dir + "/o").collect()}
    assert len(decoded) == 6
    assert decoded[30]["accepted"] is False and decoded[30]["hs"] is None
    assert decoded[40]["hs"] is None and decoded[40]["dp"] is None
    assert decoded[50]["hs"] == pytest.approx(1.5) and decoded[50]["dp"] is None
    rejects = floats.payload_version_rejects(spark, scratch_dir).collect()
    assert [(r["file_name"], r["reason"]) for r in rejects] == [("buoy-F01-01Sep2022_003000.sbd", "version")]


def test_bad_bursts_and_moments(spark, scratch_dir):
    files = [
        ("buoy-F02-01Sep2022_000000.sbd", b"7" + waves(lon=0.0)),
        ("buoy-F02-01Sep2022_001000.sbd", b"7" + waves(hs=-1.0)),
        ("buoy-F02-01Sep2022_002000.sbd", b"7" + waves() + ct(1.0, -1.0) + ct(1.0, -2.0)),
        ("buoy-F02-01Sep2022_003000.sbd", b"7" + waves() + ct(1.0, -1.0) + record(4, b"")),
        ("buoy-F02-01Sep2022_004000.sbd", b"7" + waves() + met(drift_speed=2.0)),
        ("buoy-F02-01Sep2022_005000.sbd", b"7" + waves(a1=1.5)),
    ]
    write_messages(spark, scratch_dir, files)
    good = sorted(r["ts"].minute for r in floats.bad_burst_filter(spark, scratch_dir,
                                                                   out_dir=scratch_dir + "/o").collect())
    assert good == [30, 50]
    screened = {r["ts"].minute: r for r in floats.moment_screen(spark, scratch_dir).collect()}
    assert screened[50]["screened"] and screened[50]["a1"] is None and screened[50]["dp"] is None
    assert not screened[0]["screened"] and len(screened[0]["a1"]) == 42


def test_turbulence_and_profiles(spark, scratch_dir):
    files = [
        ("buoy-F03-01Sep2022_000000.sbd", b"7" + turbulence(ustar=1.0, eps=1e-4) + signature()),
        ("buoy-F03-01Sep2022_001000.sbd", b"7" + turbulence(ustar=9999.0) + signature(empty=True)),
    ]
    write_messages(spark, scratch_dir, files)
    rep = {r["ts"].minute: r for r in floats.friction_velocity_repair(spark, scratch_dir).collect()}
    assert rep[0]["ustar"] == pytest.approx((0.4 * 1e-4 * 0.9) ** (1 / 3), rel=1e-5)
    assert rep[10]["ustar"] is None and rep[10]["epsilon"] is None
    wind = {r["ts"].minute: r for r in floats.wind_from_components(spark, scratch_dir).collect()}
    assert wind[0]["wind_speed"] == pytest.approx(5.0)
    cells = {r["ts"].minute: r for r in floats.cell_depth_vectors(spark, scratch_dir).collect()}
    assert cells[0]["hr_z"] == pytest.approx([0.12, 0.16, 0.20, 0.24])
    assert cells[0]["prof_z"] == pytest.approx([0.35, 0.85, 1.35])
    assert cells[0]["hr_eps"][0] == pytest.approx(1e-6 * 10 ** (8 / 3), rel=1e-5)
    assert cells[10]["hr_eps"] == [None] * 64 and cells[10]["prof_z"] == [None] * 40
    prof = floats.turbulence_profile_long(spark, scratch_dir).collect()
    assert {r["source"] for r in prof} == {"hr"} and len(prof) == 4
    velocity = floats.velocity_profile_long(spark, scratch_dir).orderBy("cell").collect()
    assert [r["speed"] for r in velocity] == pytest.approx([(0.01 + 0.04) ** 0.5] * 3, rel=1e-5)
    stress = floats.wind_stress_inertial(spark, scratch_dir).filter(F.minute("ts") == 0).collect()[0]
    assert stress["level"] is not None and stress["ustar"] > 0


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_burst_archive_round_trip(spark, which, request, scratch_dir):
    folder = request.getfixturevalue(which)
    written = floats.float_burst_archive(spark, folder, out_dir=scratch_dir)
    want = floats.accepted(spark, folder).drop("accepted")
    assert written.columns == want.columns
    assert written.exceptAll(want).count() == 0
    assert want.exceptAll(written).count() == 0
    platforms = {r["platform_id"] for r in want.select("platform_id").distinct().collect()}
    folders = {n.split("=", 1)[1] for n in os.listdir(os.path.join(scratch_dir, "float_burst_archive")) if "=" in n}
    assert folders == platforms


def test_large_batches_are_decoded_in_slices():
    """Made-up messages with a battery record each; decoded rows never pile up in one batch."""
    n = 2 * DECODED_AT_ONCE + 3
    columns = {
        "file_name": [f"m{i}" for i in range(n)],
        "n_copies": [1] * n,
        "first_received": pa.array([dt.datetime(2022, 9, 1, tzinfo=dt.timezone.utc)] * n, pa.timestamp("us", "UTC")),
        "content": [b"6" + struct.pack("<BBHf", 6, 0, 4, i) for i in range(n)],
    }
    out = list(_decode_batches(iter([pa.RecordBatch.from_pydict(columns)])))
    assert max(b.num_rows for b in out) <= DECODED_AT_ONCE
    rows = [(r["file_name"], r["power"]["battery"]) for b in out for r in b.to_pylist()]
    assert rows == [(f"m{i}", float(i)) for i in range(n)]

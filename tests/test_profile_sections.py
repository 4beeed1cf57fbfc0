"""Current and turbulence sections against a plain reader of the message bytes."""

from __future__ import annotations

import datetime as dt
import math
import os
import struct

import pyarrow.parquet as pq
import pytest

from floeflow.plans.floats import float_profile_sections
from test_float_brute_force import name_key, walk


def floats_of(payload, at, n):
    return [None if math.isnan(v) else v for v in struct.unpack_from(f"<{n}f", payload, at)]


def total(values):
    return sum(v for v in values if v is not None)


def plain_sections(messages):
    """(platform, time, quantity, cell) to source, depth and value."""
    first = {}
    for name, received, content in messages:
        if name not in first or received < first[name][0]:
            first[name] = (received, content)
    out = {}
    for name, (_, content) in first.items():
        version, records, _, _ = walk(content)
        if version is None or version < 6:
            continue
        last = dict(records)
        down = [None if v is None else v / 1000 for v in floats_of(last[1], 0, 40)] if 1 in last else []
        up = floats_of(last[0], 0, 16) if 0 in last else []
        hr, east, north = [], [], []
        if last.get(9):
            n = struct.unpack_from("<H", last[9])[0]
            hr = [None if v is None else v * 10 ** (8 / 3) for v in floats_of(last[9], 2, n)]
            m = struct.unpack_from("<H", last[9], 2 + 4 * n)[0]
            east, north = floats_of(last[9], 4 + 4 * n, m), floats_of(last[9], 4 + 4 * n + 4 * m, m)
        chosen = []
        if total(down):
            chosen.append(("speed", "down", lambda i: 0.65 + 0.5 * i, down))
        elif total(east) or total(north):
            speeds = [None if e is None or n is None else math.hypot(e, n) for e, n in zip(east, north)]
            chosen.append(("speed", "slant", lambda i: 0.35 + 0.5 * i, speeds))
        if total(up):
            chosen.append(("dissipation", "up", lambda i: 0.02 + 0.04 * (15 - i), up))
        elif total(hr):
            chosen.append(("dissipation", "hr", lambda i: 0.12 + 0.04 * i, hr))
        for quantity, source, depth, values in chosen:
            for i, v in enumerate(values):
                out[(*name_key(name), quantity, i)] = (source, pytest.approx(depth(i)), None if v is None else pytest.approx(v))
    return out


def compare(spark, folder):
    messages = []
    for table in ("float_messages", "newer_float_messages"):
        rows = pq.read_table(os.path.join(folder, table + ".parquet")).to_pylist()
        messages += [(r["file_name"], r["received_ts"], r["content"]) for r in rows]
    want = plain_sections(messages)
    rows = float_profile_sections(spark, folder).collect()
    found = {(r["platform_id"], r["ts"], r["quantity"], r["cell"]): (r["source"], r["z"], r["value"]) for r in rows}
    assert len(found) == len(rows) and found == want
    return {v[0] for v in want.values()}


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_sections_of_the_given_messages(spark, which, request):
    assert len(compare(spark, request.getfixturevalue(which))) >= 3


def test_every_source_and_what_is_passed_over(spark, scratch_dir):
    nan = math.nan

    def record(kind, *values):
        body = b"".join(struct.pack("<H", v) if isinstance(v, int) else struct.pack(f"<{len(v)}f", *v) for v in values)
        return struct.pack("<BBH", kind, 0, len(body)) + body

    down, up = record(1, [250.0, nan] + [10.0] * 38), record(0, [1e-6] * 15 + [nan])
    beams = record(9, 3, [1e-9, nan, 2e-9], 2, [0.3, nan], [0.4, 0.1])
    opposite = record(9, 2, [0.0, 0.0], 2, [0.5, -0.5], [0.25, 0.0])
    none = record(1, [0.0] * 40) + record(0, [nan] * 16)
    bodies = [down + up + beams, none + beams, beams, none, opposite, beams + record(9), down + none, b""]
    # Made-up messages, one an hour.
    rows = [(f"buoy-N1-01Sep2022_{i:02}0000.sbd", dt.datetime(2022, 9, 1), bytearray(b"7" + b)) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "file_name string, received_ts timestamp, content binary")
    df.write.parquet(scratch_dir + "/newer_float_messages.parquet")
    df.limit(0).write.parquet(scratch_dir + "/float_messages.parquet")
    assert compare(spark, scratch_dir) == {"down", "slant", "up", "hr"}

"""Makers' buoy files against a plain reader, on made-up files with every kind of fault."""

from __future__ import annotations

import datetime as dt
import math
import os

from floeflow.plans.vendor import vendor_file_ingest

UTC = dt.timezone.utc


def plain_time(text):
    try:
        return dt.datetime.strptime(text.strip(), "%m/%d/%Y %H:%M:%S").replace(tzinfo=UTC)
    except ValueError:
        pass
    try:
        days = float(text)
    except ValueError:
        return None
    return dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(seconds=round((days - 719529) * 86400)) if math.isfinite(days) else None


def plain_readings(files, names):
    """Readings, undated lines and unknown names, file by file in the order of arrival."""
    found, undated, unknown = {}, set(), set()
    for name, platform, dialect, received, content in sorted(files, key=lambda f: (f[3], f[0])):
        lines = content.split("\n")
        codes = [names.get((dialect, c)) for c in lines[0].split(",")]
        unknown |= {(dialect, c) for c, code in zip(lines[0].split(","), codes) if code is None}
        place = {code: i for i, code in enumerate(codes) if code}
        for n, line in enumerate(lines[1:], 2):
            if n == len(lines) and line == "":
                continue
            fields = line.split(",")
            at = place.get("Date", len(fields))
            ts = plain_time(fields[at]) if at < len(fields) else None
            if ts is None:
                undated.add((name, n))
                continue
            for code, i in place.items():
                try:
                    value = float(fields[i]) if code != "Date" and i < len(fields) else math.nan
                except ValueError:
                    continue
                if math.isfinite(value):
                    found[platform, ts, code] = value
    return found, undated, unknown


FILES = [  # made up for the test
    ("b.csv", "1", "north", 5, "When,Sea,Hull Salt,sea\n7/1/2022 01:00:00,1.5,30,9\n7/1/2022 01:00:00,,31,8\n7/1/2022 2:00:00,NaN,x,\n"),
    ("a.csv", "1", "north", 5, "When,Sea\n7/1/2022 01:00:00,7.5\n7/1/2022 02:00:00,2.5\nN/A,1\n\n7/1/2022 03:00:00"),
    ("c.csv", "1", "north", 9, "Sea,When,Sea B\n1,7/1/2022 01:00:00,\n2,7/1/2022 04:00:00,-3e0\n4,13/41/2022 04:00:00,1"),
    ("d.csv", "2", "south", 1, "day,Sea\n738724.750208,4\n738724.7502083,5\nInfinity,6\n"),
    ("e.csv", "2", "south", 2, "Sea\n1\n"),
    ("f.csv", "2", "west", 2, "day,Sea\n738724.5,1\n"),
    ("g.csv", "3", "south", 2, ""),
]
NAMES = [("When", "north", "Date"), ("Sea", "north", "Ts"), ("Sea", "north", "Ts"), ("Sea B", "north", "Ts"),
         ("Hull Salt", "north", "Shull"), ("day", "south", "Date"), ("Sea", "south", "Ts")]


def run(spark, folder, out):
    rows = vendor_file_ingest(spark, folder, out).collect()
    lines = spark.read.parquet(out + "/vendor_undated_lines").collect()
    unknown = spark.read.parquet(out + "/vendor_unknown_columns").collect()
    values = {(r["platform_id"], r["ts"].astimezone(UTC), r["code"]): r["value"] for r in rows}
    assert len(values) == len(rows)
    return values, {(r["file_name"], r["line_no"]) for r in lines}, {(r["dialect"], r["raw_name"]) for r in unknown}


def test_faulty_files(spark, scratch_dir):
    files = [(*f[:3], dt.datetime(2022, 8, f[3], tzinfo=UTC), f[4]) for f in FILES]
    schema = "file_name string, platform_id string, dialect string, received_ts timestamp, content string"
    spark.createDataFrame(files, schema).write.parquet(scratch_dir + "/vendor_files.parquet")
    spark.createDataFrame(NAMES, "raw_name string, dialect string, code string").write.parquet(scratch_dir + "/header_names.parquet")
    want = plain_readings(files, {(d, n): c for n, d, c in NAMES})
    assert run(spark, scratch_dir, scratch_dir + "/out") == want
    assert ("c.csv", 4) in want[1] and want[0]["1", dt.datetime(2022, 7, 1, 1, tzinfo=UTC), "Shull"] == 31


def test_given_files(spark, data_root, scratch_dir):
    for name in ("odd", "sf0.01"):
        folder = os.path.join(data_root, name)
        files = [tuple(r) for r in spark.read.parquet(folder + "/vendor_files.parquet")
                 .select("file_name", "platform_id", "dialect", "received_ts", "content").collect()]
        names = {(r["dialect"], r["raw_name"]): r["code"] for r in spark.read.parquet(folder + "/header_names.parquet").collect()}
        got, want = run(spark, folder, f"{scratch_dir}/{name}"), plain_readings(files, names)
        assert got == want and len(want[0]) > 1000 and want[2]

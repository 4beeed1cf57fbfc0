"""Float jobs against a brute-force reader of the message tables.

The reader below walks every message file byte by byte in plain Python (its
own code, not the job's decoder) and states what each job returns; the jobs'
rows must equal it on the mid-size tables and on the odd ones.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import re
import statistics
import struct
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from floeflow.plans import floats

MONTHS = {m: i + 1 for i, m in enumerate("Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split())}
KNOWN = {0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 50, 51}
WAVE_BINS = 42
# Height (m) of the weather measurement by weather record type.
MET_HEIGHT = {2: 0.4, 8: 0.84, 11: 0.71}


def f32(b: bytes, offset: int):
    v = struct.unpack_from("<f", b, offset)[0]
    return None if v != v else float(v)


def name_key(file_name: str):
    m = re.match(r"^buoy-([^-]+)-(\d{2})([A-Za-z]{3})(\d{4})_(\d{2})(\d{2})(\d{2})", file_name)
    if not m:
        return None, None
    d, mon, y, hh, mm, ss = m.groups()[1:]
    return m.group(1), dt.datetime(int(y), MONTHS[mon], int(d), int(hh), int(mm), int(ss))


def walk(content: bytes):
    """(version, [(type, payload)], truncated, n_unknown)."""
    first = chr(content[0]) if content else ""
    version = int(first) if first.isdigit() else None
    recs, p, truncated = [], 1, False
    while p < len(content):
        if p + 4 > len(content):
            truncated = True
            break
        rtype, _port, size = struct.unpack_from("<BBH", content, p)
        p += 4
        if p + size > len(content):
            truncated = True
            break
        recs.append((rtype, content[p:p + size]))
        p += size
    return version, recs, truncated, sum(1 for t, _ in recs if t not in KNOWN)


def u32(b: bytes, offset: int) -> int:
    return struct.unpack_from("<I", b, offset)[0]


def half_up(v, digits: int = 3):
    """Round half up on the shown decimal, as the jobs state their rounding."""
    if v is None:
        return None
    q = Decimal(1).scaleb(-digits)
    return float(Decimal(repr(v)).quantize(q, rounding=ROUND_HALF_UP))


def ddmm(v, negate=False):
    if v is None:
        return None
    if v == 0:
        return 0.0
    if 0 < v < 1000:
        return None
    d = math.floor(v / 100)
    out = d + (v - 100 * d) / 60
    return -out if negate else out


def bursts(folder: str) -> list[dict]:
    """One dict per accepted distinct file, fields read by hand."""
    first = {}
    for r in pq.read_table(os.path.join(folder, "float_messages.parquet")).to_pylist():
        if r["file_name"] not in first or r["received_ts"] < first[r["file_name"]]["received_ts"]:
            first[r["file_name"]] = r
    out = []
    for name, r in first.items():
        version, recs, truncated, n_unknown = walk(r["content"])
        if version is None or version < 6:
            continue
        pid, ts = name_key(name)
        last = {t: b for t, b in recs}
        w, m = last.get(3), last.get(2)
        row = {"platform_id": pid, "ts": ts, "hs": None, "tp": None, "dp": None, "a1": None, "b1": None,
               "w_lat": None, "w_lon": None, "met": None, "types": {t for t, _ in recs if t in KNOWN}}
        if w is not None and len(w) >= 12:
            hs, tp, dp = f32(w, 0), f32(w, 4), f32(w, 8)
            if hs == 9999:
                hs = tp = dp = None
            elif dp == 9999:
                dp = None
            row.update(hs=hs, tp=tp, dp=dp)
        if w is not None and len(w) >= 12 + 6 * 4 * WAVE_BINS + 8:
            base = 12 + 6 * 4 * WAVE_BINS
            row.update(w_lat=f32(w, base), w_lon=f32(w, base + 4))
            row["energy"] = [f32(w, 12 + 4 * k) for k in range(WAVE_BINS)]
            row["freq"] = [f32(w, 12 + 4 * WAVE_BINS + 4 * k) for k in range(WAVE_BINS)]
            row["a1"] = [f32(w, 12 + 8 * WAVE_BINS + 4 * k) for k in range(WAVE_BINS)]
            row["b1"] = [f32(w, 12 + 12 * WAVE_BINS + 4 * k) for k in range(WAVE_BINS)]
        if m is not None and len(m) >= 72:
            row["met"] = {"wind_dir": f32(m, 0), "wind_speed": f32(m, 8), "lat_raw": f32(m, 16),
                          "lon_raw": f32(m, 20), "air_temp": f32(m, 40), "drift_speed": f32(m, 64)}
        if row["w_lat"] is not None and row["w_lat"] != 0:
            row["lat"], row["lon"] = row["w_lat"], row["w_lon"]
        elif row["met"] is not None:
            row["lat"], row["lon"] = ddmm(row["met"]["lat_raw"]), ddmm(row["met"]["lon_raw"], True)
        else:
            row["lat"] = row["lon"] = None
        row["weather_types"] = [t for t, _ in recs if t in MET_HEIGHT]
        cts = [b for t, b in recs if t == 4]
        row["salinity"] = [f32(b, 8) if len(b) >= 12 else None for b in cts]
        row["watertemp"] = [f32(b, 4) if len(b) >= 8 else None for b in cts]
        t11 = last.get(11)
        row["ustar"] = f32(t11, 0) if t11 is not None and len(t11) >= 4 else None
        if m is not None and len(m) >= 72:
            row["met"].update(year=u32(m, 24), month=u32(m, 28), day=u32(m, 32), hhmmss=u32(m, 36))
        row["battery"] = f32(last[6], 0) if 6 in last and len(last[6]) >= 4 else None
        out.append(row)
    return out


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def compare(df, want: list[dict], key: tuple[str, ...]):
    got = {tuple(r[k] for k in key): r.asDict() for r in df.collect()}
    exp = {tuple(r[k] for k in key): r for r in want}
    assert set(got) == set(exp)
    for k, row in exp.items():
        for c, v in row.items():
            assert close(got[k][c], v), (k, c, got[k][c], v)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    folder = os.path.join(data_root, request.param)
    return folder, bursts(folder)


KEY = ("platform_id", "ts")


def test_backup_position(spark, case):
    folder, rows = case
    want = [{"platform_id": r["platform_id"], "ts": r["ts"], "lat": r["lat"], "lon": r["lon"]} for r in rows]
    compare(floats.backup_position(spark, folder), want, KEY)


def test_bad_burst_filter(spark, case):
    folder, rows = case
    want = []
    for r in rows:
        drift = r["met"]["drift_speed"] if r["met"] else None
        bad = (r["lon"] == 0) or (r["hs"] is not None and r["hs"] < 0) or (
            r["salinity"] and all(v is not None and v < 0 for v in r["salinity"])
        ) or (drift is not None and drift > 1.5)
        if not bad:
            want.append({"platform_id": r["platform_id"], "ts": r["ts"], "lat": r["lat"], "lon": r["lon"],
                         "hs": r["hs"], "drift_speed": drift})
    compare(floats.bad_burst_filter(spark, folder), want, KEY)


def test_wind_cap_and_class(spark, case):
    folder, rows = case
    screened = []
    for r in rows:
        if r["met"] is None:
            continue
        at, ws = r["met"]["air_temp"], r["met"]["wind_speed"]
        if at is not None and (at == 0 or at < -20 or at > 50):
            ws = None
        screened.append((r["platform_id"], r["ts"], ws, r["met"]["wind_dir"]))
    n = Counter(p for p, *_ in screened)
    capped = [(p, t, None, None) if n[p] > 1 and ws is not None and ws > 30 else (p, t, ws, wd)
              for p, t, ws, wd in screened]
    want = [{"platform_id": p, "ts": t, "wind_speed": ws, "wind_dir": wd} for p, t, ws, wd in capped]
    compare(floats.wind_cap(spark, folder), want, KEY)
    top = defaultdict(float)
    ranged = [(p, t, ws) for p, t, ws, _ in capped if ws is not None and 0 < ws < 50]
    for p, _, ws in ranged:
        top[p] = max(top[p], ws)
    want = [{"platform_id": p, "ts": t, "wind_speed": ws, "wind_class": math.ceil(ws / top[p] * 64)}
            for p, t, ws in ranged]
    compare(floats.relative_wind_class(spark, folder), want, KEY)


def test_moment_screen(spark, case):
    folder, rows = case
    want = []
    for r in rows:
        if r["a1"] is None:
            continue
        screened = any(v is not None and abs(v) > 1 for v in r["a1"] + r["b1"])
        want.append({"platform_id": r["platform_id"], "ts": r["ts"], "screened": screened,
                     "dp": None if screened else r["dp"], "a1": None if screened else r["a1"]})
    compare(floats.moment_screen(spark, folder), want, KEY)


def test_spectral_hs(spark, case):
    folder, rows = case
    want = []
    for r in rows:
        if "energy" not in r:
            continue
        df = statistics.median(r["freq"][k + 1] - r["freq"][k] for k in range(WAVE_BINS - 1))
        vals = [e for e in r["energy"] if e is not None]
        want.append({"platform_id": r["platform_id"], "ts": r["ts"],
                     "hs_spec": 4 * math.sqrt(sum(vals) * df) if vals else None})
    compare(floats.spectral_hs(spark, folder), want, KEY)


def test_payload_completeness(spark, case):
    folder, rows = case
    top = defaultdict(int)
    for r in rows:
        top[r["platform_id"]] = max(top[r["platform_id"]], len(r["types"]))
    want = [{"platform_id": r["platform_id"], "ts": r["ts"], "n_fields": len(r["types"])}
            for r in rows if len(r["types"]) == top[r["platform_id"]]]
    compare(floats.payload_completeness(spark, folder), want, KEY)


def test_fleet_status(spark, case):
    folder, rows = case
    last = {}
    for r in rows:
        if r["platform_id"] not in last or r["ts"] > last[r["platform_id"]]["ts"]:
            last[r["platform_id"]] = r
    want = []
    for p in pq.read_table(os.path.join(folder, "platforms.parquet")).to_pylist():
        if p["family"] != "float":
            continue
        b = last.get(p["platform_id"])

        def fill(v):
            return -999.0 if v is None else v

        want.append({"platform_id": p["platform_id"], "last_ts": b["ts"] if b else None,
                     "battery": fill(b and b["battery"]), "last_lat": fill(b and b["lat"]),
                     "last_lon": fill(b and b["lon"])})
    compare(floats.fleet_status(spark, folder), want, ("platform_id",))


CT_DEPTHS = {1: [0.66], 2: [0.66, 1.22], 3: [0.18, 0.66, 1.22]}


def first_filled(values, depths):
    for v, d in zip(values, depths):
        if v is not None:
            return v, d
    return None, None


def test_float_obs_canonical(spark, case):
    folder, rows = case
    want = []
    for r in rows:
        n = len(r["watertemp"])
        depths = CT_DEPTHS.get(n, [None] * n)
        t, t_depth = first_filled(r["watertemp"], depths)
        s, s_depth = first_filled(r["salinity"], depths)
        depth = t_depth if t_depth is not None else s_depth
        if t is not None and t > 10:
            t = None
        if s is not None and s < 10:
            s = None
        want.append({"platform_id": r["platform_id"], "ts": r["ts"], "lat": half_up(r["lat"]),
                     "lon": half_up(r["lon"]), "temperature": half_up(t), "salinity": half_up(s),
                     "depth": half_up(depth), "t_depth": half_up(t_depth), "s_depth": half_up(s_depth)})
    compare(floats.float_obs_canonical(spark, folder), want, KEY)


def test_wave_sentinels_and_reciprocal(spark, case):
    folder, rows = case
    want = [{"platform_id": r["platform_id"], "ts": r["ts"], "hs": r["hs"], "tp": r["tp"], "dp": r["dp"],
             "ustar": None if r["ustar"] == 9999 else r["ustar"]} for r in rows]
    compare(floats.wave_sentinels(spark, folder), want, KEY)

    def recip(dp):
        if dp is None:
            return None
        return dp - 180 if dp >= 180 else dp + 180

    want = [{"platform_id": r["platform_id"], "ts": r["ts"], "dp": r["dp"], "dp_recip": recip(r["dp"])}
            for r in rows]
    compare(floats.reciprocal_wave_direction(spark, folder), want, KEY)


def test_packed_time_decode(spark, case):
    folder, rows = case
    want = []
    for r in rows:
        if r["met"] is None:
            continue
        m = r["met"]
        hour, minute = m["hhmmss"] // 10000, (m["hhmmss"] // 100) % 100
        try:
            payload_ts = dt.datetime(m["year"], m["month"], m["day"], hour, minute)
        except ValueError:
            payload_ts = None
        want.append({"platform_id": r["platform_id"], "ts": r["ts"], "hour": hour, "minute": minute,
                     "payload_ts": payload_ts})
    compare(floats.packed_time_decode(spark, folder), want, KEY)


def good_rows(rows):
    """Bursts kept by the bad-burst screen, as in ``test_bad_burst_filter``."""
    out = []
    for r in rows:
        drift = r["met"]["drift_speed"] if r["met"] else None
        bad = (r["lon"] == 0) or (r["hs"] is not None and r["hs"] < 0) or (
            r["salinity"] and all(v is not None and v < 0 for v in r["salinity"])
        ) or (drift is not None and drift > 1.5)
        if not bad:
            out.append(r)
    return out


def expected_drift(rows):
    """Central-difference drift of the good bursts with a position, with the
    seconds between each burst's neighbours (None at the ends)."""
    tracks = defaultdict(list)
    for r in good_rows(rows):
        if r["lat"] is not None and r["lon"] is not None:
            tracks[r["platform_id"]].append(r)
    out = []
    for pid, track in tracks.items():
        track.sort(key=lambda r: r["ts"])
        n = len(track)
        mean_lat = sum(r["lat"] for r in track) / n
        for k, r in enumerate(track):
            speed = direction = span = None
            if 0 < k < n - 1:
                span = (track[k + 1]["ts"] - track[k - 1]["ts"]).total_seconds()
            if n > 3 and span:
                a, b = track[k - 1], track[k + 1]
                vn = math.radians(b["lat"] - a["lat"]) * 6371000 / span
                ve = math.radians(b["lon"] - a["lon"]) * 6371000 * math.cos(math.radians(mean_lat)) / span
                speed = math.sqrt(ve * ve + vn * vn)
                # Zero motion has no bearing; the job reports 90 (east) for it.
                direction = 90.0 if ve == 0 and vn == 0 else math.degrees(math.atan2(ve, vn)) % 360.0
            out.append({"platform_id": pid, "ts": r["ts"], "drift_speed": speed, "drift_dir": direction,
                        "span": span})
    return out


def compare_loose(df, want, key, columns, tol=1e-7):
    got = {tuple(r[k] for k in key): r for r in df.collect()}
    assert set(got) == {tuple(w[k] for k in key) for w in want}
    for w in want:
        g = got[tuple(w[k] for k in key)]
        for c in columns:
            if w[c] is None or g[c] is None:
                assert w[c] == g[c], (c, w, g)
            else:
                assert math.isclose(g[c], w[c], rel_tol=tol, abs_tol=tol), (c, w, g)


def test_drift_velocity(spark, case):
    folder, rows = case
    compare_loose(floats.drift_velocity(spark, folder), expected_drift(rows), KEY, ("drift_speed", "drift_dir"))


def test_drift_gap_screen(spark, case):
    folder, rows = case
    want = []
    for w in expected_drift(rows):
        speed, direction = w["drift_speed"], w["drift_dir"]
        if w["span"] is not None and w["span"] / 2 > 7200:
            speed = direction = None
        east = north = None
        if speed is not None:
            east = speed * math.sin(math.radians(direction))
            north = speed * math.cos(math.radians(direction))
        want.append({"platform_id": w["platform_id"], "ts": w["ts"], "drift_speed": speed,
                     "drift_dir": direction, "drift_east": east, "drift_north": north})
    compare_loose(floats.drift_gap_screen(spark, folder), want, KEY,
                  ("drift_speed", "drift_dir", "drift_east", "drift_north"))


def test_ct_depths_and_inventory(spark, case):
    folder, rows = case
    want = [{"platform_id": r["platform_id"], "ts": r["ts"], "n_ct": len(r["watertemp"]),
             "ctdepth": CT_DEPTHS.get(len(r["watertemp"])), "watertemp": r["watertemp"],
             "salinity": r["salinity"]} for r in rows]
    compare(floats.ct_depths_by_sensor_count(spark, folder), want, KEY)
    depths = defaultdict(set)
    for r in rows:
        depths[r["platform_id"]].update(CT_DEPTHS.get(len(r["watertemp"]), []))
    want = [{"platform_id": p, "depths": sorted(d), "n_depths": len(d)} for p, d in depths.items()]
    compare(floats.ct_depth_inventory(spark, folder), want, ("platform_id",))


def test_met_screen_and_relative_wind(spark, case):
    folder, rows = case
    screened, relative = [], []
    for r in rows:
        m = r["met"]
        if m is None:
            continue
        at, ws = m["air_temp"], m["wind_speed"]
        if at is not None and (at == 0 or at < -20 or at > 50):
            at = ws = None
        screened.append({"platform_id": r["platform_id"], "ts": r["ts"], "air_temp": at, "wind_speed": ws,
                         "wind_dir": m["wind_dir"]})
        no_fix = m["lat_raw"] == 0
        relative.append({"platform_id": r["platform_id"], "ts": r["ts"],
                         "wind_dir_true": None if no_fix else m["wind_dir"],
                         "wind_dir_rel": m["wind_dir"] if no_fix else None, "wind_speed": m["wind_speed"]})
    compare(floats.met_screen(spark, folder), screened, KEY)
    compare(floats.relative_wind(spark, folder), relative, KEY)


def test_wave_records_union(spark, case):
    folder, rows = case
    want = [{"source": "float", "platform_id": r["platform_id"], "ts": r["ts"], "hs": r["hs"],
             "lat": r["lat"], "lon": r["lon"]} for r in rows if r["hs"] is not None]
    compare(floats.wave_records_union(spark, folder), want, ("source", *KEY))


def test_wave_attenuation_fit(spark, case):
    folder, rows = case
    recs = [r for r in rows if r["hs"] is not None and r["hs"] > 0 and r["lat"] is not None]
    xs = [(math.radians(r["lat"] - 72.4) * 6371000, r["hs"]) for r in recs]
    out = [hs for x, hs in xs if x < 0]
    inside = [(x, hs) for x, hs in xs if x > 0]
    h0 = sum(out) / len(out) if out else None
    alpha = None
    if out and inside:
        alpha = sum(x * (math.log(h0) - math.log(hs)) for x, hs in inside) / sum(x * x for x, _ in inside)
    got = floats.wave_attenuation_fit(spark, folder).collect()
    assert len(got) == 1
    g = got[0]
    assert (g["n_out"], g["n_in"]) == (len(out), len(inside))
    for c, v in (("h0", h0), ("alpha", alpha)):
        if v is None or g[c] is None:
            assert g[c] == v, (c, g[c], v)
        else:
            assert math.isclose(g[c], v, rel_tol=1e-9), (c, g[c], v)


def test_spectral_mean_frequency(spark, case):
    folder, rows = case
    acc = defaultdict(list)
    for r in rows:
        if "freq" in r:
            for k, f in enumerate(r["freq"]):
                acc[(r["platform_id"], k)].append(f)
    want = []
    for (pid, k), fs in acc.items():
        vals = [f for f in fs if f is not None]
        want.append({"platform_id": pid, "k": k, "mean_freq": sum(vals) / len(vals) if vals else None,
                     "n_bursts": len(fs)})
    compare_loose(floats.spectral_mean_frequency(spark, folder), want, ("platform_id", "k"),
                  ("mean_freq",), tol=1e-9)


def test_latitude_aspect(spark, case):
    folder, rows = case
    lats = defaultdict(list)
    for r in rows:
        if r["lat"] is not None:
            lats[r["platform_id"]].append(r["lat"])
    want = []
    for pid, v in lats.items():
        mean_lat = sum(v) / len(v)
        want.append({"platform_id": pid, "mean_lat": mean_lat, "aspect": 1 / abs(math.cos(math.radians(mean_lat)))})
    compare_loose(floats.latitude_aspect(spark, folder), want, ("platform_id",), ("mean_lat", "aspect"), tol=1e-9)


def test_met_height_by_record(spark, case):
    folder, rows = case
    want = []
    for r in rows:
        last = r["weather_types"][-1] if r["weather_types"] else None
        want.append({"platform_id": r["platform_id"], "ts": r["ts"],
                     "met_height": MET_HEIGHT.get(last), "source_type": last})
    compare(floats.met_height_by_record(spark, folder), want, KEY)


def spectral_hs_of(energy, freq):
    df = statistics.median(freq[k + 1] - freq[k] for k in range(WAVE_BINS - 1))
    vals = [e for e in energy if e is not None]
    return 4 * math.sqrt(sum(vals) * df) if vals else None


def infill(energy, freq):
    """Zero bins above 0.04 Hz interpolated between the nearest bins with energy,
    with (0.04, 0) as an extra anchor, when more than 10 bins have energy."""
    if sum(1 for e in energy if e is not None and e > 0) <= 10:
        return list(energy)
    anchors = [(0.04, 0.0)] + [(f, e) for f, e in zip(freq, energy) if e is not None and e > 0]
    out = []
    for f, e in zip(freq, energy):
        if e == 0 and f > 0.04:
            lo = max((a for a in anchors if a[0] < f), default=None)
            hi = min((a for a in anchors if a[0] > f), default=None)
            if lo is not None and hi is not None:
                e = lo[1] + (hi[1] - lo[1]) * (f - lo[0]) / (hi[0] - lo[0])
        out.append(e)
    return out


def test_spectral_zero_infill(spark, case):
    folder, rows = case
    want = []
    for r in rows:
        if "energy" not in r:
            continue
        filled = infill(r["energy"], r["freq"])
        want.append({"platform_id": r["platform_id"], "ts": r["ts"], "energy": filled,
                     "hs_filled": spectral_hs_of(filled, r["freq"])})
    got = {(g["platform_id"], g["ts"]): g for g in floats.spectral_zero_infill(spark, folder).collect()}
    assert set(got) == {(w["platform_id"], w["ts"]) for w in want}
    for w in want:
        g = got[(w["platform_id"], w["ts"])]
        assert len(g["energy"]) == len(w["energy"])
        for a, b in zip(g["energy"], w["energy"]):
            assert (a is None) == (b is None) and (a is None or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12))
        assert (g["hs_filled"] is None) == (w["hs_filled"] is None)
        if w["hs_filled"] is not None:
            assert math.isclose(g["hs_filled"], w["hs_filled"], rel_tol=1e-9)


def test_spectrogram_rows(spark, case):
    folder, rows = case
    want = []
    for r in rows:
        if "energy" not in r:
            continue
        for k, (f, e) in enumerate(zip(r["freq"], r["energy"])):
            want.append({"platform_id": r["platform_id"], "ts": r["ts"], "k": k, "freq": f, "energy": e,
                         "log_energy": math.log10(e) if e is not None and e > 0 else None})
    compare(floats.spectrogram_rows(spark, folder), want, ("platform_id", "ts", "k"))


def test_float_ct_wide(spark, case, tmp_path):
    folder, rows = case
    want = []
    for r in rows:
        depths = CT_DEPTHS.get(len(r["watertemp"])) or []
        row = {"platform_id": r["platform_id"], "ts": r["ts"]}
        for i in range(3):
            row[f"ctdepth_{i + 1}"] = half_up(depths[i]) if i < len(depths) else None
            row[f"watertemp_{i + 1}"] = half_up(r["watertemp"][i]) if i < len(r["watertemp"]) else None
            row[f"salinity_{i + 1}"] = half_up(r["salinity"][i]) if i < len(r["salinity"]) else None
        want.append(row)
    compare(floats.float_ct_wide(spark, folder, out_dir=str(tmp_path)), want, KEY)

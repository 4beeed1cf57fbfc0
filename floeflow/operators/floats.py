"""Per-burst quantities of decoded float messages.

Every function returns Spark column expressions over one decoded burst row
(``floeflow.sources.sbd.DECODED_SCHEMA``).  Spectral and profile arithmetic uses
higher-order array functions, so it runs inside the JVM per row, with no
explode or shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from floeflow.functions.columns import compass_degrees, ddmm_to_degrees, null_double, speed

SENTINEL = 9999.0
# Depths (m) of the CT sensors by how many CT records a burst carries.
CT_DEPTHS_BY_COUNT = {3: (0.18, 0.66, 1.22), 2: (0.66, 1.22), 1: (0.66,)}
# Height (m) of the weather measurement by the kind of weather record.
MET_HEIGHT_BY_TYPE = {2: 0.4, 8: 0.84, 11: 0.71}
# Cell geometry of the current profilers: blanking distance and cell size (m).
HR_BLANKING, HR_CELL = 0.10, 0.04
PROFILE_BLANKING, PROFILE_CELL = 0.10, 0.5
#: Blanking distance (m) of the downlooking profiler.
DOWNLOOKING_BLANKING = 0.4
UPLOOKING_BLANKING, UPLOOKING_CELL = 0.10, 0.04
DISSIPATION_UNIT_FACTOR = 10 ** (8 / 3)
SEAWATER_DENSITY = 1030.0
# Inertial-range wind stress constants: Kolmogorov constant, von Karman
# constant, height factor, and the frequency band (Hz).
KOLMOGOROV, VON_KARMAN, STRESS_HEIGHT = 0.55, 0.4, 0.95
INERTIAL_BAND = (1.5, 3.0)
# Friction velocity recomputed from dissipation when it was stored as 1.
REPAIR_HEIGHT = 0.9


def has(record: str) -> Column:
    return F.col(record).isNotNull()


def complete_waves() -> Column:
    """A wave record whose 42-bin energy and frequency arrays are both complete."""
    return (F.size("waves.energy") == 42) & (F.size("waves.freq") == 42)


# --- wave summary ---------------------------------------------------------

def wave_sentinel_columns() -> list[Column]:
    """hs, tp, dp of the wave record with the 9999 sentinel as NULL: a height of
    9999 blanks all three, a direction of 9999 blanks the direction only."""
    hs, tp, dp = F.col("waves.hs"), F.col("waves.tp"), F.col("waves.dp")
    bad_hs = F.coalesce(hs == SENTINEL, F.lit(False))
    bad_dp = bad_hs | F.coalesce(dp == SENTINEL, F.lit(False))
    return [
        F.when(bad_hs, null_double()).otherwise(hs).alias("hs"),
        F.when(bad_hs, null_double()).otherwise(tp).alias("tp"),
        F.when(bad_dp, null_double()).otherwise(dp).alias("dp"),
    ]


def ustar_sentinel() -> Column:
    u = F.col("turbulence.ustar")
    return F.when(u == SENTINEL, null_double()).otherwise(u).alias("ustar")


def moment_screen_columns() -> list[Column]:
    """Directional moments and peak direction blanked when any |a1| or |b1| > 1."""
    screened = F.coalesce(
        F.exists("waves.a1", lambda v: F.abs(v) > 1) | F.exists("waves.b1", lambda v: F.abs(v) > 1),
        F.lit(False),
    )
    dp = wave_sentinel_columns()[2]
    null_arr = F.lit(None).cast("array<double>")
    out = [screened.alias("screened"), F.when(screened, null_double()).otherwise(dp).alias("dp")]
    for m in ("a1", "b1", "a2", "b2"):
        out.append(F.when(screened, null_arr).otherwise(F.col(f"waves.{m}")).alias(m))
    return out


# --- CT sensors -------------------------------------------------------------

def ct_depths() -> Column:
    n = F.size("ct")
    expr = None
    for count, depths in CT_DEPTHS_BY_COUNT.items():
        arr = F.array(*[F.lit(d) for d in depths])
        expr = F.when(n == count, arr) if expr is None else expr.when(n == count, arr)
    return expr.otherwise(F.lit(None).cast("array<double>"))


def ct_columns() -> list[Column]:
    return [
        F.size("ct").cast("int").alias("n_ct"),
        ct_depths().alias("ctdepth"),
        F.transform("ct", lambda c: c["watertemp"]).alias("watertemp"),
        F.transform("ct", lambda c: c["salinity"]).alias("salinity"),
    ]


def first_valid_with_depth(field: str, depths: Column) -> Column:
    """struct(value, depth) of the first CT record with a non-null ``field``."""
    pairs = F.transform(
        "ct", lambda c, i: F.struct(c[field].alias("value"), F.try_element_at(depths, i + 1).alias("depth"))
    )
    return F.try_element_at(F.filter(pairs, lambda p: p["value"].isNotNull()), F.lit(1))


# --- weather station -------------------------------------------------------

def met_position_columns() -> list[Column]:
    return [
        F.col("met.lat_raw").alias("lat_raw"),
        F.col("met.lon_raw").alias("lon_raw"),
        ddmm_to_degrees("met.lat_raw").alias("lat"),
        ddmm_to_degrees("met.lon_raw", negate=True).alias("lon"),
    ]


def packed_time_columns() -> list[Column]:
    """Hour and minute of the packed ``hhmmss`` integer (seconds dropped) and the
    weather record's own time."""
    v = F.col("met.hhmmss")
    hour = F.floor(v / 10000).cast("int")
    minute = F.pmod(F.floor(v / 100), F.lit(100)).cast("int")
    payload_ts = F.try_make_timestamp(
        F.col("met.year").cast("int"),
        F.col("met.month").cast("int"),
        F.col("met.day").cast("int"),
        hour,
        minute,
        F.lit(0).cast("decimal(16,6)"),
    )
    return [hour.alias("hour"), minute.alias("minute"), payload_ts.alias("payload_ts")]


def met_screen_columns(low: float = -20.0, high: float = 50.0) -> list[Column]:
    """Air temperature 0, below ``low`` or above ``high`` blanks it and wind speed."""
    at = F.col("met.air_temp")
    bad = F.coalesce((at == 0) | (at < low) | (at > high), F.lit(False))
    return [
        F.when(bad, null_double()).otherwise(at).alias("air_temp"),
        F.when(bad, null_double()).otherwise(F.col("met.wind_speed")).alias("wind_speed"),
        F.col("met.wind_dir").alias("wind_dir"),
    ]


def relative_wind_columns() -> list[Column]:
    """Without a station fix (raw latitude 0) the wind direction is relative."""
    no_fix = F.coalesce(F.col("met.lat_raw") == 0, F.lit(False))
    wd = F.col("met.wind_dir")
    return [
        F.when(no_fix, null_double()).otherwise(wd).alias("wind_dir_true"),
        F.when(no_fix, wd).otherwise(null_double()).alias("wind_dir_rel"),
        F.col("met.wind_speed").alias("wind_speed"),
    ]


def met_height_columns() -> list[Column]:
    """Height of the weather measurement from the last weather record in file order."""
    kinds = F.filter("record_types", lambda t: t.isin(*MET_HEIGHT_BY_TYPE))
    last = F.try_element_at(kinds, F.lit(-1))
    height = None
    for t, h in MET_HEIGHT_BY_TYPE.items():
        height = F.when(last == t, F.lit(h)) if height is None else height.when(last == t, F.lit(h))
    return [height.alias("met_height"), last.cast("int").alias("source_type")]


# --- turbulence and wind ------------------------------------------------------

def wind_component_columns() -> list[Column]:
    u, v = F.col("turbulence.u"), F.col("turbulence.v")
    both = u.isNotNull() & v.isNotNull()
    return [
        u.alias("u"),
        v.alias("v"),
        F.when(both, speed(u, v)).alias("wind_speed"),
        F.when(both, F.degrees(F.atan2(v, u))).alias("wind_dir"),
    ]


def friction_repair_columns() -> list[Column]:
    u, eps = F.col("turbulence.ustar"), F.col("turbulence.epsilon")
    repaired = F.pow(F.lit(VON_KARMAN) * eps * F.lit(REPAIR_HEIGHT), F.lit(1.0 / 3.0))
    return [
        u.alias("ustar_raw"),
        F.when(u == 1, repaired).when(u == SENTINEL, null_double()).otherwise(u).alias("ustar"),
        F.when(u == SENTINEL, null_double()).otherwise(eps).alias("epsilon"),
    ]


def inertial_stress_columns() -> list[Column]:
    """Friction velocity from the inertial range of the wind spectrum."""
    lo, hi = INERTIAL_BAND
    pairs = F.arrays_zip(F.col("turbulence.freq").alias("f"), F.col("turbulence.energy").alias("e"))
    terms = F.filter(
        F.transform(
            F.filter(pairs, lambda p: (p["f"] > lo) & (p["f"] < hi)),
            lambda p: p["e"] * F.pow(p["f"], F.lit(5.0 / 3.0)),
        ),
        lambda x: x.isNotNull(),
    )
    n = F.size(terms)
    level = F.when(n > 0, F.aggregate(terms, F.lit(0.0), lambda a, x: a + x) / n)
    u, v = F.col("turbulence.u"), F.col("turbulence.v")
    ws = speed(u, v)
    ok = level.isNotNull() & ws.isNotNull() & (ws != 0)
    eps = F.pow(level / (F.pow(ws / (2 * math.pi), F.lit(2.0 / 3.0)) * KOLMOGOROV), F.lit(1.5))
    ustar = F.pow(F.lit(VON_KARMAN) * eps * F.lit(STRESS_HEIGHT), F.lit(1.0 / 3.0)) / 2
    return [
        level.alias("level"),
        F.when(ok, eps).alias("epsilon"),
        F.when(ok, ustar).alias("ustar"),
    ]


def compact_drift_columns() -> list[Column]:
    u, v = F.col("compact.u"), F.col("compact.v")
    return [compass_degrees(u, v).alias("drift_dir"), speed(u, v).alias("drift_speed")]


# --- spectra -----------------------------------------------------------------

def array_sum(arr: Column) -> Column:
    """Sum of the non-null elements; NULL when there are none."""
    vals = F.filter(arr, lambda x: x.isNotNull())
    return F.when(F.size(vals) > 0, F.aggregate(vals, F.lit(0.0), lambda a, x: a + x))


def array_median(arr: Column) -> Column:
    """Median of the non-null elements (mean of the middle two for an even count)."""
    s = F.array_sort(F.filter(arr, lambda x: x.isNotNull()))
    n = F.size(s)
    mid = F.floor(n / 2).cast("int")
    odd = F.try_element_at(s, mid + 1)
    even = (F.try_element_at(s, mid) + F.try_element_at(s, mid + 1)) / 2
    return F.when(n == 0, null_double()).when(n % 2 == 1, odd).otherwise(even)


def steps(arr: Column) -> Column:
    """Differences of neighbouring elements, ``arr[k+1] - arr[k]``."""
    n = F.size(arr)
    return F.zip_with(F.slice(arr, 2, n - 1), F.slice(arr, 1, n - 1), lambda a, b: a - b)


def significant_wave_height(energy: Column, freq: Column) -> Column:
    """``4 * sqrt(sum(E) * median(df))`` of an energy spectrum."""
    return 4 * F.sqrt(array_sum(energy) * array_median(steps(freq)))


def zero_infill(energy: Column, freq: Column, anchor_f: float = 0.04, min_bins: int = 10) -> Column:
    """Zero-energy bins above ``anchor_f`` interpolated linearly in frequency between the
    nearest lower and higher bins with energy, with the extra point ``(anchor_f, 0)``.

    Applied only when more than ``min_bins`` bins have energy; bins beyond the last
    bin with energy stay 0.
    """
    pts = F.arrays_zip(freq.alias("f"), energy.alias("e"))
    anchors = F.concat(
        F.array(F.struct(F.lit(anchor_f).alias("f"), F.lit(0.0).alias("e"))),
        F.filter(pts, lambda p: p["e"] > 0),
    )

    def fill(p):
        lo = F.array_max(F.filter(anchors, lambda a: a["f"] < p["f"]))
        hi = F.array_min(F.filter(anchors, lambda a: a["f"] > p["f"]))
        val = lo["e"] + (hi["e"] - lo["e"]) * (p["f"] - lo["f"]) / (hi["f"] - lo["f"])
        return (
            F.when((p["f"] > anchor_f) & (p["e"] == 0) & hi.isNotNull() & lo.isNotNull(), val)
            .otherwise(p["e"])
        )

    enough = F.size(F.filter(energy, lambda e: e > 0)) > min_bins
    return F.when(enough, F.transform(pts, fill)).otherwise(energy)


# --- current profiler ----------------------------------------------------------

def cell_depths(n: Column | int, blanking: float, cell: float) -> Column:
    """Cell centres ``blanking + cell/2 + i*cell`` for i = 0..n-1."""
    n = F.lit(n) if isinstance(n, int) else n
    return F.when(n > 0, F.transform(F.sequence(F.lit(0), n - 1), lambda i: blanking + cell / 2 + i * cell)).otherwise(
        F.array().cast("array<double>")
    )


def nulls(n: int) -> Column:
    return F.array_repeat(null_double(), n)


def cell_vector_columns() -> list[Column]:
    """Signature profiles with cell depths; dissipation converted to m^2/s^3."""
    empty = F.coalesce(F.col("signature.empty"), F.lit(False))
    hr = F.col("signature.hr_eps")
    east, north = F.col("signature.east"), F.col("signature.north")
    return [
        F.when(empty, nulls(64)).otherwise(F.transform(hr, lambda e: e * DISSIPATION_UNIT_FACTOR)).alias("hr_eps"),
        F.when(empty, nulls(64)).otherwise(cell_depths(F.size(hr), HR_BLANKING, HR_CELL)).alias("hr_z"),
        F.when(empty, nulls(40)).otherwise(east).alias("east"),
        F.when(empty, nulls(40)).otherwise(north).alias("north"),
        F.when(empty, nulls(40)).otherwise(cell_depths(F.size(east), PROFILE_BLANKING, PROFILE_CELL)).alias("prof_z"),
    ]


def uplooking_depths() -> Column:
    """Uplooking cells: centres reversed, measured from the transducer (minus blanking)."""
    z = cell_depths(F.size("uplooking.eps"), UPLOOKING_BLANKING, UPLOOKING_CELL)
    return F.transform(F.reverse(z), lambda v: v - UPLOOKING_BLANKING)


def chosen_profile() -> Column:
    """struct(source, z, eps): the uplooking profile when its non-null sum is not 0,
    else the high-resolution Signature profile when its sum is not 0, else NULL."""
    up_eps = F.col("uplooking.eps")
    hr = cell_vector_columns()
    hr_eps, hr_z = hr[0], hr[1]
    up_sum = F.coalesce(array_sum(up_eps), F.lit(0.0))
    hr_sum = F.coalesce(array_sum(hr_eps), F.lit(0.0))
    up = F.struct(F.lit("up").alias("source"), uplooking_depths().alias("z"), up_eps.alias("eps"))
    hrs = F.struct(F.lit("hr").alias("source"), hr_z.alias("z"), hr_eps.alias("eps"))
    return F.when(up_eps.isNotNull() & (up_sum != 0), up).when(
        F.col("signature").isNotNull() & (hr_sum != 0), hrs
    )


def _sums(values: Column) -> Column:
    """Whether the values that are there add up to anything but 0."""
    return F.coalesce(array_sum(values) != 0, F.lit(False))


def profile_sections() -> Column:
    """The profiles a burst offers for maps over depth and time: current speed (m/s), from
    the downlooking profiler or else the slanted beams, and dissipation (m2/s3), from the
    uplooking profiler or else the high-resolution one.  A profile that is all zero or
    missing is passed over."""

    def profile(quantity: str, source: str, z: Column, value: Column) -> Column:
        return F.struct(F.lit(quantity).alias("quantity"), F.lit(source).alias("source"), z.alias("z"), value.alias("value"))

    hr_eps, hr_z, east, north, slant_z = cell_vector_columns()
    down, up = F.col("downlooking.velocity"), F.col("uplooking.eps")
    down_z = cell_depths(F.size(down), DOWNLOOKING_BLANKING, PROFILE_CELL)
    speeds = F.zip_with(east, north, lambda e, n: F.sqrt(e * e + n * n))
    speed = F.when(_sums(down), profile("speed", "down", down_z, down)).when(
        _sums(east) | _sums(north), profile("speed", "slant", slant_z, speeds)
    )
    dissipation = F.when(_sums(up), profile("dissipation", "up", uplooking_depths(), up)).when(
        _sums(hr_eps), profile("dissipation", "hr", hr_z, hr_eps)
    )
    return F.array_compact(F.array(speed, dissipation))

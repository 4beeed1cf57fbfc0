"""Column expressions shared by the operators.

All of them are built-in Spark SQL expressions, so they stay inside whole-stage
code generation; none needs Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6371000.0
METRES_PER_DEGREE = 111000.0


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_double() -> Column:
    return F.lit(None).cast("double")


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes SQL NULL (NULL sorts, compares and averages the way missing data should)."""
    c = col(c)
    return F.when(F.isnan(c), null_double()).otherwise(c)


def round_half_up(c: str | Column, digits: int = 3) -> Column:
    """Round half up on the shown decimal."""
    return F.round(col(c), digits)


def try_double(c: str | Column) -> Column:
    """Text or number to double; text that is not a number gives NULL."""
    return col(c).try_cast("double")


def ddmm_to_degrees(v: str | Column, negate: bool = False) -> Column:
    """``ddmm.mmmm`` (degrees and decimal minutes) to decimal degrees.

    0 stays 0 (a station without a fix reports 0), values strictly between 0
    and 1000 are not a valid position and give NULL; ``negate`` turns a
    west-positive longitude into the usual west-negative one.
    """
    v = col(v)
    deg = F.floor(v / 100)
    value = deg + (v - deg * 100) / 60.0
    out = (
        F.when(v.isNull(), null_double())
        .when(v == 0, F.lit(0.0))
        .when((v > 0) & (v < 1000), null_double())
        .otherwise(value)
    )
    return -out if negate else out


def wrap_longitude(lon: str | Column) -> Column:
    """Longitudes above 180 move to ``lon - 360``."""
    lon = col(lon)
    return F.when(lon > 180, lon - 360).otherwise(lon)


def degree_band(lon: str | Column) -> Column:
    """Nearest whole degree of longitude (halves up), from -179 to 180."""
    band = F.floor(col(lon) + 0.5).cast("int")
    return F.when(band == -180, 180).otherwise(band)


def reciprocal_direction(d: str | Column) -> Column:
    """Direction in the opposite convention (from <-> toward)."""
    d = col(d)
    return F.when(d >= 180, d - 180).otherwise(d + 180)


def compass_degrees(east: str | Column, north: str | Column) -> Column:
    """Bearing clockwise from north in [0, 360) of a vector (east, north)."""
    return F.pmod(F.degrees(F.atan2(col(east), col(north))), F.lit(360.0))


def speed(u: str | Column, v: str | Column) -> Column:
    return F.sqrt(col(u) * col(u) + col(v) * col(v))


def inside_box(lon: str | Column, lat: str | Column, west, east, south, north) -> Column:
    """Strictly inside a (west, east, south, north) box; NULL positions are outside."""
    lon, lat = col(lon), col(lat)
    inside = (lon > west) & (lon < east) & (lat > south) & (lat < north)
    return F.coalesce(inside, F.lit(False))


def flag_bits_clear(flag: str | Column, bits=(5, 7, 8)) -> Column:
    """True when none of the given bits (bit 0 lowest) of an integer flag is set."""
    mask = sum(1 << b for b in bits)
    return col(flag).bitwiseAND(F.lit(mask)) == 0


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """Exact seconds (double, microsecond resolution) between two timestamps."""
    return (F.unix_micros(col(later)) - F.unix_micros(col(earlier))) / 1e6


def iso8601_duration(seconds: str | Column) -> Column:
    """Whole seconds as ISO 8601 ``P{d}DT{hh}H{mm}M{ss}S``."""
    s = col(seconds).cast("long")
    return F.format_string(
        "P%dDT%02dH%02dM%02dS",
        F.floor(s / 86400).cast("long"),
        F.floor(F.pmod(s, F.lit(86400)) / 3600).cast("long"),
        F.floor(F.pmod(s, F.lit(3600)) / 60).cast("long"),
        F.pmod(s, F.lit(60)).cast("long"),
    )


def metres_north(lat: str | Column, ref_lat: float | Column) -> Column:
    """Metres north of a reference latitude on a sphere of radius 6371 km."""
    return F.radians(col(lat) - (ref_lat if isinstance(ref_lat, Column) else F.lit(ref_lat))) * EARTH_RADIUS_M


def fixed_text(c: str | Column, digits: int) -> Column:
    """Number as text with a fixed number of decimals; NULL stays NULL."""
    c = col(c)
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(
        F.format_string(f"%.{digits}f", c)
    )


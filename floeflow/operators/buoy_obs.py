"""Buoy reports to canonical observations.

A report is valid when its device time parses and its platform is registered.
Re-sent reports share ``(platform_id, ts)``; the one received last is kept
(among copies received at the same moment, the most complete one).
Every temperature sensor is paired by position with the platform's depth list,
and the value of the shallowest sensor above 5 m that reported is taken, with
its depth.  Salinity works the same way with the salinity depth list.

The per-report work is a single projection (an array of (depth, ordinal, value)
structs, filtered and reduced with ``array_min``), so the only shuffle of the
whole job is the de-duplication on ``(platform_id, ts)``.  That aggregation
combines map-side, so repeated copies of one report collapse before the
shuffle however many there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floeflow.functions.columns import nan_to_null, round_half_up
from floeflow.sources.buoys import SALINITY_SENSORS, TEMPERATURE_SENSORS, parse_device_time

SHALLOW_LIMIT_M = 5.0

CANONICAL_COLUMNS = (
    "platform_id",
    "ts",
    "lat",
    "lon",
    "temperature",
    "salinity",
    "depth_t",
    "depth_s",
)
CANONICAL_DDL = (
    "platform_id string, ts timestamp, lat double, lon double, temperature double, "
    "salinity double, depth_t double, depth_s double"
)


def sensor_candidates(values: Sequence[str], depths: str | Column) -> Column:
    """Array of ``struct(depth, ordinal, value)``: the n-th sensor with the n-th depth.

    Sensors beyond the depth list get a NULL depth (and so never qualify).
    NaN readings become NULL.
    """
    depths = F.col(depths) if isinstance(depths, str) else depths
    return F.array(
        *[
            F.struct(
                F.try_element_at(depths, F.lit(i + 1)).cast("double").alias("depth"),
                F.lit(i + 1).alias("ordinal"),
                nan_to_null(v).cast("double").alias("value"),
            )
            for i, v in enumerate(values)
        ]
    )


def shallowest_valid(candidates: Column, max_depth: float = SHALLOW_LIMIT_M) -> Column:
    """The candidate with the smallest depth below ``max_depth`` that has a value.

    Returns ``struct(depth, ordinal, value)`` or NULL when no sensor qualifies.
    Equal depths are settled by sensor order.
    """
    ok = F.filter(candidates, lambda s: (s["depth"] < max_depth) & s["value"].isNotNull())
    return F.array_min(ok)


def check_reports(reports: DataFrame, registry: DataFrame) -> DataFrame:
    """Adds ``ts``, the registry depth lists and ``reject_reason`` to every report.

    ``reject_reason`` is NULL for valid reports, ``'bad_time'`` when the device
    time does not parse and ``'unknown_platform'`` when the id is not registered.
    The registry holds one row per platform (its id is unique), so the planner
    broadcasts it when its measured size is small and falls back to a shuffle
    join otherwise.
    """
    reg = registry.select("platform_id", "tdepths", "sdepths", F.lit(True).alias("_registered"))
    out = reports.withColumn("ts", parse_device_time("device_time")).join(
        reg, "platform_id", "left"
    )
    reason = (
        F.when(F.col("ts").isNull(), F.lit("bad_time"))
        .when(F.col("_registered").isNull(), F.lit("unknown_platform"))
        .otherwise(F.lit(None).cast("string"))
    )
    return out.withColumn("reject_reason", reason).drop("_registered")


def canonical_row(extra: Sequence[str] = ()) -> list[Column]:
    """Per-report canonical columns (before de-duplication and rounding)."""
    t = shallowest_valid(sensor_candidates(TEMPERATURE_SENSORS, "tdepths"))
    s = shallowest_valid(sensor_candidates(SALINITY_SENSORS, "sdepths"))
    return [
        F.col("platform_id"),
        F.col("ts"),
        F.col("received_ts"),
        nan_to_null("latitude").alias("lat"),
        nan_to_null("longitude").alias("lon"),
        t["value"].alias("temperature"),
        s["value"].alias("salinity"),
        t["depth"].alias("depth_t"),
        s["depth"].alias("depth_s"),
        filled_count(REPORT_VALUES).alias("_filled"),
    ] + [nan_to_null(c).alias(c) for c in extra]


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: str | Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """One row per key: the one with the greatest ``order`` (one column or several,
    compared left to right; remaining ties: greatest values).

    A grouped ``max`` of a struct led by the order columns: it aggregates
    partially before the shuffle, so duplicate copies cost nothing extra.
    """
    order_cols = [order] if isinstance(order, str) else list(order)
    packed = F.max(F.struct(*[F.col(c) for c in [*order_cols, *columns]])).alias("_latest")
    return df.groupBy(*keys).agg(packed).select(
        *keys, *[F.col("_latest")[c].alias(c) for c in [*order_cols, *columns]]
    )


def filled_count(columns: Sequence[str]) -> Column:
    """Number of present (non-null, non-NaN) values among raw report columns."""
    return sum(
        (F.when(nan_to_null(c).isNotNull(), F.lit(1)).otherwise(F.lit(0)) for c in columns),
        F.lit(0),
    )


# Raw measurement columns whose completeness settles ties between copies of a
# report received at the same time.
REPORT_VALUES = ("latitude", "longitude", *TEMPERATURE_SENSORS, *SALINITY_SENSORS)


def canonical_buoy_obs(
    reports: DataFrame,
    registry: DataFrame,
    extra: Sequence[str] = (),
    keep_received: bool = False,
    rounded: bool = True,
) -> DataFrame:
    """Canonical buoy observations, one row per ``(platform_id, ts)``.

    ``extra`` names numeric raw report columns to carry along from the kept report.
    """
    checked = check_reports(reports, registry).filter(F.col("reject_reason").isNull())
    rows = checked.select(*canonical_row(extra))
    value_cols = ["lat", "lon", "temperature", "salinity", "depth_t", "depth_s", *extra]
    latest = latest_per_key(rows, ["platform_id", "ts"], ["received_ts", "_filled"], value_cols)
    out_cols = [F.col("platform_id"), F.col("ts")]
    for c in ["lat", "lon", "temperature", "salinity", "depth_t", "depth_s"]:
        out_cols.append(round_half_up(c, 3).alias(c) if rounded else F.col(c))
    out_cols += [F.col(c) for c in extra]
    if keep_received:
        out_cols += [F.col("received_ts"), F.col("_filled").alias("filled")]
    return latest.select(*out_cols)


def latest_buoy_obs(reports: DataFrame, registry: DataFrame) -> DataFrame:
    """Latest canonical row of each platform, without building the whole table.

    The canonical table keeps, per ``(platform_id, ts)``, the greatest
    ``(received_ts, completeness, values)``; its latest row per platform is the
    one with the greatest ``ts``.  Both choices are one ordering led by ``ts``,
    so a single grouped ``max`` per platform picks the same row.  It combines
    map-side, so each task ships about one row per platform to the shuffle
    instead of every report, and a platform with a third of all reports costs
    no more than any other.
    """
    checked = check_reports(reports, registry).filter(F.col("reject_reason").isNull())
    rows = checked.select(*canonical_row())
    value_cols = ["lat", "lon", "temperature", "salinity", "depth_t", "depth_s"]
    latest = latest_per_key(rows, ["platform_id"], ["ts", "received_ts", "_filled"], value_cols)
    return latest.select(
        "platform_id", "ts", *[round_half_up(c, 3).alias(c) for c in value_cols]
    )


def distinct_reports(reports: DataFrame, registry: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Valid reports de-duplicated on ``(platform_id, ts)`` with the raw ``columns``
    of the report received last, plus the registry depth lists."""
    checked = check_reports(reports, registry).filter(F.col("reject_reason").isNull())
    rows = checked.select(
        "platform_id",
        "ts",
        "received_ts",
        filled_count(REPORT_VALUES).alias("_filled"),
        *[nan_to_null(c).alias(c) for c in columns],
    )
    latest = latest_per_key(rows, ["platform_id", "ts"], ["received_ts", "_filled"], list(columns))
    depths = registry.select("platform_id", "tdepths", "sdepths")
    return latest.join(depths, "platform_id", "inner")


def sensor_depth_pairs(reports: DataFrame, registry: DataFrame) -> DataFrame:
    """Wide sensor columns melted to ``(platform_id, ts, family, ordinal, depth, value)``.

    Only sensors that have a depth appear (the shorter of sensor list and depth
    list decides); NULL readings stay as rows.
    """
    distinct = distinct_reports(reports, registry, [*TEMPERATURE_SENSORS, *SALINITY_SENSORS])

    def family(name: str, sensors: Sequence[str], depths: str) -> Column:
        return F.transform(
            sensor_candidates(sensors, depths),
            lambda s: F.struct(
                F.lit(name).alias("family"), s["ordinal"], s["depth"], s["value"]
            ),
        )

    melted = distinct.select(
        "platform_id",
        "ts",
        F.explode(
            F.concat(
                family("T", TEMPERATURE_SENSORS, "tdepths"),
                family("S", SALINITY_SENSORS, "sdepths"),
            )
        ).alias("s"),
    )
    return melted.filter(F.col("s.depth").isNotNull()).select(
        "platform_id",
        "ts",
        F.col("s.family").alias("family"),
        F.col("s.ordinal").cast("int").alias("ordinal"),
        F.col("s.depth").alias("depth"),
        F.col("s.value").alias("value"),
    )

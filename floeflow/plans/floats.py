"""Wave-float jobs: decode, quality control, tracks, spectra and profiles.

All jobs start from the raw message table, collapse re-sent files, decode each
file once (the only Python step) and continue with built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floeflow.functions.columns import (
    EARTH_RADIUS_M,
    metres_north,
    round_half_up,
    seconds_between,
    speed,
)
from floeflow.operators import floats as fl
from floeflow.operators.float_decode import (
    accepted_bursts,
    bursts,
    name_platform,
    name_time,
)
from floeflow.operators.sequence import with_neighbours
from floeflow.session import output_path, reuse
from floeflow.sinks.files import read_csv, read_parquet, write_csv, write_parquet
from floeflow.sinks.blobs import write_blobs
from floeflow.sources.sbd import KNOWN_TYPES
from floeflow.sources.tables import read_table

KEY = ["platform_id", "ts"]


def messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "float_messages")


def accepted(spark: SparkSession, folder: str) -> DataFrame:
    return accepted_bursts(messages(spark, folder))


# --- decode and file bookkeeping ------------------------------------------------

DECODE_DDL = (
    "platform_id string, ts timestamp, payload_version int, accepted boolean, hs double, "
    "tp double, dp double, lat double, lon double, battery double, watertemp array<double>, "
    "salinity array<double>, n_unknown int, truncated boolean"
)
DECODE_COLUMNS = [c.split()[0] for c in DECODE_DDL.split(", ")]


def decoded_summary(all_bursts: DataFrame) -> DataFrame:
    """One row per distinct file: version gate, wave summary, position, battery, CT."""
    ok = F.col("accepted")

    def keep(c):
        return F.when(ok, c)

    hs, tp, dp = fl.wave_sentinel_columns()
    return all_bursts.select(
        "platform_id",
        "ts",
        "payload_version",
        F.coalesce("accepted", F.lit(False)).alias("accepted"),
        keep(hs).alias("hs"),
        keep(tp).alias("tp"),
        keep(dp).alias("dp"),
        keep(F.col("lat")).alias("lat"),
        keep(F.col("lon")).alias("lon"),
        keep(F.col("power.battery")).alias("battery"),
        keep(F.transform("ct", lambda c: c["watertemp"])).alias("watertemp"),
        keep(F.transform("ct", lambda c: c["salinity"])).alias("salinity"),
        keep(F.col("n_unknown")).alias("n_unknown"),
        keep(F.col("truncated")).alias("truncated"),
        "file_name",
        "n_copies",
        "first_received",
        "decode_error",
    )


def float_message_decode(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Decode job: writes the burst table partitioned by platform (per-file decode
    errors kept in ``decode_error``) and the rejects table, then returns the burst
    table as written."""
    summary = decoded_summary(bursts(messages(spark, folder)))
    path = output_path(spark, "float_bursts", out_dir)
    write_parquet(summary, path, partition_by=["platform_id"])
    written = read_parquet(
        spark, path, DECODE_DDL + ", file_name string, n_copies bigint, first_received timestamp, "
        "decode_error string"
    )
    write_parquet(rejects_from(written), output_path(spark, "float_rejects", out_dir))
    return written.select(*DECODE_COLUMNS)


def rejects_from(summary: DataFrame) -> DataFrame:
    reasons = F.filter(
        F.array(
            F.when(~F.col("accepted"), F.lit("version")),
            F.when(F.col("truncated"), F.lit("truncated")),
            F.when(F.col("n_unknown") > 0, F.lit("unknown_type")),
        ),
        lambda r: r.isNotNull(),
    )
    return summary.select(
        "file_name",
        F.explode(reasons).alias("reason"),
        F.col("n_copies").alias("copies"),
        "first_received",
    )


def payload_version_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Files refused for an old payload version, truncated records or unknown types."""
    return rejects_from(decoded_summary(bursts(messages(spark, folder))))


def float_name_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Float id and burst time from each distinct file name, with its copy count.

    Reads only the name column: the binary payload never leaves the scan.
    """
    names = messages(spark, folder).groupBy("file_name").agg(F.count(F.lit(1)).alias("n_copies"))
    return names.select(
        "file_name",
        name_platform().alias("platform_id"),
        name_time().alias("ts"),
        "n_copies",
    )


def float_burst_archive(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Compiled per-float burst table: every accepted burst with all record kinds
    in one nullable nested schema, written partitioned by platform."""
    b = accepted(spark, folder).drop("accepted")
    path = output_path(spark, "float_burst_archive", out_dir)
    write_parquet(b, path, partition_by=["platform_id"])
    return spark.read.schema(b.schema).parquet(path).select(*b.columns)


def float_picture_extract(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Picture payloads, one image file per message under ``float_pictures/<platform>/``."""
    pics = accepted(spark, folder).filter(F.col("picture").isNotNull()).select(
        "platform_id",
        "ts",
        "picture",
        F.length("picture").cast("int").alias("n_bytes"),
    )
    names = F.concat(
        F.col("platform_id"), F.lit("/"), F.date_format("ts", "yyyyMMdd'T'HHmmss"), F.lit(".jpg")
    )
    write_blobs(pics.withColumn("_name", names), output_path(spark, "float_pictures", out_dir),
                "_name", "picture")
    return pics


# --- positions and the weather station -------------------------------------------

def backup_position(spark: SparkSession, folder: str) -> DataFrame:
    return accepted(spark, folder).select(
        *KEY, "lat", "lon", F.col("position_source").alias("source")
    )


def ddmm_to_degrees(spark: SparkSession, folder: str) -> DataFrame:
    return accepted(spark, folder).filter(fl.has("met")).select(*KEY, *fl.met_position_columns())


def packed_time_decode(spark: SparkSession, folder: str) -> DataFrame:
    return accepted(spark, folder).filter(fl.has("met")).select(*KEY, *fl.packed_time_columns())


def relative_wind(spark: SparkSession, folder: str) -> DataFrame:
    return accepted(spark, folder).filter(fl.has("met")).select(*KEY, *fl.relative_wind_columns())


def met_height_by_record(spark: SparkSession, folder: str) -> DataFrame:
    return accepted(spark, folder).select(*KEY, *fl.met_height_columns())


def met_screen_rows(b: DataFrame) -> DataFrame:
    return b.filter(fl.has("met")).select(*KEY, *fl.met_screen_columns())


def met_screen(spark: SparkSession, folder: str) -> DataFrame:
    return met_screen_rows(accepted(spark, folder))


def wind_cap_rows(screened: DataFrame, limit: float = 30.0) -> DataFrame:
    """On tracks with more than one row, wind speed above ``limit`` blanks speed and direction."""
    counts = screened.groupBy("platform_id").agg(F.count(F.lit(1)).alias("_n"))
    capped = F.coalesce((F.col("_n") > 1) & (F.col("wind_speed") > limit), F.lit(False))
    return screened.join(counts, "platform_id").select(
        *KEY,
        F.when(capped, None).otherwise(F.col("wind_speed")).cast("double").alias("wind_speed"),
        F.when(capped, None).otherwise(F.col("wind_dir")).cast("double").alias("wind_dir"),
        "air_temp",
    )


def screened_met(spark: SparkSession, folder: str) -> DataFrame:
    """Screened weather rows, written once: the wind cap reads them twice."""
    return reuse(met_screen_rows(accepted(spark, folder)), "float_met_screen")


def wind_cap(spark: SparkSession, folder: str, limit: float = 30.0) -> DataFrame:
    return wind_cap_rows(screened_met(spark, folder), limit).drop("air_temp")


def relative_wind_class(spark: SparkSession, folder: str, limit: float = 30.0) -> DataFrame:
    """Wind class ``ceil(64 * speed / track maximum)`` for speeds strictly between 0 and 50."""
    rows = wind_cap_rows(screened_met(spark, folder), limit).filter(
        (F.col("wind_speed") > 0) & (F.col("wind_speed") < 50)
    )
    top = rows.groupBy("platform_id").agg(F.max("wind_speed").alias("_m"))
    return rows.join(top, "platform_id").select(
        *KEY,
        "wind_speed",
        F.ceil(F.col("wind_speed") / F.col("_m") * 64).cast("int").alias("wind_class"),
    )


# --- wave records ------------------------------------------------------------------

def wave_sentinel_rows(b: DataFrame) -> DataFrame:
    return b.select(*KEY, *fl.wave_sentinel_columns(), fl.ustar_sentinel())


def wave_sentinels(spark: SparkSession, folder: str) -> DataFrame:
    return wave_sentinel_rows(accepted(spark, folder))


def reciprocal_wave_direction(spark: SparkSession, folder: str) -> DataFrame:
    from floeflow.functions.columns import reciprocal_direction

    return wave_sentinels(spark, folder).select(
        *KEY, "dp", reciprocal_direction("dp").alias("dp_recip")
    )


def moment_screen(spark: SparkSession, folder: str) -> DataFrame:
    return accepted(spark, folder).filter(fl.has("waves")).select(*KEY, *fl.moment_screen_columns())


def wave_record_rows(b: DataFrame) -> DataFrame:
    hs, _, _ = fl.wave_sentinel_columns()
    return b.select(F.lit("float").alias("source"), *KEY, hs, "lat", "lon").filter(
        F.col("hs").isNotNull()
    )


def wave_records_union(spark: SparkSession, folder: str) -> DataFrame:
    """Wave height records with a source tag.  Glider replies carry no wave records;
    their rows would be appended here with source 'glider'."""
    return wave_record_rows(accepted(spark, folder))


def decay_fit(records: DataFrame, by: list[str] | None = None, **also: Column) -> DataFrame:
    """Exponential decay of wave height ``hs`` with ``x``, the metres into the ice.

    ``h0`` is the mean height outside (x < 0), ``alpha`` the least squares slope through the
    origin of ``ln h0 - ln hs`` on ``x``.  Since ``sum(x (ln h0 - ln hs)) = ln h0 * sum(x) -
    sum(x ln hs)``, one aggregate of partial sums gives both; each task sends one row of sums
    for every group of ``by``.  ``also`` names further aggregates."""
    inside, outside = F.col("x") > 0, F.col("x") < 0
    sums = records.groupBy(*(by or [])).agg(
        F.avg(F.when(outside, F.col("hs"))).alias("h0"),
        F.count_if(outside).alias("n_out"),
        F.count_if(inside).alias("n_in"),
        F.sum(F.when(inside, F.col("x"))).alias("sx"),
        F.sum(F.when(inside, F.col("x") * F.log(F.col("hs")))).alias("sx_ln_hs"),
        F.sum(F.when(inside, F.col("x") * F.col("x"))).alias("sxx"),
        *[aggregate.alias(name) for name, aggregate in also.items()],
    )
    slope = (F.log(F.col("h0")) * F.col("sx") - F.col("sx_ln_hs")) / F.col("sxx")
    alpha = F.when((F.col("n_out") > 0) & (F.col("n_in") > 0), slope)
    return sums.select(*(by or []), "h0", alpha.alias("alpha"), "n_out", "n_in", *also)


def wave_attenuation_fit(
    spark: SparkSession,
    folder: str,
    start: str | None = None,
    end: str | None = None,
    edge_lat: float = 72.4,
) -> DataFrame:
    """Exponential decay rate of wave height north of the ice edge at ``edge_lat``."""
    rec = wave_record_rows(accepted(spark, folder)).filter(
        (F.col("hs") > 0) & F.col("lat").isNotNull()
    )
    if start is not None:
        rec = rec.filter(F.col("ts") >= F.lit(start).cast("timestamp"))
    if end is not None:
        rec = rec.filter(F.col("ts") <= F.lit(end).cast("timestamp"))
    return decay_fit(rec.select(metres_north("lat", edge_lat).alias("x"), "hs"))


# --- CT sensors and canonical observations ------------------------------------------

def ct_rows(b: DataFrame) -> DataFrame:
    return b.select(*KEY, *fl.ct_columns())


def ct_depths_by_sensor_count(spark: SparkSession, folder: str) -> DataFrame:
    return ct_rows(accepted(spark, folder))


def ct_depth_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted distinct CT depths per float over all its bursts."""
    rows = ct_rows(accepted(spark, folder))
    agg = rows.groupBy("platform_id").agg(
        F.array_sort(
            F.array_distinct(F.flatten(F.collect_set(F.coalesce("ctdepth", F.array().cast("array<double>")))))
        ).alias("depths")
    )
    depths = F.filter("depths", lambda d: d.isNotNull())
    return agg.select("platform_id", depths.alias("depths"), F.size(depths).cast("int").alias("n_depths"))


FLOAT_CT_WIDE_DDL = "platform_id string, ts timestamp, " + ", ".join(
    f"ctdepth_{i} double, watertemp_{i} double, salinity_{i} double" for i in (1, 2, 3)
)


def float_ct_wide(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """CT values as wide columns per sensor position; written as one CSV folder per float."""
    rows = ct_rows(accepted(spark, folder))
    cols = [*KEY]
    for i in (1, 2, 3):
        for name in ("ctdepth", "watertemp", "salinity"):
            cols.append(round_half_up(F.try_element_at(name, F.lit(i)), 3).alias(f"{name}_{i}"))
    wide = rows.select(*cols)
    path = output_path(spark, "float_ct_csv", out_dir)
    write_csv(wide, path, partition_by=["platform_id"])
    back = read_csv(spark, path, FLOAT_CT_WIDE_DDL)
    return back.select(*[c.split()[0] for c in FLOAT_CT_WIDE_DDL.split(", ")])


FLOAT_OBS_DDL = (
    "platform_id string, ts timestamp, lat double, lon double, temperature double, "
    "salinity double, depth double, t_depth double, s_depth double"
)


def float_obs_rows(b: DataFrame) -> DataFrame:
    """Canonical float observation per accepted burst (shallowest filled T and S)."""
    depths = fl.ct_depths()
    t = fl.first_valid_with_depth("watertemp", depths)
    s = fl.first_valid_with_depth("salinity", depths)
    staged = b.select(
        *KEY,
        "lat",
        "lon",
        t["value"].alias("temperature"),
        s["value"].alias("salinity"),
        t["depth"].alias("t_depth"),
        s["depth"].alias("s_depth"),
    )
    return staged.select(
        *KEY,
        round_half_up("lat").alias("lat"),
        round_half_up("lon").alias("lon"),
        round_half_up(F.when(~(F.col("temperature") > 10), F.col("temperature"))).alias("temperature"),
        round_half_up(F.when(~(F.col("salinity") < 10), F.col("salinity"))).alias("salinity"),
        round_half_up(F.coalesce("t_depth", "s_depth")).alias("depth"),
        round_half_up("t_depth").alias("t_depth"),
        round_half_up("s_depth").alias("s_depth"),
    )


def float_obs(spark: SparkSession, folder: str) -> DataFrame:
    return float_obs_rows(accepted(spark, folder))


def float_obs_canonical(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Canonical float table job: written partitioned by platform, returned as written."""
    path = output_path(spark, "float_obs", out_dir)
    write_parquet(float_obs(spark, folder), path, partition_by=["platform_id"])
    return read_parquet(spark, path, FLOAT_OBS_DDL).select(
        *[c.split()[0] for c in FLOAT_OBS_DDL.split(", ")]
    )


# --- bad bursts, drift and the compiled track ---------------------------------------

def flag_bad_bursts(
    b: DataFrame, max_drift: float = 1.5, min_hs: float = 0.0, min_salinity: float = 0.0
) -> DataFrame:
    """Adds ``reason``: why a burst is bad (NULL when good).  A NULL value never makes a burst bad."""
    hs = fl.wave_sentinel_columns()[0]
    sal = F.transform("ct", lambda c: c["salinity"])
    all_negative = (F.size(sal) > 0) & F.forall(sal, lambda s: F.coalesce(s < min_salinity, F.lit(False)))
    drift = F.col("met.drift_speed")
    reason = (
        F.when(F.coalesce(F.col("lon") == 0, F.lit(False)), F.lit("lon_zero"))
        .when(F.coalesce(hs < min_hs, F.lit(False)), F.lit("negative_hs"))
        .when(F.coalesce(all_negative, F.lit(False)), F.lit("negative_salinity"))
        .when(F.coalesce(drift > max_drift, F.lit(False)), F.lit("drift_speed"))
    )
    return b.withColumn("reason", reason).withColumn("hs", hs).withColumn(
        "drift_speed", drift
    )


def good_bursts(spark: SparkSession, folder: str, max_drift: float = 1.5) -> DataFrame:
    """Good bursts with position, written once to a run table: the drift
    computation reads them from several branches, and each would otherwise run
    the message decoder again."""
    good = flag_bad_bursts(accepted(spark, folder), max_drift).filter(F.col("reason").isNull())
    return reuse(good.select(*KEY, "lat", "lon", "hs", "drift_speed"), "float_good_bursts")


def bad_burst_filter(
    spark: SparkSession, folder: str, max_drift: float = 1.5, out_dir: str | None = None
) -> DataFrame:
    """Good bursts; rejected bursts are written with their reason."""
    cols = [*KEY, "lat", "lon", "hs", "drift_speed"]
    flagged = reuse(
        flag_bad_bursts(accepted(spark, folder), max_drift).select(*cols, "reason", "file_name"),
        "float_flagged_bursts",
    )
    write_parquet(
        flagged.filter(F.col("reason").isNotNull()).select(*cols, "reason", "file_name"),
        output_path(spark, "float_bad_bursts", out_dir),
    )
    return flagged.filter(F.col("reason").isNull()).select(*cols)


def drift_rows(good: DataFrame, min_points: int = 4) -> DataFrame:
    """Drift by central differences along each float's track.

    Neighbours come from ``with_neighbours`` (windows per float and day stitched
    by a small per-day table), the track's mean latitude and size from grouped
    aggregates joined back.
    """
    pts = good.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(*KEY, "lat", "lon")
    stats = pts.groupBy("platform_id").agg(
        F.count(F.lit(1)).alias("_n"), F.avg("lat").alias("_mean_lat")
    )
    nb = with_neighbours(pts, "platform_id", "ts", ["lat", "lon"]).join(stats, "platform_id")
    dt = seconds_between("next.ts", "prev.ts")
    ok = (F.col("_n") >= min_points) & F.col("prev").isNotNull() & F.col("next").isNotNull() & (dt != 0)
    vn = F.radians(F.col("next.lat") - F.col("prev.lat")) * EARTH_RADIUS_M / dt
    ve = (
        F.radians(F.col("next.lon") - F.col("prev.lon"))
        * EARTH_RADIUS_M
        * F.cos(F.radians("_mean_lat"))
        / dt
    )
    bearing = 90 - F.degrees(F.atan2(vn, ve))
    bearing = F.when(bearing < 0, bearing + 360).otherwise(bearing)
    return nb.select(
        *KEY,
        "lat",
        "lon",
        F.when(ok, speed(ve, vn)).alias("drift_speed"),
        F.when(ok, bearing).alias("drift_dir"),
        (dt / 2).alias("_half_gap"),
    )


def drift_velocity(spark: SparkSession, folder: str) -> DataFrame:
    return drift_rows(good_bursts(spark, folder)).select(*KEY, "drift_speed", "drift_dir")


def gap_screen(drift: DataFrame, max_half_gap_s: float = 7200.0) -> DataFrame:
    gap = F.coalesce(F.col("_half_gap") > max_half_gap_s, F.lit(False))
    spd = F.when(gap, None).otherwise(F.col("drift_speed")).cast("double")
    ddir = F.when(gap, None).otherwise(F.col("drift_dir")).cast("double")
    return drift.withColumn("drift_speed", spd).withColumn("drift_dir", ddir).withColumns(
        {
            "drift_east": F.col("drift_speed") * F.sin(F.radians("drift_dir")),
            "drift_north": F.col("drift_speed") * F.cos(F.radians("drift_dir")),
        }
    )


def drift_gap_screen(spark: SparkSession, folder: str, max_half_gap_s: float = 7200.0) -> DataFrame:
    return gap_screen(drift_rows(good_bursts(spark, folder)), max_half_gap_s).select(
        *KEY, "drift_speed", "drift_dir", "drift_east", "drift_north"
    )


def float_track_compile(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Compiled float tracks: met screen, bad-burst removal, computed drift with the
    gap screen, wind cap; written per float.  Payload drift is used for the
    rejection before computed drift replaces it."""
    b = accepted(spark, folder)
    flagged = flag_bad_bursts(b).filter(F.col("reason").isNull())
    good = reuse(flagged.select(
        *KEY, "lat", "lon", "hs", F.col("position_source"), "file_name",
        *[c for c in fl.wave_sentinel_columns()[1:]],
        F.col("power.battery").alias("battery"),
        *fl.met_screen_columns(),
    ), "float_track_bursts")
    drift = gap_screen(drift_rows(good)).select(*KEY, "drift_speed", "drift_dir", "drift_east", "drift_north")
    counts = good.groupBy("platform_id").agg(F.count(F.lit(1)).alias("_n"))
    capped = F.coalesce((F.col("_n") > 1) & (F.col("wind_speed") > 30), F.lit(False))
    track = (
        good.join(drift, KEY, "left")
        .join(counts, "platform_id")
        .withColumns({c: F.when(~capped, F.col(c)) for c in ("wind_speed", "wind_dir")})
        .drop("_n")
    )
    path = output_path(spark, "float_tracks", out_dir)
    write_parquet(track, path, partition_by=["platform_id"], order_by=["ts"])
    return spark.read.schema(track.schema).parquet(path).select(*track.columns)


def payload_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Bursts carrying the greatest number of distinct payload kinds of their float."""
    known = F.array(*[F.lit(t) for t in KNOWN_TYPES])
    n_fields = F.size(F.array_distinct(F.filter("record_types", lambda t: F.array_contains(known, t))))
    rows = reuse(accepted(spark, folder).select(*KEY, n_fields.cast("int").alias("n_fields")),
                 "float_payload_kinds")
    top = rows.groupBy("platform_id").agg(F.max("n_fields").alias("_max"))
    return rows.join(top, "platform_id").filter(F.col("n_fields") == F.col("_max")).drop("_max")


def latitude_aspect(spark: SparkSession, folder: str) -> DataFrame:
    rows = backup_position(spark, folder).filter(F.col("lat").isNotNull())
    return rows.groupBy("platform_id").agg(F.avg("lat").alias("mean_lat")).select(
        "platform_id", "mean_lat", (1 / F.abs(F.cos(F.radians("mean_lat")))).alias("aspect")
    )


def drift_from_components(spark: SparkSession, folder: str) -> DataFrame:
    return accepted(spark, folder).filter(fl.has("compact")).select(*KEY, *fl.compact_drift_columns())


def fleet_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per registered float: last burst time, battery and position (-999 where none)."""
    reg = read_table(spark, folder, "platforms").filter(F.col("family") == "float").select(
        "platform_id"
    ).distinct()
    b = accepted(spark, folder)
    last = b.groupBy("platform_id").agg(
        F.max(F.struct("ts", F.col("power.battery").alias("battery"), "lat", "lon")).alias("_l")
    )
    fill = F.lit(-999.0)
    return reg.join(last, "platform_id", "left").select(
        "platform_id",
        F.coalesce(F.col("_l.battery"), fill).alias("battery"),
        F.col("_l.ts").alias("last_ts"),
        F.coalesce(F.col("_l.lat"), fill).alias("last_lat"),
        F.coalesce(F.col("_l.lon"), fill).alias("last_lon"),
    )


# --- spectra --------------------------------------------------------------------------

def spectra(spark: SparkSession, folder: str) -> DataFrame:
    return accepted(spark, folder).filter(fl.complete_waves()).select(
        *KEY, F.col("waves.energy").alias("energy"), F.col("waves.freq").alias("freq")
    )


def spectral_hs(spark: SparkSession, folder: str) -> DataFrame:
    return spectra(spark, folder).select(
        *KEY, fl.significant_wave_height(F.col("energy"), F.col("freq")).alias("hs_spec")
    )


def spectral_zero_infill(spark: SparkSession, folder: str) -> DataFrame:
    filled = spectra(spark, folder).select(
        *KEY, fl.zero_infill(F.col("energy"), F.col("freq")).alias("energy"), "freq"
    )
    return filled.select(
        *KEY, "energy", fl.significant_wave_height(F.col("energy"), F.col("freq")).alias("hs_filled")
    )


def spectrogram_rows(spark: SparkSession, folder: str) -> DataFrame:
    s = spectra(spark, folder).select(*KEY, F.posexplode(F.arrays_zip("freq", "energy")).alias("k", "b"))
    e = F.col("b.energy")
    return s.select(
        *KEY,
        F.col("k").cast("int").alias("k"),
        F.col("b.freq").alias("freq"),
        e.alias("energy"),
        F.when(e > 0, F.log10(e)).alias("log_energy"),
    )


def spectral_mean_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Mean frequency per bin over a float's bursts of its most common spectrum length."""
    s = reuse(spectra(spark, folder).select(*KEY, "freq"), "float_spectra").withColumn(
        "_len", F.size("freq")
    )
    lengths = s.groupBy("platform_id", "_len").agg(F.count(F.lit(1)).alias("_c"))
    common = lengths.groupBy("platform_id").agg(
        F.max(F.struct("_c", "_len"))["_len"].alias("_len")
    )
    kept = s.join(common, ["platform_id", "_len"])
    bins = kept.select("platform_id", F.posexplode("freq").alias("k", "f"))
    return bins.groupBy("platform_id", "k").agg(
        F.avg("f").alias("mean_freq"), F.count(F.lit(1)).alias("n_bursts")
    ).select("platform_id", F.col("k").cast("int").alias("k"), "mean_freq", "n_bursts")


# --- turbulence, wind and profiles ----------------------------------------------------------

def wind_from_components(spark: SparkSession, folder: str) -> DataFrame:
    return accepted(spark, folder).filter(fl.has("turbulence")).select(*KEY, *fl.wind_component_columns())


def friction_velocity_repair(spark: SparkSession, folder: str) -> DataFrame:
    return accepted(spark, folder).filter(fl.has("turbulence")).select(*KEY, *fl.friction_repair_columns())


def wind_stress_inertial(spark: SparkSession, folder: str) -> DataFrame:
    b = accepted(spark, folder).filter(
        fl.has("turbulence")
        & (F.size("turbulence.freq") == 116)
        & (F.size("turbulence.energy") == 116)
    )
    return b.select(*KEY, *fl.inertial_stress_columns())


def cell_vectors(b: DataFrame) -> DataFrame:
    return b.filter(fl.has("signature")).select(*KEY, *fl.cell_vector_columns())


def cell_depth_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return cell_vectors(accepted(spark, folder))


def turbulence_profile_long(spark: SparkSession, folder: str) -> DataFrame:
    prof = accepted(spark, folder).select(*KEY, fl.chosen_profile().alias("p")).filter(
        F.col("p").isNotNull()
    )
    cells = prof.select(
        *KEY,
        F.col("p.source").alias("source"),
        F.posexplode(F.arrays_zip(F.col("p.z").alias("z"), F.col("p.eps").alias("eps"))).alias("cell", "c"),
    )
    eps = F.col("c.eps")
    return cells.select(
        *KEY,
        "source",
        F.col("cell").cast("int").alias("cell"),
        F.col("c.z").alias("z"),
        eps.alias("eps"),
        F.when(eps > 0, F.log10(eps)).alias("log_eps"),
    )


def integrated_dissipation(spark: SparkSession, folder: str) -> DataFrame:
    """Column-integrated dissipation ``sum(eps * cell * 1030)`` of the chosen profile (W/m^2)."""
    prof = accepted(spark, folder).select(*KEY, fl.chosen_profile().alias("p")).filter(
        F.col("p").isNotNull()
    )
    cell = fl.HR_CELL
    return prof.select(
        *KEY,
        F.col("p.source").alias("source"),
        (fl.array_sum(F.col("p.eps")) * cell * fl.SEAWATER_DENSITY).alias("dissipation_w_m2"),
        F.size(F.filter("p.eps", lambda e: e.isNotNull())).cast("int").alias("n_cells"),
    )


def velocity_profile_long(spark: SparkSession, folder: str) -> DataFrame:
    v = cell_vectors(accepted(spark, folder))
    spd = F.zip_with("east", "north", lambda e, n: F.sqrt(e * e + n * n))
    v = v.withColumn("_speed", spd).filter(F.coalesce(fl.array_sum(F.col("_speed")), F.lit(0.0)) != 0)
    cells = v.select(
        *KEY,
        F.posexplode(
            F.arrays_zip(
                F.col("prof_z").alias("z"),
                F.col("east").alias("east"),
                F.col("north").alias("north"),
                F.col("_speed").alias("speed"),
            )
        ).alias("cell", "c"),
    )
    return cells.select(
        *KEY,
        F.col("cell").cast("int").alias("cell"),
        F.col("c.z").alias("z"),
        F.col("c.east").alias("east"),
        F.col("c.north").alias("north"),
        F.col("c.speed").alias("speed"),
    )


def float_profile_sections(spark: SparkSession, folder: str) -> DataFrame:
    """Current speed and turbulence over depth and time, from whichever profiler each burst
    of the usual and the newer floats carries."""
    files = ["file_name", "received_ts", "content"]
    both = messages(spark, folder).select(*files).unionByName(
        read_table(spark, folder, "newer_float_messages").select(*files)
    )
    found = accepted_bursts(both).select(*KEY, F.inline(fl.profile_sections()))
    cells = found.select(*KEY, "quantity", "source", F.posexplode(F.arrays_zip("z", "value")).alias("cell", "c"))
    return cells.select(*KEY, "quantity", "source", F.col("cell").cast("int").alias("cell"), "c.z", "c.value")

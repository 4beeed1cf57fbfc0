"""Wave records of newer floats, compact floats and gliders.

Newer floats send a checked wave record, compact floats put waves, drift, water
temperature and battery into one record, and gliders reply with JSON lists.  All jobs
are a scan, one grouped aggregate that drops copies, and built-in expressions; only the
float decoder runs Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floeflow.functions.columns import compass_degrees, ddmm_to_degrees, nan_to_null, reciprocal_direction, speed
from floeflow.operators.float_decode import accepted_bursts, bursts
from floeflow.operators.floats import ct_depths
from floeflow.session import output_path, reuse
from floeflow.sinks.blobs import write_blobs
from floeflow.sinks.files import write_parquet
from floeflow.sources.gliders import parse_time
from floeflow.sources.sbd import WAVE_BINS
from floeflow.sources.tables import read_table

KEY = ["platform_id", "ts"]
#: Value that stands for "not measured" in wave records.
NOT_MEASURED = 9999
#: Record types that carry waves: usual, checked, and the two compact ones.
USUAL, CHECKED, COMPACT, COMPACT_SHORT = 3, 10, 50, 51
#: Depth (m) of the only CT sensor of a float that sends checked wave records.
NEWER_CT_DEPTH = 0.18

GLIDER_WAVE_SCHEMA = (
    "array<struct<timeStamp: string, latitude: string, longitude: string, `wave height (m)`: string, "
    "`peak period (s)`: string, `peak direction (deg)`: string>>"
)


def wave_summary(hs: Column, tp: Column, dp: Column) -> list[Column]:
    """Height, period and direction; an unmeasured height voids all three, an
    unmeasured direction itself."""
    measured = F.coalesce(hs != NOT_MEASURED, F.lit(True))
    return [
        F.when(measured, hs).alias("hs"),
        F.when(measured, tp).alias("tp"),
        F.when(measured & (dp != NOT_MEASURED), dp).alias("dp"),
    ]


def newer_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "newer_float_messages").select("file_name", "received_ts", "content")


# --- floats ------------------------------------------------------------------------

def burst_waves(accepted: DataFrame) -> DataFrame:
    """Waves, position, spectrum and CT depths of decoded bursts, from the last wave
    record of each; bursts without one are left out."""
    kinds = F.filter("record_types", lambda t: t.isin(USUAL, CHECKED, COMPACT, COMPACT_SHORT))
    b = accepted.withColumn("record_type", F.try_element_at(kinds, F.lit(-1))).filter("record_type IS NOT NULL")
    kind = F.col("record_type")

    def field(name: str) -> Column:
        return (
            F.when(kind == USUAL, F.col(f"waves.{name}"))
            .when(kind == CHECKED, F.col(f"waves_checked.{name}"))
            .otherwise(F.col(f"compact.{name}"))
        )

    def exceeds_one(name: str) -> Column:
        return F.coalesce(F.exists(field(name), lambda m: F.abs(m) > 1), F.lit(False))

    hs, tp, dp = wave_summary(field("hs"), field("tp"), field("dp"))
    steps = F.transform(
        F.sequence(F.lit(0), F.lit(WAVE_BINS - 1)), lambda k: F.col("compact.fmin") + k * F.col("compact.df")
    )
    located = F.coalesce(field("lat") != 0, F.lit(False))
    one_sensor = (
        F.when(kind == USUAL, ct_depths())
        .when(kind == CHECKED, F.array(F.lit(NEWER_CT_DEPTH)))
        .otherwise(F.array(F.lit(None).cast("double")))
    )
    return b.select(
        *KEY,
        "record_type",
        hs,
        tp,
        F.when(~exceeds_one("a1") & ~exceeds_one("b1"), reciprocal_direction(dp)).alias("dp"),
        F.when(located, field("lat")).otherwise(ddmm_to_degrees("met.lat_raw")).alias("lat"),
        F.when(located, field("lon")).otherwise(ddmm_to_degrees("met.lon_raw", negate=True)).alias("lon"),
        F.when(kind == COMPACT_SHORT, steps).otherwise(field("freq")).alias("freq"),
        field("energy").alias("energy"),
        F.when(F.size("ct") == 0, F.array().cast("array<double>"))
        .when(F.size("ct") == 1, one_sensor)
        .otherwise(ct_depths())
        .alias("ctdepth"),
    )


def float_burst_waves(spark: SparkSession, folder: str) -> DataFrame:
    """Waves of every float burst, whichever kind of wave record it carries."""
    usual = read_table(spark, folder, "float_messages").select("file_name", "received_ts", "content")
    return burst_waves(accepted_bursts(usual.unionByName(newer_messages(spark, folder))))


def compact_records(accepted: DataFrame) -> DataFrame:
    """Waves, drift, water temperature, battery and picture of decoded bursts that carry
    a compact record or a picture."""
    c = {name: F.col(f"compact.{name}") for name in ("hs", "tp", "dp", "lat", "lon", "u", "v")}
    located = F.coalesce(c["lat"] != 0, F.lit(True))
    parts = [F.col(f"compact.{p}").try_cast("int") for p in ("year", "month", "day", "hour", "minute", "second")]
    sent = F.try_make_timestamp(*parts, F.lit("UTC"))
    return accepted.filter(F.col("compact").isNotNull() | F.col("picture").isNotNull()).select(
        *KEY,
        F.col("compact.record_type").alias("record_type"),
        *wave_summary(c["hs"], c["tp"], c["dp"]),
        F.when(located, c["lat"]).alias("lat"),
        F.when(located, c["lon"]).alias("lon"),
        F.col("compact.watertemp").alias("water_temp"),
        F.col("compact.battery").alias("battery"),
        F.when(parts[-1] < 60, sent).alias("payload_ts"),
        speed(c["u"], c["v"]).alias("drift_speed"),
        compass_degrees(c["u"], c["v"]).alias("drift_dir"),
        "picture",
        F.length("picture").cast("int").alias("n_bytes"),
    )


def float_compact_records(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Records of compact floats, one row per message.

    Also writes one image file per picture, and a table of damaged messages with
    what was wrong with each."""
    decoded = reuse(bursts(newer_messages(spark, folder)), "compact_bursts")
    damaged = decoded.filter(F.col("truncated") | F.col("decode_error").isNotNull())
    write_parquet(
        damaged.select("file_name", "truncated", "decode_error"), output_path(spark, "compact_float_errors", out_dir)
    )
    rows = compact_records(decoded.filter("accepted"))
    name = F.concat("platform_id", F.lit("/"), F.date_format("ts", "yyyyMMdd'T'HHmmss"), F.lit(".jpg"))
    pictures = rows.filter(F.col("picture").isNotNull() & name.isNotNull()).select(name.alias("name"), "picture")
    write_blobs(pictures, output_path(spark, "compact_float_pictures", out_dir), "name", "picture")
    return rows


# --- gliders -----------------------------------------------------------------------

def parsed_wave_replies(reports: DataFrame) -> DataFrame:
    """Adds ``items``, the records of a reply, and ``valid``: the body is a JSON list."""
    items = F.from_json("body", GLIDER_WAVE_SCHEMA)
    is_list = F.startswith(F.ltrim("body"), F.lit("[")) & F.try_parse_json("body").isNotNull()
    return reports.withColumn("items", items).withColumn(
        "valid", F.coalesce(is_list & F.col("items").isNotNull(), F.lit(False))
    )


def first_wave_records(replies: DataFrame) -> DataFrame:
    """One record per vehicle and time: the first read, by report and place in it."""
    rows = replies.filter("valid").select("report_id", "vehicle", F.posexplode("items").alias("pos", "r"))
    rows = rows.withColumn("ts", parse_time(F.col("r.timeStamp"))).filter("ts IS NOT NULL")
    first = rows.groupBy("vehicle", "ts").agg(F.min_by("r", F.struct("report_id", "pos")).alias("r"))

    def number(name: str) -> Column:
        return nan_to_null(F.col(f"r.`{name}`").try_cast("double"))

    return first.select(
        "vehicle",
        "ts",
        *wave_summary(number("wave height (m)"), number("peak period (s)"), number("peak direction (deg)")),
        number("latitude").alias("lat"),
        number("longitude").alias("lon"),
    )


def glider_wave_records(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Wave records of the gliders; replies that are no JSON list go to a quarantine table."""
    replies = parsed_wave_replies(read_table(spark, folder, "glider_wave_reports"))
    write_parquet(
        replies.filter(~F.col("valid")).select("report_id", "vehicle", "window_start", "window_end", "body"),
        output_path(spark, "glider_wave_quarantine", out_dir),
    )
    return first_wave_records(replies)

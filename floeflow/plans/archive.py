"""Level-1 archive of buoy data sets.

Each buoy's distinct reports become one archival data set: archive variable
names, times as days since 1950-01-01, longitudes wrapped to -180..180, every
missing value written as the fill value -999, and attributes kept with the
data: per-variable attributes in the Parquet column metadata, per-buoy
attributes (sensor depths, coverage bounds and duration) in a companion table.  Attributes from the makers'
instrument sheets differ by buoy; they are written beside the data by buoy and become the
columns' metadata when a buoy's data set is opened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floeflow.functions.columns import seconds_between, wrap_longitude
from floeflow.operators.buoy_obs import distinct_reports
from floeflow.operators.tracks import coverage
from floeflow.session import output_path
from floeflow.sinks.files import write_parquet
from floeflow.sources.buoys import SALINITY_SENSORS, TEMPERATURE_SENSORS, buoy_reports, platforms
from floeflow.sources.tables import read_table

FILL_VALUE = -999.0
EPOCH_1950 = "1950-01-01 00:00:00"

# Declared valid ranges of the archive variables.
VALID_RANGES = {
    "temperature": (-40.0, 30.0),
    "salinity": (15.0, 40.0),
    "submergence": (0.0, 100.0),
}


def _meta(long_name: str, units: str, valid: tuple[float, float] | None = None) -> dict:
    m = {"long_name": long_name, "units": units, "_FillValue": FILL_VALUE}
    if valid is not None:
        m["valid_min"], m["valid_max"] = valid
    return m


def archive_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Archive variables per distinct report, missing values as the fill value."""
    cols = [*TEMPERATURE_SENSORS, *SALINITY_SENSORS, "latitude", "longitude", "submerged_pct", "battery_v"]
    rep = distinct_reports(buoy_reports(spark, folder), platforms(spark, folder), cols)

    def filled(c):
        return F.coalesce(c, F.lit(FILL_VALUE))

    out = [
        F.col("platform_id"),
        F.col("ts").alias("dates"),
        (seconds_between("ts", F.lit(EPOCH_1950).cast("timestamp")) / 86400.0)
        .alias("time", metadata=_meta("report time of the buoy", "days since 1950-01-01")),
        filled(F.col("latitude")).alias(
            "latitude", metadata=_meta("buoy position, degrees north", "degrees_north")
        ),
        filled(wrap_longitude("longitude")).alias(
            "longitude", metadata=_meta("buoy position, degrees east, -180 to 180", "degrees_east")
        ),
    ]
    # Temperature variables T0.. and salinity S0.. follow the depth-list position
    # (0-based); a sensor without a depth has no variable value.
    for i, name in enumerate(TEMPERATURE_SENSORS):
        depth = F.try_element_at("tdepths", F.lit(i + 1))
        out.append(
            filled(F.when(depth.isNotNull(), F.col(name))).alias(
                f"sea_water_temperature_{i}",
                metadata=_meta(f"temperature at the depth of sensor {i}", "degrees C",
                               VALID_RANGES["temperature"]),
            )
        )
    for i, name in enumerate(SALINITY_SENSORS):
        depth = F.try_element_at("sdepths", F.lit(i + 1))
        out.append(
            filled(F.when(depth.isNotNull(), F.col(name))).alias(
                f"sea_water_salinity_{i}",
                metadata=_meta(f"salinity at the depth of sensor {i}", "1", VALID_RANGES["salinity"]),
            )
        )
    out += [
        filled(F.col("submerged_pct")).alias(
            "submergence_percentage",
            metadata=_meta("percentage of time submerged", "percent", VALID_RANGES["submergence"]),
        ),
        filled(F.col("battery_v")).alias("battery_voltage", metadata=_meta("battery voltage", "V")),
    ]
    return rep.select(*out)


def coverage_attributes(archive: DataFrame, registry: DataFrame) -> DataFrame:
    """Per-buoy data set attributes: coverage bounds and ISO 8601 duration, sensor
    depths, registry identity.

    Computed from the archive data as written (fill values read as missing), so
    the raw reports are de-duplicated only once per export.
    """

    def present(c: str):
        return F.when(F.col(c) != F.lit(FILL_VALUE), F.col(c))

    obs = archive.select(
        "platform_id",
        F.col("dates").alias("ts"),
        present("latitude").alias("lat"),
        present("longitude").alias("lon"),
    )
    cov = coverage(obs)
    reg = registry.select(
        "platform_id", "display_name", "wmo", "brand", "vessel", "tdepths", "sdepths"
    )
    return cov.join(reg, "platform_id", "left").select(
        "platform_id",
        F.concat(F.lit("Drifting buoy hydrography, "), F.coalesce("display_name", "platform_id")).alias("title"),
        "wmo",
        "brand",
        "vessel",
        F.col("lat_min").alias("geospatial_lat_min"),
        F.col("lat_max").alias("geospatial_lat_max"),
        F.col("lon_min").alias("geospatial_lon_min"),
        F.col("lon_max").alias("geospatial_lon_max"),
        F.date_format("start_ts", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("time_coverage_start"),
        F.date_format("end_ts", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("time_coverage_end"),
        F.col("duration").alias("time_coverage_duration"),
        F.col("tdepths").alias("temperature_depths"),
        F.col("sdepths").alias("salinity_depths"),
    )


def l1_archive_export(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Writes the level-1 archive (data partitioned by buoy, with column metadata)
    and its attribute table; returns the archive data as written."""
    rows = archive_rows(spark, folder)
    path = output_path(spark, "l1_archive", out_dir)
    write_parquet(rows, path, partition_by=["platform_id"], order_by=["dates"])
    written = spark.read.schema(rows.schema).parquet(path).select(*rows.columns)
    write_parquet(
        coverage_attributes(written, platforms(spark, folder)),
        output_path(spark, "l1_archive_attributes", out_dir),
    )
    return written


# --- attributes of the instrument sheets -----------------------------------------------

DATA_SET = "dataset"
#: Sheet attributes that the archive has elsewhere: the depth is a coordinate, the short
#: name is only used in the sheets.
NOT_INSTRUMENT = ("depth", "abbrev")
#: Sensors with attributes: the variable they measure, and its column in the archive.
MEASURED = {
    **{name: (f"temperature{i}", f"sea_water_temperature_{i}") for i, name in enumerate(TEMPERATURE_SENSORS)},
    **{name: (f"salinity{i}", f"sea_water_salinity_{i}") for i, name in enumerate(SALINITY_SENSORS)},
    "battery_v": ("battery_voltage", "battery_voltage"),
    "submerged_pct": ("submergence_percentage", "submergence_percentage"),
}


def sheet_attributes(sheets: DataFrame, registry: DataFrame) -> DataFrame:
    """Attributes of each registered buoy's data set and of the variables it has."""
    buoys = registry.filter("family = 'buoy'").select("platform_id", "display_name", "tdepths", "sdepths")
    rows = sheets.filter("value IS NOT NULL").join(buoys, "platform_id")
    sensor, name, value = F.col("sensor"), F.col("attribute"), F.col("value")
    whole = sensor == DATA_SET
    place = lambda sensors: F.array_position(F.array(*[F.lit(s) for s in sensors]), sensor)  # from 1; 0: not there
    has = F.when(place(TEMPERATURE_SENSORS) > 0, F.size("tdepths") >= place(TEMPERATURE_SENSORS)).when(
        place(SALINITY_SENSORS) > 0, F.size("sdepths") >= place(SALINITY_SENSORS)
    )
    variables = F.create_map(*[F.lit(x) for s, (variable, _) in MEASURED.items() for x in (s, variable)])
    title = F.replace(value, F.lit("<, XXXX>"), F.concat(F.lit(", "), F.col("display_name")))
    text = F.when(whole & (name == "title"), title).when(
        whole & (name == "acknowledgement"), F.substring_index(value, "[", 1)
    )
    kept = F.when(whole, ~name.startswith("instrument")).otherwise(~name.isin(*NOT_INSTRUMENT) & F.coalesce(has.otherwise(F.lit(True)), F.lit(False)))
    return rows.filter(kept).select(
        "platform_id",
        F.when(whole, F.lit(DATA_SET)).otherwise(F.try_element_at(variables, sensor)).alias("variable"),
        F.when(whole, name).otherwise(F.concat(F.lit("instrument_"), name)).alias("attribute"),
        text.otherwise(value).alias("value"),
    ).filter("variable IS NOT NULL")


SHEET_DDL = "platform_id string, variable string, attribute string, value string"


def archive_attributes(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Writes the instrument sheets' attributes beside the level-1 archive, by buoy, and
    returns them.  ``open_data_set`` attaches them to a buoy's data."""
    path = output_path(spark, "l1_archive_sheets", out_dir)
    found = sheet_attributes(read_table(spark, folder, "attribute_sheet"), platforms(spark, folder))
    write_parquet(found, path, partition_by=["platform_id"], order_by=["variable", "attribute"])
    return spark.read.schema(SHEET_DDL).parquet(path).select("platform_id", "variable", "attribute", "value")


def open_data_set(spark: SparkSession, platform_id: str, out_dir: str | None = None) -> tuple[DataFrame, dict[str, str]]:
    """One buoy's archived data, its instruments' attributes in the columns' metadata, and
    the attributes of the data set."""
    sheets = spark.read.schema(SHEET_DDL).parquet(output_path(spark, "l1_archive_sheets", out_dir))
    own: dict[str, dict[str, str]] = {}
    for r in sheets.filter(F.col("platform_id") == platform_id).collect():  # one buoy's sheets
        own.setdefault(r["variable"], {})[r["attribute"]] = r["value"]
    whole = own.pop(DATA_SET, {})
    data = spark.read.parquet(output_path(spark, "l1_archive", out_dir)).filter(F.col("platform_id") == platform_id)
    for variable, column in MEASURED.values():
        if variable in own:
            data = data.withMetadata(column, data.schema[column].metadata | own[variable])
    return data, whole

"""Scans of the campaign's raw tables.

Each raw table is a Parquet data set ``<folder>/<name>.parquet``.  The readers
return lazy DataFrames; callers select the columns they need so that only those
reach the scan's ``ReadSchema`` and filters on them are pushed into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from floeflow.session import configure

RAW_TABLES = (
    "platforms",
    "buoy_reports",
    "float_messages",
    "glider_reports",
    "grid_fields",
    "swath_granules",
    "granule_catalog",
    "fleet_catalog",
    "ship_fixes",
    "newer_float_messages",
    "glider_wave_reports",
    "regional_fields",
    "attribute_sheet",
    "header_names",
    "vendor_files",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazy scan of one raw table of a campaign folder."""
    configure(spark)
    return spark.read.parquet(table_path(folder, name))

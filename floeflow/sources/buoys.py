"""Buoy telemetry and platform registry sources.

Buoy reports arrive one row per received report in a wide layout: a surface
temperature ``sst``, a thermistor chain ``temp_pod1..temp_pod12`` and a hull
salinity sensor.  The registry gives, per platform, the depth of the n-th
temperature sensor (``tdepths``) and of the salinity sensors (``sdepths``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floeflow.sources.tables import read_table

# Temperature sensor columns in depth-list order: the n-th column pairs with the
# n-th element of the platform's ``tdepths``.
TEMPERATURE_SENSORS = ("sst",) + tuple(f"temp_pod{i}" for i in range(1, 13))
# Salinity sensor columns in ``sdepths`` order.
SALINITY_SENSORS = ("hull_salinity",)

DEVICE_TIME_FORMAT = "M/d/yyyy H:mm:ss"


def parse_device_time(c: str | Column = "device_time") -> Column:
    """Report time text ``m/d/yyyy H:MM:SS`` (UTC) to timestamp; NULL when it does not parse."""
    c = F.col(c) if isinstance(c, str) else c
    return F.try_to_timestamp(c, F.lit(DEVICE_TIME_FORMAT))


def buoy_reports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "buoy_reports")


def platforms(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "platforms")

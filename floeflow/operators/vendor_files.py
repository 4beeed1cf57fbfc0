"""Buoy data files as their makers send them, each with its own columns.

A file is text: a line of column names, then one line per report.  The table of header
names says which code a maker's name stands for.  Files are parsed row by row in the scan's
own tasks; what is shuffled afterwards are single readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floeflow.sources.buoys import parse_device_time

DATE = "Date"
#: Day number of 1970-01-01 in files that count days instead of writing dates.
DAY_NUMBER_1970 = 719529
NUMBER = r"^[ \t]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*$"


def number(text: Column) -> Column:
    """Text to double; NULL for anything but a written number."""
    return F.when(text.rlike(NUMBER), F.trim(text).try_cast("double"))


def day_number_time(day: Column) -> Column:
    """Days and fractions of days, counted so that 1970 starts at ``DAY_NUMBER_1970``, to
    the nearest second."""
    return F.timestamp_seconds(F.round((day - DAY_NUMBER_1970) * 86400).cast("long"))


def code_maps(header_names: DataFrame) -> DataFrame:
    """One row: by dialect, the code of every known column name."""
    names = header_names.groupBy("dialect", "raw_name").agg(F.min("code").alias("code"))
    own = F.map_from_entries(F.collect_list(F.struct("raw_name", "code")))
    dialects = names.groupBy("dialect").agg(own.alias("codes"))
    return dialects.agg(F.map_from_entries(F.collect_list(F.struct("dialect", "codes"))).alias("codes"))


def with_columns_named(files: DataFrame, codes: Column) -> DataFrame:
    """Adds ``lines``, ``names`` (the header's) and ``columns``: code and place of every
    known column; of columns with one code the last counts.

    ``codes`` is the map of ``code_maps``."""
    split = files.withColumn("codes", codes).withColumn("lines", F.split("content", "\r?\n"))
    split = split.withColumn("codes", F.try_element_at("codes", F.col("dialect"))).withColumn("names", F.split(F.col("lines")[0], ","))
    code = lambda name: F.try_element_at("codes", name)
    known = F.transform("names", lambda name, at: F.struct(code(name).alias("code"), at.alias("at")))
    split = split.withColumn("known", F.filter(known, lambda c: c.code.isNotNull()))
    last = lambda c: ~F.exists("known", lambda other: (other.code == c.code) & (other["at"] > c["at"]))
    return split.withColumn("columns", F.filter("known", last)).drop("known", "codes", "content")


def file_lines(named: DataFrame) -> DataFrame:
    """One row per report line with its number in the file (the header is line 1), ``ts``
    (NULL without a readable date), its readings by code, and the text of undated lines."""
    rows = named.select("platform_id", "file_name", "received_ts", "columns", F.posexplode("lines").alias("at", "line"), F.size("lines").alias("n"))
    rows = rows.filter((F.col("at") > 0) & ~((F.col("at") == F.col("n") - 1) & (F.col("line") == "")))
    fields = rows.withColumn("fields", F.split("line", ",", -1))
    value = lambda c: F.try_element_at("fields", c["at"] + 1)
    date = F.filter("columns", lambda c: c.code == DATE)
    fields = fields.withColumn("date", F.trim(F.try_element_at(F.transform(date, value), F.lit(1))))
    ts = F.coalesce(parse_device_time("date"), day_number_time(number(F.col("date"))))
    others = F.filter("columns", lambda c: c.code != DATE)
    readings = F.transform(others, lambda c: F.struct(c.code.alias("code"), number(value(c)).alias("value")))
    return fields.withColumn("ts", ts).select(
        "platform_id",
        "file_name",
        "received_ts",
        (F.col("at") + 1).alias("line_no"),
        "ts",
        F.filter(readings, lambda r: r.value.isNotNull()).alias("readings"),
        F.when(F.col("ts").isNull(), F.col("line")).alias("undated"),
    )


def latest_readings(lines: DataFrame) -> DataFrame:
    """One value per platform, time and code: that of the file received last, and there of
    the last line.  The grouped maximum combines before the shuffle."""
    rows = lines.filter(F.col("ts").isNotNull()).select(
        "platform_id", "ts", F.struct("received_ts", "file_name", "line_no").alias("order"), F.inline("readings")
    )
    return rows.groupBy("platform_id", "ts", "code").agg(F.max_by("value", "order").alias("value"))

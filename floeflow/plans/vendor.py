"""Ingest of buoy files from several makers into one long table of readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floeflow.operators.vendor_files import code_maps, file_lines, latest_readings, with_columns_named
from floeflow.session import output_path, reuse
from floeflow.sinks.files import write_parquet
from floeflow.sources.tables import read_table


def vendor_file_ingest(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Readings of all makers' files: one per platform, time and code.

    Also writes the lines without a readable date, with file name and line number, and the
    column names that no code is known for, by dialect."""
    codes = reuse(code_maps(read_table(spark, folder, "header_names")), "header_codes")
    files = read_table(spark, folder, "vendor_files")
    named = with_columns_named(files, codes.scalar())
    unknown = named.select("dialect", F.explode(F.array_distinct("names")).alias("raw_name"))
    unknown = unknown.join(read_table(spark, folder, "header_names"), ["dialect", "raw_name"], "left_anti")
    write_parquet(
        unknown.groupBy("dialect", "raw_name").agg(F.count("*").alias("n_files")),
        output_path(spark, "vendor_unknown_columns", out_dir),
    )
    lines = reuse(file_lines(named), "vendor_lines")
    write_parquet(
        lines.filter(F.col("ts").isNull()).select("file_name", "line_no", F.col("undated").alias("line")),
        output_path(spark, "vendor_undated_lines", out_dir),
    )
    return latest_readings(lines)


# DuckDB statement of the readings, over the raw tables as views.
VENDOR_READINGS_SQL = r"""
WITH lines AS (
  SELECT platform_id, dialect, received_ts, file_name, string_split(content, chr(10)) AS l FROM vendor_files
),
cols AS (
  SELECT file_name, code, max(k) AS k
  FROM (SELECT file_name, dialect, unnest(string_split(l[1], ',')) AS raw_name,
               generate_subscripts(string_split(l[1], ','), 1) AS k FROM lines)
  JOIN (SELECT DISTINCT dialect, raw_name, code FROM header_names) USING (dialect, raw_name)
  GROUP BY ALL
),
rows AS (
  SELECT platform_id, received_ts, file_name, n, string_split(l[n], ',') AS f
  FROM lines, generate_series(2, len(l)) AS s(n)
),
dated AS (
  SELECT rows.*, coalesce(
    try_strptime(f[k], '%m/%d/%Y %H:%M:%S'),
    make_timestamp((round((try_cast(f[k] AS DOUBLE) - 719529) * 86400) * 1000000)::BIGINT)) AS ts
  FROM rows JOIN cols USING (file_name) WHERE code = 'Date'
)
SELECT platform_id, ts, code, arg_max(v, {'r': received_ts, 'f': file_name, 'n': n}) AS value
FROM (SELECT d.*, code, try_cast(f[k] AS DOUBLE) AS v FROM dated d JOIN cols USING (file_name) WHERE code <> 'Date')
WHERE ts IS NOT NULL AND v IS NOT NULL AND NOT isnan(v)
GROUP BY ALL
"""

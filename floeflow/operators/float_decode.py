"""Float message files to one typed burst row per file.

Re-sent copies of a file (same name, same bytes, later arrival) are collapsed
first with a grouped aggregate on the file name that combines map-side, so the
shuffle carries one copy per map task however many copies exist.  The binary
decode then runs as an Arrow-batched ``mapInArrow`` step: a narrow stage with
no further shuffle, Python only inside it.  Identity and burst time come from
the file name with built-in expressions.
"""

from __future__ import annotations

import sys

import pyarrow as pa

from pyspark import cloudpickle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from floeflow.functions.columns import ddmm_to_degrees
from floeflow.sources.sbd import DECODED_SCHEMA, decode_messages

NAME_TIME_FORMAT = "ddMMMyyyy_HHmmss"
#: Messages decoded at once.  Decoded rows are some twenty times a message's size, so this,
#: not the size of Spark's batches, bounds a worker's memory.
DECODED_AT_ONCE = 256

# The decoder runs in the executors' Python workers; shipping its code with the
# task means executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(sys.modules[decode_messages.__module__])


def name_platform(file_name: str | Column = "file_name") -> Column:
    """Float id: the text between ``buoy-`` and the next ``-`` (NULL if absent)."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.nullif(F.regexp_extract(c, r"^buoy-([^-]+)-", 1), F.lit(""))


def name_time(file_name: str | Column = "file_name") -> Column:
    """Burst time ``ddMMMyyyy_HHmmss`` (UTC) following the id; NULL if it does not parse."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    text = F.regexp_extract(c, r"^buoy-[^-]+-([0-9]{2}[A-Za-z]{3}[0-9]{4}_[0-9]{6})", 1)
    return F.try_to_timestamp(F.nullif(text, F.lit("")), F.lit(NAME_TIME_FORMAT))


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per file name: copies, earliest arrival and the earliest copy's bytes."""
    return messages.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_copies"),
        F.min("received_ts").alias("first_received"),
        F.min_by("content", "received_ts").alias("content"),
    )


def _decode_batches(batches):
    schema = to_arrow_schema(DECODED_SCHEMA)
    for batch in batches:
        for at in range(0, batch.num_rows, DECODED_AT_ONCE):
            part = batch.slice(at, DECODED_AT_ONCE)
            columns = {name: part.column(name).cast(schema.field(name).type) for name in part.schema.names[:3]}
            columns |= decode_messages(part.column("content").to_pylist(), schema)
            yield pa.RecordBatch.from_arrays([columns[name] for name in schema.names], schema=schema)


def decode_files(distinct: DataFrame) -> DataFrame:
    """Decoded burst rows (``floeflow.sources.sbd.DECODED_SCHEMA``)."""
    return distinct.select("file_name", "n_copies", "first_received", "content").mapInArrow(
        _decode_batches, DECODED_SCHEMA
    )


def position_columns() -> list[Column]:
    """Burst position: the wave record's when its latitude is present and not 0,
    otherwise the weather station's ``ddmm.mmmm`` fix converted to degrees."""
    w_lat, w_lon = F.col("waves.lat"), F.col("waves.lon")
    primary = w_lat.isNotNull() & (w_lat != 0)
    backup = F.col("met").isNotNull()
    return [
        F.when(primary, w_lat).when(backup, ddmm_to_degrees("met.lat_raw")).alias("lat"),
        F.when(primary, w_lon)
        .when(backup, ddmm_to_degrees("met.lon_raw", negate=True))
        .alias("lon"),
        F.when(primary, F.lit("primary")).when(backup, F.lit("backup")).alias("position_source"),
    ]


def bursts(messages: DataFrame) -> DataFrame:
    """Every distinct message file decoded, with ``platform_id``, ``ts`` and position."""
    decoded = decode_files(distinct_messages(messages))
    return decoded.select(
        name_platform().alias("platform_id"),
        name_time().alias("ts"),
        "*",
        *position_columns(),
    )


def accepted_bursts(messages: DataFrame) -> DataFrame:
    """Bursts of accepted (current payload version) files."""
    return bursts(messages).filter(F.col("accepted"))

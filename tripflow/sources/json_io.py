"""JSON Lines in and out: raw events, and trip summaries for export.

Writers keep nulls (``ignoreNullFields`` off), so every object carries every
key. Readers always pass the schema, so no file is sampled to infer one.
Doubles are written in their shortest round-trip form and read back exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.geo import location_object
from ..functions.times import format_iso_timestamp
from ..schemas import RAW_EVENT

TIMESTAMP_TEXT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def as_raw_events(events: DataFrame) -> DataFrame:
    """Flat cache rows back in the nested raw event layout, time as ISO text."""
    return events.select(
        "trip_id",
        "rider_id",
        "driver_id",
        format_iso_timestamp("timestamp").alias("timestamp"),
        location_object("location_lat", "location_lon", "address").alias("location"),
        "status",
        "checkpoint",
    )


def write_raw_events(raw: DataFrame, path: str) -> None:
    raw.write.option("ignoreNullFields", "false").json(path)


def read_raw_events(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RAW_EVENT).option("mode", "PERMISSIVE").json(path)


def write_trips_json(trips: DataFrame, path: str) -> None:
    """One JSON object per trip, all eight keys, nulls and null array slots written as null."""
    trips.write.option("ignoreNullFields", "false").option("timestampNTZFormat", TIMESTAMP_TEXT).json(path)


def read_json_lines(spark: SparkSession, path: str, key: str = "trip_id") -> DataFrame:
    """Each written line with the value of its ``key`` field."""
    lines = spark.read.text(path)
    return lines.select(F.get_json_object("value", f"$.{key}").alias(key), F.col("value").alias("line"))

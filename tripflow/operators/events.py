"""The trip events view: staged and archived events under canonical trip ids.

Both tables are read together. Rows whose trip id is not a UUID spelling are
left out, copies stay (each is an event), and ``source_rank`` records the
table so that event order is (timestamp, archive before cache, event_id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ids import canonical_trip_id

ARCHIVE, CACHE = 0, 1
SOURCE_NAMES = {ARCHIVE: "archive", CACHE: "cache"}

# Sort key of an event within its trip.
ORDER_FIELDS = ("timestamp", "source_rank", "event_id")

_PAYLOAD = ("rider_id", "driver_id", "timestamp", "location_lat", "location_lon", "address", "status", "checkpoint")


def all_events(cache: DataFrame, archive: DataFrame) -> DataFrame:
    """Every row of both tables, raw trip id kept in ``raw_trip_id`` and canonical id (or null) in ``trip_id``."""

    def side(df: DataFrame, rank: int) -> DataFrame:
        return df.select(
            canonical_trip_id("trip_id").alias("trip_id"),
            F.col("trip_id").alias("raw_trip_id"),
            F.lit(rank).alias("source_rank"),
            "event_id",
            *_PAYLOAD,
        )

    return side(archive, ARCHIVE).unionByName(side(cache, CACHE))


def trip_events(cache: DataFrame, archive: DataFrame) -> DataFrame:
    """Events of UUID-spelled trips from both tables, grouped later by canonical ``trip_id``."""
    return all_events(cache, archive).filter(F.col("trip_id").isNotNull())


def cache_events(cache: DataFrame) -> DataFrame:
    """Cache rows of UUID-spelled trips, canonical ``trip_id``, raw id kept."""
    return cache.withColumn("raw_trip_id", F.col("trip_id")).withColumn("trip_id", canonical_trip_id("trip_id")).filter(
        F.col("trip_id").isNotNull()
    )


def event_order() -> F.Column:
    return F.struct(*[F.col(c) for c in ORDER_FIELDS])

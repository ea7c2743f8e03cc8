"""Trip assembly: one summary row per trip from its events.

A trip's summary holds its time bounds, one pickup and one dropoff slot per
event in event order (null unless the event is that checkpoint), a two-slot
route (first pickup point, first dropoff point), a status and a stable
distance. Everything comes from one ``groupBy(trip_id)``: a single shuffle on
the trip key with map-side partial aggregation. Aggregates that do not need
the event list (bounds, counts, first events) use partial-aggregating
functions (``min``, ``max``, ``min_by``) instead of windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.geo import location_object, point_object, trip_distance
from ..schemas import TRIP_COLUMNS
from .events import SOURCE_NAMES, event_order

_EVENTS = "_events"


def _status_flag() -> Column:
    """Per trip: 1 when some known status is not cancelled, 0 when all known are cancelled, null when none is known."""
    return F.max(F.when(F.col("status").isNotNull(), (F.col("status") != "cancelled").cast("int")))


def status_from_flag(flag: Column) -> Column:
    return F.when(flag == 0, F.lit("cancelled")).otherwise(F.lit("completed"))


def _sorted_events() -> Column:
    ev = F.struct(
        event_order().alias("k"),
        F.col("checkpoint").alias("checkpoint"),
        F.col("location_lat").alias("lat"),
        F.col("location_lon").alias("lon"),
        F.col("address").alias("address"),
    )
    return F.array_sort(F.collect_list(ev))


def _slots(events: Column, checkpoint: str) -> Column:
    return F.transform(events, lambda e: F.when(e["checkpoint"] == checkpoint, location_object(e["lat"], e["lon"], e["address"])))


def _first_point(events: Column, checkpoint: str) -> Column:
    first = F.get(F.filter(events, lambda e: e["checkpoint"] == checkpoint), 0)
    return F.when(first.isNotNull(), point_object(first["lat"], first["lon"]))


def assemble_trips(events: DataFrame, salt: str = "") -> DataFrame:
    """One row per canonical trip of the events view, in the trips table layout."""
    grouped = events.groupBy("trip_id").agg(
        F.min("timestamp").alias("start_time"),
        F.max("timestamp").alias("end_time"),
        _sorted_events().alias(_EVENTS),
        _status_flag().alias("_status"),
    )
    ev = F.col(_EVENTS)
    return grouped.select(
        "trip_id",
        "start_time",
        "end_time",
        _slots(ev, "pickup").alias("pickup"),
        _slots(ev, "dropoff").alias("dropoff"),
        trip_distance("trip_id", salt).alias("distance_km"),
        status_from_flag(F.col("_status")).alias("status"),
        F.array(_first_point(ev, "pickup"), _first_point(ev, "dropoff")).alias("route"),
    )


def trip_time_bounds(events: DataFrame) -> DataFrame:
    return events.groupBy("trip_id").agg(
        F.min("timestamp").alias("start_time"),
        F.max("timestamp").alias("end_time"),
        F.count(F.lit(1)).alias("events"),
    )


def trip_slots(events: DataFrame, checkpoint: str) -> DataFrame:
    """Per trip, one slot per event holding the ``checkpoint`` location or null."""
    grouped = events.groupBy("trip_id").agg(_sorted_events().alias(_EVENTS))
    return grouped.select("trip_id", _slots(F.col(_EVENTS), checkpoint).alias(checkpoint))


def trip_status(events: DataFrame) -> DataFrame:
    return events.groupBy("trip_id").agg(status_from_flag(_status_flag()).alias("status"))


def _first_of(checkpoint: str, value: Column) -> Column:
    return F.min_by(value, F.when(F.col("checkpoint") == checkpoint, event_order()))


def checkpoint_lookup(events: DataFrame) -> DataFrame:
    """Per trip, the coordinates of its first pickup and first dropoff event."""
    point = F.struct(F.col("location_lat").alias("lat"), F.col("location_lon").alias("lon"))
    grouped = events.groupBy("trip_id").agg(
        _first_of("pickup", point).alias("p"),
        _first_of("dropoff", point).alias("d"),
    )
    return grouped.select(
        "trip_id",
        F.col("p.lat").alias("pickup_lat"),
        F.col("p.lon").alias("pickup_lon"),
        F.col("d.lat").alias("dropoff_lat"),
        F.col("d.lon").alias("dropoff_lon"),
    )


def trip_route(events: DataFrame) -> DataFrame:
    """Per trip, the two-slot route built from partial aggregates, without collecting the events."""
    point = F.struct(F.col("location_lat").alias("lat"), F.col("location_lon").alias("lon"))
    grouped = events.groupBy("trip_id").agg(
        _first_of("pickup", point).alias("p"),
        _first_of("dropoff", point).alias("d"),
    )
    return grouped.select("trip_id", F.array("p", "d").alias("route"))


def first_per_checkpoint(events: DataFrame) -> DataFrame:
    """The first event of each trip for each non-null checkpoint."""
    source = F.when(F.col("source_rank") == 0, F.lit(SOURCE_NAMES[0])).otherwise(F.lit(SOURCE_NAMES[1]))
    picked = F.struct(
        source.alias("source"),
        F.col("event_id"),
        F.col("timestamp"),
        F.col("location_lat"),
        F.col("location_lon"),
    )
    grouped = (
        events.filter(F.col("checkpoint").isNotNull())
        .groupBy("trip_id", "checkpoint")
        .agg(F.min_by(picked, event_order()).alias("e"))
    )
    return grouped.select("trip_id", "checkpoint", "e.source", "e.event_id", "e.timestamp", "e.location_lat", "e.location_lon")


def trip_distances(events: DataFrame, salt: str = "") -> DataFrame:
    return events.select("trip_id").distinct().select("trip_id", trip_distance("trip_id", salt).alias("distance_km"))


def anti_new_trips(events: DataFrame, trips: DataFrame) -> DataFrame:
    """Canonical trip ids of the events that have no row in ``trips``."""
    return events.select("trip_id").distinct().join(trips.select("trip_id"), "trip_id", "left_anti")


def new_trip_rows(events: DataFrame, trips: DataFrame, salt: str = "") -> DataFrame:
    """Assembled rows of trips absent from ``trips``: the rows a first-write-wins insert adds.

    Events of trips already summarised are dropped before assembling, so only
    new trips pay for collecting their events; the anti join and the grouping
    share one partitioning on ``trip_id``.
    """
    fresh = events.join(trips.select("trip_id"), "trip_id", "left_anti")
    return assemble_trips(fresh, salt).select(*TRIP_COLUMNS)


def insert_if_absent(trips: DataFrame, rows: DataFrame) -> DataFrame:
    """``trips`` with the rows whose key it lacks; existing rows are never replaced."""
    added = rows.join(trips.select("trip_id"), "trip_id", "left_anti")
    return trips.select(*TRIP_COLUMNS).unionByName(added.select(*TRIP_COLUMNS))

"""Operational reports over the pipeline tables.

Each report is a grouped aggregation with map-side partial aggregation, so a
hot key (one driver sends about a tenth of all events) is pre-reduced on every
partition before the shuffle. Distinct counts use Spark's two-level plan
(group by key and trip first), which spreads a hot driver over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.geo import haversine_km, in_globe, round_half_even
from ..functions.ids import canonical_trip_id
from ..functions.times import seconds_between
from .lifecycle import COMPLETE_EVENTS

OVERSIZED_THRESHOLD = 10


def _count() -> Column:
    return F.count(F.lit(1))


def _count_where(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def daily_trip_counts(trips: DataFrame) -> DataFrame:
    return trips.groupBy(F.to_date("start_time").alias("start_date")).agg(
        _count().alias("trips"),
        _count_where(F.col("status") == "completed").alias("completed"),
        _count_where(F.col("status") == "cancelled").alias("cancelled"),
        _count_where(F.col("status") == "started").alias("started"),
        _count_where(F.col("status").isNull()).alias("unknown"),
        _count_where(F.col("end_time").isNull()).alias("no_end"),
        F.avg("distance_km").alias("avg_distance_km"),
    )


def driver_activity(events: DataFrame) -> DataFrame:
    """``events``: every cache and archive row (see ``events.all_events``)."""
    return events.groupBy("driver_id").agg(
        _count().alias("events"),
        F.count_distinct("trip_id").alias("trips"),
        _count_where(F.col("checkpoint") == "cancelled").alias("cancels"),
        F.min("timestamp").alias("first_event"),
        F.max("timestamp").alias("last_event"),
    )


def rider_activity(events: DataFrame) -> DataFrame:
    return events.groupBy("rider_id").agg(
        _count().alias("events"),
        F.count_distinct("trip_id").alias("trips"),
        F.min("timestamp").alias("first_event"),
        F.max("timestamp").alias("last_event"),
    )


def hourly_checkpoint_counts(events: DataFrame) -> DataFrame:
    hour = F.date_trunc("hour", F.col("timestamp")).cast("timestamp_ntz")
    return events.groupBy(hour.alias("hour_start"), "checkpoint").agg(_count().alias("events"))


def open_trips_report(cache: DataFrame, tracker: DataFrame) -> DataFrame:
    """Staged trips that are not complete (row count other than two) and have no flushed tracker row."""
    canon = cache.withColumn("trip_id", canonical_trip_id("trip_id")).filter(F.col("trip_id").isNotNull())
    per_trip = canon.groupBy("trip_id").agg(
        _count().alias("events"),
        _count_where(F.col("checkpoint") == "pickup").alias("pickups"),
        _count_where(F.col("checkpoint") == "dropoff").alias("dropoffs"),
        _count_where(F.col("checkpoint") == "cancelled").alias("cancels"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )
    flushed = tracker.filter(F.col("flushed_at").isNotNull()).select("trip_id")
    return per_trip.filter(F.col("events") != COMPLETE_EVENTS).join(flushed, "trip_id", "left_anti")


def oversized_trips(events: DataFrame, threshold: int = OVERSIZED_THRESHOLD) -> DataFrame:
    """Trips with more than ``threshold`` events, reported rather than truncated."""
    return (
        events.groupBy("trip_id")
        .agg(_count().alias("events"), F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"))
        .filter(F.col("events") > threshold)
    )


def duplicate_events(cache: DataFrame) -> DataFrame:
    """Groups of cache rows equal in every column but the id (nulls equal), with all their ids."""
    key = [c for c in cache.columns if c != "event_id"]
    return (
        cache.groupBy(*key)
        .agg(
            F.min("event_id").alias("first_event_id"),
            F.sort_array(F.collect_list("event_id")).alias("event_ids"),
            _count().alias("copies"),
        )
        .filter(F.col("copies") > 1)
        .select("first_event_id", "event_ids", "copies", "trip_id", "timestamp", "checkpoint")
    )


def trip_id_spelling_conflicts(events: DataFrame) -> DataFrame:
    """Canonical trips spelled more than one way: one shuffle on the trip, spellings de-duplicated per partition."""
    return (
        events.groupBy("trip_id")
        .agg(F.array_sort(F.collect_set("raw_trip_id")).alias("spellings"), _count().alias("events"))
        .filter(F.size("spellings") > 1)
    )


def reconcile_lifecycle(cache: DataFrame, archive: DataFrame, tracker: DataFrame) -> DataFrame:
    """Each trip's cache, archive and tracker state, with the first inconsistency found.

    The three tables are tagged and unioned, then grouped once by trip: one
    shuffle, where full outer joins would take three.
    """
    def tagged(df: DataFrame, in_cache: int, in_archive: int) -> DataFrame:
        return df.select(
            canonical_trip_id("trip_id").alias("trip_id"),
            F.lit(in_cache).alias("c"),
            F.lit(in_archive).alias("a"),
            F.lit(None).cast("boolean").alias("is_complete"),
            F.lit(None).cast("timestamp_ntz").alias("flushed_at"),
            F.lit(0).alias("t"),
        ).filter(F.col("trip_id").isNotNull())

    rows = tagged(cache, 1, 0).unionByName(tagged(archive, 0, 1)).unionByName(
        tracker.select(
            "trip_id", F.lit(0).alias("c"), F.lit(0).alias("a"), "is_complete", "flushed_at", F.lit(1).alias("t")
        )
    )
    per_trip = rows.groupBy("trip_id").agg(
        F.sum("c").cast("long").alias("cache_events"),
        F.sum("a").cast("long").alias("archive_events"),
        (F.max("t") == 1).alias("_tracked"),
        F.max("is_complete").alias("is_complete"),
        F.max("flushed_at").alias("flushed_at"),
    )
    cache_n, archive_n, tracked = F.col("cache_events"), F.col("archive_events"), F.col("_tracked")
    state = (
        F.when(~tracked, F.lit("absent"))
        .when(F.col("flushed_at").isNotNull(), F.lit("flushed"))
        .when(F.coalesce(F.col("is_complete"), F.lit(False)), F.lit("pending"))
        .otherwise(F.lit("incomplete"))
    )
    issue = (
        F.when((archive_n > 0) & (state != "flushed"), F.lit("archived_not_flushed"))
        .when((state == "flushed") & (cache_n > 0), F.lit("flushed_still_cached"))
        .when(tracked & (cache_n + archive_n == 0), F.lit("tracked_without_events"))
    )
    return per_trip.select("trip_id", "cache_events", "archive_events", state.alias("state"), issue.alias("issue"))


def stale_trip_summaries(trips: DataFrame, events: DataFrame) -> DataFrame:
    """Stored summaries whose start, end (null-safe) or slot count no longer match the trip's events."""
    current = events.groupBy("trip_id").agg(
        F.min("timestamp").alias("current_start"),
        F.max("timestamp").alias("current_end_time"),
        _count().cast("int").alias("current_slots"),
    )
    stored = trips.select(
        "trip_id",
        F.col("start_time").alias("stored_start"),
        F.col("end_time").alias("stored_end_time"),
        F.size("pickup").cast("int").alias("stored_slots"),
    )
    joined = stored.join(current, "trip_id")
    differs = (
        ~F.col("stored_start").eqNullSafe(F.col("current_start"))
        | ~F.col("stored_end_time").eqNullSafe(F.col("current_end_time"))
        | ~F.col("stored_slots").eqNullSafe(F.col("current_slots"))
    )
    return joined.filter(differs).select("trip_id", "stored_end_time", "current_end_time", "stored_slots", "current_slots")


def orphan_tracker_rows(tracker: DataFrame, events: DataFrame) -> DataFrame:
    """Tracker rows whose trip has no event in the cache or the archive."""
    return tracker.join(events.select("trip_id").distinct(), "trip_id", "left_anti").select(
        "trip_id", "is_complete", "flushed_at"
    )


def pickup_grid_counts(events: DataFrame) -> DataFrame:
    """Pickup events and distinct trips per one-degree cell. ``events``: every cache and archive row."""
    pickups = events.filter((F.col("checkpoint") == "pickup") & in_globe("location_lat", "location_lon"))
    return pickups.groupBy(
        F.floor("location_lat").cast("int").alias("cell_lat"), F.floor("location_lon").cast("int").alias("cell_lon")
    ).agg(_count().alias("events"), F.count_distinct("trip_id").alias("trips"))


def route_great_circle_distance(trips: DataFrame) -> DataFrame:
    a, b = F.get(F.col("route"), 0), F.get(F.col("route"), 1)
    ok = (
        (F.size("route") >= 2)
        & a.isNotNull()
        & b.isNotNull()
        & F.coalesce(in_globe(a["lat"], a["lon"]), F.lit(False))
        & F.coalesce(in_globe(b["lat"], b["lon"]), F.lit(False))
    )
    return trips.filter(ok).select(
        "trip_id",
        haversine_km(a["lat"], a["lon"], b["lat"], b["lon"]).alias("great_circle_km"),
        "distance_km",
    )


def trip_duration_stats(trips: DataFrame) -> DataFrame:
    return (
        trips.filter(F.col("end_time").isNotNull())
        .withColumn("_s", seconds_between("start_time", "end_time"))
        .groupBy(F.to_date("start_time").alias("start_date"))
        .agg(_count().alias("trips"), F.min("_s").alias("min_s"), F.avg("_s").alias("avg_s"), F.max("_s").alias("max_s"))
    )


def distance_histogram(trips: DataFrame) -> DataFrame:
    return trips.groupBy(round_half_even("distance_km").alias("rounded")).agg(_count().alias("trips"))


def round_distance(trips: DataFrame) -> DataFrame:
    return trips.select("trip_id", "distance_km", round_half_even("distance_km").alias("rounded"))


def canonical_spellings(cache: DataFrame, archive: DataFrame) -> DataFrame:
    """Every distinct raw trip id text of both tables with its canonical form and row count."""
    raw = cache.select("trip_id").unionAll(archive.select("trip_id"))
    return raw.groupBy(F.col("trip_id").alias("raw_trip_id")).agg(_count().alias("events")).select(
        "raw_trip_id", canonical_trip_id("raw_trip_id").alias("trip_id"), "events"
    )


def flush_latency(tracker: DataFrame, archive: DataFrame) -> DataFrame:
    """Per flushed trip with archived events: its last archived event time, its flush time and the wait in seconds.

    Long waits show trips that sat complete in the cache; negative ones show
    events stamped after the flush that archived them (clock skew on devices).
    """
    last = (
        archive.select(canonical_trip_id("trip_id").alias("trip_id"), "timestamp")
        .filter(F.col("trip_id").isNotNull())
        .groupBy("trip_id")
        .agg(F.max("timestamp").alias("last_event"), _count().alias("events"))
    )
    flushed = tracker.filter(F.col("flushed_at").isNotNull()).select("trip_id", "flushed_at")
    return flushed.join(last, "trip_id").select(
        "trip_id", "events", "last_event", "flushed_at", seconds_between("last_event", "flushed_at").alias("wait_s")
    )

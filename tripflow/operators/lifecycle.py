"""Trip lifecycle: staging, completion tracking and the flush.

Events are staged in the cache. A trip counts as complete when exactly two
cache rows carry it; it is then recorded once in the tracker as pending. A
flush copies the cached events of pending trips to the archive under new
archive ids, removes exactly those rows from the cache and stamps the pending
tracker rows with the flush time. All three outputs derive from one snapshot.

Cache trip ids are free text; they match tracker ids after canonicalisation,
and ids that are not UUID spellings never match.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.times import ntz_literal

from ..functions.ids import canonical_trip_id
from ..schemas import EVENT_COLUMNS, PAYLOAD_COLUMNS
from .sequence import next_id, with_consecutive_ids
from .validation import judge_feed, staged_from_judged

COMPLETE_EVENTS = 2


def complete_trips(cache: DataFrame, expected: int = COMPLETE_EVENTS) -> DataFrame:
    """Canonical ids of trips carried by exactly ``expected`` cache rows, spellings and copies counted together."""
    return (
        cache.select(canonical_trip_id("trip_id").alias("trip_id"))
        .filter(F.col("trip_id").isNotNull())
        .groupBy("trip_id")
        .count()
        .filter(F.col("count") == expected)
        .select("trip_id")
    )


def new_tracker_rows(complete: DataFrame, tracker: DataFrame, stamp_on_insert: dt.datetime | None = None) -> DataFrame:
    """Pending tracker rows for complete trips the tracker lacks; existing rows are never touched.

    ``stamp_on_insert`` sets the flush time at insert instead of leaving it null,
    as the original service did; such rows are never flushed.
    """
    stamp = ntz_literal(stamp_on_insert) if stamp_on_insert else F.lit(None).cast("timestamp_ntz")
    return complete.join(tracker.select("trip_id"), "trip_id", "left_anti").select(
        "trip_id",
        F.lit(True).alias("is_complete"),
        stamp.alias("flushed_at"),
    )


def track_completed(cache: DataFrame, tracker: DataFrame, stamp_on_insert: dt.datetime | None = None) -> DataFrame:
    return new_tracker_rows(complete_trips(cache), tracker, stamp_on_insert)


def is_pending() -> F.Column:
    return F.coalesce(F.col("is_complete"), F.lit(False)) & F.col("flushed_at").isNull()


def pending_trips(tracker: DataFrame) -> DataFrame:
    return tracker.filter(is_pending()).select("trip_id")


def join_pending_events(cache: DataFrame, tracker: DataFrame) -> DataFrame:
    """Cached events of pending trips with canonical trip ids; other columns unchanged."""
    canon = cache.withColumn("trip_id", canonical_trip_id("trip_id"))
    return canon.join(pending_trips(tracker), "trip_id", "left_semi").select(*EVENT_COLUMNS)


def semi_unflushed_events(cache: DataFrame, tracker: DataFrame) -> DataFrame:
    """Cached events whose trip has a tracker row without a flush time, complete or not."""
    unflushed = tracker.filter(F.col("flushed_at").isNull()).select("trip_id")
    canon = cache.select("event_id", canonical_trip_id("trip_id").alias("trip_id"))
    return canon.join(unflushed, "trip_id", "left_semi").select("event_id", "trip_id")


def assign_archive_ids(events: DataFrame, first_id: int) -> DataFrame:
    """Renames ``event_id`` to ``cache_event_id`` and issues archive ids from ``first_id`` in (timestamp, cache id) order."""
    renamed = events.withColumnRenamed("event_id", "cache_event_id")
    return with_consecutive_ids(renamed, ["timestamp", "cache_event_id"], first_id, "event_id")


def archive_rows(cache: DataFrame, tracker: DataFrame, archive: DataFrame) -> DataFrame:
    """New archive rows for the cached events of pending trips, with ``cache_event_id`` kept."""
    moved = join_pending_events(cache, tracker)
    numbered = assign_archive_ids(moved, next_id(archive))
    return numbered.select("event_id", *PAYLOAD_COLUMNS, "cache_event_id")


def evict_cache(cache: DataFrame, archived: DataFrame) -> DataFrame:
    """The cache without the rows just archived (matched on the cache id the archive rows carry)."""
    gone = archived.select(F.col("cache_event_id").alias("event_id"))
    return cache.join(gone, "event_id", "left_anti").select(*EVENT_COLUMNS)


def evict_pending(cache: DataFrame, tracker: DataFrame) -> DataFrame:
    """The cache after a flush, computed from the tracker alone: rows of pending trips removed."""
    canon = cache.withColumn("_canon", canonical_trip_id("trip_id"))
    pend = pending_trips(tracker).withColumnRenamed("trip_id", "_canon")
    return canon.join(pend, "_canon", "left_anti").select(*EVENT_COLUMNS)


def mark_flushed(tracker: DataFrame, now: dt.datetime) -> DataFrame:
    stamp = F.when(is_pending(), ntz_literal(now)).otherwise(F.col("flushed_at"))
    return tracker.select("trip_id", "is_complete", stamp.alias("flushed_at"))


@dataclass
class FlushResult:
    archived: DataFrame  # new archive rows, with the cache id each came from
    evicted: DataFrame  # cache ids removed (event_id)
    stamped: DataFrame  # the pending tracker rows with their flush time
    cache: DataFrame  # the whole cache afterwards
    tracker: DataFrame  # the whole tracker afterwards
    trips_flushed: DataFrame


def flush_cycle(cache: DataFrame, tracker: DataFrame, archive: DataFrame, now: dt.datetime) -> FlushResult:
    """The three outputs of one flush, all from the given snapshot.

    The archived rows are numbered from one written copy, so the cache
    eviction removes exactly the rows that were given archive ids.
    """
    archived = archive_rows(cache, tracker, archive)
    stamped = tracker.filter(is_pending()).select("trip_id", "is_complete", ntz_literal(now).alias("flushed_at"))
    return FlushResult(
        archived=archived,
        evicted=archived.select(F.col("cache_event_id").alias("event_id")),
        stamped=stamped,
        cache=evict_cache(cache, archived),
        tracker=mark_flushed(tracker, now),
        trips_flushed=pending_trips(tracker),
    )


def stage_feed(feed: DataFrame, first_id: int, whole_batches: bool = True) -> DataFrame:
    """Valid feed lines as cache rows, ids consecutive from ``first_id`` in (batch_id, line_no) order.

    Copies of a line share its key; their relative order does not matter as they are equal.
    """
    return stage_judged(judge_feed(feed), first_id, whole_batches)


def stage_judged(judged: DataFrame, first_id: int, whole_batches: bool = True) -> DataFrame:
    """``stage_feed`` over lines already judged by ``validation.judge_feed``."""
    lines = staged_from_judged(judged, whole_batches)
    numbered = with_consecutive_ids(lines, ["batch_id", "line_no", "received_at", "trip_id", "timestamp"], first_id, "event_id")
    return numbered.select(*EVENT_COLUMNS)

"""One ingest cycle over a table store: stage, track, flush, load trips.

Each step reads the snapshot just before its step number and writes parts at
that number, so a step that is run again after a failure reproduces exactly
what it wrote the first time, and an already committed step is skipped.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.ids import canonical_trip_id
from ..operators import lifecycle as lc
from ..operators import validation as va
from ..operators.assembly import new_trip_rows
from ..operators.events import trip_events
from ..sources.store import TableStore
from ..sources.tables import ARCHIVE, CACHE, TRACKER, TRIPS

log = logging.getLogger(__name__)

REJECTS = "feed_rejects"
REJECTS_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("payload", T.StringType()),
        T.StructField("reasons", T.ArrayType(T.StringType())),
    ]
)
SIDE_TABLES = {REJECTS: REJECTS_SCHEMA}


def open_store(spark, root: str, seed_dir: str | None = None) -> TableStore:
    return TableStore(spark, root, seed_dir, SIDE_TABLES)


@dataclass
class StageOutcome:
    staged: DataFrame
    rejected: DataFrame


def stage(
    store: TableStore, feed: DataFrame, step: int, whole_batches: bool = True, judged: DataFrame | None = None
) -> StageOutcome:
    """Appends the feed's stageable lines to the cache and its rejected lines to the quarantine table.

    ``judged``: the feed already judged by ``validation.judge_feed``, when the caller needs it too.
    """
    judged = va.judge_feed(feed) if judged is None else judged
    staged = lc.stage_judged(judged, store.next_id(CACHE, before=step), whole_batches)
    store.append(CACHE, staged, step)
    store.append(REJECTS, va.rejected_from_judged(judged, whole_batches), step)
    out = StageOutcome(store.read_parts(CACHE, step), store.read_parts(REJECTS, step))
    log.info("step %d: %d events staged, %d lines set aside", step, out.staged.count(), out.rejected.count())
    return out


def track(store: TableStore, step: int, only: DataFrame | None = None) -> DataFrame:
    """Appends pending tracker rows for trips with exactly two cached events.

    ``only``: cache rows whose trips alone can have changed (e.g. the rows just
    staged); the count then reads the cache for those trips only.
    """
    cache = store.read(CACHE, before=step)
    if only is not None:
        touched = only.select(canonical_trip_id("trip_id").alias("_t")).distinct()
        cache = cache.join(touched, canonical_trip_id(cache["trip_id"]) == touched["_t"], "left_semi")
    added = lc.track_completed(cache, store.read(TRACKER, before=step))
    store.append(TRACKER, added, step)
    added = store.read_parts(TRACKER, step)
    log.info("step %d: %d trips newly tracked", step, added.count())
    return added


def flush(store: TableStore, step: int, now: dt.datetime) -> lc.FlushResult:
    """Archives, evicts and stamps from the snapshot before ``step``; returns the archived rows with cache ids.

    Only changes are written: archive rows, the evicted cache ids, and the stamped tracker rows.
    """
    result = lc.flush_cycle(
        store.read(CACHE, before=step), store.read(TRACKER, before=step), store.read(ARCHIVE, before=step), now
    )
    store.append(ARCHIVE, result.archived, step)
    store.delete(CACHE, result.evicted, step)
    store.update(TRACKER, result.stamped, step)
    log.info("step %d: %d trips flushed", step, store.read_parts(TRACKER, step).count())
    return result


def load_trips(store: TableStore, step: int, trip_ids: DataFrame | None = None, salt: str = "") -> DataFrame:
    """Inserts assembled trips that ``trips`` lacks (first write wins); only ``trip_ids`` when given."""
    for table in (CACHE, ARCHIVE, TRIPS, TRACKER):
        store.create_if_absent(table)
    events = trip_events(store.read(CACHE, before=step), store.read(ARCHIVE, before=step))
    if trip_ids is not None:
        events = events.join(trip_ids.select("trip_id").distinct(), "trip_id", "left_semi")
    rows = new_trip_rows(events, store.read(TRIPS, before=step), salt)
    store.append(TRIPS, rows, step)
    return store.read_parts(TRIPS, step)


def cycle_counts(store: TableStore, stage_step: int, track_step: int, flush_step: int) -> DataFrame:
    """Rows reported by one cycle, counted from what it wrote."""
    def n(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast("long").alias("n")).select(F.lit(name).alias("stage"), "n")

    stamped = store.read_parts(TRACKER, flush_step)
    return (
        n(store.read_parts(CACHE, stage_step), "events_inserted")
        .unionByName(n(store.read_parts(TRACKER, track_step), "trips_tracked"))
        .unionByName(n(stamped, "trips_flushed"))
    )


def search_store(store: TableStore, start_time=None, end_time=None, distance_eq=None, number_of_trips=10) -> DataFrame:
    """The trip search over the store's trips, reading only the start-date folders the bounds allow."""
    from ..operators.search import search_params, search_trips

    p = search_params(start_time, end_time, distance_eq, number_of_trips)
    days = (p.start_time.date() if p.start_time else None, p.end_time.date() if p.end_time else None)
    trips = store.read(TRIPS, days=days if any(days) else None)
    return search_trips(trips, p.start_time, p.end_time, p.distance_eq, p.number_of_trips)

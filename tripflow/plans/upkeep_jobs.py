"""Jobs that repair or restore the stored tables, and reports on when and where trips run.

Like the other jobs they take ``(spark, root)``, read the tables in ``root`` in
place and write into a fresh table store.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import checks, trip_patterns, upkeep
from ..operators.events import trip_events
from ..sources.store import materialize, work_dir
from ..sources.tables import ARCHIVE, CACHE, TRACKER, TRIPS, read_table, table_path
from . import cycle

log = logging.getLogger(__name__)


def _store(spark, root, name):
    return cycle.open_store(spark, work_dir(spark, name), root)


def _trip_events(spark, root) -> DataFrame:
    return trip_events(read_table(spark, root, CACHE), read_table(spark, root, ARCHIVE))


def archive_stranded_events(spark, root):
    """Moves cached events of trips already flushed into the archive, which no regular flush does."""
    store = _store(spark, root, "archive_stranded_events")
    archived = upkeep.stranded_archive_rows(store.read(CACHE), store.read(TRACKER), store.read(ARCHIVE))
    store.append(ARCHIVE, archived, 1)
    store.delete(CACHE, archived.select(F.col("cache_event_id").alias("event_id")), 1)
    return archived


def release_blocked_trips(spark, root):
    """Removes repeated deliveries from the cache and tracks the trips they kept from counting as complete."""
    store = _store(spark, root, "release_blocked_trips")
    kept = materialize(upkeep.without_copies(store.read(CACHE)), "cache-without-copies")
    released = materialize(upkeep.released_trips(kept, store.read(TRACKER)), "released-trips")
    store.replace(CACHE, kept, 1)
    rows = released.select("trip_id", F.lit(True).alias("is_complete"))
    store.append(TRACKER, checks.with_tracker_defaults(rows), 1)
    return released


def refresh_tracker(spark, root):
    """Brings the whole tracker up to date with the cache; logs how many rows were added and completed."""
    store = _store(spark, root, "refresh_tracker")
    refreshed = materialize(upkeep.refreshed_tracker(store.read(CACHE), store.read(TRACKER)), "tracker")
    store.replace(TRACKER, refreshed, 1)
    added, completed = refreshed.agg(F.count_if("added"), F.count_if("completed")).first()
    log.info("tracker: %d trips added, %d completed", added, completed)
    return store.read(TRACKER)


def refresh_stale_trips(spark, root):
    """Replaces trip summaries written before all of the trip's events had arrived; returns the new ones."""
    store = _store(spark, root, "refresh_stale_trips")
    events = trip_events(store.read(CACHE), store.read(ARCHIVE))
    fresh = materialize(upkeep.refreshed_summaries(store.read(TRIPS), events), "fresh-summaries")
    store.update(TRIPS, fresh, 1)
    return fresh


def restore_tables(spark, root):
    """Writes the stored tables anew from a copy under their constraints; rows read, stored and refused per table.

    Refused rows are kept beside the tables, with their reasons.
    """
    folder = work_dir(spark, "restore_tables")
    store = cycle.open_store(spark, folder)
    counts = []
    for table, rules in upkeep.CONSTRAINTS.items():
        store.create_if_absent(table)
        copy = spark.read.parquet(table_path(root, table))
        rows = checks.with_tracker_defaults(copy) if table == TRACKER else copy
        stored, refused = upkeep.split_by_constraints(rows, rules)
        store.append(table, stored, 1)
        refused.write.parquet(f"{folder}/refused/{table}")
        outcomes = {
            "rows_read": copy,
            "rows_stored": store.read(table),
            "rows_refused": spark.read.schema(refused.schema).parquet(f"{folder}/refused/{table}"),
        }
        counts += [
            df.agg(F.count("*").alias("n")).select(F.lit(table).alias("table_name"), F.lit(name).alias("outcome"), "n")
            for name, df in outcomes.items()
        ]
    every = counts[0]
    for one in counts[1:]:
        every = every.unionByName(one)
    return every.groupBy("table_name").pivot("outcome", ["rows_read", "rows_stored", "rows_refused"]).agg(F.sum("n"))


def daily_peak_trips(spark, root):
    """Per day, the greatest number of trips under way at the same moment."""
    return trip_patterns.daily_peak_trips(read_table(spark, root, TRIPS))


def origin_destination_flows(spark, root):
    """Trips and their mean duration between pickup and dropoff areas."""
    return trip_patterns.origin_destination_flows(read_table(spark, root, TRIPS))


def trip_event_gaps(spark, root):
    """Per trip, the longest gap between consecutive events."""
    return trip_patterns.trip_event_gaps(_trip_events(spark, root))

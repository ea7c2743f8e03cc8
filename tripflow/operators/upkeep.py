"""Repairs of the stored tables.

The regular cycle leaves some rows behind: events that arrive after their trip
was flushed, repeated deliveries that keep a trip from having exactly two
events, tracker rows written while a trip was open, and summaries written
before all events had arrived. Each function here returns the rows that put
one of these right; applying it again to the repaired tables finds nothing.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ids import canonical_trip_id
from ..schemas import EVENT_COLUMNS, PAYLOAD_COLUMNS, TRIP_COLUMNS
from ..sources.tables import ARCHIVE, CACHE, TRACKER, TRIPS
from . import checks
from .assembly import assemble_trips
from .lifecycle import COMPLETE_EVENTS, assign_archive_ids
from .sequence import next_id


def stranded_archive_rows(cache: DataFrame, tracker: DataFrame, archive: DataFrame) -> DataFrame:
    """New archive rows for cached events of trips already stamped as flushed, with ``cache_event_id`` kept."""
    flushed = tracker.filter(F.col("flushed_at").isNotNull()).select("trip_id")
    canon = cache.withColumn("trip_id", canonical_trip_id("trip_id"))
    stranded = canon.join(flushed, "trip_id", "left_semi").select(*EVENT_COLUMNS)
    return assign_archive_ids(stranded, next_id(archive)).select("event_id", *PAYLOAD_COLUMNS, "cache_event_id")


def without_copies(cache: DataFrame) -> DataFrame:
    """The cache with one row, that of least id, for rows equal in all other columns; ``copies`` counts those left out."""
    return cache.groupBy(*PAYLOAD_COLUMNS).agg(F.min("event_id").alias("event_id"), (F.count("*") - 1).alias("copies"))


def released_trips(kept: DataFrame, tracker: DataFrame) -> DataFrame:
    """Untracked trips that are complete only since their copies are gone; ``kept`` is from ``without_copies``."""
    trips = (
        kept.select(canonical_trip_id("trip_id").alias("trip_id"), "copies")
        .filter(F.col("trip_id").isNotNull())
        .groupBy("trip_id")
        .agg(F.count("*").alias("events"), F.sum("copies").alias("copies_removed"))
        .filter((F.col("events") == COMPLETE_EVENTS) & (F.col("copies_removed") > 0))
    )
    return trips.join(tracker.select("trip_id"), "trip_id", "left_anti").select("trip_id", "copies_removed")


def refreshed_tracker(cache: DataFrame, tracker: DataFrame) -> DataFrame:
    """The whole tracker with every cached trip in it, and flags for the rows ``added`` and ``completed``.

    An unflushed trip with exactly two cached events becomes complete; no other stored row changes.
    """
    cached = cache.select(canonical_trip_id("trip_id").alias("trip_id")).filter(F.col("trip_id").isNotNull())
    cached = cached.groupBy("trip_id").agg(F.count("*").alias("events"))
    both = tracker.select("trip_id", "is_complete", "flushed_at", F.lit(True).alias("known")).join(cached, "trip_id", "full")
    added = F.col("known").isNull()
    complete = F.col("flushed_at").isNull() & (F.coalesce("events", F.lit(0)) == COMPLETE_EVENTS)
    return both.select(
        "trip_id",
        F.when(complete, True).when(added, False).otherwise(F.col("is_complete")).alias("is_complete"),
        "flushed_at",
        added.alias("added"),
        (~added & complete & ~F.coalesce("is_complete", F.lit(False))).alias("completed"),
    )


def refreshed_summaries(trips: DataFrame, events: DataFrame) -> DataFrame:
    """New summaries of stored trips that now have more events than their summary has slots.

    The stored distance is kept. Only the events of such trips are assembled.
    """
    slots = F.when(F.col("pickup").isNull(), 0).otherwise(F.size("pickup"))
    counts = events.groupBy("trip_id").agg(F.count("*").alias("events"))
    stale = trips.select("trip_id", "distance_km", slots.alias("slots")).join(counts, "trip_id").filter("events > slots")
    fresh = assemble_trips(events.join(stale.select("trip_id"), "trip_id", "left_semi")).drop("distance_km")
    return fresh.join(stale.select("trip_id", "distance_km"), "trip_id").select(*TRIP_COLUMNS)


@dataclass(frozen=True)
class Constraints:
    """What a stored table demands of every row."""

    key: str
    required: tuple[str, ...]
    domains: dict[str, tuple[str, ...]] = field(default_factory=dict)
    uuid_key: bool = False  # the key is a UUID, stored in canonical form


CONSTRAINTS = {
    CACHE: Constraints("event_id", checks.EVENT_REQUIRED, checks.EVENT_DOMAINS),
    ARCHIVE: Constraints("event_id", checks.EVENT_REQUIRED),
    TRIPS: Constraints("trip_id", checks.TRIP_REQUIRED, checks.TRIP_DOMAINS, uuid_key=True),
    TRACKER: Constraints("trip_id", ("trip_id",), uuid_key=True),
}


def split_by_constraints(rows: DataFrame, rules: Constraints) -> tuple[DataFrame, DataFrame]:
    """(rows to store, refused rows with the ``reasons`` they are refused for); of rows sharing a key one is stored."""
    broken = [checks.not_null_reasons(rules.required)]
    if rules.domains:
        broken.append(checks.domain_reasons(rules.domains))
    if rules.uuid_key:
        misspelt = F.col(rules.key).isNotNull() & canonical_trip_id(rules.key).isNull()
        broken.append(F.array_compact(F.array(F.when(misspelt, F.lit(f"uuid:{rules.key}")))))
    judged = rows.withColumn("reasons", F.concat(*broken))
    valid = judged.filter(F.size("reasons") == 0).drop("reasons")
    if rules.uuid_key:
        valid = valid.withColumn(rules.key, canonical_trip_id(rules.key))
    stored, repeated = checks.check_unique_key(valid, [rules.key], [])
    repeated = repeated.withColumn("reasons", F.array(F.lit(f"unique:{rules.key}")))
    return stored, judged.filter(F.size("reasons") > 0).unionByName(repeated)

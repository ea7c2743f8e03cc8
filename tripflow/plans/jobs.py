"""Batch jobs over a folder of pipeline tables, one per query.

Each job takes ``(spark, root)`` where ``root`` holds the tables as
``<name>.parquet`` and returns a lazy DataFrame. Jobs that change tables write
into a fresh table store under the cluster's shared checkpoint folder, seeded
by the tables in ``root`` (which are read in place, never written), and return
what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..functions.ids import is_uuid_spelling
from ..functions.times import format_iso_timestamp
from ..operators import approx, assembly, lifecycle, reports, search, validation
from ..operators.events import all_events, trip_events
from ..operators.sequence import next_id
from ..schemas import TRIP_COLUMNS
from ..sources.store import work_dir
from ..sources.tables import ARCHIVE, CACHE, FEED, SEARCH_REQUESTS, TRACKER, TRIPS, read_table
from . import cycle

# The flush time of the one-off flush jobs (saved searches run in early April).
FLUSH_TIME = dt.datetime(2025, 4, 1, 0, 0, 0)

# Parameters of the fixed single-bound filter jobs and of the standard search.
START_BOUND = dt.datetime(2025, 3, 10)
END_BOUND = dt.datetime(2025, 3, 15)
SEARCH = dict(start_time="2025-03-05T00:00:00", end_time="2025-03-20T00:00:00", distance_eq=12, number_of_trips=10)
SAMPLE_FRACTION, SAMPLE_SEED = 0.01, 11


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _trip_events(spark, root) -> DataFrame:
    return trip_events(_t(spark, root, CACHE), _t(spark, root, ARCHIVE))


def _all_events(spark, root) -> DataFrame:
    return all_events(_t(spark, root, CACHE), _t(spark, root, ARCHIVE))


def _store(spark, root, name):
    return cycle.open_store(spark, work_dir(spark, name), root)


# --- assembly -----------------------------------------------------------------


def assemble_trips(spark, root):
    """One summary row per trip from all staged and archived events."""
    return assembly.assemble_trips(_trip_events(spark, root))


def trip_time_bounds(spark, root):
    """Earliest and latest event time and the number of events of each trip."""
    return assembly.trip_time_bounds(_trip_events(spark, root))


def trip_pickups(spark, root):
    """Per trip, one slot per event holding the pickup location or null."""
    return assembly.trip_slots(_trip_events(spark, root), "pickup")


def trip_dropoffs(spark, root):
    """Per trip, one slot per event holding the dropoff location or null."""
    return assembly.trip_slots(_trip_events(spark, root), "dropoff")


def trip_status(spark, root):
    """Per trip, cancelled only when every known event status is cancelled."""
    return assembly.trip_status(_trip_events(spark, root))


def checkpoint_lookup(spark, root):
    """Per trip, the coordinates of its first pickup and first dropoff event."""
    return assembly.checkpoint_lookup(_trip_events(spark, root))


def trip_route(spark, root):
    """Per trip, the two-slot route: first pickup point, then first dropoff point."""
    return assembly.trip_route(_trip_events(spark, root))


def first_per_checkpoint(spark, root):
    """The first event of each trip for each checkpoint value, with its table."""
    return assembly.first_per_checkpoint(_trip_events(spark, root))


def trip_distance(spark, root):
    """The stable hash-derived distance of every trip with events."""
    return assembly.trip_distances(_trip_events(spark, root))


def anti_new_trips(spark, root):
    """Trips that have events but no summary row yet."""
    return assembly.anti_new_trips(_trip_events(spark, root), _t(spark, root, TRIPS))


def load_trips(spark, root):
    """Creates missing tables, then appends the new trips, partitioned by start date."""
    store = _store(spark, root, "load_trips")
    return cycle.load_trips(store, 1)


def insert_if_absent(spark, root):
    """Writes the trips table with the new trips inserted as its next version."""
    store = _store(spark, root, "insert_if_absent")
    trips = store.read(TRIPS)
    rows = assembly.new_trip_rows(trip_events(store.read(CACHE), store.read(ARCHIVE)), trips)
    store.replace(TRIPS, assembly.insert_if_absent(trips, rows), 1)
    return store.read(TRIPS)


def stale_trip_summaries(spark, root):
    """Stored summaries whose times or slot count no longer match the trip's events."""
    return reports.stale_trip_summaries(_t(spark, root, TRIPS), _trip_events(spark, root))


# --- search -------------------------------------------------------------------


def scan_trips(spark, root):
    """The whole trips table."""
    return _t(spark, root, TRIPS).select(*TRIP_COLUMNS)


def distinct_trips(spark, root):
    """Distinct rows of the trips table."""
    return _t(spark, root, TRIPS).select(*TRIP_COLUMNS).distinct()


def filter_start_time(spark, root):
    """Trips starting at or after 10 March 2025."""
    return search.filter_start_time(_t(spark, root, TRIPS), START_BOUND).select("trip_id", "start_time")


def filter_end_time(spark, root):
    """Trips ending at or before 15 March 2025; trips without an end drop out."""
    return search.filter_end_time(_t(spark, root, TRIPS), END_BOUND).select("trip_id", "end_time")


def filter_distance(spark, root):
    """Trips whose distance rounds (half to even) to 12 km."""
    return search.filter_distance(_t(spark, root, TRIPS), 12).select("trip_id", "distance_km")


def round_distance(spark, root):
    """Each trip's distance and its half-to-even rounding."""
    return reports.round_distance(_t(spark, root, TRIPS))


def limit_trips(spark, root):
    """The first ten trips by (start_time, trip_id), ranked."""
    return search.limit_trips(_t(spark, root, TRIPS), 10).select("rank", "trip_id", "start_time")


def search_trips(spark, root):
    """The search service's query: trips in 5-20 March 2025 of about 12 km, first ten."""
    return search.search_trips(_t(spark, root, TRIPS), **SEARCH)


def batch_search_requests(spark, root):
    """Answers every saved search; invalid requests are written aside with their reason."""
    requests = _t(spark, root, SEARCH_REQUESTS)
    aside = work_dir(spark, "invalid_search_requests")
    search.invalid_requests(requests).write.parquet(aside)
    return search.batch_search(_t(spark, root, TRIPS), requests)


def search_result_counts(spark, root):
    """Per saved search: valid or not, matches before the cap and rows returned."""
    return search.search_counts(_t(spark, root, TRIPS), _t(spark, root, SEARCH_REQUESTS))


# --- feed validation and staging ------------------------------------------------


def flatten_events(spark, root):
    """Raw feed lines with their nested location lifted to flat columns, unvalidated."""
    return validation.flatten_events(_t(spark, root, FEED))


def parse_timestamp(spark, root):
    """The ISO event time text of each line and its zoneless reading."""
    return validation.parse_event_times(_t(spark, root, FEED))


def validate_shape(spark, root):
    """Strict shape check of each line: six string fields and a location object."""
    return validation.validate_shape(_t(spark, root, FEED))


def check_not_null(spark, root):
    """Lines whose required fields are null or missing."""
    return validation.check_not_null(_t(spark, root, FEED))


def check_domains(spark, root):
    """Lines whose status or checkpoint lies outside its allowed values."""
    return validation.check_domains(_t(spark, root, FEED))


def check_unique_key(spark, root):
    """Reports repeated line keys; writes the de-duplicated feed and the extra copies aside."""
    feed = _t(spark, root, FEED)
    kept, extras = validation.dedupe_feed(feed)
    out = work_dir(spark, "feed_dedupe")
    kept.write.parquet(f"{out}/feed")
    extras.write.parquet(f"{out}/duplicates")
    return validation.repeated_keys(feed)


def quarantine_bad_events(spark, root):
    """Judges every line; stages the valid ones and writes the rejected ones with reasons."""
    store = _store(spark, root, "quarantine")
    feed = _t(spark, root, FEED)
    judged = validation.judge_feed(feed)
    cycle.stage(store, feed, 1, whole_batches=False, judged=judged)
    return judged.select("batch_id", "line_no", "valid", "batch_ok", "reasons")


def reject_reason_counts(spark, root):
    """Feed lines per rejection reason, including good lines lost with a bad batch."""
    return validation.reject_reason_counts(_t(spark, root, FEED))


def stage_events(spark, root):
    """Stages accepted batches into the cache and sets rejected batches aside with reasons."""
    store = _store(spark, root, "stage_events")
    return cycle.stage(store, _t(spark, root, FEED), 1, whole_batches=True).staged


def stage_events_quarantine(spark, root):
    """Stages every valid line, setting invalid lines aside instead of rejecting batches."""
    store = _store(spark, root, "stage_events_quarantine")
    return cycle.stage(store, _t(spark, root, FEED), 1, whole_batches=False).staged


def canonical_trip_id(spark, root):
    """Every stored trip id spelling with its canonical UUID text (or null) and row count."""
    return reports.canonical_spellings(_t(spark, root, CACHE), _t(spark, root, ARCHIVE))


def format_timestamp(spark, root):
    """Each staged event time as ISO text, the fraction left out when zero."""
    return _t(spark, root, CACHE).select("event_id", format_iso_timestamp("timestamp").alias("timestamp_text"))


# --- lifecycle ------------------------------------------------------------------


def complete_trips(spark, root):
    """Staged trips carried by exactly two cache rows."""
    return lifecycle.complete_trips(_t(spark, root, CACHE))


def track_completed_trips(spark, root):
    """Appends a pending tracker row for each complete trip the tracker lacks."""
    store = _store(spark, root, "track")
    return cycle.track(store, 1)


def pending_trips(spark, root):
    """Tracker entries that are complete and not yet flushed."""
    return lifecycle.pending_trips(_t(spark, root, TRACKER))


def join_pending_events(spark, root):
    """The cached events of pending trips, with canonical trip ids."""
    return lifecycle.join_pending_events(_t(spark, root, CACHE), _t(spark, root, TRACKER))


def semi_unflushed_events(spark, root):
    """Cached events whose trip has a tracker row without a flush time."""
    return lifecycle.semi_unflushed_events(_t(spark, root, CACHE), _t(spark, root, TRACKER))


def assign_event_ids(spark, root):
    """Archive ids for the UUID-spelled cache rows, continuing the archive's sequence."""
    cache = _t(spark, root, CACHE)
    considered = cache.filter(is_uuid_spelling("trip_id"))
    numbered = lifecycle.assign_archive_ids(considered, next_id(_t(spark, root, ARCHIVE)))
    return numbered.select("cache_event_id", "event_id")


def archive_events(spark, root):
    """Appends the cached events of pending trips to the archive; returns them with their cache ids."""
    store = _store(spark, root, "archive_events")
    archived = lifecycle.archive_rows(store.read(CACHE), store.read(TRACKER), store.read(ARCHIVE))
    store.append(ARCHIVE, archived, 1)
    return archived


def evict_cache(spark, root):
    """Writes the cache without the events of pending trips as the cache's next version."""
    store = _store(spark, root, "evict_cache")
    store.delete(CACHE, lifecycle.join_pending_events(store.read(CACHE), store.read(TRACKER)), 1)
    return store.read(CACHE)


def mark_flushed(spark, root):
    """Stamps pending tracker rows with the flush time 2025-04-01 00:00 and writes them as the tracker's next version."""
    store = _store(spark, root, "mark_flushed")
    tracker = store.read(TRACKER)
    stamped = lifecycle.mark_flushed(tracker.filter(lifecycle.is_pending()), FLUSH_TIME)
    store.update(TRACKER, stamped, 1)
    return store.read(TRACKER)


def flush_cycle(spark, root):
    """One flush at 2025-04-01 00:00; writes archive, cache and tracker, returns the archived rows."""
    store = _store(spark, root, "flush_cycle")
    return cycle.flush(store, 1, FLUSH_TIME).archived


def stage_row_counts(spark, root):
    """Stage, track and flush once over the given tables; the rows each step reported."""
    store = _store(spark, root, "ingest_cycle")
    cycle.stage(store, _t(spark, root, FEED), 1)
    cycle.track(store, 2)
    cycle.flush(store, 3, FLUSH_TIME)
    return cycle.cycle_counts(store, 1, 2, 3)


# --- reports --------------------------------------------------------------------


def daily_trip_counts(spark, root):
    """Per start day: trips by status, trips without an end, mean distance."""
    return reports.daily_trip_counts(_t(spark, root, TRIPS))


def driver_activity(spark, root):
    """Per driver: events, trips, cancellations and first and last event time."""
    return reports.driver_activity(_all_events(spark, root))


def rider_activity(spark, root):
    """Per rider: events, trips and first and last event time."""
    return reports.rider_activity(_all_events(spark, root))


def hourly_checkpoint_counts(spark, root):
    """Events per hour of event time and checkpoint."""
    return reports.hourly_checkpoint_counts(_all_events(spark, root))


def open_trips_report(spark, root):
    """Staged trips that are neither complete nor flushed, with their event mix."""
    return reports.open_trips_report(_t(spark, root, CACHE), _t(spark, root, TRACKER))


def oversized_trips(spark, root):
    """Trips with more than ten events, reported rather than truncated."""
    return reports.oversized_trips(_trip_events(spark, root))


def duplicate_events_report(spark, root):
    """Cache rows delivered more than once: equal in every column but the id."""
    return reports.duplicate_events(_t(spark, root, CACHE))


def trip_id_spelling_conflicts(spark, root):
    """Trips whose id appears in more than one spelling."""
    return reports.trip_id_spelling_conflicts(_trip_events(spark, root))


def reconcile_lifecycle(spark, root):
    """Each trip's cache, archive and tracker state, with the first inconsistency."""
    return reports.reconcile_lifecycle(_t(spark, root, CACHE), _t(spark, root, ARCHIVE), _t(spark, root, TRACKER))


def orphan_tracker_rows(spark, root):
    """Tracker entries whose trip has no events anywhere."""
    return reports.orphan_tracker_rows(_t(spark, root, TRACKER), _trip_events(spark, root))


def pickup_grid_counts(spark, root):
    """Pickup events and distinct trips per one-degree cell."""
    return reports.pickup_grid_counts(_all_events(spark, root))


def route_great_circle_distance(spark, root):
    """Per trip, the haversine distance between its route points beside the stored distance."""
    return reports.route_great_circle_distance(_t(spark, root, TRIPS))


def trip_duration_stats(spark, root):
    """Per start day: the shortest, mean and longest trip duration in seconds."""
    return reports.trip_duration_stats(_t(spark, root, TRIPS))


def distance_histogram(spark, root):
    """Trips per rounded distance, the facet the search filters on."""
    return reports.distance_histogram(_t(spark, root, TRIPS))


def approx_distinct_riders_per_day(spark, root):
    """Approximate distinct riders per event day (HyperLogLog++)."""
    return approx.approx_distinct_riders_per_day(_all_events(spark, root))


def approx_distance_quantiles(spark, root):
    """Approximate median, 90th and 99th percentile of trip distance."""
    return approx.approx_distance_quantiles(_t(spark, root, TRIPS))


def approx_top_drivers(spark, root):
    """The ten drivers with the most events."""
    return approx.top_drivers(_all_events(spark, root))


def sample_trips_for_audit(spark, root):
    """A reproducible one-percent sample of trip summaries (seed 11)."""
    return approx.sample_rows(_t(spark, root, TRIPS).select(*TRIP_COLUMNS), "trip_id", SAMPLE_FRACTION, SAMPLE_SEED)


def flush_latency(spark, root):
    """Per flushed trip, how long after its last archived event it was flushed."""
    return reports.flush_latency(_t(spark, root, TRACKER), _t(spark, root, ARCHIVE))


def feed_arrival_lag(spark, root):
    """Per delivery batch, how late its lines arrived after their event time."""
    return validation.feed_arrival_lag(_t(spark, root, FEED))

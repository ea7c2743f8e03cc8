"""Repairs put stored rows right once and find nothing on the repaired tables; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from test_edge_cases import T0, events_df, uid
from tripflow import schemas
from tripflow.operators import trip_patterns, upkeep
from tripflow.operators.assembly import assemble_trips
from tripflow.operators.events import trip_events

PAIR = [("pickup", "completed"), ("dropoff", "completed")]


def tracker_df(spark, rows):
    return spark.createDataFrame(rows, schemas.TRACKER)


def test_stranded_events_get_the_next_archive_ids(spark):
    cache = events_df(spark, {1: PAIR, 2: PAIR})
    archive = events_df(spark, {9: PAIR})
    tracker = tracker_df(spark, [(uid(1), False, T0), (uid(2), True, None)])
    rows = upkeep.stranded_archive_rows(cache, tracker, archive)
    assert sorted((r["event_id"], r["trip_id"], r["cache_event_id"]) for r in rows.collect()) == [(3, uid(1), 1), (4, uid(1), 2)]


def test_a_trip_is_released_when_its_copies_are_gone(spark):
    cache = events_df(spark, {1: PAIR, 2: PAIR, 3: PAIR[:1]})
    again = cache.filter(f"trip_id <> '{uid(2)}'").selectExpr("event_id + 100 AS event_id", *schemas.PAYLOAD_COLUMNS)
    kept = upkeep.without_copies(cache.unionByName(again))
    empty = tracker_df(spark, [])
    assert {r["event_id"] for r in kept.collect()} == {1, 2, 3, 4, 5}
    assert [tuple(r) for r in upkeep.released_trips(kept, empty).collect()] == [(uid(1), 2)]
    assert upkeep.released_trips(upkeep.without_copies(kept.drop("copies")), empty).count() == 0


def test_the_tracker_is_completed_but_flushed_rows_stay(spark):
    cache = events_df(spark, {1: PAIR, 2: PAIR, 3: PAIR[:1], 4: PAIR})
    tracker = tracker_df(spark, [(uid(1), False, None), (uid(2), False, T0), (uid(8), None, None)])
    first = upkeep.refreshed_tracker(cache, tracker)
    assert sorted(map(tuple, first.collect())) == [
        (uid(1), True, None, False, True),
        (uid(2), False, T0, False, False),
        (uid(3), False, None, True, False),
        (uid(4), True, None, True, False),
        (uid(8), None, None, False, False),
    ]
    second = upkeep.refreshed_tracker(cache, first.select("trip_id", "is_complete", "flushed_at"))
    assert second.filter("added OR completed").count() == 0


def test_stale_summaries_are_replaced_once_and_keep_their_distance(spark):
    none = spark.createDataFrame([], schemas.EVENT)
    old = assemble_trips(trip_events(events_df(spark, {1: PAIR[:1], 2: PAIR}), none)).selectExpr(
        *[c if c != "distance_km" else "7.5D AS distance_km" for c in schemas.TRIP_COLUMNS]
    )
    events = trip_events(events_df(spark, {1: PAIR, 2: PAIR, 3: PAIR}), none)
    fresh = upkeep.refreshed_summaries(old, events)
    assert [(r["trip_id"], len(r["pickup"]), r["distance_km"]) for r in fresh.collect()] == [(uid(1), 2, 7.5)]
    assert upkeep.refreshed_summaries(fresh, events).count() == 0


def test_rows_are_stored_once_or_refused_with_a_reason(spark):
    braced = "{" + uid(1).upper() + "}"
    tracker = tracker_df(spark, [(uid(1), True, None), (braced, True, None), ("trip-1", None, None), (uid(2), None, None)])
    stored, refused = upkeep.split_by_constraints(tracker, upkeep.CONSTRAINTS["trip_tracker"])
    assert sorted(r["trip_id"] for r in stored.collect()) == [uid(1), uid(2)]
    assert sorted(r["reasons"] for r in refused.collect()) == [["unique:trip_id"], ["uuid:trip_id"]]


def test_peak_counts_both_ends_and_days_without_changes(spark):
    day, second = dt.timedelta(days=1), dt.timedelta(seconds=1)
    spans = [(T0, T0 + second), (T0 + second, T0 + 3 * day), (T0 + 5 * day, None), (T0, T0 - second)]
    trips = spark.createDataFrame(spans, "start_time timestamp_ntz, end_time timestamp_ntz")
    midnight = T0.replace(hour=0)
    peaks = [tuple(r) for r in trip_patterns.daily_peak_trips(trips).orderBy("day").collect()]
    later = [((midnight + n * day).date(), 1, midnight + n * day) for n in (1, 2, 3)]
    assert peaks == [(T0.date(), 2, T0 + second), *later]


def test_gaps_within_and_across_hours(spark):
    times = [(uid(1), T0), (uid(1), T0 + dt.timedelta(minutes=5)), (uid(1), T0 + dt.timedelta(hours=2)), (uid(2), T0), (uid(3), T0), (uid(3), T0)]
    gaps = trip_patterns.trip_event_gaps(spark.createDataFrame(times, "trip_id string, timestamp timestamp_ntz"))
    assert sorted(map(tuple, gaps.collect())) == [(uid(1), 3, 6900.0), (uid(2), 1, None), (uid(3), 2, 0.0)]

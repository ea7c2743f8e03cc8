"""Hand-written rows for the quirks of assembly, completion, flushing, validation and search.

All ids, names, places and payloads below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tripflow import schemas
from tripflow.operators import assembly, lifecycle, validation
from tripflow.operators.events import trip_events

T0 = dt.datetime(2025, 3, 1, 8, 0, 0)


def uid(n: int) -> str:
    return f"{n:08x}-0000-4000-8000-{n:012x}"


def events_df(spark, trips: dict[int, list[tuple[str | None, str | None]]]):
    """Cache rows: per trip number, (checkpoint, status) in time order; location lat = event position."""
    rows, eid = [], 1
    for n, evs in trips.items():
        for i, (cp, st) in enumerate(evs):
            rows.append((eid, uid(n), "rider-1", "driver-1", T0 + dt.timedelta(minutes=i), float(i + 1), 0.0, f"{i + 1} Test St", st, cp))
            eid += 1
    return spark.createDataFrame(rows, schemas.EVENT)


def slots(arr):
    return [None if s is None else int(s["lat"]) for s in arr]


ASSEMBLY_CASES = {
    1: ([("pickup", "completed"), ("dropoff", "completed")], True, "completed", [1, None], [None, 2], [1, 2]),
    2: ([("pickup", "completed"), ("cancelled", "cancelled")], True, "completed", [1, None], [None, None], [1, None]),
    3: ([("pickup", "cancelled"), ("dropoff", "cancelled")], True, "cancelled", [1, None], [None, 2], [1, 2]),
    4: ([("pickup", "in_progress")], False, "completed", [1], [None], [1, None]),
    5: ([("pickup", "completed"), ("pickup", "completed")], True, "completed", [1, 2], [None, None], [1, None]),
    6: ([("pickup", "completed"), ("dropoff", "completed"), ("dropoff", "completed")], False, "completed", [1, None, None], [None, 2, 3], [1, 2]),
    7: ([("pickup", None), ("dropoff", None)], True, "completed", [1, None], [None, 2], [1, 2]),
    8: ([("pickup", None), ("cancelled", "cancelled")], True, "cancelled", [1, None], [None, None], [1, None]),
    9: ([("dropoff", "completed"), ("pickup", "completed")], True, "completed", [None, 2], [1, None], [2, 1]),
    10: ([(None, "completed"), (None, "completed")], True, "completed", [None, None], [None, None], [None, None]),
}


def test_assembly_and_completion_cases(spark):
    cache = events_df(spark, {n: c[0] for n, c in ASSEMBLY_CASES.items()})
    archive = spark.createDataFrame([], schemas.EVENT)
    trips = {r["trip_id"]: r for r in assembly.assemble_trips(trip_events(cache, archive)).collect()}
    complete = {r["trip_id"] for r in lifecycle.complete_trips(cache).collect()}
    for n, (_, is_complete, status, pickup, dropoff, route) in ASSEMBLY_CASES.items():
        t = trips[uid(n)]
        assert (uid(n) in complete) == is_complete, n
        assert t["status"] == status, n
        assert slots(t["pickup"]) == pickup, n
        assert slots(t["dropoff"]) == dropoff, n
        assert slots(t["route"]) == route, n
        assert 2 <= t["distance_km"] < 50
        assert t["start_time"] <= t["end_time"]


def test_spellings_of_one_trip_assemble_together_and_non_uuids_are_ignored(spark):
    u = uid(42)
    spellings = [u, u.upper(), "{" + u + "}", u.replace("-", ""), "trip-12", u + "\n"]
    rows = [(i + 1, s, "r", "d", T0 + dt.timedelta(minutes=i), 1.0, 2.0, "a", "completed", "pickup") for i, s in enumerate(spellings)]
    cache = spark.createDataFrame(rows, schemas.EVENT)
    out = assembly.trip_time_bounds(trip_events(cache, cache.limit(0))).collect()
    assert [(r["trip_id"], r["events"]) for r in out] == [(u, 4)]


def test_archive_rows_come_before_cache_rows_at_equal_times(spark):
    cache = spark.createDataFrame([(1, uid(7), "r", "d", T0, 10.0, 0.0, "cache", "completed", "pickup")], schemas.EVENT)
    archive = spark.createDataFrame([(99, uid(7), "r", "d", T0, 20.0, 0.0, "archive", "completed", "pickup")], schemas.EVENT)
    firsts = assembly.first_per_checkpoint(trip_events(cache, archive)).collect()
    assert [(r["source"], r["event_id"]) for r in firsts] == [("archive", 99)]


FLUSH_TRACKER = [
    (uid(1), True, None),  # pending: archived, evicted, stamped
    (uid(2), True, T0),  # already flushed: its events are late and stay
    (uid(3), False, None),  # incomplete: untouched
    (uid(4), None, None),  # unknown completeness: untouched
]


def test_flush_cases(spark, scratch):
    cache = events_df(spark, {1: [("pickup", "completed"), ("dropoff", "completed")], 2: [("dropoff", "completed")],
                              3: [("pickup", "completed")], 4: [("pickup", "completed")], 5: [("pickup", "completed")]})
    tracker = spark.createDataFrame(FLUSH_TRACKER, schemas.TRACKER)
    archive = spark.createDataFrame([(10, uid(9), "r", "d", T0, 0.0, 0.0, "x", None, None)], schemas.EVENT)
    now = dt.datetime(2025, 4, 1)
    out = lifecycle.flush_cycle(cache, tracker, archive, now)
    archived = out.archived.orderBy("event_id").collect()
    assert [(r["event_id"], r["trip_id"], r["cache_event_id"]) for r in archived] == [(11, uid(1), 1), (12, uid(1), 2)]
    left = {r["event_id"] for r in out.cache.collect()}
    assert left == {3, 4, 5, 6}
    stamped = {r["trip_id"]: r["flushed_at"] for r in out.tracker.collect()}
    assert stamped == {uid(1): now, uid(2): T0, uid(3): None, uid(4): None}
    assert cache.count() == out.cache.count() + out.archived.count()


def test_tracking_is_once_and_counts_copies(spark):
    cache = events_df(spark, {1: [("pickup", "completed"), ("pickup", "completed")], 2: [("pickup", "completed")],
                              3: [("pickup", "completed"), ("dropoff", "completed"), ("dropoff", "completed")]})
    tracker = spark.createDataFrame([], schemas.TRACKER)
    added = lifecycle.track_completed(cache, tracker)
    assert [r["trip_id"] for r in added.collect()] == [uid(1)]
    assert lifecycle.track_completed(cache, tracker.unionByName(added)).count() == 0


def feed_df(spark, payloads: list[str], batch_of=lambda i: 1):
    rows = [(batch_of(i), i, T0, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, schemas.FEED)


def event(**overrides):
    base = {"trip_id": uid(5), "rider_id": "rider-1", "driver_id": "driver-1", "timestamp": "2024-01-01T10:00:00",
            "location": {"lat": 51.5, "lon": -0.1, "address": "1 Test St"}, "status": "completed", "checkpoint": "pickup"}
    base.update(overrides)
    return json.dumps(base)


VALIDATION_CASES = [
    ("{broken", ["bad_json"]),
    (json.dumps([1, 2]), ["bad_json"]),
    (event(), []),
    (json.dumps({k: v for k, v in json.loads(event()).items() if k != "status"}), ["missing_field"]),
    (event(rider_id=1234), []),
    (event(location={"lat": None, "lon": 1.0, "address": "x"}), ["null_field"]),
    (event(location={"lat": 1.0, "lon": 1.0, "address": None}), ["null_field"]),
    (event(status="started"), ["bad_domain"]),
    (event(checkpoint="PICKUP"), ["bad_domain"]),
    (event(status=None, checkpoint=None), []),
    (event(location={"lat": 999, "lon": 1.0, "address": "x"}), []),
    (event(trip_id=uid(5).upper()), []),
    (event(trip_id="{" + uid(5) + "}"), []),
    (event(trip_id=uid(5).replace("-", "")), []),
    (event(trip_id="trip-1"), ["bad_trip_id"]),
    (event(timestamp="2024-01-01T10:00:00+02:00"), []),
    (event(timestamp="yesterday"), ["bad_timestamp"]),
    (event(location={"lat": "north", "lon": 1.0, "address": "x"}), ["bad_type"]),
    (json.dumps({**json.loads(event()), "Location": json.loads(event())["location"], "location": None}), ["missing_field"]),
]


def test_line_reasons(spark):
    feed = feed_df(spark, [p for p, _ in VALIDATION_CASES])
    got = {r["line_no"]: r["reasons"] for r in validation.quarantine_reasons(feed).collect()}
    for i, (payload, reasons) in enumerate(VALIDATION_CASES):
        assert got[i] == reasons, payload


def test_offset_is_dropped_not_applied_and_ids_canonicalised(spark):
    feed = feed_df(spark, [event(timestamp="2024-01-01T10:00:00+02:00", trip_id=uid(5).upper())])
    row = lifecycle.stage_feed(feed, 1).collect()[0]
    assert row["timestamp"] == dt.datetime(2024, 1, 1, 10, 0) and row["trip_id"] == uid(5)


def test_one_bad_line_rejects_its_whole_batch(spark):
    feed = feed_df(spark, [event(), "{broken", event(), event()], batch_of=lambda i: 1 if i < 2 else 2)
    staged = lifecycle.stage_feed(feed, 100).collect()
    assert sorted(r["event_id"] for r in staged) == [100, 101]
    counts = {r["reason"]: r["lines"] for r in validation.reject_reason_counts(feed).collect()}
    assert counts == {"bad_json": 1, "lost_with_batch": 1}


def trips_df(spark, rows):
    full = [(tid, s, e, None, None, d, "completed", None) for tid, s, e, d in rows]
    return spark.createDataFrame(full, schemas.TRIPS)


def test_table_checks_split_rows_with_reasons(spark):
    from tripflow.operators import checks

    rows = [
        (1, uid(1), "r", "d", T0, 1.0, 2.0, "a", "completed", "pickup"),
        (2, uid(2), "r", "d", T0, None, 2.0, "a", "started", "PICKUP"),
        (2, uid(3), "r", "d", T0, 1.0, 2.0, "a", None, None),
    ]
    cache = spark.createDataFrame(rows, schemas.as_nullable(schemas.EVENT))
    ok, bad = checks.check_not_null(cache)
    assert [r["event_id"] for r in ok.collect()] == [1, 2] and bad.first()["reasons"] == ["null:location_lat"]
    ok, bad = checks.check_domains(cache)
    assert sorted(r["event_id"] for r in ok.collect()) == [1, 2]
    assert bad.first()["reasons"] == ["domain:status", "domain:checkpoint"]
    kept, dupes = checks.check_unique_key(cache, ["event_id"], ["trip_id"])
    assert sorted(r["trip_id"] for r in kept.collect()) == [uid(1), uid(2)] and [r["trip_id"] for r in dupes.collect()] == [uid(3)]
    defaults = checks.with_tracker_defaults(spark.createDataFrame([(uid(1),)], "trip_id string")).first()
    assert defaults["is_complete"] is False and defaults["flushed_at"] is None


def test_stamp_on_insert_reproduces_the_original_tracker(spark):
    cache = events_df(spark, {1: [("pickup", "completed"), ("dropoff", "completed")]})
    tracker = spark.createDataFrame([], schemas.TRACKER)
    row = lifecycle.track_completed(cache, tracker, stamp_on_insert=T0).first()
    assert row["flushed_at"] == T0
    pending = lifecycle.pending_trips(tracker.unionByName(lifecycle.track_completed(cache, tracker, stamp_on_insert=T0)))
    assert pending.count() == 0


def test_time_literals_do_not_depend_on_the_process_time_zone(spark, monkeypatch):
    import time

    from tripflow.functions.times import ntz_literal

    monkeypatch.setenv("TZ", "America/Los_Angeles")
    time.tzset()
    try:
        got = spark.range(1).select(ntz_literal(dt.datetime(2025, 3, 10, 12, 30)).alias("t")).first()["t"]
    finally:
        monkeypatch.delenv("TZ")
        time.tzset()
    assert got == dt.datetime(2025, 3, 10, 12, 30)

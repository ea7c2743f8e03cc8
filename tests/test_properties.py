"""Laws: reruns change nothing, results do not depend on partitioning, writes round-trip exactly."""

from __future__ import annotations

import datetime as dt
import json

from oracle import _norm, data_dir
from tripflow.operators import approx
from tripflow.operators.generate import generate_trip_events
from tripflow.plans import cycle, io_jobs
from tripflow.sources import json_io
from tripflow.sources.tables import ARCHIVE, CACHE, TRACKER, TRIPS, read_table
from tripflow.schemas import TRIP_COLUMNS


def norm_rows(df):
    return sorted(repr(tuple(_norm(v) for v in r)) for r in df.collect())


def test_flush_replay_changes_nothing_and_conserves_events(spark, scratch):
    root = data_dir("sf0.001")
    store = cycle.open_store(spark, scratch, root)
    before = store.read(CACHE).count()
    first = cycle.flush(store, 1, dt.datetime(2025, 4, 1))
    archived = first.archived.count()
    assert store.read(CACHE).count() + archived == before
    snapshot = {t: norm_rows(store.read(t)) for t in (CACHE, ARCHIVE, TRACKER)}
    cycle.flush(store, 1, dt.datetime(2025, 4, 1))
    assert {t: norm_rows(store.read(t)) for t in (CACHE, ARCHIVE, TRACKER)} == snapshot


def test_track_and_load_reruns_add_nothing(spark, scratch):
    store = cycle.open_store(spark, scratch, data_dir("sf0.001"))
    assert cycle.track(store, 1).count() > 0
    assert cycle.track(store, 2).count() == 0
    assert cycle.load_trips(store, 3).count() > 0
    assert cycle.load_trips(store, 4).count() == 0
    trips = store.read(TRIPS)
    assert trips.count() == trips.select("trip_id").distinct().count()


def test_generator_is_independent_of_partitioning(spark):
    a = generate_trip_events(spark, 2000, 7, dt.datetime(2025, 3, 1))
    b = generate_trip_events(spark, 2000, 7, dt.datetime(2025, 3, 1)).repartition(13)
    assert norm_rows(a) == norm_rows(b)
    rows = a.collect()
    assert len(rows) == 4000
    assert len({r["trip_id"] for r in rows}) == 2000
    completed = sum(r["status"] == "completed" for r in rows) / len(rows)
    second = [r for r in rows if r["checkpoint"] != "pickup"]
    dropoff = sum(r["checkpoint"] == "dropoff" for r in second) / len(second)
    assert abs(completed - 0.85) < 2 / 2000**0.5 and abs(dropoff - 0.5) < 2 / 2000**0.5
    assert all(-90 <= r["location"]["lat"] <= 90 and -180 <= r["location"]["lon"] <= 180 for r in rows)
    assert all(r["location"]["address"] and "\n" not in r["location"]["address"] for r in rows)


def test_sample_is_independent_of_partitioning(spark):
    trips = read_table(spark, data_dir("sf0.01"), TRIPS).select(*TRIP_COLUMNS)
    a = approx.sample_rows(trips, "trip_id", 0.01, 11)
    b = approx.sample_rows(trips.repartition(7), "trip_id", 0.01, 11)
    assert norm_rows(a) == norm_rows(b)
    n = trips.count()
    assert abs(a.count() - 0.01 * n) <= 4 * (0.0099 * n) ** 0.5


def test_trips_json_export_round_trips_exactly(spark):
    root = data_dir("odd")
    lines = io_jobs.export_trips_json(spark, root).collect()
    stored = {r["trip_id"]: r.asDict(recursive=True) for r in read_table(spark, root, TRIPS).collect()}
    assert len(lines) == len(stored)
    for row in lines:
        obj = json.loads(row["line"])
        assert set(obj) == set(TRIP_COLUMNS)
        want = stored[row["trip_id"]]
        for key in ("distance_km", "status", "pickup", "dropoff", "route"):
            assert obj[key] == want[key], key
        for key in ("start_time", "end_time"):
            assert (None if obj[key] is None else dt.datetime.fromisoformat(obj[key])) == want[key]


def test_raw_event_json_round_trip(spark, scratch):
    cache = read_table(spark, data_dir("odd"), CACHE)
    raw = json_io.as_raw_events(cache)
    json_io.write_raw_events(raw, f"{scratch}/raw")
    assert norm_rows(json_io.read_raw_events(spark, f"{scratch}/raw")) == norm_rows(raw)


def test_assembly_ignores_row_order_and_partitioning(spark):
    from pyspark.sql import functions as F

    from tripflow.operators.assembly import assemble_trips
    from tripflow.operators.events import trip_events

    root = data_dir("odd")
    cache, archive = read_table(spark, root, CACHE), read_table(spark, root, ARCHIVE)
    base = assemble_trips(trip_events(cache, archive))
    shuffled = assemble_trips(
        trip_events(cache.repartition(11).orderBy(F.rand(3)), archive.repartition(5).orderBy(F.rand(4)))
    )
    assert norm_rows(base) == norm_rows(shuffled)


def test_generator_covers_every_rider_and_driver_at_scale(spark):
    from pyspark.sql import functions as F

    trips = 500_000
    events = generate_trip_events(spark, trips, 7, dt.datetime(2025, 3, 1)).filter(F.col("checkpoint") == "pickup")
    for column, n_ids in (("rider_id", 9000), ("driver_id", 2500)):
        counts = events.groupBy(column).count().agg(F.count(F.lit(1)).alias("ids"), F.max("count").alias("top")).first()
        assert counts["ids"] == n_ids
        assert counts["top"] <= 2 * trips / n_ids

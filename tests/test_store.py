"""The versioned table store: appends, deletes, same-step updates, compaction and replays."""

from __future__ import annotations

import datetime as dt

from tripflow import schemas
from tripflow.sources.store import TableStore

T0 = dt.datetime(2025, 3, 1)


def tracker_rows(spark, rows):
    return spark.createDataFrame(rows, schemas.TRACKER)


def snapshot(store, before=None):
    return sorted(tuple(r) for r in store.read("trip_tracker", before=before).collect())


def test_deletes_updates_compaction_and_replays(spark, scratch):
    store = TableStore(spark, scratch)
    store.create_if_absent("trip_tracker")
    store.append("trip_tracker", tracker_rows(spark, [("a", True, None), ("b", False, None), ("c", True, None)]), 1)
    store.update("trip_tracker", tracker_rows(spark, [("a", True, T0)]), 2)
    store.delete("trip_tracker", tracker_rows(spark, [("c", True, None)]), 3)
    assert snapshot(store) == [("a", True, T0), ("b", False, None)]
    assert snapshot(store, before=2) == [("a", True, None), ("b", False, None), ("c", True, None)]
    assert not store.append("trip_tracker", tracker_rows(spark, [("z", True, None)]), 1)
    assert snapshot(store) == [("a", True, T0), ("b", False, None)]
    store.compact("trip_tracker", 4)
    assert [p.kind for p in store.parts("trip_tracker")][-1] == "replace"
    store.append("trip_tracker", tracker_rows(spark, [("d", None, None)]), 5)
    assert snapshot(store) == [("a", True, T0), ("b", False, None), ("d", None, None)]


def test_uncommitted_attempts_are_ignored(spark, scratch):
    store = TableStore(spark, scratch)
    store.append("trip_tracker", tracker_rows(spark, [("a", True, None)]), 1)
    part = store.parts("trip_tracker")[0].path
    spark.createDataFrame([("x", True, None)], schemas.TRACKER).write.parquet(part.replace("-append-", "-append-0") + "ff")
    half = part.rsplit("/", 1)[0] + "/000000000002-append-abcdef012345"
    spark.createDataFrame([("y", True, None)], schemas.TRACKER).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(half)
    assert snapshot(store) == [("a", True, None)]


def test_compaction_then_same_step_changes(spark, scratch):
    store = TableStore(spark, scratch)
    store.append("trip_tracker", tracker_rows(spark, [("a", True, None), ("b", True, None)]), 1)
    store.compact("trip_tracker", 2)
    store.update("trip_tracker", tracker_rows(spark, [("a", True, T0)]), 2)
    store.delete("trip_tracker", tracker_rows(spark, [("b", True, None)]), 3)
    assert snapshot(store) == [("a", True, T0)]


def test_nested_columns_travel_as_json_text(spark):
    from oracle import data_dir
    from tripflow.sources.jdbc import flatten_for_jdbc, restore_nested
    from tripflow.sources.tables import read_table

    trips = read_table(spark, data_dir("odd"), "trips")
    flat = flatten_for_jdbc(trips)
    assert dict(flat.dtypes)["pickup"] == "string" and dict(flat.dtypes)["route"] == "string"
    back = restore_nested(flat, schemas.TRIPS)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, trips.collect()))


def test_id_high_water_mark_survives_deletes(spark, scratch):
    from tripflow.sources.tables import CACHE

    store = TableStore(spark, scratch)
    rows = [(i, "t", "r", "d", T0, 0.0, 0.0, "a", None, None) for i in (1, 2, 3)]
    store.append(CACHE, spark.createDataFrame(rows, schemas.EVENT), 1)
    store.delete(CACHE, spark.createDataFrame([(3,)], "event_id long"), 2)
    assert store.read(CACHE).count() == 2
    assert store.next_id(CACHE) == 4
    assert TableStore(spark, scratch + "-empty").next_id(CACHE) == 1

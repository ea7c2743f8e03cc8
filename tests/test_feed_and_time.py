"""Whole feed batches however they are delivered, strict JSON, and times that no session setting moves."""

from __future__ import annotations

import datetime as dt
import logging
import os

import pytest
from pyspark.sql import functions as F

from oracle import _norm, data_dir
from tripflow import schemas
from tripflow.operators import reports, validation
from tripflow.plans import cycle
from tripflow.schemas import TRIP_COLUMNS
from tripflow.sources.tables import FEED, read_table

TRIP = "0f8fad5b-d9cb-469f-a165-70867728950e"
EVENT = (
    f'{{"trip_id":"{TRIP}","rider_id":"rider-1","driver_id":"driver-1","timestamp":"2025-03-01T10:00:00",'
    '"location":{"lat":1.5,"lon":2.5,"address":"1 Main St"},"status":"in_progress","checkpoint":"pickup"}'
)


def rows(df):
    return sorted(repr(tuple(_norm(v) for v in r)) for r in df.collect())


def test_text_after_the_json_object_is_bad_json(spark):
    # Deliberately malformed endings.
    endings = ["", "  ", " x", EVENT, "]", "}", f",{EVENT}", ',"y":1', "] x"]
    feed = spark.createDataFrame(
        [(i, 0, dt.datetime(2025, 3, 1), EVENT + end) for i, end in enumerate(endings)],
        "batch_id long, line_no int, received_at timestamp_ntz, payload string",
    )
    reasons = {r["batch_id"]: r["reasons"] for r in validation.quarantine_reasons(feed).collect()}
    assert [reasons[i] for i in range(len(endings))] == [[], []] + [["bad_json"]] * (len(endings) - 2)


def test_durations_ignore_clock_changes(spark):
    trips = spark.createDataFrame(
        [(dt.datetime(2025, 3, 9, 1, 59), dt.datetime(2025, 3, 9, 3, 1, 0, 500_000))], "start_time timestamp_ntz, end_time timestamp_ntz"
    )
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert reports.trip_duration_stats(trips).first()["max_s"] == 3720.5
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_each_step_reports_its_counts(spark, scratch, caplog):
    root = data_dir("sf0.001")
    store = cycle.open_store(spark, scratch, root)
    with caplog.at_level(logging.INFO, logger="tripflow.plans.cycle"):
        staged = cycle.stage(store, read_table(spark, root, FEED), 1)
        tracked = cycle.track(store, 2)
        cycle.flush(store, 3, dt.datetime(2025, 4, 1))
    flushed = store.read("trip_tracker").filter(F.col("flushed_at") == F.lit("2025-04-01").cast("timestamp_ntz")).count()
    assert [r.getMessage() for r in caplog.records] == [
        f"step 1: {staged.staged.count()} events staged, {staged.rejected.count()} lines set aside",
        f"step 2: {tracked.count()} trips newly tracked",
        f"step 3: {flushed} trips flushed",
    ]

"""Drivers, trips over time and the streams that watch them; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import math
import random

import pytest

from oracle import _norm, data_dir
from test_edge_cases import T0, uid
from tripflow import schemas
from tripflow.operators.events import all_events
from tripflow.operators.reports import daily_trip_counts
from tripflow.operators.validation import judge_feed
from tripflow.sources.tables import CACHE, FEED, SEARCH_REQUESTS, TRIPS, read_table
from tripflow.streaming import watch

MINUTE = dt.timedelta(minutes=1)


def rows_of(df):
    return sorted(repr(tuple(_norm(v) for v in r)) for r in df.collect())


def events_at(spark, rows):
    """Cached events from (driver, trip, minute, checkpoint, lat, lon)."""
    full = [
        (i, uid(trip), "rider-1", driver, T0 + minute * MINUTE, float(lat), float(lon), "x", None, checkpoint)
        for i, (driver, trip, minute, checkpoint, lat, lon) in enumerate(rows)
    ]
    cache = spark.createDataFrame(full, schemas.EVENT)
    return all_events(cache, cache.limit(0))


@pytest.mark.parametrize("stream", [watch.stream_driver_positions, watch.stream_unmatched_pickups])
def test_streams_do_not_depend_on_order_or_restarts(spark, scratch, stream):
    cache = read_table(spark, data_dir("sf0.001"), CACHE).toPandas()
    results = []
    for seed, parts in ((1, 1), (2, 5)):
        source = os.path.join(scratch, f"source-{seed}")
        os.makedirs(source)
        mixed = cache.sample(frac=1, random_state=seed)
        for part in range(parts):
            # Each round delivers one more file and resumes from the checkpoint.
            mixed[part::parts].to_parquet(os.path.join(source, f"{part}.parquet"), index=False, coerce_timestamps="us")
            found = stream(spark, source, os.path.join(scratch, f"out-{seed}"), os.path.join(scratch, f"checkpoint-{seed}"), files_per_batch=1)
        results.append(rows_of(found))
    assert results[0] == results[1] and results[0]

"""Queries without reference SQL: approximate answers within their bounds, streams equal to batch runs."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from oracle import _norm, data_dir
from tripflow.operators import approx
from tripflow.operators.clusters import pickup_hotspot_clusters
from tripflow.operators.events import all_events
from tripflow.operators.assembly import new_trip_rows
from tripflow.schemas import TRIP_COLUMNS
from tripflow.sources.tables import ARCHIVE, CACHE, FEED, TRIPS, read_table

ROOT = "sf0.01"


def events(spark):
    root = data_dir(ROOT)
    return all_events(read_table(spark, root, CACHE), read_table(spark, root, ARCHIVE))


def norm_rows(df):
    return sorted(repr(tuple(_norm(v) for v in r)) for r in df.collect())


def test_distinct_riders_within_five_percent(spark):
    ev = events(spark)
    exact = {r[0]: r[1] for r in ev.groupBy(F.to_date("timestamp")).agg(F.count_distinct("rider_id")).collect()}
    for row in approx.approx_distinct_riders_per_day(ev).collect():
        assert abs(row["riders"] - exact[row["event_date"]]) <= 0.05 * exact[row["event_date"]]


def test_distance_quantiles_within_rank_bound(spark):
    trips = read_table(spark, data_dir(ROOT), TRIPS)
    values = sorted(r[0] for r in trips.filter("distance_km is not null").select("distance_km").collect())
    n = len(values)
    for row in approx.approx_distance_quantiles(trips).collect():
        ranks = [i + 1 for i, v in enumerate(values) if v == row["distance_km"]]
        assert ranks and min(abs(r - row["quantile"] * n) for r in ranks) <= 0.01 * n


def test_top_drivers_bounds(spark):
    ev = events(spark)
    n = ev.count()
    exact = {r[0]: r[1] for r in ev.groupBy("driver_id").count().collect()}
    top = approx.top_drivers(ev).collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1)) and len(top) == 10
    tenth = sorted(exact.values(), reverse=True)[9]
    reported = {r["driver_id"]: r["events"] for r in top}
    assert all(abs(reported[d] - exact[d]) <= 0.001 * n for d in reported)
    assert all(d in reported for d, c in exact.items() if c > tenth + 0.002 * n)


def test_clusters_cover_every_valid_pickup(spark):
    ev = events(spark)
    valid = ev.filter((F.col("checkpoint") == "pickup") & F.col("location_lat").between(-90, 90) & F.col("location_lon").between(-180, 180))
    clusters = pickup_hotspot_clusters(ev).collect()
    assert sum(r["pickups"] for r in clusters) == valid.count()
    assert all(-90 <= r["centre_lat"] <= 90 and -180 <= r["centre_lon"] <= 180 for r in clusters)

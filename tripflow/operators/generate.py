"""Seeded synthetic raw trip events, generated in parallel.

Trip ``i`` is a pure function of (seed, i): every value is drawn from an md5
hash of the seed, the trip number and a field name. The trips are numbered by
``spark.range``, so the output is the same for any partitioning and spreads
evenly over tasks. Each trip has two events sharing trip, rider and driver: a
pickup, then a dropoff or a cancellation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.times import format_iso_timestamp, ntz_literal

RIDERS = (1000, 9999)
DRIVERS = (0, 2499)
COMPLETED_SHARE = 0.85  # status per event: completed, else cancelled
DROPOFF_SHARE = 0.5  # second checkpoint: dropoff, else cancelled
SPAN_DAYS = 30
MAX_RIDE_MINUTES = 60
MAX_OFFSET_MICRODEG = 50_000  # dropoff lies within 0.05 degrees of the pickup

# Word lists for single-line addresses: street names, street kinds, towns.
STREETS = ["Alder", "Birch", "Cedar", "Dunmore", "Elm", "Fairview", "Granite", "Harbor", "Ivy", "Juniper",
           "Kingsley", "Linden", "Maple", "Northgate", "Oak", "Prospect", "Quarry", "Ridge", "Spruce", "Tamarack",
           "Union", "Valley", "Willow", "Yarrow"]
STREET_KINDS = ["St", "Ave", "Rd", "Lane", "Way", "Pl", "Ct", "Drive", "Terrace", "Row"]
TOWNS = ["Ashford", "Brookfield", "Clearwater", "Dunmere", "Eastwick", "Fernhill", "Glenrock", "Hollowmere",
         "Ironbridge", "Kestrel Bay", "Lakeside", "Millbrook", "Northfield", "Oakridge", "Pinecrest", "Riverton"]


def _u(seed: int, field: str) -> Column:
    """Uniform [0, 1) for trip ``id`` and ``field``."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("id").cast("string"), F.lit(field)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(float(2**32))


def _pick(seed: int, field: str, lo: int, hi: int) -> Column:
    """Uniform integer in [lo, hi]."""
    return (F.lit(lo) + F.floor(_u(seed, field) * (hi - lo + 1))).cast("long")


def synthetic_ids(seed: int) -> tuple[Column, Column, Column]:
    """A v4 UUID trip id, a rider id and a driver id for trip ``id``."""
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("id").cast("string"), F.lit("trip")))
    variant = F.element_at(F.array(*[F.lit(c) for c in "89ab"]), (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1)
    trip = F.concat(
        F.substring(h, 1, 8), F.lit("-"), F.substring(h, 9, 4), F.lit("-4"), F.substring(h, 14, 3), F.lit("-"),
        variant, F.substring(h, 18, 3), F.lit("-"), F.substring(h, 21, 12),
    )
    rider = F.concat(F.lit("rider-"), _pick(seed, "rider", *RIDERS).cast("string"))
    driver = F.concat(F.lit("driver-"), _pick(seed, "driver", *DRIVERS).cast("string"))
    return trip, rider, driver


def weighted_choice(seed: int, field: str, values: tuple[str, ...], weights: tuple[float, ...]) -> Column:
    """One of ``values`` drawn with the given weights, independently per trip and field."""
    u = _u(seed, field)
    total = float(sum(weights))
    choice = F.lit(values[-1])
    cumulative = sum(weights[:-1]) / total
    for value, weight in zip(reversed(values[:-1]), reversed(weights[:-1])):
        choice = F.when(u < F.lit(cumulative), F.lit(value)).otherwise(choice)
        cumulative -= weight / total
    return choice


def synthetic_coordinates(seed: int, field: str) -> tuple[Column, Column]:
    """Latitude and longitude in micro-degrees anywhere on the globe (six decimals once divided by 1e6)."""
    return _pick(seed, f"{field}_lat", -90_000_000, 90_000_000), _pick(seed, f"{field}_lon", -180_000_000, 180_000_000)


def _words(seed: int, field: str, words: list[str]) -> Column:
    return F.element_at(F.array(*[F.lit(w) for w in words]), (_pick(seed, field, 1, len(words))).cast("int"))


def single_line_address(seed: int, n: int) -> Column:
    """A made-up street address on one line: any line break becomes ``", "``."""
    line = F.concat_ws(
        " ",
        _pick(seed, f"house{n}", 1, 9999).cast("string"),
        _words(seed, f"street{n}", STREETS),
        F.concat(_words(seed, f"kind{n}", STREET_KINDS), F.lit(",")),
        _words(seed, f"town{n}", TOWNS),
    )
    return F.regexp_replace(line, r"[\r\n]+", ", ")


def _clamp(c: Column, lo: int, hi: int) -> Column:
    return F.least(F.lit(hi), F.greatest(F.lit(lo), c))


def generate_trip_events(spark: SparkSession, trips: int, seed: int, start: dt.datetime) -> DataFrame:
    """``2 * trips`` raw events with the raw event layout (timestamp as ISO text)."""
    base = spark.range(trips)
    lat1, lon1 = synthetic_coordinates(seed, "pickup")
    dlat = _pick(seed, "dlat", -MAX_OFFSET_MICRODEG, MAX_OFFSET_MICRODEG)
    dlon = _pick(seed, "dlon", -MAX_OFFSET_MICRODEG, MAX_OFFSET_MICRODEG)
    span_us = SPAN_DAYS * 86_400 * 1_000_000
    t1 = ntz_literal(start) + F.make_dt_interval(secs=(_pick(seed, "t", 0, span_us - 1) / 1e6).cast("decimal(18,6)"))
    ride = F.make_dt_interval(secs=(_pick(seed, "ride", 60_000_000, MAX_RIDE_MINUTES * 60_000_000) / 1e6).cast("decimal(18,6)"))

    def status(n: int) -> Column:
        return weighted_choice(seed, f"status{n}", ("completed", "cancelled"), (COMPLETED_SHARE, 1 - COMPLETED_SHARE))

    def location(lat: Column, lon: Column, n: int) -> Column:
        return F.struct(
            (lat.cast("double") / 1e6).alias("lat"), (lon.cast("double") / 1e6).alias("lon"), single_line_address(seed, n).alias("address")
        )

    trip_id, rider_id, driver_id = synthetic_ids(seed)
    trips_df = base.select(
        trip_id.alias("trip_id"),
        rider_id.alias("rider_id"),
        driver_id.alias("driver_id"),
        t1.alias("t1"),
        (t1 + ride).alias("t2"),
        location(lat1, lon1, 1).alias("loc1"),
        location(_clamp(lat1 + dlat, -90_000_000, 90_000_000), _clamp(lon1 + dlon, -180_000_000, 180_000_000), 2).alias("loc2"),
        status(1).alias("s1"),
        status(2).alias("s2"),
        weighted_choice(seed, "second", ("dropoff", "cancelled"), (DROPOFF_SHARE, 1 - DROPOFF_SHARE)).alias("cp2"),
    )
    first = F.struct(F.col("t1").alias("t"), F.col("loc1").alias("location"), F.col("s1").alias("status"), F.lit("pickup").alias("checkpoint"))
    second = F.struct(F.col("t2").alias("t"), F.col("loc2").alias("location"), F.col("s2").alias("status"), F.col("cp2").alias("checkpoint"))
    events = trips_df.select("trip_id", "rider_id", "driver_id", F.explode(F.array(first, second)).alias("e"))
    return events.select(
        "trip_id",
        "rider_id",
        "driver_id",
        format_iso_timestamp(F.col("e.t")).alias("timestamp"),
        F.col("e.location").alias("location"),
        F.col("e.status").alias("status"),
        F.col("e.checkpoint").alias("checkpoint"),
    )

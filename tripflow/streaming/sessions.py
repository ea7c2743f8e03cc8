"""Opt-in bounded state: trip event sessions that close after two idle hours.

Without a bound, per-trip state lives for ever, as the cache does. Grouping a
trip's events into session windows with a watermark lets Spark drop a
session's state once the stream's event time has moved more than the gap past
its last event. Closed sessions that do not hold exactly two events (open
trips, stuck devices) are reported.

A session closes only when its last event lies strictly more than the gap
before the newest event, to the microsecond. Spark keeps watermarks in
milliseconds, so sessions are formed on a stretched clock: it runs a thousand
times as fast, which makes a microsecond a millisecond, and the watermark
trails the newest event by one of those. The reported times are the real ones.

Across micro-batches the watermark is the price of bounded state: an event
older than the watermark when it arrives is dropped. ``lateness_s`` widens the
allowance (sessions then close that much later); with events arriving in time
order, or the whole table in one micro-batch, the result is exact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.ids import canonical_trip_id
from ..functions.times import ntz_literal, seconds_between
from ..operators.lifecycle import COMPLETE_EVENTS

SESSION_GAP_S = 2 * 3600
LATENESS_S = 1e-6
STRETCH = 1000
ORIGIN = dt.datetime(2025, 1, 1)  # where the stretched clock and the real one agree


def _stretched(time: str) -> Column:
    micros = (F.lit(1_000_000) * STRETCH * seconds_between(ntz_literal(ORIGIN), time).cast("decimal(20,6)")).cast("long")
    return F.timestamp_micros(micros + F.lit(int(ORIGIN.replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000))


def _interval(seconds: float) -> str:
    return f"{round(seconds * STRETCH * 1000)} milliseconds"


def closed_trip_sessions(events: DataFrame, gap_s: float = SESSION_GAP_S, lateness_s: float = LATENESS_S) -> DataFrame:
    """Streaming sessions per canonical trip, emitted (append mode) once closed."""
    canon = events.withColumn("trip_id", canonical_trip_id("trip_id")).filter(F.col("trip_id").isNotNull())
    timed = canon.withColumn("_event_time", _stretched("timestamp")).withWatermark("_event_time", _interval(lateness_s))
    return timed.groupBy("trip_id", F.session_window("_event_time", _interval(gap_s))).agg(
        F.min("timestamp").alias("session_start"),
        F.max("timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
    )


def expired_open_sessions(events: DataFrame, gap_s: float = SESSION_GAP_S, lateness_s: float = LATENESS_S) -> DataFrame:
    """Closed sessions with other than exactly two events."""
    return (
        closed_trip_sessions(events, gap_s, lateness_s)
        .filter(F.col("events") != COMPLETE_EVENTS)
        .select("trip_id", "session_start", "session_end", "events")
    )

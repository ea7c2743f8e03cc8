"""Streams that watch drivers and pickups: last known positions, and pickups without an end.

Events may arrive in any order and however late. What each micro-batch learns is
written to logs of its own, one folder per micro-batch, and the current answer
is read from the logs. A micro-batch that runs again after a failure finds its
log committed and adds nothing, so the answer depends neither on restarts nor
on how the events were split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions.geo import in_globe
from ..functions.ids import canonical_trip_id
from ..sources.store import list_dirs, path_exists, write_once
from .runner import DEFAULT_TIMEOUT_S, DEFAULT_TRIGGER, file_stream, run_foreach_batch

FILES_PER_BATCH = 100
PATIENCE = "INTERVAL 2 HOURS"  # how long after a pickup its end may come

PICKUPS = "event_id long, trip_id string, driver_id string, timestamp timestamp_ntz, day date"
ENDS = "trip_id string, timestamp timestamp_ntz, day date"
MATCHED = "event_id long"
CLOCK = "latest timestamp_ntz"


def _read_log(spark: SparkSession, folder: str, schema) -> DataFrame:
    parts = [f"{folder}/{name}" for name in list_dirs(spark, folder)]
    committed = [part for part in parts if path_exists(spark, f"{part}/_SUCCESS")]
    return spark.read.schema(schema).parquet(*committed) if committed else spark.createDataFrame([], schema)


def stream_driver_positions(
    spark: SparkSession,
    events_path: str,
    folder: str,
    checkpoint: str,
    drain: bool = True,
    trigger: str = DEFAULT_TRIGGER,
    timeout_s: int = DEFAULT_TIMEOUT_S,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Keeps each driver's newest event with a position on the globe; returns one row per driver.

    The newest event per driver is a streaming aggregate, so the state is one row
    per driver, and an older event that arrives late changes nothing.
    """
    events = file_stream(spark, events_path, schemas.EVENT, files_per_batch).filter(in_globe("location_lat", "location_lon"))
    newest = F.max(F.struct("timestamp", "event_id", "location_lat", "location_lon", "checkpoint"))
    positions = events.groupBy("driver_id").agg(newest.alias("last"))

    def handle(changed: DataFrame, batch_id: int) -> None:
        write_once(spark, changed, folder, batch_id + 1)

    run_foreach_batch(positions, handle, checkpoint, "stream_driver_positions", drain, trigger, timeout_s, "update")
    latest = _read_log(spark, folder, positions.schema).groupBy("driver_id").agg(F.max("last").alias("last"))
    return latest.select("driver_id", "last.event_id", "last.timestamp", "last.location_lat", "last.location_lon", "last.checkpoint")


def _matches(pickups: DataFrame, ends: DataFrame) -> DataFrame:
    """Ids of the pickups that one of ``ends`` follows in time."""
    p, e = pickups.alias("p"), ends.alias("e")
    in_time = F.col("e.timestamp").between(F.col("p.timestamp"), F.col("p.timestamp") + F.expr(PATIENCE))
    return p.join(e, (F.col("p.trip_id") == F.col("e.trip_id")) & in_time, "left_semi").select("event_id")


def stream_unmatched_pickups(
    spark: SparkSession,
    events_path: str,
    folder: str,
    checkpoint: str,
    drain: bool = True,
    trigger: str = DEFAULT_TRIGGER,
    timeout_s: int = DEFAULT_TIMEOUT_S,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Raises each pickup that no dropoff or cancellation of its trip follows within two hours; returns those raised now.

    A micro-batch compares its pickups with the ends seen so far, and its ends
    with the pickups seen so far, of the days it touches only. An end that comes
    late therefore withdraws a pickup raised before.
    """

    def on_days(log: DataFrame, batch: DataFrame, before: int, after: int) -> DataFrame:
        first, last = batch.agg(F.min("day"), F.max("day")).first()
        if first is None:
            return log.limit(0)
        return log.filter(F.col("day").between(F.date_sub(F.lit(first), before), F.date_add(F.lit(last), after)))

    def with_checkpoint(batch: DataFrame, found: Column) -> DataFrame:
        named = batch.filter(found).withColumn("trip_id", canonical_trip_id("trip_id")).withColumn("day", F.to_date("timestamp"))
        return named.filter("trip_id is not null")

    def handle(batch: DataFrame, batch_id: int) -> None:
        step = batch_id + 1
        pickups = with_checkpoint(batch, F.col("checkpoint") == "pickup").select("event_id", "trip_id", "driver_id", "timestamp", "day")
        ends = with_checkpoint(batch, F.col("checkpoint").isin("dropoff", "cancelled")).select("trip_id", "timestamp", "day")
        write_once(spark, pickups, f"{folder}/pickups", step)
        write_once(spark, ends, f"{folder}/ends", step)
        all_pickups = on_days(_read_log(spark, f"{folder}/pickups", PICKUPS), ends, 1, 0)
        all_ends = on_days(_read_log(spark, f"{folder}/ends", ENDS), pickups, 0, 1)
        matched = _matches(all_pickups, ends).unionByName(_matches(pickups, all_ends)).distinct()
        write_once(spark, matched, f"{folder}/matched", step)
        write_once(spark, batch.agg(F.max("timestamp").alias("latest")), f"{folder}/clock", step)

    stream = file_stream(spark, events_path, schemas.EVENT, files_per_batch)
    run_foreach_batch(stream, handle, checkpoint, "stream_unmatched_pickups", drain, trigger, timeout_s)
    return unmatched_pickups(spark, folder)


def unmatched_pickups(spark: SparkSession, folder: str) -> DataFrame:
    """The pickups raised at present, from the logs of ``stream_unmatched_pickups``."""
    clock = _read_log(spark, f"{folder}/clock", CLOCK).agg(F.max("latest").alias("latest"))  # one row
    pickups = _read_log(spark, f"{folder}/pickups", PICKUPS)
    due = pickups.join(F.broadcast(clock), F.col("timestamp") + F.expr(PATIENCE) < F.col("latest"))
    open_pickups = due.join(_read_log(spark, f"{folder}/matched", MATCHED), "event_id", "left_anti")
    return open_pickups.select("event_id", "trip_id", "driver_id", "timestamp")

"""Completion tracking with per-trip counts in Spark's streaming state.

Two queries cooperate. The staging query stages each micro-batch of the feed
and appends, to a count log, one row per (trip, feed batch) with the number of
rows staged. Before its first log rows it writes seed rows: each trip's count
in the cache so far, the trips the tracker already holds, and the trips whose
count is already two and which the stream's first feed batch does not touch
(they count as complete after that batch).

The tracking query reads the count log as a stream and keeps, per trip, its
seed and the counts of its batches in Spark's state store, as an ordinary
streaming aggregation. A trip is complete once its count is exactly two after
some batch, in ``batch_id`` order. Because each log row covers a whole (trip,
batch), and seeds are committed before any batch row, the result does not
depend on how the log is split into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.ids import canonical_trip_id
from ..operators.lifecycle import COMPLETE_EVENTS

SEED, STAGED = "seed", "staged"

COUNT_LOG = T.StructType(
    [
        T.StructField("trip_id", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("n", T.LongType()),
        T.StructField("tracked", T.BooleanType()),
        T.StructField("complete_now", T.BooleanType()),
    ]
)


def seed_rows(cache: DataFrame, tracker: DataFrame, first_batch_trips: DataFrame) -> DataFrame:
    """Seed log rows: cache counts, tracked trips, and trips complete after the first feed batch.

    ``first_batch_trips``: canonical ids staged by the stream's first feed batch.
    """
    counts = (
        cache.select(canonical_trip_id("trip_id").alias("trip_id"))
        .filter(F.col("trip_id").isNotNull())
        .groupBy("trip_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    untouched = counts.join(first_batch_trips.select("trip_id").distinct(), "trip_id", "left_anti")
    complete_now = untouched.filter(F.col("n") == COMPLETE_EVENTS).select("trip_id", F.lit(True).alias("complete_now"))
    held = tracker.select("trip_id", F.lit(True).alias("tracked"))
    # One seed row per trip, so a trip's seed can never be split across micro-batches.
    return counts.join(held, "trip_id", "full").join(complete_now, "trip_id", "left").select(
        "trip_id",
        F.lit(SEED).alias("kind"),
        F.lit(None).cast("long").alias("batch_id"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        F.coalesce(F.col("tracked"), F.lit(False)).alias("tracked"),
        F.coalesce(F.col("complete_now"), F.lit(False)).alias("complete_now"),
    )


def staged_counts(staged: DataFrame) -> DataFrame:
    """Log rows for staged cache rows: one per (trip, feed batch)."""
    return staged.groupBy("trip_id", "batch_id").agg(F.count(F.lit(1)).alias("n")).select(
        "trip_id",
        F.lit(STAGED).alias("kind"),
        "batch_id",
        "n",
        F.lit(False).alias("tracked"),
        F.lit(False).alias("complete_now"),
    )


def newly_complete(count_log: DataFrame) -> DataFrame:
    """Streaming, in update mode: canonical ids of trips to add to the tracker.

    A trip that gets more rows after it is complete comes again, so ids already
    in the tracker are to be left out. A log written twice after a failure
    cannot count twice: a trip has one seed, and a batch counts once.
    """
    seeded = F.coalesce(F.max(F.when(F.col("kind") == SEED, F.col("n"))), F.lit(0))
    batches = F.collect_set(F.when(F.col("kind") == STAGED, F.struct("batch_id", "n")))
    trips = count_log.groupBy("trip_id").agg(
        seeded.alias("seeded"), batches.alias("batches"), F.bool_or("tracked").alias("tracked"), F.bool_or("complete_now").alias("complete_now")
    )

    def count_after(batch: Column) -> Column:
        upto = F.filter("batches", lambda b: b["batch_id"] <= batch["batch_id"])
        return F.aggregate(upto, F.col("seeded"), lambda total, b: total + b["n"])

    # Every batch adds a row at least, so only the first ones can bring the count to two.
    first = F.slice(F.sort_array("batches"), 1, COMPLETE_EVENTS)
    complete = F.col("complete_now") | F.exists(first, lambda b: count_after(b) == COMPLETE_EVENTS)
    return trips.filter(~F.col("tracked") & complete).select("trip_id")

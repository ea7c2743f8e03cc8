"""When and where trips run: concurrent trips, flows between areas, and idle time within trips."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import in_globe
from ..functions.times import seconds_between

CELLS_PER_DEGREE = 16


def daily_peak_trips(trips: DataFrame) -> DataFrame:
    """Per day, the greatest number of trips under way at one moment, and the first such moment.

    Every start adds one and every moment after an end takes one away. Running
    sums are taken per minute, over the minutes of a day and over the days, so
    a busy day is spread over many tasks.
    """
    after_end = F.col("end_time") + F.expr("INTERVAL '0.000001' SECOND")

    def change(time: Column, by: int) -> Column:
        return F.struct(time.alias("time"), F.lit(by).alias("change"))

    def midnight(time: Column) -> Column:
        return F.to_date(time).cast("timestamp_ntz")

    start = F.col("start_time")
    # The changes by none give every such day a row at midnight.
    steps = F.array(change(start, 1), change(after_end, -1), change(midnight(start), 0), change(midnight(after_end), 0))
    changes = (
        trips.filter("end_time >= start_time")
        .select(F.inline(steps))
        .groupBy("time")
        .agg(F.sum("change").alias("change"))
        .withColumns({"day": F.to_date("time"), "minute": F.hour("time") * 60 + F.minute("time")})
    )
    minutes = changes.groupBy("day", "minute").agg(F.sum("change").alias("net"))
    in_order = Window.orderBy("day")  # one row per calendar day
    days = minutes.groupBy("day").agg(F.sum("net").alias("net"))
    days = days.withColumns({"closing": F.sum("net").over(in_order), "next_day": F.lead("day").over(in_order)})
    opening = days.select("day", (F.col("closing") - F.col("net")).alias("opening"))
    before = F.sum("net").over(Window.partitionBy("day").orderBy("minute")) - F.col("net")
    running = F.sum("change").over(Window.partitionBy("day", "minute").orderBy("time"))
    moments = (
        changes.withColumn("running", running)
        .join(minutes.select("day", "minute", before.alias("before")), ["day", "minute"])
        .join(opening, "day")
        .select("day", "time", (F.col("opening") + F.col("before") + F.col("running")).alias("trips"))
    )
    # Days on which no trip starts or ends, but some are under way throughout.
    between = days.filter((F.col("closing") > 0) & (F.datediff("next_day", "day") > 1)).select(
        F.explode(F.sequence(F.date_add("day", 1), F.date_sub("next_day", 1))).alias("day"), F.col("closing").alias("trips")
    )
    moments = moments.unionByName(between.withColumn("time", F.col("day").cast("timestamp_ntz")))
    peak = moments.groupBy("day").agg(F.min(F.struct((-F.col("trips")).alias("minus"), "time")).alias("peak"))
    peak = peak.select("day", (-F.col("peak.minus")).alias("peak_trips"), F.col("peak.time").alias("peak_time"))
    return peak.filter("peak_trips > 0")


def origin_destination_flows(trips: DataFrame) -> DataFrame:
    """Trips and their mean duration from one cell of 1/16 degree to another."""
    points = trips.select("start_time", "end_time", F.get("route", F.lit(0)).alias("p"), F.get("route", F.lit(1)).alias("d"))
    placed = points.filter(in_globe("p.lat", "p.lon") & in_globe("d.lat", "d.lon"))

    def cell(coordinate: str) -> Column:
        return F.floor(F.col(coordinate) * CELLS_PER_DEGREE).cast("int")

    return placed.groupBy(
        cell("p.lat").alias("from_lat"), cell("p.lon").alias("from_lon"), cell("d.lat").alias("to_lat"), cell("d.lon").alias("to_lon")
    ).agg(F.count("*").alias("trips"), F.avg(seconds_between("start_time", "end_time")).alias("avg_duration_s"))


def trip_event_gaps(events: DataFrame) -> DataFrame:
    """Per trip, its events and the longest time between two consecutive ones; null for a single event.

    Gaps are found within each hour and then between hours, so a trip with very many events is not one task's work.
    """
    hour = ["trip_id", "day", "hour"]
    timed = events.select("trip_id", "timestamp", F.to_date("timestamp").alias("day"), F.hour("timestamp").alias("hour"))
    previous = F.lag("timestamp").over(Window.partitionBy(*hour).orderBy("timestamp"))
    hours = (
        timed.withColumn("gap", seconds_between(previous, "timestamp"))
        .groupBy(*hour)
        .agg(F.count("*").alias("events"), F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.max("gap").alias("gap"))
    )
    idle = seconds_between(F.lag("last").over(Window.partitionBy("trip_id").orderBy("first")), "first")
    return (
        hours.withColumn("gap", F.greatest("gap", idle))
        .groupBy("trip_id")
        .agg(F.sum("events").alias("events"), F.max("gap").alias("longest_gap_s"))
    )


def trip_sequence_faults(events: DataFrame) -> DataFrame:
    """Trips whose pickups and ends come in an order that no ride can have, with the names of the faults.

    Whether an event is at fault depends only on its trip's first pickup and
    first end, so a trip with very many events is never gathered. Events at
    the same time are no fault of each other.
    """
    pickup, end = F.col("checkpoint") == "pickup", F.col("checkpoint").isin("dropoff", "cancelled")
    timed = events.filter(pickup | end).select("trip_id", "timestamp", pickup.alias("is_pickup"))
    firsts = timed.groupBy("trip_id").agg(
        F.min(F.when(F.col("is_pickup"), F.col("timestamp"))).alias("first_pickup"),
        F.min(F.when(~F.col("is_pickup"), F.col("timestamp"))).alias("first_end"),
    )
    time, is_pickup = F.col("timestamp"), F.col("is_pickup")
    faults = {
        "repeated_pickup": is_pickup & (time > F.col("first_pickup")),
        "pickup_after_end": is_pickup & (time > F.col("first_end")),
        "repeated_end": ~is_pickup & (time > F.col("first_end")),
        "end_without_pickup": ~is_pickup & (F.col("first_pickup").isNull() | (time < F.col("first_pickup"))),
    }
    named = F.array_compact(F.array(*[F.when(fault, F.lit(name)) for name, fault in faults.items()]))
    return (
        timed.join(firsts, "trip_id")
        .select("trip_id", "timestamp", F.explode(named).alias("fault"))
        .groupBy("trip_id")
        .agg(F.array_sort(F.collect_set("fault")).alias("faults"), F.min("timestamp").alias("first_fault_time"))
    )


def activity_cube(events: DataFrame) -> DataFrame:
    """Events and trips by day, status and checkpoint, with all subtotals.

    ``events`` is the view of all events; ``trip_id`` is null where it names no
    trip. Event counts add up, so subtotals come from the finest counts. Trips do
    not: each trip lists the rows of the report it belongs to, and these are
    counted, so events are shuffled once and not once per subtotal.
    """
    dimensions = {"event_date": "all_dates", "status": "all_statuses", "checkpoint": "all_checkpoints"}
    dated = events.select("trip_id", F.to_date("timestamp").alias("event_date"), "status", "checkpoint")
    finest = dated.groupBy(*dimensions).agg(F.count("*").alias("n"))
    flags = [(F.grouping(c) == 1).alias(flag) for c, flag in dimensions.items()]
    counts = finest.cube(*dimensions).agg(F.sum("n").alias("events"), *flags)

    own = dated.filter("trip_id is not null").groupBy("trip_id").agg(F.collect_set(F.struct(*dimensions)).alias("own"))

    def subtotals(left_out: tuple[bool, ...]) -> Column:
        def subtotal(row: Column) -> Column:
            fields = []
            for out, (name, flag) in zip(left_out, dimensions.items(), strict=True):
                fields += [F.when(F.lit(not out), row[name]).alias(name), F.lit(out).alias(flag)]
            return F.struct(*fields)

        return F.array_distinct(F.transform("own", subtotal))

    rows = [subtotals(left_out) for left_out in product((False, True), repeat=len(dimensions))]
    trips = own.select(F.inline(F.concat(*rows))).groupBy(*dimensions, *dimensions.values()).agg(F.count("*").alias("trips"))
    same = [counts[c].eqNullSafe(trips[c]) for c in (*dimensions, *dimensions.values())]
    return counts.join(trips, same, "left").select(
        *[counts[c] for c in (*dimensions, *dimensions.values())], "events", F.coalesce("trips", F.lit(0)).cast("long").alias("trips")
    )

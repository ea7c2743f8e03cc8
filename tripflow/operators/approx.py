"""Approximate statistics and reproducible sampling.

Sketches merge per partition before the shuffle (HyperLogLog++ for distinct
counts, Greenwald-Khanna summaries for quantiles), so their cost does not grow
with a hot key. Sampling is decided per row by a hash of its key, so the same
seed keeps the same rows however the table is partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import unit_hash

QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_riders_per_day(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    return events.groupBy(F.to_date("timestamp").alias("event_date")).agg(
        F.approx_count_distinct("rider_id", rsd).alias("riders")
    )


def approx_distance_quantiles(trips: DataFrame, quantiles=QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Stored distances at the given ranks; rank error is at most n / accuracy."""
    q = F.percentile_approx("distance_km", list(quantiles), accuracy)
    values = trips.filter(F.col("distance_km").isNotNull()).agg(q.alias("v"))
    return values.select(
        F.posexplode(F.arrays_zip(F.array(*[F.lit(float(x)) for x in quantiles]).alias("quantile"), F.col("v").alias("d")))
    ).select(F.col("col.quantile").alias("quantile"), F.col("col.d").alias("distance_km"))


def top_drivers(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` drivers with the most events.

    Per-driver counts are a partial aggregate (each partition pre-counts its
    drivers), so the counts are exact at the cost of one small shuffle; the top
    k is then a bounded top-k, not a sort of all drivers.
    """
    counts = events.groupBy("driver_id").agg(F.count(F.lit(1)).alias("events"))
    top = counts.orderBy(F.col("events").desc(), F.col("driver_id")).limit(k)
    w = Window.orderBy(F.col("events").desc(), F.col("driver_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "driver_id", "events")


def sample_rows(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Keeps each row with probability ``fraction`` by a seeded hash of ``key``."""
    return df.filter(unit_hash(F.col(key).cast("string"), f"{seed}:") < F.lit(float(fraction)))

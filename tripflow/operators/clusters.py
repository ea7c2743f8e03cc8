"""Spatial clusters of trip pickup points.

Pickup coordinates are mapped to points on the unit sphere, so clusters may
span the antimeridian and distances do not shrink towards the poles, and are
grouped with Spark ML's distributed k-means (k-means|| initialisation, fixed
seed). Each cluster reports its centre, projected back to latitude and
longitude, and its number of pickups.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geo import in_globe
from ..sources.store import materialize

DEFAULT_CLUSTERS = 12
DEFAULT_SEED = 7


def pickup_points(events: DataFrame) -> DataFrame:
    """Pickup events with valid coordinates, as unit-sphere x, y, z."""
    p = events.filter((F.col("checkpoint") == "pickup") & in_globe("location_lat", "location_lon"))
    lat, lon = F.radians("location_lat"), F.radians("location_lon")
    return p.select(
        (F.cos(lat) * F.cos(lon)).alias("x"),
        (F.cos(lat) * F.sin(lon)).alias("y"),
        F.sin(lat).alias("z"),
    )


def pickup_hotspot_clusters(events: DataFrame, k: int = DEFAULT_CLUSTERS, seed: int = DEFAULT_SEED) -> DataFrame:
    # k-means passes over its input once per iteration: read a written copy rather than recompute it.
    points = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(
        materialize(pickup_points(events), "pickup_points")
    )
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", maxIter=30).fit(points)
    assigned = model.transform(points)
    grouped = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("pickups"), F.avg("x").alias("x"), F.avg("y").alias("y"), F.avg("z").alias("z")
    )
    return grouped.select(
        F.col("cluster").cast("int").alias("cluster"),
        F.degrees(F.atan2("z", F.sqrt(F.col("x") ** 2 + F.col("y") ** 2))).alias("centre_lat"),
        F.degrees(F.atan2("y", "x")).alias("centre_lon"),
        "pickups",
    )

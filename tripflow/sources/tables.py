"""Readers for the pipeline tables in a folder of ``<name>.parquet`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schemas

CACHE = "trip_events_cache"
ARCHIVE = "trip_events"
TRACKER = "trip_tracker"
TRIPS = "trips"
FEED = "event_feed"
SEARCH_REQUESTS = "search_requests"

SCHEMAS = {
    CACHE: schemas.EVENT,
    ARCHIVE: schemas.EVENT,
    TRACKER: schemas.TRACKER,
    TRIPS: schemas.TRIPS,
    FEED: schemas.FEED,
    SEARCH_REQUESTS: schemas.SEARCH_REQUESTS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads one table with its fixed schema (tables of other layouts are read as stored)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(schemas.as_nullable(SCHEMAS[name]))
    return reader.parquet(table_path(root, name))

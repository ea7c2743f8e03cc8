"""Jobs that create tables, generate events, or move rows through JSON Lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..operators.clusters import pickup_hotspot_clusters as cluster_pickups
from ..operators.events import all_events
from ..operators.generate import generate_trip_events as generate
from ..schemas import PIPELINE_TABLES, TRIP_COLUMNS
from ..sources import json_io
from ..sources.store import TableStore, work_dir
from ..sources.tables import ARCHIVE, CACHE, TRIPS, read_table

GENERATOR_SEED = 7
GENERATOR_START = dt.datetime(2025, 3, 1)

TABLE_COLUMNS = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("position", T.IntegerType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("data_type", T.StringType(), False),
        T.StructField("nullable", T.BooleanType(), False),
    ]
)


def describe_tables(spark: SparkSession, store: TableStore) -> DataFrame:
    """One row per column of each pipeline table that exists in ``store``, in declared order."""
    rows = [
        (name, i, f.name, f.dataType.simpleString(), f.nullable)
        for name, schema in PIPELINE_TABLES.items()
        if store.exists(name)
        for i, f in enumerate(schema.fields, start=1)
    ]
    return spark.createDataFrame(rows, TABLE_COLUMNS)


def create_tables(spark: SparkSession, root: str) -> DataFrame:
    """Creates each pipeline table that is absent (existing tables and rows are kept); describes them all.

    The tables in ``root`` are the existing ones; new tables go to a store
    under the shared checkpoint folder. Running it again creates nothing.
    """
    store = TableStore(spark, work_dir(spark, "tables"), root)
    for name in PIPELINE_TABLES:
        store.create_if_absent(name)
    return describe_tables(spark, store)


def event_json_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Writes the staged events as nested raw JSON events and reads them back with the raw schema."""
    path = work_dir(spark, "raw_events_json")
    json_io.write_raw_events(json_io.as_raw_events(read_table(spark, root, CACHE)), path)
    return json_io.read_raw_events(spark, path)


def export_trips_json(spark: SparkSession, root: str) -> DataFrame:
    """Exports the trips as JSON Lines; returns each written line with its trip id."""
    path = work_dir(spark, "trips_json")
    json_io.write_trips_json(read_table(spark, root, TRIPS).select(*TRIP_COLUMNS), path)
    return json_io.read_json_lines(spark, path)


def generate_trip_events(spark: SparkSession, root: str) -> DataFrame:
    """One synthetic trip per row of the shared events table (seed 7, from 1 March 2025), written as JSON Lines."""
    trips = spark.read.parquet(f"{root.rstrip('/')}/events.parquet").count()
    path = work_dir(spark, "generated_events")
    json_io.write_raw_events(generate(spark, trips, GENERATOR_SEED, GENERATOR_START), path)
    return json_io.read_raw_events(spark, path)


def pickup_hotspot_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Spatial clusters of pickup points (k-means on the unit sphere), with centre and pickups."""
    events = all_events(read_table(spark, root, CACHE), read_table(spark, root, ARCHIVE))
    return cluster_pickups(events)

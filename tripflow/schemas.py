"""Fixed schemas of the pipeline tables and of the raw event on the wire.

Nothing is inferred: every reader passes one of these schemas, so a scan never
samples the data and a missing column is an error rather than a silent guess.
"""

from __future__ import annotations

from pyspark.sql import types as T

LOCATION = T.StructType(
    [
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("address", T.StringType()),
    ]
)

POINT = T.StructType([T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType())])

# One raw event as the driver app sends it; the timestamp is ISO text.
RAW_EVENT = T.StructType(
    [
        T.StructField("trip_id", T.StringType()),
        T.StructField("rider_id", T.StringType()),
        T.StructField("driver_id", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("location", LOCATION),
        T.StructField("status", T.StringType()),
        T.StructField("checkpoint", T.StringType()),
    ]
)

# The raw feed as delivered: one JSON text per line, grouped in batches.
FEED = T.StructType(
    [
        T.StructField("batch_id", T.LongType(), False),
        T.StructField("line_no", T.IntegerType(), False),
        T.StructField("received_at", T.TimestampNTZType(), False),
        T.StructField("payload", T.StringType(), False),
    ]
)

# Staging cache and archive share one flat layout.
EVENT = T.StructType(
    [
        T.StructField("event_id", T.LongType(), False),
        T.StructField("trip_id", T.StringType(), False),
        T.StructField("rider_id", T.StringType(), False),
        T.StructField("driver_id", T.StringType(), False),
        T.StructField("timestamp", T.TimestampNTZType(), False),
        T.StructField("location_lat", T.DoubleType(), False),
        T.StructField("location_lon", T.DoubleType(), False),
        T.StructField("address", T.StringType(), False),
        T.StructField("status", T.StringType(), True),
        T.StructField("checkpoint", T.StringType(), True),
    ]
)

EVENT_COLUMNS = [f.name for f in EVENT.fields]
PAYLOAD_COLUMNS = EVENT_COLUMNS[1:]

TRIPS = T.StructType(
    [
        T.StructField("trip_id", T.StringType(), False),
        T.StructField("start_time", T.TimestampNTZType(), False),
        T.StructField("end_time", T.TimestampNTZType(), True),
        T.StructField("pickup", T.ArrayType(LOCATION, True), True),
        T.StructField("dropoff", T.ArrayType(LOCATION, True), True),
        T.StructField("distance_km", T.DoubleType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("route", T.ArrayType(POINT, True), True),
    ]
)

TRIP_COLUMNS = [f.name for f in TRIPS.fields]

TRACKER = T.StructType(
    [
        T.StructField("trip_id", T.StringType(), False),
        T.StructField("is_complete", T.BooleanType(), True),
        T.StructField("flushed_at", T.TimestampNTZType(), True),
    ]
)

SEARCH_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType(), False),
        T.StructField("requested_at", T.TimestampNTZType(), False),
        T.StructField("start_time", T.StringType()),
        T.StructField("end_time", T.StringType()),
        T.StructField("distance_eq", T.DoubleType()),
        T.StructField("number_of_trips", T.IntegerType()),
    ]
)

# The four tables of the pipeline, in creation order.
PIPELINE_TABLES = {
    "trip_events_cache": EVENT,
    "trip_events": EVENT,
    "trips": TRIPS,
    "trip_tracker": TRACKER,
}

# Allowed values of the two event enums and of the trip status.
EVENT_STATUSES = ("in_progress", "completed", "cancelled")
CHECKPOINTS = ("pickup", "dropoff", "cancelled")
TRIP_STATUSES = ("started", "completed", "cancelled")


def as_nullable(schema: T.StructType) -> T.StructType:
    """The same schema with every top-level field nullable, as files are read."""
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])

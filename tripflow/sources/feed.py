"""Reading the raw JSON feed.

Each feed line carries one event as JSON text. The payload is parsed once into
a VARIANT, which keeps what plain ``from_json`` loses: whether a key is absent
or holds JSON null, and which JSON type a value has. Every later check reads
the parsed value; nothing re-parses the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.times import parse_iso_timestamp

PAYLOAD = "_payload"

# Top-level text fields of a raw event, then the location object and its fields.
TEXT_FIELDS = ("trip_id", "rider_id", "driver_id", "timestamp", "status", "checkpoint")
LOCATION_FIELDS = ("lat", "lon", "address")
EVENT_KEYS = ("trip_id", "rider_id", "driver_id", "timestamp", "location", "status", "checkpoint")

_NUMBER_KIND = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"

ALL_FIELDS = ("trip_id", "rider_id", "driver_id", "timestamp", "location", "status", "checkpoint", "lat", "lon", "address")


def _path(field: str) -> str:
    return f"$.location.{field}" if field in LOCATION_FIELDS else f"$.{field}"


def _kind_col(field: str) -> str:
    return f"_k_{field}"


def _text_col(field: str) -> str:
    return f"_t_{field}"


def _whole_json(payload: Column) -> Column:
    """The payload as a VARIANT when it is one JSON value and nothing more, else null.

    The parser stops after the first value. Text behind it shows when the payload
    is put inside an array and inside an object: no ending fits both.
    """
    in_array = F.try_parse_json(F.concat(F.lit("["), payload, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"x":'), payload, F.lit("}")))
    return F.when(in_array.isNotNull() & in_object.isNotNull(), F.try_parse_json(payload))


def with_parsed_payload(feed: DataFrame) -> DataFrame:
    """Adds the parsed payload and, per field, its JSON kind and text, each extracted once.

    Every check below reads these columns, so a line is parsed and each field
    looked up a single time however many rules refer to it.
    """
    parsed = feed.withColumn(PAYLOAD, _whole_json(F.col("payload")))
    kinds = [F.schema_of_variant(F.variant_get(F.col(PAYLOAD), _path(f), "variant")).alias(_kind_col(f)) for f in ALL_FIELDS]
    with_kinds = parsed.select("*", F.schema_of_variant(F.col(PAYLOAD)).alias("_k_payload"), *kinds)
    texts = [
        F.when(F.col(_kind_col(f)) == "STRING", F.try_variant_get(F.col(PAYLOAD), _path(f), "string"))
        .when(F.col(_kind_col(f)) != "VOID", F.to_json(F.variant_get(F.col(PAYLOAD), _path(f), "variant")))
        .alias(_text_col(f))
        for f in (*TEXT_FIELDS, "address")
    ]
    numbers = [
        F.when(F.coalesce(F.col(_kind_col(f)).rlike(_NUMBER_KIND), F.lit(False)), F.try_variant_get(F.col(PAYLOAD), _path(f), "double")).alias(f"_n_{f}")
        for f in ("lat", "lon")
    ]
    with_values = with_kinds.select("*", *texts, *numbers)
    return with_values.withColumn("_time", parse_iso_timestamp(F.col(_text_col("timestamp"))))


def kind(field: str) -> Column:
    """JSON type of a field: STRING, VOID for null, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, OBJECT<..>, ARRAY<..>.

    Null when the key is absent.
    """
    return F.col(_kind_col(field))


def is_object_payload() -> Column:
    return F.coalesce(F.col("_k_payload").startswith("OBJECT"), F.lit(False))


def is_present(field: str) -> Column:
    return kind(field).isNotNull()


def is_null(field: str) -> Column:
    """Present and holding JSON null."""
    return F.coalesce(kind(field) == "VOID", F.lit(False))


def is_number(field: str) -> Column:
    return F.coalesce(kind(field).rlike(_NUMBER_KIND), F.lit(False))


def is_string(field: str) -> Column:
    return F.coalesce(kind(field) == "STRING", F.lit(False))


def is_object(field: str) -> Column:
    return F.coalesce(kind(field).startswith("OBJECT"), F.lit(False))


def is_array(field: str) -> Column:
    return F.coalesce(kind(field).startswith("ARRAY"), F.lit(False))


def text(field: str) -> Column:
    """The field as text: a JSON string as sent, any other non-null value as its JSON text."""
    return F.col(_text_col(field))


def number(field: str) -> Column:
    """The field as a double when it is a JSON number, else null."""
    return F.col(f"_n_{field}")


def event_time() -> Column:
    """The event time text read by the ISO rule (null when unreadable)."""
    return F.col("_time")

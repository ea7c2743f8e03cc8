"""Checks and flattening of raw feed lines.

Every check is a column expression over the parsed payload, so a whole feed is
validated in one pass with no Python per row. A line's verdict is a sorted list
of reasons; a batch is accepted only when all its lines are valid, which takes
one aggregate over ``batch_id`` joined back to the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.ids import canonical_trip_id, is_uuid_spelling
from ..functions.times import seconds_between
from ..schemas import CHECKPOINTS, EVENT_STATUSES
from ..sources import feed as fd
from ..sources.store import materialize

# Rejection reasons, in the sorted order they are listed in.
BAD_DOMAIN = "bad_domain"
BAD_JSON = "bad_json"
BAD_TIMESTAMP = "bad_timestamp"
BAD_TRIP_ID = "bad_trip_id"
BAD_TYPE = "bad_type"
MISSING_FIELD = "missing_field"
NULL_FIELD = "null_field"
LOST_WITH_BATCH = "lost_with_batch"

REQUIRED = ("trip_id", "rider_id", "driver_id", "timestamp", "lat", "lon", "address")
KEY = ("batch_id", "line_no")


def _objects(feed: DataFrame) -> DataFrame:
    return fd.with_parsed_payload(feed).filter(fd.is_object_payload())


def flatten_events(feed: DataFrame) -> DataFrame:
    """Lifts location.lat / lon / address to flat columns; no validation, texts kept as sent."""
    return _objects(feed).select(
        "batch_id",
        "line_no",
        fd.text("trip_id").alias("trip_id"),
        fd.text("rider_id").alias("rider_id"),
        fd.text("driver_id").alias("driver_id"),
        fd.text("timestamp").alias("timestamp"),
        fd.number("lat").alias("location_lat"),
        fd.number("lon").alias("location_lon"),
        fd.text("address").alias("address"),
        fd.text("status").alias("status"),
        fd.text("checkpoint").alias("checkpoint"),
    )


def parse_event_times(feed: DataFrame) -> DataFrame:
    """The ISO event time text of each object payload whose timestamp is a string, and its parsed value."""
    return (
        _objects(feed)
        .filter(fd.is_string("timestamp"))
        .select("batch_id", "line_no", fd.text("timestamp").alias("raw"), fd.event_time().alias("parsed"))
    )


def validate_shape(feed: DataFrame) -> DataFrame:
    """Strict shape: six string fields and a location object, exact key names; extra keys allowed."""
    parsed = fd.with_parsed_payload(feed)
    strings = [fd.is_string(f) for f in ("trip_id", "rider_id", "driver_id", "timestamp", "status", "checkpoint")]
    ok = fd.is_object_payload()
    for c in strings + [fd.is_object("location")]:
        ok = ok & c
    return parsed.select("batch_id", "line_no", ok.alias("shape_ok"))


def _missing_or_null(field: str) -> Column:
    return ~fd.is_present(field) | fd.is_null(field)


def check_not_null(feed: DataFrame) -> DataFrame:
    """Object payloads with a required field null or absent, the fields listed in a fixed order."""
    names = F.array_compact(F.array(*[F.when(_missing_or_null(f), F.lit(f)) for f in REQUIRED]))
    return (
        _objects(feed)
        .select("batch_id", "line_no", names.alias("null_fields"))
        .filter(F.size("null_fields") > 0)
    )


def _outside(field: str, allowed: tuple[str, ...]) -> Column:
    """Present, not null, and not exactly one of ``allowed`` (a non-string always fails)."""
    return fd.is_present(field) & ~fd.is_null(field) & ~(fd.is_string(field) & fd.text(field).isin(*allowed))


def check_domains(feed: DataFrame) -> DataFrame:
    """One row per object payload field (status, checkpoint) outside its allowed values."""
    failures = F.array_compact(
        F.array(
            F.when(_outside("status", EVENT_STATUSES), F.struct(F.lit("status").alias("f"), fd.text("status").alias("v"))),
            F.when(
                _outside("checkpoint", CHECKPOINTS),
                F.struct(F.lit("checkpoint").alias("f"), fd.text("checkpoint").alias("v")),
            ),
        )
    )
    return (
        _objects(feed)
        .select("batch_id", "line_no", F.explode(failures).alias("x"))
        .select("batch_id", "line_no", F.col("x.f").alias("field_name"), F.col("x.v").alias("sent_value"))
    )


def repeated_keys(feed: DataFrame) -> DataFrame:
    """Line keys held by more than one row, with the number of rows and whether they are all equal."""
    same = (F.min("payload") == F.max("payload")) & (F.min("received_at") == F.max("received_at"))
    return (
        feed.groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("copies"), same.alias("identical"))
        .filter(F.col("copies") > 1)
    )


def dedupe_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one row per line key, the extra rows set aside as duplicates).

    Rows are tagged once, the row kept per key is chosen by a partial
    aggregate (``min_by``), and a join on the tag splits the rows; a key
    redelivered very many times is pre-reduced on every partition instead of
    gathered into one task.
    """
    tagged = materialize(feed.withColumn("_row", F.monotonically_increasing_id()), "feed_rows")
    keep = tagged.groupBy(*KEY).agg(F.min_by("_row", F.struct("received_at", "payload", "_row")).alias("_row"))
    return (
        tagged.join(keep.select("_row"), "_row", "left_semi").drop("_row"),
        tagged.join(keep.select("_row"), "_row", "left_anti").drop("_row"),
    )


def line_reasons() -> Column:
    """Sorted, repeat-free rejection reasons of a line whose payload was parsed."""
    keys_missing = [~fd.is_present(k) for k in fd.EVENT_KEYS] + [~fd.is_present(k) for k in fd.LOCATION_FIELDS]
    nulls = [fd.is_null(k) for k in REQUIRED]
    bad_types = [
        fd.is_present("location") & ~fd.is_null("location") & ~fd.is_object("location"),
        fd.is_present("lat") & ~fd.is_null("lat") & ~fd.is_number("lat"),
        fd.is_present("lon") & ~fd.is_null("lon") & ~fd.is_number("lon"),
    ] + [fd.is_object(k) | fd.is_array(k) for k in (*fd.TEXT_FIELDS, "address")]
    trip_text = fd.text("trip_id")
    ts_text = fd.text("timestamp")

    def any_of(conds: list[Column]) -> Column:
        out = conds[0]
        for c in conds[1:]:
            out = out | c
        return out

    checks = [
        (BAD_DOMAIN, _outside("status", EVENT_STATUSES) | _outside("checkpoint", CHECKPOINTS)),
        (BAD_TIMESTAMP, ts_text.isNotNull() & fd.event_time().isNull()),
        (BAD_TRIP_ID, trip_text.isNotNull() & ~F.coalesce(is_uuid_spelling(trip_text), F.lit(False))),
        (BAD_TYPE, any_of(bad_types)),
        (MISSING_FIELD, any_of(keys_missing)),
        (NULL_FIELD, any_of(nulls)),
    ]
    listed = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
    return F.when(~fd.is_object_payload(), F.array(F.lit(BAD_JSON))).otherwise(listed)


def judge_lines(feed: DataFrame) -> DataFrame:
    """Each feed line with its verdict and flat event values, parsed once and written once.

    ``reasons`` and ``valid`` judge the line; ``batch_ok`` says every line of
    its batch is valid. The batch verdict is a partial aggregate over the
    written lines joined back on ``batch_id`` rather than a window, so an
    oversized batch is split by adaptive skew handling instead of held by one
    task, and the JSON is never parsed twice.
    """
    parsed = fd.with_parsed_payload(feed).withColumn("reasons", line_reasons())
    lines = parsed.select(
        "payload",
        (F.size("reasons") == 0).alias("valid"),
        "reasons",
        *flat_event(("batch_id", "line_no", "received_at")),
    )
    written = materialize(lines, "judged_feed")
    verdict = written.groupBy("batch_id").agg(F.bool_and("valid").alias("batch_ok"))
    return written.join(verdict, "batch_id")


def quarantine_reasons(feed: DataFrame) -> DataFrame:
    return judge_lines(feed).select("batch_id", "line_no", "valid", "batch_ok", "reasons")


def reject_reason_counts(feed: DataFrame) -> DataFrame:
    """Lines per rejection reason, plus valid lines lost because their batch was rejected."""
    reasons = fd.with_parsed_payload(feed).select("batch_id", line_reasons().alias("reasons"))
    # Per batch, one count for each reason met; a null reason stands for valid lines.
    counts = reasons.select("batch_id", F.explode_outer("reasons").alias("reason")).groupBy("batch_id", "reason")
    batches = counts.agg(F.count(F.lit(1)).alias("lines")).groupBy("batch_id")
    batches = batches.agg(F.collect_list(F.struct("reason", "lines")).alias("counts"), F.count("reason").alias("bad"))
    rejected = batches.filter("bad > 0").select(F.inline("counts"))
    lost = F.coalesce(F.col("reason"), F.lit(LOST_WITH_BATCH))
    return rejected.groupBy(lost.alias("reason")).agg(F.sum("lines").alias("lines"))


FLAT_COLUMNS = ("trip_id", "rider_id", "driver_id", "timestamp", "location_lat", "location_lon", "address", "status", "checkpoint")


def flat_event(prefix_cols: tuple[str, ...] = ("batch_id", "line_no")) -> list[Column]:
    """Columns of a valid line as a staged event: canonical trip id, offset-free time, values as sent."""
    return [
        *[F.col(c) for c in prefix_cols],
        canonical_trip_id(fd.text("trip_id")).alias("trip_id"),
        fd.text("rider_id").alias("rider_id"),
        fd.text("driver_id").alias("driver_id"),
        fd.event_time().alias("timestamp"),
        fd.number("lat").alias("location_lat"),
        fd.number("lon").alias("location_lon"),
        fd.text("address").alias("address"),
        fd.text("status").alias("status"),
        fd.text("checkpoint").alias("checkpoint"),
    ]


def judge_feed(feed: DataFrame) -> DataFrame:
    """Each feed line with its verdict and its flat event values (see ``judge_lines``)."""
    return judge_lines(feed)


def staged_from_judged(judged: DataFrame, whole_batches: bool = True) -> DataFrame:
    keep = F.col("batch_ok") if whole_batches else F.col("valid")
    return judged.filter(keep).select("batch_id", "line_no", "received_at", *FLAT_COLUMNS)


def rejected_from_judged(judged: DataFrame, whole_batches: bool = True) -> DataFrame:
    drop = ~F.col("batch_ok") if whole_batches else ~F.col("valid")
    reasons = F.when(F.col("valid"), F.array(F.lit(LOST_WITH_BATCH))).otherwise(F.col("reasons"))
    return judged.filter(drop).select("batch_id", "line_no", "received_at", "payload", reasons.alias("reasons"))


def batch_stage_counts(feed: DataFrame) -> DataFrame:
    """Per batch: lines, valid lines, whether accepted, and lines staged."""
    judged = fd.with_parsed_payload(feed).withColumn("valid", F.size(line_reasons()) == 0)
    per = judged.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("valid").cast("long")).alias("valid_lines"),
    )
    accepted = F.col("lines") == F.col("valid_lines")
    return per.select(
        "batch_id",
        "lines",
        "valid_lines",
        accepted.alias("accepted"),
        F.when(accepted, F.col("lines")).otherwise(F.lit(0)).cast("long").alias("staged"),
    )


def feed_arrival_lag(feed: DataFrame) -> DataFrame:
    """Per delivery batch: lines, lines with a readable event time, and how long after their event time they arrived.

    Lag is ``received_at`` minus the event time in seconds (offsets dropped, as
    staging reads them); lines without a readable time are counted but not timed.
    """
    parsed = fd.with_parsed_payload(feed)
    lag = seconds_between(fd.event_time(), "received_at")
    return parsed.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(lag).alias("timed_lines"),
        F.min(lag).alias("min_lag_s"),
        F.avg(lag).alias("avg_lag_s"),
        F.max(lag).alias("max_lag_s"),
    )

"""Table constraints as DataFrame splits: (rows that pass, rows that fail with their reasons).

Parquet enforces no NOT NULL, CHECK or primary key, so writers check rows
before appending them. Each check keeps every row: the failing ones are set
aside with a ``reasons`` list instead of failing the whole write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import CHECKPOINTS, EVENT_STATUSES, TRIP_STATUSES
from ..sources.store import materialize

# Required columns of the event tables and of the trips table.
EVENT_REQUIRED = ("event_id", "trip_id", "rider_id", "driver_id", "timestamp", "location_lat", "location_lon", "address")
TRIP_REQUIRED = ("trip_id", "start_time")

# Allowed values per column; null always passes.
EVENT_DOMAINS = {"status": EVENT_STATUSES, "checkpoint": CHECKPOINTS}
TRIP_DOMAINS = {"status": TRIP_STATUSES}


def _split(df: DataFrame, reasons: Column) -> tuple[DataFrame, DataFrame]:
    tagged = df.withColumn("reasons", reasons)
    ok = F.size("reasons") == 0
    return tagged.filter(ok).drop("reasons"), tagged.filter(~ok)


def not_null_reasons(columns) -> Column:
    return F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(f"null:{c}")) for c in columns]))


def domain_reasons(domains: dict[str, tuple[str, ...]]) -> Column:
    return F.array_compact(
        F.array(*[F.when(F.col(c).isNotNull() & ~F.col(c).isin(*allowed), F.lit(f"domain:{c}")) for c, allowed in domains.items()])
    )


def check_not_null(df: DataFrame, columns=EVENT_REQUIRED) -> tuple[DataFrame, DataFrame]:
    return _split(df, not_null_reasons(columns))


def check_domains(df: DataFrame, domains=EVENT_DOMAINS) -> tuple[DataFrame, DataFrame]:
    return _split(df, domain_reasons(domains))


def check_unique_key(df: DataFrame, key: list[str], order: list[str]) -> tuple[DataFrame, DataFrame]:
    """(first row per key in ``order``, the other rows). Rows with a null key part are set aside too.

    The row kept per key is chosen by a partial aggregate (``min_by``) over
    tagged rows, so a key held by very many rows is pre-reduced per partition.
    Only keys that repeat are looked up again, so rows are not shuffled whole
    where few do.
    """
    has_key = F.lit(True)
    for k in key:
        has_key = has_key & F.col(k).isNotNull()
    tagged = materialize(df.withColumn("_row", F.monotonically_increasing_id()), "keyed_rows")
    repeated = (
        tagged.filter(has_key)
        .groupBy(*key)
        .agg(F.min_by("_row", F.struct(*[F.col(c) for c in order], F.col("_row"))).alias("_kept"), F.count("*").alias("_rows"))
        .filter("_rows > 1")
        .drop("_rows")
    )
    marked = tagged.join(materialize(repeated, "repeated_keys"), key, "left").select(*df.columns, "_row", "_kept")
    first = has_key & (F.col("_kept").isNull() | (F.col("_kept") == F.col("_row")))
    return marked.filter(first).drop("_row", "_kept"), marked.filter(~first).drop("_row", "_kept")


def with_tracker_defaults(rows: DataFrame) -> DataFrame:
    """Tracker rows as inserted: an omitted ``is_complete`` is false, an explicit null stays null."""
    out = rows if "is_complete" in rows.columns else rows.withColumn("is_complete", F.lit(False))
    if "flushed_at" not in out.columns:
        out = out.withColumn("flushed_at", F.lit(None).cast("timestamp_ntz"))
    return out.select("trip_id", "is_complete", "flushed_at")

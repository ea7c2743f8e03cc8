"""Shards by jump consistent hashing, without a ring table.

A row's key alone decides at which shard counts it moves. Starting at shard 0,
a number drawn from the key and the current shard says how many shards there
must be before the row moves again, and to which of them it goes; the last stop
below the shard count is its shard. Appending a shard moves rows only into the
new one, one in n + 1 of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.store import materialize
from .text import free_name

MOST_JUMPS = 100  # a row makes about ln(shards) jumps; 100 are never reached below 10^9 shards
SLICES = 4096  # parts of a shard numbered independently


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, from 0 to ``shards`` - 1, of a 64-bit ``key``."""
    if shards < 1:
        raise ValueError("there must be at least one shard")

    def jump(state: Column, _: Column) -> Column:
        # A number in (0, 1] drawn from the key and the shard the row stands on.
        drawn = (F.shiftrightunsigned(F.xxhash64(key, state["next"]), 11) + 1) / F.lit(float(2**53))
        onward = F.floor((state["next"] + 1) / drawn)
        moved = F.struct(state["next"].alias("shard"), F.least(onward, F.lit(2**40)).cast("long").alias("next"))
        return F.when(state["next"] < shards, moved).otherwise(state)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    steps = F.sequence(F.lit(1), F.lit(min(shards, MOST_JUMPS)))
    return F.aggregate(steps, start, jump, lambda state: state["shard"].cast("int"))


def with_shards(
    rows: DataFrame, key_columns: list[str], shards: int, shard_column: str = "shard", grown_column: str | None = None
) -> DataFrame:
    """``rows`` with the shard of each row, and in ``grown_column`` its shard once one more is appended.

    Rows with equal keys share a shard; nulls are a key value like any other.
    """
    # A null adds nothing to a hash, so its place is hashed too.
    key = F.xxhash64(*key_columns, *[F.col(c).isNull() for c in key_columns])
    out = rows.withColumn(shard_column, jump_shard(key, shards))
    return out.withColumn(grown_column, jump_shard(key, shards + 1)) if grown_column else out


def with_slots(rows: DataFrame, order_columns: list[str], shard_column: str = "shard", slot_column: str = "slot") -> DataFrame:
    """``rows`` numbered from 0 without gaps within each shard, in an order fixed by ``order_columns``.

    Each shard is cut into SLICES by a hash; slices are numbered in parallel and
    shifted by the sizes of those before them, so no shard is sorted in one task.
    """
    slice_name, before = free_name(rows, "slice"), free_name(rows, "before")
    sliced = materialize(rows.withColumn(slice_name, F.pmod(F.xxhash64(*order_columns), F.lit(SLICES)).cast("int")), "slices")
    sizes = sliced.groupBy(shard_column, slice_name).agg(F.count("*").alias(before))
    earlier = Window.partitionBy(shard_column).orderBy(slice_name).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn(before, F.coalesce(F.sum(before).over(earlier), F.lit(0)))
    within = F.row_number().over(Window.partitionBy(shard_column, slice_name).orderBy(*order_columns)) - 1
    numbered = sliced.withColumn(slot_column, within).join(offsets, [shard_column, slice_name])
    return numbered.withColumn(slot_column, (F.col(slot_column) + F.col(before)).cast("long")).drop(slice_name, before)

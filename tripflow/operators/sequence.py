"""Consecutive ids in a global order, without a single-partition window.

``row_number()`` over an unpartitioned window pulls every row into one task.
Instead the rows are range-partitioned and sorted, each row gets its position
within its partition, the per-partition row counts (one number per partition)
give each partition's offset, and the id is offset plus position. The
positioned rows are written once to the shared checkpoint folder, so the count
pass and the numbering pass see the same rows even if an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.store import materialize

_POS = "_seq_pos"
_PART = "_seq_part"


def with_consecutive_ids(df: DataFrame, order: list[Column | str], start: int | Column, id_col: str) -> DataFrame:
    """Adds ``id_col`` = start, start + 1, ... in ``order``; ``order`` must be a total order."""
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    # The partition index sits in the upper bits of each position, so the written files may be split any way.
    positioned = df.orderBy(*order_cols).withColumn(_POS, F.monotonically_increasing_id())
    ranked = materialize(positioned, "numbered").withColumn(_PART, F.shiftright(F.col(_POS), 33).cast("int"))
    counts = ranked.groupBy(_PART).count().collect()
    offsets: dict[int, int] = {}
    running = 0
    for row in sorted(counts, key=lambda r: r[_PART]):
        offsets[row[_PART]] = running
        running += row["count"]
    if offsets:
        size = max(offsets) + 1
        table = F.array(*[F.lit(offsets.get(i, 0)).cast("long") for i in range(size)])
        offset = F.element_at(table, F.col(_PART) + 1)
    else:
        offset = F.lit(0).cast("long")
    start_col = start if isinstance(start, Column) else F.lit(start)
    position = F.col(_POS) - F.shiftleft(F.col(_PART).cast("long"), 33)
    return ranked.withColumn(id_col, (start_col.cast("long") + offset + position).cast("long")).drop(_POS, _PART)


def next_id(df: DataFrame, id_col: str = "event_id") -> int:
    """One past the highest id of a table, or 1 when it is empty."""
    top = df.agg(F.max(id_col)).first()[0]
    return 1 if top is None else int(top) + 1

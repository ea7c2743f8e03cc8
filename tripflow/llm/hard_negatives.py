"""Hard negatives for contrastive training, by slots between the positives' limits.

An anchor's positives are its most similar rows of the same label. A hard
negative of a positive is a row of another label that is nearly as similar to
the anchor: its score lies between ``low`` and ``high`` percent of the
positive's. These windows overlap, so answering each on its own would look at
most rows several times. Instead:

1. The upper limits of an anchor's positives, in descending order, cut the
   scores into disjoint slots. A row falls into at most one slot.
2. Every task keeps the best ``negatives`` rows of each slot (a combiner), and
   the tasks' lists are merged per slot.
3. The best rows below the limit of positive i are the best of slots i, i + 1,
   and so on: one merge over the slots from there down answers its window.

Anchors are sent to the rows in blocks of at most ``block_bytes``, one scan of
the rows for the positives and one for the negatives of each block, so memory
does not grow with the number of anchors. Rows are never gathered by label.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 256  # components become whole numbers of 1 / SCALE
TILE = 512  # anchors compared at once with the rows of an Arrow batch
LARGEST = 2**63 - 1024  # the greatest double below the limit of 64-bit integers

RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


@dataclass
class Vectors:
    """Rows of one length: whole-numbered components, one row per vector."""

    ids: np.ndarray
    labels: np.ndarray
    matrix: np.ndarray
    places: np.ndarray  # where the rows stand in the table they were taken from


def _vectors(batch: pa.RecordBatch) -> dict[int, Vectors]:
    """The usable rows by the length of their vector: those with finite components only."""
    ids, labels = (batch.column(c).to_numpy() for c in ("id", "label"))
    vectors = batch.column("vector")
    sizes = np.diff(vectors.offsets.to_numpy())
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    starts = np.cumsum(sizes) - sizes
    out = {}
    for size in np.unique(sizes[sizes > 0]).tolist():
        places = np.flatnonzero(sizes == size)
        matrix = flat[starts[places][:, None] + np.arange(size)]
        finite = np.isfinite(matrix).all(axis=1)
        places, matrix = places[finite], matrix[finite]
        if len(places):
            out[size] = Vectors(ids[places], labels[places], np.floor(SCALE * matrix), places)
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products as 64-bit integers; sums beyond 64 bits are held at the limit."""
    bound = float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1]
    if 2**53 <= bound < LARGEST:
        return a.astype(np.int64) @ b.astype(np.int64).T
    with np.errstate(over="ignore", invalid="ignore"):
        return np.clip(np.nan_to_num(a @ b.T), -LARGEST, LARGEST).astype(np.int64)


def _ranked(group: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the first ``k`` rows of each group, higher scores first and smaller ids first among equals."""
    order = np.lexsort((ids, -scores, group))
    own = group[order]
    first = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1])))[: len(own)]
    rank = np.arange(len(own)) - np.repeat(first, np.diff(np.concatenate((first, [len(own)]))))
    return order[rank < k]


def _best(scores: np.ndarray, fits: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, id, score) of the first ``k`` fitting entries of each row of ``scores``."""
    if scores.shape[1] > k and np.count_nonzero(fits) > 16 * k * len(scores):
        # Entries below a row's k-th greatest can be left out before sorting.
        masked = np.where(fits, scores, np.iinfo(np.int64).min)
        fits = fits & (scores >= np.partition(masked, -k, axis=1)[:, -k][:, None])
    rows, columns = np.nonzero(fits)
    found = scores[rows, columns]
    keep = _ranked(rows, ids[columns], found, k)
    return rows[keep], ids[columns[keep]], found[keep]


def _scan(anchors: dict[int, Vectors], slots: int, k: int, fits: Callable) -> Callable:
    """A task that compares its rows with all anchors and keeps the best ``k`` of each anchor and slot.

    ``fits(places, slot, scores, same_label)`` marks the entries of a slot.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.empty(0, np.int64)] * 3
        for batch in batches:
            found = [kept]
            for size, rows in _vectors(batch).items():
                if size not in anchors:
                    continue
                every = anchors[size]
                for at in range(0, len(every.ids), TILE):
                    part = slice(at, at + TILE)
                    scores = _products(every.matrix[part], rows.matrix)
                    other = every.ids[part][:, None] != rows.ids
                    same = every.labels[part][:, None] == rows.labels
                    places = every.places[part]
                    for slot in range(slots):
                        row, ids, values = _best(scores, other & fits(places, slot, scores, same), rows.ids, k)
                        found.append([places[row] * slots + slot, ids, values])
            kept = [np.concatenate(column) for column in zip(*found, strict=True)]
            keep = _ranked(*kept, k)
            kept = [column[keep] for column in kept]
        yield pa.RecordBatch.from_arrays(
            [pa.array(kept[0] // slots), pa.array(kept[0] % slots), pa.array(kept[1]), pa.array(kept[2])],
            names=["anchor", "slot", "id", "score"],
        )

    return scan


FOUND = "anchor long, slot long, id long, score long"


def _first(found: DataFrame, k: int, *group: str) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _limits(scores: np.ndarray, percent: int, up: bool) -> np.ndarray:
    """``percent`` of each score, rounded down, or up; exact for every 64-bit score."""
    exact = [-((-int(s) * percent) // 100) if up else (int(s) * percent) // 100 for s in scores]
    return np.clip(np.array(exact, dtype=object), -LARGEST, LARGEST).astype(np.int64)


def _mine_block(rows: DataFrame, block: pa.RecordBatch, positives: int, negatives: int, low: int, high: int) -> DataFrame:
    spark = rows.sparkSession
    anchors = _vectors(block)
    near = _scan(anchors, 1, positives, lambda places, slot, scores, same: same)
    found = _first(rows.mapInArrow(near, FOUND), positives, "anchor").select("anchor", "rank", "id", "score").toArrow()
    anchor, rank, score = (found.column(c).to_numpy() for c in ("anchor", "rank", "score"))
    # Missing positives get a limit below every score, so their slots stay empty.
    upper = np.full((block.num_rows, positives + 1), np.iinfo(np.int64).min)
    upper[anchor, rank - 1] = _limits(score, high, up=False)
    lowest = np.full(block.num_rows, np.iinfo(np.int64).max)
    np.minimum.at(lowest, anchor, _limits(score, low, up=True))

    def in_slot(places: np.ndarray, slot: int, scores: np.ndarray, same: np.ndarray) -> np.ndarray:
        above = np.maximum(upper[places, slot + 1], lowest[places] - 1)
        return ~same & (scores <= upper[places, slot][:, None]) & (scores > above[:, None])

    slots = _first(rows.mapInArrow(_scan(anchors, positives, negatives, in_slot), FOUND), negatives, "anchor", "slot")
    # A slot answers its own positive and all positives with higher limits.
    below = slots.select("anchor", F.explode(F.sequence(F.lit(0).cast("long"), "slot")).alias("positive"), "id", "score")
    below = _first(below, negatives, "anchor", "positive")
    ids = block.column("id").to_numpy()
    chosen = spark.createDataFrame(
        pa.table(
            {
                "anchor": pa.array(anchor),
                "positive": pa.array(rank.astype(np.int64) - 1),
                "anchor_id": pa.array(ids[anchor]),
                "positive_id": found.column("id"),
                "positive_score": found.column("score"),
            }
        )
    )
    exact = "decimal(38,0)"
    near_enough = F.col("score").cast(exact) * 100 >= F.col("positive_score").cast(exact) * low
    return (
        below.join(chosen, ["anchor", "positive"])
        .filter(near_enough)
        .select(
            "anchor_id",
            "positive_id",
            F.col("rank").cast("int").alias("rank"),
            F.col("id").alias("negative_id"),
            "positive_score",
            F.col("score").alias("negative_score"),
        )
    )


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    positives: int = 5,
    negatives: int = 5,
    low: int = 80,
    high: int = 100,
    block_bytes: int = 32 << 20,
) -> DataFrame:
    """The hard negatives of every anchor and positive: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores.

    A score is the inner product with the anchor, components taken as whole
    numbers of 1/256, rounded down. Higher scores come first, smaller ids first
    among equals. Rows without an id, a label or a vector, and vectors that are
    empty or hold a null or a number that is not finite, take no part; vectors
    of different lengths are not compared. Rows that repeat an id count as rows
    of their own, but never for an anchor of that id. Other columns are
    ignored. Positives without negatives have no row, and an empty table gives
    an empty result.
    """
    vector = F.col(vector_column).cast("array<double>")
    rows = vectors.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(label_column).cast("long").alias("label"),
        vector.alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    ).filter("id is not null and label is not null and vector is not null and not exists(vector, x -> x is null)")
    anchors = rows.filter("is_anchor").select("id", "label", "vector")
    rows = rows.select("id", "label", "vector")
    total = anchors.agg(F.sum(F.size("vector") * 8 + 16)).first()[0]
    if not total:
        return vectors.sparkSession.createDataFrame([], RESULT)
    blocks = -(-total // block_bytes)
    mined = []
    for number in range(blocks):
        block = anchors.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number).orderBy("id").toArrow()
        if block.num_rows:
            mined.append(_mine_block(rows, block.combine_chunks().to_batches()[0], positives, negatives, low, high))
    return reduce(DataFrame.unionByName, mined)

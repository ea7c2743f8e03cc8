"""Counts of hashed items over a whole corpus in a table of fixed size.

Items share a bucket by chance, so a count is never too low. That is enough to
rule out rare items or to put items in an order from rare to frequent, and the
table is small enough for every task however large the corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .text import rows_of

BITS = 24
PORTION = 1 << 16  # buckets sent together
MOST = 2**16 - 1  # counts stop here


def bucket_of(hashes: np.ndarray) -> np.ndarray:
    return hashes >> np.uint64(64 - BITS)


def bucket_counts(rows: DataFrame, hashes_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]]) -> np.ndarray:
    """How many hashes fall into each of the 2^24 buckets; ``hashes_of`` yields those of a batch of ``rows``."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << BITS, np.uint16)
        for hashes in (part for batch in batches for part in hashes_of(batch)):
            own, new = np.unique(bucket_of(hashes), return_counts=True)
            counts[own] = np.minimum(counts[own] + new, MOST)
        portions = counts.reshape(-1, PORTION)
        used = np.flatnonzero(portions.any(axis=1))
        packed = [zlib.compress(portions[i].tobytes(), 1) for i in used]
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(packed, pa.binary())], names=["portion", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for portion, packed in rows_of(batches, "portion", "counts"):
            counts = np.frombuffer(zlib.decompress(packed), np.uint16).astype(np.uint32)
            totals[portion] = np.minimum(totals.get(portion, 0) + counts, MOST)
        packed = [zlib.compress(t.astype(np.uint16).tobytes(), 1) for t in totals.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int64()), pa.array(packed, pa.binary())], names=["portion", "counts"])

    schema = "portion long, counts binary"
    out = np.zeros(((1 << BITS) // PORTION, PORTION), np.uint16)
    for portion, packed in rows.mapInArrow(fill, schema).repartition("portion").mapInArrow(add, schema).collect():
        out[portion] = np.frombuffer(zlib.decompress(packed), np.uint16)
    return out.reshape(-1)

"""Collocations: phrases whose words follow each other more often than their parts would suggest.

Counting goes by length. A run of n words can reach ``min_count`` only if both
runs of n - 1 words in it do, so each pass over the texts counts just the runs
whose parts were frequent. The frequent runs of a pass are handed to the next
one as a bitmap of fixed size: a chance hit costs some counting, and no run is
ever lost. Most pairs of frequent words are still rare, so pairs are first
counted together in buckets, and those in buckets below ``min_count`` are left out.

The frequent runs of all lengths then form one stream of counts, in which every
part of a frequent run occurs as well. In prefix order (sorted by first word,
second word, ...) a run stands right behind its left parts and right before the
runs that extend it to the right. One pass over groups of equal first words
reads both counts off the stream. The same pass in suffix order (last word
first) gives the right parts and the extensions to the left. Both orders are
range partitioned and sorted, so nothing is looked up in a hash table.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.store import materialize
from .text import ASCII_LOWER, mix, rows_of, run_hashes

LONGEST = 4  # words in a phrase
SLICE = 1 << 20  # bytes of text counted at once
BITMAP_BITS = 26  # the bitmap of frequent runs has 2^26 bits, 8 MB
BUCKET_BITS = 24  # pairs are counted in 2^24 buckets of one byte
PORTION = 1 << 16  # buckets sent together
UNKNOWN = "und"

PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
TRANSLATION = ASCII_LOWER.translate(bytes.maketrans(PIECE_ENDS + b"\t", b"\n" * len(PIECE_ENDS) + b" "))

COUNTS = "lang string, phrase string, place long, count long"


def _slices(texts: list[bytes | None]) -> Iterator[bytes]:
    """The texts' pieces, one a line with single blanks, in portions of about SLICE bytes that end with a piece."""
    held, size = [], 0
    for text in texts:
        data = (text or b"").translate(TRANSLATION)
        at = 0
        while at < len(data):
            cut = data.find(b"\n", at + SLICE)
            held.append(data[at : cut if cut >= 0 else len(data)])
            at += len(held[-1]) + 1
            size += len(held[-1])
            if size >= SLICE:
                yield re.sub(b"  +", b" ", b"\n".join(held))
                held, size = [], 0
    yield re.sub(b"  +", b" ", b"\n".join(held))


def _marked(hashes: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    """Whether each hash's place in ``bitmap`` is set; the place is given by the leading bits."""
    place = hashes >> np.uint64(64 - (len(bitmap) * 8 - 1).bit_length())
    return (bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _runs(data: bytes, n: int, seed: int, frequent: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, start, end) of every run of ``n`` words within a piece, with frequent parts only if ``n`` > 1."""
    codes = np.frombuffer(data, np.uint8)
    gap = (codes == 32) | (codes == 10)
    edges = np.flatnonzero(np.diff(gap, prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    if len(starts) < n:
        return np.empty(0, np.uint64), starts[:0], ends[:0]
    words = run_hashes(codes, starts, ends)
    hashes = mix(words ^ np.uint64(seed))

    def one_longer(hashes: np.ndarray, size: int) -> np.ndarray:
        return mix(hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[size:])

    for size in range(1, n - 1):
        hashes = one_longer(hashes, size)
    piece = np.cumsum(codes == 10, dtype=np.int32)[starts]
    fits = piece[: len(starts) - n + 1] == piece[n - 1 :]
    if n > 1:
        common = _marked(hashes, frequent)
        fits &= common[:-1] & common[1:]
        hashes = one_longer(hashes, n - 1)
    return hashes[fits], starts[: len(fits)][fits], ends[n - 1 :][fits]


def _by_lang(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
    texts: dict[str, list] = {}
    for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
        texts.setdefault(lang, []).append(text)
    for lang, own in texts.items():
        for data in _slices(own):
            yield lang, data


def _count(n: int, frequent: np.ndarray | None, likely: np.ndarray | None) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, data in (pair for batch in batches for pair in _by_lang(batch)):
            hashes, starts, ends = _runs(data, n, zlib.crc32(lang.encode()), frequent)
            if likely is not None:
                stay = _marked(hashes, likely)
                hashes, starts, ends = hashes[stay], starts[stay], ends[stay]
            hashes, first, counts = np.unique(hashes, return_index=True, return_counts=True)
            phrases = [data[s:e] for s, e in zip(starts[first].tolist(), ends[first].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([lang]).take(pa.array(np.zeros(len(first), np.int64))),
                    pa.array(phrases, pa.binary()).cast(pa.string()),
                    pa.array((hashes >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)),
                    pa.array(counts),
                ],
                names=["lang", "phrase", "place", "count"],
            )

    return count


def _likely_pairs(texts: DataFrame, frequent: np.ndarray, min_count: int) -> np.ndarray:
    """A bitmap of the buckets that hold at least ``min_count`` pairs of frequent words; counts stop at 255."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets = np.zeros(1 << BUCKET_BITS, np.uint8)
        for lang, data in (pair for batch in batches for pair in _by_lang(batch)):
            hashes, _, _ = _runs(data, 2, zlib.crc32(lang.encode()), frequent)
            own, counts = np.unique(hashes >> np.uint64(64 - BUCKET_BITS), return_counts=True)
            buckets[own] = np.minimum(buckets[own] + counts, 255)
        portions = buckets.reshape(-1, PORTION)
        used = np.flatnonzero(portions.any(axis=1))
        packed = [zlib.compress(portions[i].tobytes(), 1) for i in used]
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(packed, pa.binary())], names=["portion", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for portion, packed in rows_of(batches, "portion", "counts"):
            counts = np.frombuffer(zlib.decompress(packed), np.uint8)
            totals[portion] = np.minimum(totals.get(portion, np.uint16(0)) + counts.astype(np.uint16), 255)
        bits = [np.packbits(t >= min(min_count, 255), bitorder="little").tobytes() for t in totals.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int64()), pa.array(bits, pa.binary())], names=["portion", "bits"])

    filled = texts.mapInArrow(fill, "portion long, counts binary").repartition("portion")
    out = np.zeros(((1 << BUCKET_BITS) // PORTION, PORTION // 8), np.uint8)
    for portion, bits in filled.mapInArrow(add, "portion long, bits binary").collect():
        out[portion] = np.frombuffer(bits, np.uint8)
    return out.reshape(-1)


def _bitmap(runs: DataFrame) -> np.ndarray:
    """The places of ``runs`` as a packed bitmap."""
    place = F.col("place") + 1  # Spark numbers the bits of a bitmap from 1
    parts = runs.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    out = np.zeros(1 << (BITMAP_BITS - 3), np.uint8)
    for part, bits in parts.collect():
        out[(part - 1) * len(bits) :][: len(bits)] = np.frombuffer(bits, np.uint8)
    return out


def _with_parts(runs: DataFrame, words: str, parts: str, longer: str) -> DataFrame:
    """Adds two columns to each run: the counts of its shorter beginnings, by length, and of its commonest longer form.

    ``words`` holds the run's words in the order that counts as its beginning.
    """
    keys = [F.get(words, F.lit(i)) for i in range(LONGEST)]
    ordered = runs.withColumns({f"w{i}": key for i, key in enumerate(keys)})
    ordered = ordered.repartitionByRange("lang", "w0").sortWithinPartitions("lang", *[f"w{i}" for i in range(LONGEST)])
    own, more = [], F.lit(None).cast("long")
    for size in range(1, LONGEST):
        group = Window.partitionBy("lang", *[f"w{i}" for i in range(size)])
        ordered = ordered.withColumns(
            {
                f"own{size}": F.max(F.when(F.col("size") == size, F.col("f"))).over(group),
                f"more{size}": F.max(F.when(F.col("size") == size + 1, F.col("f"))).over(group),
            }
        )
        own.append(F.col(f"own{size}"))
        more = F.when(F.col("size") == size, F.col(f"more{size}")).otherwise(more)
    return ordered.select(*runs.columns, F.array(*own).alias(parts), more.alias(longer))


def mine_collocations(
    documents: DataFrame,
    text_column: str = "text",
    lang_column: str = "lang",
    min_count: int = 30,
    contained_percent: int = 80,
    top: int = 2000,
) -> DataFrame:
    """The ``top`` phrases of two to four words of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts at the cut with the
    lowest score, ``n`` all words of the language. The score is
    2,000,000 a / (l + r), rounded down. Letters A-Z are lower-cased, and no
    phrase reaches across punctuation or a line end. A phrase is left out when
    a longer one that contains it is at least ``contained_percent`` percent as
    frequent. Ties go to the more frequent phrase, then to the first by bytes.

    Null texts are empty, a null language counts as ``und``, repeated rows count
    as often as they occur, and other columns are ignored. An empty table gives
    an empty result.
    """
    texts = documents.select(
        F.coalesce(F.col(lang_column).cast("string"), F.lit(UNKNOWN)).alias("lang"), F.col(text_column).cast("binary").alias("text")
    )
    levels, frequent = [], None
    for size in range(1, LONGEST + 1):
        likely = _likely_pairs(texts, frequent, min_count) if size == 2 else None
        counted = texts.mapInArrow(_count(size, frequent, likely), COUNTS)
        counted = counted.groupBy("lang", "phrase").agg(F.sum("count").alias("f"), F.min("place").alias("place"))
        if size == 1:
            words = materialize(counted, "words")
            counted = words
        level = counted.filter(F.col("f") >= min_count)
        level = materialize(level.withColumn("size", F.lit(size)), f"runs-of-{size}")
        levels.append(level)
        if size < LONGEST:
            frequent = _bitmap(level)

    runs = reduce(DataFrame.unionByName, levels).select("lang", "phrase", "size", "f", F.split("phrase", " ").alias("words"))
    runs = _with_parts(runs, "words", "left", "longer_right")
    runs = _with_parts(runs.withColumn("backwards", F.reverse("words")), "backwards", "right", "longer_left")

    exact = "decimal(38,0)"

    def cut(k: int) -> Column:
        left, right = F.get("left", F.lit(k - 1)), F.get("right", F.col("size") - k - 1)
        score = F.floor(F.lit(2_000_000).cast("decimal(7,0)") * F.col("f").cast("decimal(19,0)") / (left.cast("decimal(19,0)") + right))
        return F.when(F.col("size") > k, F.struct(score.alias("score"), F.lit(k).alias("k"), left.alias("l"), right.alias("r")))

    lowest = F.array_min(F.array(*[cut(k) for k in range(1, LONGEST)]))
    contained = F.greatest("longer_left", "longer_right").cast(exact) * 100 >= F.col("f").cast(exact) * contained_percent
    phrases = runs.filter("size > 1").filter(~F.coalesce(contained, F.lit(False))).withColumn("cut", lowest)
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("f"), "phrase")
    ranked = phrases.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    return ranked.join(totals, "lang").select(
        "lang",
        F.col("rank").cast("long").alias("rank"),
        "phrase",
        F.col("f").alias("a"),
        F.col("cut.l").alias("l"),
        F.col("cut.r").alias("r"),
        "n",
        F.col("cut.score").cast("long").alias("score"),
    )

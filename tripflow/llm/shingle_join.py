"""Documents joined on the Jaccard similarity of their word shingles, exactly, by rare-first prefixes.

1. A text's shingles are put in one order for the whole corpus, rare ones first.
   Two sets that are similar enough share a shingle within their prefixes, the
   first fifth or so of each. Equal sets are one node from here on.
2. Nodes meet in the shingles of their prefixes. Each node is first compared
   with one other that it meets, the one with the fewest rare shingles of its
   own. A large group of near copies thus joins up around one text.
3. Pairs across the groups found so far are then looked for in full. For each
   shingle, nodes of the same group, size and position form a class, and classes
   are paired first: sizes must be close enough (length filter), and enough
   shingles must be left from where the two meet (positional filter). Only the
   members of classes that pass are paired, and a pair whose shingles fall too
   differently into 64 parts is dropped (suffix filter).
4. Each remaining pair is verified once on its full sets.

Every link between two groups is found. Links within a group that is already
connected are not, since they change nothing.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.store import discard, freed_shuffles, materialize
from .buckets import bucket_counts, bucket_of
from .components import connected_components
from .text import canonical_bytes, rows_of, shingle_hashes

PARTS = 64
MEMBERS = 500  # texts compared with one other text in a task
NODE_BITS = 56
CLASS = ("root", "n", "at")  # what the members of a class have in common, besides the shingle

SIGNED = "id long, row_no long, text_hash long, n long, set_key binary, parts binary, prefix array<long>"


def _hashes(text: str | None, size: int) -> np.ndarray:
    return np.unique(shingle_hashes(canonical_bytes(text), size))


def _sign(size: int, percent: int, rarity: np.ndarray):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, keys, parts, prefixes = [], [], [], []
            for text in batch.column("text"):
                hashes = _hashes(text.as_py(), size)
                n = len(hashes)
                order = np.lexsort((hashes, rarity[bucket_of(hashes)]))
                counts.append(n)
                keys.append(hashlib.blake2b(hashes.tobytes(), digest_size=16).digest())
                shares = np.bincount((hashes & np.uint64(PARTS - 1)).astype(np.int64), minlength=PARTS)
                parts.append(shares.astype("<u4").tobytes())
                prefixes.append(hashes[order[: n - (percent * n + 99) // 100 + 1]].view(np.int64) if n else None)
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c) for c in ("id", "row_no", "text_hash")),
                    pa.array(counts, pa.int64()),
                    pa.array(keys, pa.binary()),
                    pa.array(parts, pa.binary()),
                    pa.array(prefixes, pa.list_(pa.int64())),
                ],
                names=["id", "row_no", "text_hash", "n", "set_key", "parts", "prefix"],
            )

    return sign


def _alike(percent: int):
    """Drops pairs whose sets cannot share enough, judged by how many shingles each has in every part."""

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (
                np.frombuffer(b"".join(batch.column(c).to_pylist()), "<u4").reshape(-1, PARTS).astype(np.int64)
                for c in ("parts_a", "parts_b")
            )
            most = np.minimum(left, right).sum(axis=1)
            stay = 100 * most >= percent * (left.sum(axis=1) + right.sum(axis=1) - most)
            yield batch.select(["a", "b"]).filter(pa.array(stay))

    return alike


def _verify(size: int, percent: int):
    """Compares the texts that follow a base text (the row without ``b``) with it."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = np.empty(0, np.uint64)
        for batch in batches:
            links = []
            for a, b, text in rows_of([batch], "a", "b", "text"):
                own = _hashes(text, size)
                if b is None:
                    base = own
                    continue
                shared = len(np.intersect1d(base, own, assume_unique=True))
                if 100 * shared >= percent * (len(base) + len(own) - shared):
                    links.append((a, b))
            columns = zip(*links, strict=True) if links else ([], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["a", "b"])

    return verify


def close_sizes(x: Column, y: Column, percent: int) -> Column:
    return F.least(x, y) * 100 >= F.greatest(x, y) * percent


def meeting_classes(entries: DataFrame, percent: int) -> DataFrame:
    """Pairs of classes, of different groups, whose members may be similar enough.

    ``entries`` holds the shingles in the prefix of each node: ``shingle``, ``node``,
    ``n`` (the node's number of shingles), ``at`` (the shingle's position in the common
    order, or more if fewer of those behind it can be shared) and ``root`` (the group).
    A class has all but the node in common. Returns the shingle and, for the smaller
    set (``_s``) and the greater one (``_g``), the rest and ``some`` member of the class.
    """
    # Sizes fall into bins a little wider than the threshold, so sets of close sizes are in the same bin or in neighbours.
    bin_of = F.floor(F.log("n") / (math.log(100 / percent) + 0.001))
    classes = entries.groupBy("shingle", *CLASS).agg(F.min("node").alias("some")).withColumn("bin", bin_of)
    # The smaller set of a pair has to share more of itself, so it meets the other earlier.
    smaller = classes.filter((100 + percent) * (F.col("n") - F.col("at")) >= 2 * percent * F.col("n"))
    smaller = smaller.withColumn("bin", F.explode(F.array("bin", F.col("bin") + 1))).alias("s")
    left = F.least(F.col("s.n") - F.col("s.at"), F.col("g.n") - F.col("g.at"))
    fits = (
        (F.col("s.shingle") == F.col("g.shingle"))
        & (F.col("s.bin") == F.col("g.bin"))
        & (F.col("s.root") != F.col("g.root"))
        & ((F.col("s.n") < F.col("g.n")) | ((F.col("s.n") == F.col("g.n")) & (F.col("s.root") < F.col("g.root"))))
        & close_sizes(F.col("s.n"), F.col("g.n"), percent)
        & (left * (100 + percent) >= percent * (F.col("s.n") + F.col("g.n")))
    )
    return smaller.join(classes.alias("g"), fits).select(
        "s.shingle", *[F.col(f"{side}.{k}").alias(f"{k}_{side}") for side in "sg" for k in (*CLASS, "some")]
    )


def pairs_across(entries: DataFrame, percent: int) -> DataFrame:
    """All pairs ``(a, b)`` of nodes of different groups that may be similar enough, each once; see ``meeting_classes``."""
    across = entries.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low <> high")
    entries = materialize(entries.join(across.select("shingle"), "shingle"), "open-shingles")
    pairs = meeting_classes(entries, percent)
    for side, name in (("s", "a"), ("g", "b")):
        keys = ["shingle", *[f"{k}_{side}" for k in CLASS]]
        pairs = pairs.join(entries.select("shingle", *CLASS, "node").toDF(*keys, name), keys)
    return pairs.select("a", "b").distinct()


def similarity_classes(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_size: int = 5, percent: int = 80
) -> DataFrame:
    """The similarity class of every document: ``id_column``, ``n_shingles`` and ``component_id``, one row per input row.

    Two documents are linked when they share at least ``percent`` percent of the
    shingles that either has; a class holds all that links can reach and is named
    by its smallest id. A text of fewer words than ``shingle_size`` is one shingle;
    null and blank texts have none and are alone. Repeated rows are copies like any
    others, a null id sorts last, and other columns are ignored. An empty table
    gives an empty result.
    """
    with freed_shuffles(documents.sparkSession):
        return _classes(documents, id_column, text_column, shingle_size, percent)


def _classes(documents: DataFrame, id_column: str, text_column: str, shingle_size: int, percent: int) -> DataFrame:
    source = documents.select(
        F.col(id_column).cast("long").alias("id"),
        F.xxhash64(F.col(text_column)).alias("text_hash"),
        F.col(text_column).cast("string").alias("text"),
    )

    def hashes_of(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        yield np.concatenate([np.empty(0, np.uint64), *(_hashes(t.as_py(), shingle_size) for t in batch.column("text"))])

    counts = bucket_counts(source.select("text"), hashes_of)
    rarity = np.round(8 * np.log2(np.maximum(counts, 1))).astype(np.uint8)
    signed = source.withColumn("row_no", F.monotonically_increasing_id()).mapInArrow(_sign(shingle_size, percent, rarity), SIGNED)
    signed = materialize(signed, "shingle-prefixes")
    nodes = signed.filter("n > 0").groupBy("set_key").agg(F.min("row_no").alias("node"))
    distinct = signed.join(nodes.select(F.col("node").alias("row_no")), "row_no").withColumnRenamed("row_no", "node")

    entries = distinct.select("node", "n", F.posexplode("prefix").alias("at", "shingle"))
    # One number orders entries by position, then by node.
    packed = F.shiftleft(F.least("at", F.lit(127)).cast("long"), NODE_BITS).bitwiseOR(F.col("node"))
    met = entries.groupBy("shingle").agg(F.min(packed).alias("first"), F.count("*").alias("holders")).filter("holders > 1")
    entries = materialize(entries.join(met.drop("holders"), "shingle"), "shared-shingles")

    sizes = signed.select(F.col("row_no").alias("node"), "n")
    texts = signed.select(F.col("row_no").alias("node"), "id", "text_hash")
    parts = signed.select(F.col("row_no").alias("node"), "parts")

    def linked(pairs: DataFrame) -> DataFrame:
        """The pairs that are links."""
        both = pairs.join(parts.toDF("a", "parts_a"), "a").join(parts.toDF("b", "parts_b"), "b")
        likely = materialize(both.mapInArrow(_alike(percent), "a long, b long"), "likely-pairs")
        shares = likely.groupBy("a").agg(F.ceil(F.count("*") / MEMBERS).alias("shares"))
        others = likely.join(shares, "a").select("a", F.pmod(F.xxhash64("b"), "shares").alias("share"), "b", F.col("b").alias("node"))
        bases = shares.select("a", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)).alias("share"))
        wanted = others.unionByName(bases.select("a", "share", F.lit(None).cast("long").alias("b"), F.col("a").alias("node")))
        wanted = wanted.join(texts, "node").alias("w")
        same = F.col("w.id").eqNullSafe(F.col("s.id")) & (F.col("w.text_hash") == F.col("s.text_hash"))
        rows = source.alias("s").join(wanted, same).select("a", "share", "b", "text")
        rows = rows.repartition("a", "share").sortWithinPartitions("a", "share", F.asc_nulls_first("b"))
        links = materialize(rows.select("a", "b", "text").mapInArrow(_verify(shingle_size, percent), "a long, b long").distinct(), "links")
        discard(likely)
        return links

    first = F.min("first").bitwiseAND(F.lit((1 << NODE_BITS) - 1)).alias("a")
    node_of_first = F.col("first").bitwiseAND(F.lit((1 << NODE_BITS) - 1))
    stars = entries.filter(node_of_first != F.col("node")).groupBy("node", "n").agg(first).join(sizes.toDF("a", "n_a"), "a")
    stars = stars.filter(close_sizes(F.col("n"), F.col("n_a"), percent)).select("a", F.col("node").alias("b"))
    links = linked(stars)
    roots = materialize(connected_components(links), "roots")

    grouped = entries.join(roots, "node", "left").select("shingle", "node", "n", "at", F.coalesce("root", "node").alias("root"))
    links = linked(pairs_across(grouped, percent))
    discard(entries)
    roots = materialize(connected_components(roots.toDF("a", "b").unionByName(links)), "roots")

    rows = signed.select("id", "row_no", "n", "set_key").join(nodes, "set_key", "left").join(roots, "node", "left")
    rows = materialize(rows.select("id", "n", F.coalesce("root", "node", "row_no").alias("class")), "classes")
    discard(signed)
    named = rows.groupBy("class").agg(F.min("id").alias("component_id"))
    return rows.join(named, "class").select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), "component_id")

"""Near-duplicate groups of documents by MinHash, with sequential Bayesian verification.

Two documents are linked when the Jaccard similarity of their sets of word
shingles reaches the threshold; groups are the connected components of links.

1. One pass hashes each text's shingles into a MinHash signature. Documents
   with equal sets are one node from here on, so a text copied into a third of
   all rows costs no more than one document.
2. Signatures are cut into bands; nodes that share a band are candidates. With
   40 bands of 5 rows a pair at similarity 0.75 shares none with probability
   2e-5, and at 0.8 with 1e-7.
3. Each member of a band is first paired with one representative, the one it shares
   most bands with. Members of bands that then hold more than one group are looked up
   by their rarest shingles: two texts can only be linked if they meet in one so early
   that the rest suffices. Each group first tries its most promising pairs, and what is
   still apart is compared in full. Texts that belong to a large group are
   so not compared with each of its members, and no candidate link is lost.
4. A pair's signatures are compared batch by batch. After each batch the
   posterior of its similarity decides: when the chance of reaching the
   threshold is below ``miss``, the pair is dropped. Survivors are confirmed on
   the full shingle sets of both texts.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.store import materialize
from .components import connected_components
from .shingle_join import close_sizes, meeting_classes, pairs_across
from .text import canonical_bytes, free_name, mix, rows_of, shingle_hashes

BANDS, ROWS = 40, 5
BATCH = 40  # signature values compared between two looks at the posterior
REPRESENTATIVES = 4  # orders in which a band's first representative is chosen

_FACTORS = np.random.default_rng(7).integers(0, 2**31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = np.random.default_rng(8).integers(0, 2**32, BANDS * ROWS, dtype=np.uint32)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The least value of each of BANDS * ROWS hash functions over a set of 64-bit hashes."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    low = np.full(len(_FACTORS), 2**32 - 1, dtype=np.uint32)
    for at in range(0, len(short), 2048):
        block = _FACTORS[:, None] * short[None, at : at + 2048]
        block += _OFFSETS[:, None]
        np.minimum(low, block.min(axis=1), out=low)
    return low


def band_keys(low: np.ndarray) -> np.ndarray:
    """One 64-bit key per band; keys of different bands never meet on purpose."""
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in low.reshape(BANDS, ROWS).T:
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + column)
    return key.view(np.int64)


def _sign(shingle_size: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, keys, marks, bands = [], [], [], []
            for text in batch.column("text"):
                hashes = np.unique(shingle_hashes(canonical_bytes(text.as_py()), shingle_size))
                counts.append(len(hashes))
                keys.append(hashlib.blake2b(hashes.tobytes(), digest_size=16).digest())
                low = signature(hashes) if len(hashes) else None
                marks.append(None if low is None else low.astype(np.uint8).tobytes())
                bands.append(None if low is None else band_keys(low))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    batch.column("row_no"),
                    batch.column("text_hash"),
                    pa.array(counts, pa.int64()),
                    pa.array(keys, pa.binary()),
                    pa.array(marks, pa.binary()),
                    pa.array(bands, pa.list_(pa.int64())),
                ],
                names=["id", "row_no", "text_hash", "n_shingles", "set_key", "marks", "bands"],
            )

    return sign


def least_matches(threshold: float, miss: float, size: int = BANDS * ROWS, batch: int = BATCH) -> list[int]:
    """Matches needed after each batch for the pair to stay.

    With a uniform prior, the similarity after m matches in n values has a
    Beta(m + 1, n - m + 1) posterior, whose tail above the threshold equals the
    binomial probability of at most m successes in n + 1 trials at the threshold.
    """
    needed = []
    for n in range(batch, size + 1, batch):
        tail, m = 0.0, -1
        while tail < miss:
            m += 1
            tail += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        needed.append(m)
    return needed


def _prune(needed: list[int]):
    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.arange(batch.num_rows)
            # Joined rather than viewed in place: a batch may be a slice of a larger buffer.
            left, right = (
                np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(len(rows), -1)
                for c in ("marks_a", "marks_b")
            )
            matches = np.zeros(len(rows), dtype=np.int64)
            for i, least in enumerate(needed):
                part = slice(i * BATCH, (i + 1) * BATCH)
                matches = matches + (left[rows, part] == right[rows, part]).sum(axis=1)
                stay = matches >= least
                rows, matches = rows[stay], matches[stay]
            yield batch.select(["a", "b"]).take(pa.array(rows))

    return prune


def _confirm(shingle_size: int, percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, last_set = None, None
        for batch in batches:
            a, b = [], []
            for x, y, text_x, text_y in rows_of([batch], "a", "b", "text_a", "text_b"):
                if x != last:
                    last, last_set = x, np.unique(shingle_hashes(canonical_bytes(text_x), shingle_size))
                other = np.unique(shingle_hashes(canonical_bytes(text_y), shingle_size))
                shared = len(np.intersect1d(last_set, other, assume_unique=True))
                if 100 * shared >= percent * (len(last_set) + len(other) - shared):
                    a.append(x)
                    b.append(y)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return confirm


def _shingles(shingle_size: int):
    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node, text in rows_of(batches, "node", "text"):
            hashes = np.unique(shingle_hashes(canonical_bytes(text), shingle_size)).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(hashes), node)), pa.array(hashes)], names=["node", "shingle"])

    return shingles


def near_duplicate_groups(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_size: int = 5,
    percent: int = 75,
    miss: float = 1e-6,
) -> DataFrame:
    """The group of every document: one row per input row.

    Returns ``id_column``, ``text_hash`` (64-bit hash of the text), ``n_shingles``,
    ``component_id`` (smallest id of the group) and ``kept``, true for exactly one
    row of each group, one with the smallest id. A text of fewer words than
    ``shingle_size`` is one shingle; null and blank texts have none and are alone
    in their group. Repeated rows are copies like any others. A null id sorts
    after every other id. Other columns are ignored. An empty table gives an empty result.
    """
    source = documents.select(
        F.col(id_column).cast("long").alias("id"),
        F.xxhash64(F.col(text_column)).alias("text_hash"),
        F.col(text_column).cast("string").alias("text"),
    )
    signed = materialize(
        source.withColumn("row_no", F.monotonically_increasing_id()).mapInArrow(
            _sign(shingle_size),
            "id long, row_no long, text_hash long, n_shingles long, set_key binary, marks binary, bands array<long>",
        ),
        "signatures",
    )
    # Equal shingle sets are one node, named by one of their rows.
    nodes = signed.filter("n_shingles > 0").groupBy("set_key").agg(F.min("row_no").alias("node"))
    distinct = materialize(
        signed.join(nodes.select(F.col("node").alias("row_no")), "row_no").withColumnRenamed("row_no", "node"), "nodes"
    )
    members = distinct.select(F.explode("bands").alias("band"), "node", "n_shingles")
    order = F.pmod("band", F.lit(REPRESENTATIVES))
    shared = (
        members.groupBy("band")
        .agg(F.count("*").alias("size"), F.min(F.struct(F.xxhash64("node", order), "node")).alias("first"))
        .filter("size > 1")
        .select("band", F.col("first.node").alias("representative"))
    )
    members = materialize(members.join(shared, "band"), "bands")

    marks = distinct.select("node", "marks")
    texts_of = distinct.select("node", "id", "text_hash")

    def with_text(chosen: DataFrame) -> DataFrame:
        wanted = chosen.join(texts_of, "node")
        same = F.col("w.id").eqNullSafe(F.col("s.id")) & (F.col("w.text_hash") == F.col("s.text_hash"))
        return source.alias("s").join(wanted.alias("w"), same).select("node", "text")

    def linked(pairs: DataFrame) -> DataFrame:
        signed_pairs = pairs.join(marks.toDF("a", "marks_a"), "a").join(marks.toDF("b", "marks_b"), "b")
        needed = least_matches(percent / 100, miss)
        likely = materialize(signed_pairs.mapInArrow(_prune(needed), "a long, b long"), "likely")
        texts = with_text(likely.select("a").unionByName(likely.select(F.col("b").alias("a"))).distinct().toDF("node"))
        both = likely.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
        return both.mapInArrow(_confirm(shingle_size, percent), "a long, b long").distinct()

    sizes = distinct.select("node", "n_shingles")
    stars = members.filter("node <> representative").groupBy("node", "n_shingles", "representative").agg(F.count("*").alias("bands"))
    stars = stars.join(sizes.toDF("representative", "n"), "representative").filter(close_sizes(F.col("n_shingles"), F.col("n"), percent))
    closest = F.max(F.struct("bands", "representative"))["representative"]
    stars = stars.groupBy("node").agg(closest.alias("a")).select("a", F.col("node").alias("b"))
    links = materialize(linked(stars), "links")
    roots = materialize(connected_components(links), "roots")

    def open_bands(roots: DataFrame) -> DataFrame:
        """Members of the bands that hold several components, with their component."""
        labelled = members.join(roots, "node", "left").select(
            "band", "node", "n_shingles", F.coalesce("root", "node").alias("root")
        )
        split = labelled.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low <> high")
        return materialize(labelled.join(split.select("band"), "band"), "open-bands")

    open_nodes = materialize(open_bands(roots).select("node", "root", "n_shingles").distinct(), "open-nodes")
    shingles = with_text(open_nodes.select("node")).mapInArrow(_shingles(shingle_size), "node long, shingle long")
    shingles = shingles.join(open_nodes, "node")
    holders = shingles.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("holders"))
    across = holders.filter("low <> high").select("shingle", "holders")
    # From the rarest shingle to the most frequent: when two texts first meet in one, they share at most what is left from there.
    left = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("holders"), F.desc("shingle")))
    heads = shingles.join(across, "shingle").select("node", "root", "n_shingles", "shingle", left.alias("left"))
    heads = materialize(heads.filter(100 * F.col("left") >= percent * F.col("n_shingles")), "rare-shingles")
    entries = heads.select("shingle", "node", F.col("n_shingles").alias("n"), (F.col("n_shingles") - F.col("left")).alias("at"))
    def merged(links: DataFrame) -> DataFrame:
        return materialize(connected_components(roots.toDF("a", "b").unionByName(links)), "roots")

    def regrouped() -> DataFrame:
        return entries.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))

    def most_promising(met: DataFrame) -> DataFrame:
        """One pair for each group: of those it could form, the one with the fewest shingles of their own before they meet."""
        drawn = met.groupBy("root").agg(F.min(F.struct("own", F.xxhash64("a", "b"), "a", "b")).alias("pair"))
        return drawn.select("pair.a", "pair.b").distinct()

    # First, every node meets one other in each of its shingles: the first node of another group.
    own = F.floor(100 * F.col("at") / F.col("n"))
    grouped = regrouped().withColumn("own", own)
    entry = F.min(F.struct("own", "node", "root", "n", "at"))
    met = grouped.join(grouped.groupBy("shingle").agg(entry.alias("first")), "shingle")
    elsewhere = F.col("root") != F.col("first.root")
    second = met.filter(elsewhere).groupBy("shingle").agg(entry.alias("second"))
    met = met.join(second, "shingle").withColumn("other", F.when(elsewhere, F.col("first")).otherwise(F.col("second")))
    left = F.least(F.col("n") - F.col("at"), F.col("other.n") - F.col("other.at"))
    met = met.filter(close_sizes(F.col("n"), F.col("other.n"), percent))
    met = met.filter(left * (100 + percent) >= percent * (F.col("n") + F.col("other.n")))
    met = met.select("root", (F.col("own") + F.col("other.own")).alias("own"), F.col("other.node").alias("a"), F.col("node").alias("b"))
    roots = merged(linked(most_promising(met)))

    # Then each group that is still apart tries one member of every class it meets.
    own = F.floor(100 * (F.col("at_s") + F.col("at_g")) / (F.col("n_s") + F.col("n_g"))).alias("own")
    met = meeting_classes(regrouped(), percent).select(
        F.explode(F.array("root_s", "root_g")).alias("root"), own, F.col("some_s").alias("a"), F.col("some_g").alias("b")
    )
    roots = merged(linked(most_promising(met)))
    roots = merged(linked(pairs_across(regrouped(), percent)))

    grouped = (
        signed.select("id", "row_no", "text_hash", "n_shingles", "set_key")
        .join(nodes, "set_key", "left")
        .join(roots, "node", "left")
        .withColumn("group", F.coalesce("root", "node", "row_no"))
        .select("id", "row_no", "text_hash", "n_shingles", "group")
    )
    grouped = materialize(grouped, "groups")
    best = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row_no")).alias("best")
    out = grouped.join(grouped.groupBy("group").agg(best), "group")
    return out.select(
        F.col("id").alias(id_column),
        "text_hash",
        "n_shingles",
        F.col("best.id").alias("component_id"),
        (F.col("row_no") == F.col("best.row_no")).alias("kept"),
    )


def drop_near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``documents`` with one row of each near-duplicate group, all columns as they are."""
    groups = near_duplicate_groups(documents, id_column, text_column)
    key, hashed, turn = (free_name(documents, n) for n in ("kept_id", "kept_hash", "kept_turn"))
    kept = groups.filter("kept").select(F.col(id_column).alias(key), F.col("text_hash").alias(hashed))
    rows = documents.withColumn(turn, F.xxhash64(text_column))
    same = rows[id_column].cast("long").eqNullSafe(kept[key]) & (rows[turn] == kept[hashed])
    rows = rows.join(kept, same).drop(turn)
    # A row repeated with the same id and text has one kept entry but several matches.
    first = F.row_number().over(Window.partitionBy(key, hashed).orderBy(key))
    return rows.withColumn(turn, first).filter(F.col(turn) == 1).select(*documents.columns)

"""Language-model scores from a probabilistic suffix tree over the corpus.

A text is read as its lower-cased words and an end mark. The tree keeps
contexts of up to ``DEPTH`` preceding words: one is retained when the words
that follow it differ from those that follow its next shorter suffix by more
than chance explains. A word is scored by the longest retained suffix of what
precedes it. What a state has not seen often enough is left to the next
shorter suffix, rescaled so that all chances still sum to one; without any
context, each word has its count plus one.

Every run of up to DEPTH + 1 words seen ``LEAST_COUNT`` times takes part, so the
tree grows with the corpus. It is a table: the log chance of a text is a sum of
one weight per run of words in it, and the runs of the texts meet their weights
by code. Runs are dealt into buckets by code and travel as packed arrays, one row
per bucket, so neither counting nor scoring handles a row per run. Tasks hold only
two things of bounded size: the weights of the most frequent runs, which would
crowd the buckets, and a sieve that leaves out most runs without a weight. Neither
changes a score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.store import discard, freed_shuffles, materialize
from .text import canonical_bytes, rows_of, shingle_hashes

DEPTH = 2
LEAST_COUNT = 2  # times a run of words must occur to be told from chance
DISCOUNT = 0.5  # taken off each successor's count for those not stored
HELD_SHARE = 5e-7  # runs with this share of all words are held by every task: (DEPTH + 1) / HELD_SHARE at most
CHUNK_BYTES = 2_000_000
TALLY_SIZE = 2_000_000  # distinct runs a task counts before passing them on
DEALT_ROWS = 500_000  # rows packed together
PORTIONS = 3  # the runs of one portion of the texts at a time travel to their weights
SCORING_TASKS = 32  # each sends a sum for every text it meets, so their number does not grow with the corpus
SIEVE_BITS = 27
BUCKET_BITS = 10
PREFIX_BITS = 20

END = 0x1F3D5B79A2C4E6F1  # code of the end of a text, and of what stands before its first word


class Tally:
    """Counts of rows of 64-bit codes, merged as they come in; the first column tells rows apart."""

    def __init__(self) -> None:
        self.parts: list[list[np.ndarray]] = []

    def add(self, columns: list[np.ndarray]) -> None:
        _, at, counts = np.unique(columns[0], return_index=True, return_counts=True)
        self.parts.append([*(c[at] for c in columns), counts])
        if sum(len(p[0]) for p in self.parts[1:]) > TALLY_SIZE:
            self.parts = [self.merged()]

    def merged(self) -> list[np.ndarray]:
        """The columns and, last, the counts; empty when nothing was added."""
        if not self.parts:
            return []
        columns = [np.concatenate(c) for c in zip(*self.parts, strict=True)]
        order = np.argsort(columns[0])
        codes = columns[0][order]
        first = np.flatnonzero(np.concatenate(([len(codes) > 0], codes[1:] != codes[:-1])))
        counts = np.add.reduceat(columns[-1][order], first) if len(first) else columns[-1]
        return [*(c[order[first]] for c in columns[:-1]), counts]


def word_chunks(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The texts in order, in chunks of about CHUNK_BYTES: the hashes of their words, and each text's number of words."""
    lines: list[bytes] = []
    size = 0
    for i, text in enumerate(texts):
        lines.append(canonical_bytes(text))
        size += len(lines[-1])
        if size >= CHUNK_BYTES or i == len(texts) - 1:
            n_words = np.array([x.count(b" ") + 1 if x else 0 for x in lines])
            yield shingle_hashes(b" ".join([x for x in lines if x]), 1).view(np.int64), n_words
            lines, size = [], 0


def _turned(codes: np.ndarray, depth: int) -> np.ndarray:
    """``codes`` with their bits rotated, by another distance for each depth."""
    bits = codes.view(np.uint64)
    return ((bits << np.uint64(11 * depth)) | (bits >> np.uint64(64 - 11 * depth))).view(np.int64)


def runs(words: np.ndarray, n_words: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """By depth, the code of the run of depth + 1 words that ends at each place; and the places' numbers in their texts.

    Each text has an end mark at place 0 and another after its words. A run lies within its text
    where the place is at least its depth.
    """
    sizes = n_words + 2
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    symbols = np.full(len(place), END, dtype=np.int64)
    symbols[(place > 0) & (place <= np.repeat(n_words, sizes))] = words
    by_depth = [symbols]
    for depth in range(1, DEPTH + 1):
        longer = by_depth[-1].copy()
        longer[1:] ^= _turned(by_depth[-1][:-1], depth)
        by_depth.append(longer)
    return by_depth, place


def packed(codes: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row per ``bucket`` of the sorted ``codes``, with the bytes of each column's values there."""
    bucket = codes >> (64 - BUCKET_BITS)
    starts = np.flatnonzero(np.concatenate(([len(codes) > 0], bucket[1:] != bucket[:-1])))
    arrays = [pa.array(bucket[starts], pa.int32())]
    for column in columns.values():
        offsets = (np.append(starts, len(codes)) * column.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(column))]
        arrays.append(pa.Array.from_buffers(pa.binary(), len(starts), buffers))
    return pa.RecordBatch.from_arrays(arrays, names=["bucket", *columns])


def counted(texts: DataFrame, names: list[str], rows_of_chunk: Callable[..., list[np.ndarray]], code_of: Callable[..., np.ndarray], least: int) -> DataFrame:
    """``names`` and ``n``: how often each row that ``rows_of_chunk`` draws from a chunk occurs in column ``text``, if ``least`` times.

    ``rows_of_chunk`` returns the columns called ``names``, and ``code_of`` makes of them a code that tells the rows apart.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = Tally()

        def flush() -> Iterator[pa.RecordBatch]:
            columns = tally.merged()
            tally.parts = []
            if columns:
                yield packed(columns[0], dict(zip([*names, "n"], columns[1:], strict=True)))

        for batch in batches:
            for chunk in word_chunks(batch.column("text").to_pylist()):
                columns = rows_of_chunk(*chunk)
                tally.add([code_of(*columns), *columns])
                if len(tally.parts[0][0]) > TALLY_SIZE:
                    yield from flush()
        yield from flush()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in groupby(rows_of(batches, "bucket", *names, "n"), key=lambda row: row[0]):
            *columns, n = (np.frombuffer(b"".join(parts), np.int64) for parts in list(zip(*rows, strict=True))[1:])
            tally = Tally()
            tally.parts = [[code_of(*columns), *columns, n]]
            found = tally.merged()[1:]
            often = found[-1] >= least
            yield pa.RecordBatch.from_arrays([pa.array(c[often]) for c in found], names=[*names, "n"])

    parts = ", ".join(f"{name} binary" for name in [*names, "n"])
    schema = ", ".join(f"{name} long" for name in [*names, "n"])
    dealt = texts.select("text").mapInArrow(count, f"bucket int, {parts}").repartition("bucket")
    return dealt.sortWithinPartitions("bucket").mapInArrow(merge, schema)


def sieve(codes: DataFrame) -> np.ndarray:
    """A bit for each value of the last SIEVE_BITS bits of column ``code``, set where a code has it."""
    block = F.shiftright(F.col("code").bitwiseAND((1 << SIEVE_BITS) - 1), 6).alias("block")
    found = codes.groupBy(block).agg(F.expr("bit_or(shiftleft(1L, cast(code & 63 as int)))").alias("bits")).toArrow().to_pandas()
    bits = np.zeros(1 << (SIEVE_BITS - 6), dtype=np.int64)
    bits[found["block"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return bits


def passes(bits: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """False only for codes that the sieve was not made from."""
    return (bits[(codes & ((1 << SIEVE_BITS) - 1)) >> 6] >> (codes & 63)) & 1 == 1


def first_places(ordered: np.ndarray) -> np.ndarray:
    """Where in ``ordered`` codes the values with the same first PREFIX_BITS bits begin."""
    return np.searchsorted(ordered, np.arange(-(1 << PREFIX_BITS - 1), 1 << PREFIX_BITS - 1) << (64 - PREFIX_BITS))


def places(ordered: np.ndarray, first: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The place of the first value in ``ordered`` that is not below each code; the last value is the greatest there is."""
    at = first[(codes >> (64 - PREFIX_BITS)) + (1 << PREFIX_BITS - 1)]
    left = np.flatnonzero(ordered[at] < codes)
    while len(left):
        at[left] += 1
        left = left[ordered[at[left]] < codes[left]]
    return at


def _longer_runs(texts: DataFrame, below: DataFrame, depth: int) -> DataFrame:
    """``(context, shorter, n)`` of the runs of depth + 1 words seen LEAST_COUNT times; ``below`` has those one word shorter."""
    bits = texts.sparkSession.sparkContext.broadcast(sieve(below))

    def rows(words: np.ndarray, n_words: np.ndarray) -> list[np.ndarray]:
        # A run is no more frequent than the shorter ones in it.
        by_depth, place = runs(words, n_words)
        frequent = passes(bits.value, by_depth[depth - 1])
        ends = np.flatnonzero((place >= depth) & frequent & np.concatenate(([False], frequent[:-1])))
        return [by_depth[depth - 1][ends - 1], by_depth[depth - 1][ends]]

    return counted(texts, ["context", "shorter"], rows, lambda context, shorter: _turned(context, depth) ^ shorter, LEAST_COUNT)


def dealt(rows: DataFrame) -> DataFrame:
    """The numbers in ``rows`` as packed arrays: a row per ``bucket`` of the codes in the first column, and per DEALT_ROWS rows."""
    names = rows.columns

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[pa.RecordBatch] = []

        def flush() -> pa.RecordBatch:
            columns = {c: np.concatenate([p.column(c).to_numpy(zero_copy_only=False) for p in parts]) for c in names}
            codes = columns[names[0]]
            order = np.argsort(codes)
            return packed(codes[order], {name: column[order] for name, column in columns.items()})

        for batch in batches:
            parts.append(batch)
            if sum(p.num_rows for p in parts) >= DEALT_ROWS:
                yield flush()
                parts.clear()
        if parts:
            yield flush()

    return rows.mapInArrow(deal, ", ".join(["bucket int", *(f"{name} binary" for name in names)]))


def matched(asked: DataFrame, known: DataFrame, combine: Callable[..., dict[str, pa.Array]], schema: str) -> DataFrame:
    """Joins ``asked`` with ``known``, whose codes differ, on their first columns, by buckets of packed arrays.

    ``combine`` gets the columns of the rows of a bucket of ``asked`` that are known, where
    each is found in ``known``, and the columns of ``known``. It returns columns as in ``schema``.
    """
    kinds = [[np.float64 if kind == "double" else np.int64 for _, kind in side.dtypes] for side in (asked, known)]
    asked, known = (side.toDF(*[f"{name}_{i}" for i in range(len(side.columns))]) for side, name in ((asked, "asked"), (known, "known")))
    names = [*asked.columns, *known.columns]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in groupby(rows_of(batches, "bucket", *names), key=lambda row: row[0]):
            rows, found = list(rows), []
            for first, own in ((1, kinds[0]), (1 + len(kinds[0]), kinds[1])):
                held = [row for row in rows if row[first] is not None]
                found.append([np.frombuffer(b"".join([row[first + i] for row in held]), kind) for i, kind in enumerate(own)])
            wanted, there = found
            if len(wanted[0]) and len(there[0]):
                order = np.argsort(there[0])
                there = [column[order] for column in there]
                at = np.minimum(np.searchsorted(there[0], wanted[0]), len(order) - 1)
                same = there[0][at] == wanted[0]
                yield pa.RecordBatch.from_pydict(combine([column[same] for column in wanted], at[same], there))

    both = dealt(asked).unionByName(dealt(known), allowMissingColumns=True)
    return both.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(join, schema)


def _weigh(depth: int) -> Callable[..., dict[str, pa.Array]]:
    """Weighs the successors of each context, and keeps the contexts that tell more than chance explains."""

    def weigh(successors: list[np.ndarray], at: np.ndarray, contexts: list[np.ndarray]) -> dict[str, pa.Array]:
        context, shorter, n, expected, otherwise = successors
        codes, n_context = contexts
        of = n_context[at]
        share, own = n / of, (n - DISCOUNT) / of

        def summed(values: np.ndarray) -> np.ndarray:
            return np.bincount(at, values, len(codes))

        # Likelihood gained over the shorter suffix, all other successors taken together, against a price per successor.
        left, left_expected = (np.maximum(1 - summed(x), 1e-9) for x in (share, expected))
        gain = summed(n * np.log(share / expected)) + n_context * left * np.log(left / left_expected)
        onward = (1 - summed(own)) / np.maximum(1 - summed(otherwise), 1e-9)
        retained = gain > np.bincount(at, minlength=len(codes))
        stored, none = retained[at], np.zeros(np.count_nonzero(retained))
        # A word after a retained context passes through it once; being stored there replaces the shorter suffix's chance.
        weight = np.where(stored, np.log10(own / (onward[at] * otherwise)), 0)
        is_context = np.repeat([False, True], [len(n), len(none)])
        return {
            "code": pa.array(np.concatenate((_turned(context, depth) ^ shorter, codes[retained]))),
            "n": pa.array(np.concatenate((n, n_context[retained]))),
            "share": pa.array(np.concatenate((share, none)), mask=is_context),
            "chance": pa.array(np.concatenate((np.where(stored, own, otherwise), none)), mask=is_context),
            "weight": pa.array(np.concatenate((weight, np.log10(onward[retained]))), mask=np.concatenate((~stored, none > 0))),
        }

    return weigh


def _expect(runs: list[np.ndarray], at: np.ndarray, below: list[np.ndarray]) -> dict[str, pa.Array]:
    """Adds to runs what their next shorter suffixes say of the last word."""
    shorter, context, n = runs
    _, share, chance = below
    columns = {"context": context, "shorter": shorter, "n": n, "expected": share[at], "otherwise": chance[at]}
    return {name: pa.array(column) for name, column in columns.items()}


def grow(texts: DataFrame, words: DataFrame, total: int, scale: int) -> list[DataFrame]:
    """Written tables with ``(code, n, weight)``: what each run of words adds to the log10 chance of a text that holds it, beside its single words.

    ``words`` has the count ``n`` of each ``code``, the end mark's included. Rows without a weight add nothing.
    """
    n = F.col("n")
    below = words.filter(n >= LEAST_COUNT).select("code", "n", (n / total).alias("share"), ((n + 1) / scale).alias("chance"))
    levels = []
    # Each step is written before the next one starts, so that only one step's shuffle files exist at a time.
    for depth in range(1, DEPTH + 1):
        found = materialize(_longer_runs(texts, below, depth).select("shorter", "context", "n"), "runs")
        schema = "context long, shorter long, n long, expected double, otherwise double"
        successors = materialize(matched(found, below.select("code", "share", "chance"), _expect, schema), "successors")
        discard(found)
        level = matched(successors, below.select("code", "n"), _weigh(depth), "code long, n long, share double, chance double, weight double")
        if depth == DEPTH:
            level = level.filter("weight is not null").select("code", "n", "weight")
        levels.append(materialize(level, "weights"))
        discard(successors)
        if depth < DEPTH:
            below = levels[-1].filter("chance is not null").select("code", "n", "share", "chance")
    return levels


def score_texts(documents: DataFrame, training: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Scores every row of ``documents`` with a model of those where ``training`` is true.

    Returns one row per input row: ``id_column``, ``training``, ``n_tokens`` (words
    and the end mark), ``n_known`` (tokens seen in training), ``train_tokens`` (all
    tokens in training), ``word_score`` (log10 chance by single-word counts plus one)
    and ``score`` (log10 chance by the suffix tree). Null and empty texts have only
    their end mark. A null ``training`` counts as false. Repeated rows count and are
    scored each time. Other columns are ignored.
    """
    with freed_shuffles(documents.sparkSession):
        return _scored(documents, training, id_column, text_column)


def _scored(documents: DataFrame, training: Column, id_column: str, text_column: str) -> DataFrame:
    spark = documents.sparkSession
    source = documents.select(
        F.col(id_column).alias("id"),
        F.coalesce(training, F.lit(False)).alias("training"),
        F.col(text_column).cast("string").alias("text"),
    )
    learnt = source.filter("training")
    n_texts = learnt.count()
    ends = spark.range(1).select(F.lit(END).alias("code"), F.lit(n_texts).cast("long").alias("n")).filter("n > 0")
    words = counted(learnt, ["code"], lambda words, _: [words], lambda code: code, 1).unionByName(ends)
    words = materialize(words, "word-counts")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    scale = total + distinct + 1
    single = words.select("code", "n", F.log10(F.col("n") + 1).alias("weight"), F.lit(True).alias("is_word"))
    longer = grow(learnt, words, max(total, 1), scale)
    longer_weights = [level.filter("weight is not null").select("code", "n", "weight", F.lit(False).alias("is_word")) for level in longer]
    weights = reduce(DataFrame.unionByName, [single, *longer_weights])
    often = F.col("n") >= HELD_SHARE * total
    of_word = F.when(F.col("is_word"), F.col("weight")).otherwise(0.0)
    held = weights.filter(often).groupBy("code").agg(F.sum(of_word).alias("by_word"), F.sum("weight").alias("by_tree"), F.sum(F.col("is_word").cast("int")).alias("known"))
    held = held.toArrow().to_pandas().sort_values("code")
    # The last row is for runs that are not held.
    table = np.vstack((held[["by_word", "by_tree", "known"]].to_numpy(float), np.zeros((1, 3))))
    seldom = weights.filter(~often)
    held_codes = np.append(held["code"].to_numpy(np.int64), np.iinfo(np.int64).max)
    model = spark.sparkContext.broadcast((held_codes, first_places(held_codes), table, sieve(seldom.filter("not is_word"))))
    seldom = materialize(dealt(seldom.select(F.col("code").alias("codes"), F.col("weight").alias("weights"), "is_word")), "seldom")
    discard(words, *longer)

    kind = source.schema["id"].dataType.simpleString()
    text_row = f"id {kind}, training boolean, row_no long, n_tokens long, by_word double, by_tree double, known double"
    text_columns = ["id", "training", "row_no", "n_tokens", "by_word", "by_tree", "known"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row per text with what the held runs add up to, and rows per bucket with the other runs and their texts."""
        held_codes, first, table, bits = model.value
        names = [*text_columns, "bucket", "role", "codes", "owners"]
        for batch in batches:
            done = 0
            for words, n_words in word_chunks(batch.column("text").to_pylist()):
                by_depth, place = runs(words, n_words)
                text_no = np.repeat(np.arange(len(n_words), dtype=np.int32), n_words + 2)
                sums, others, owners = np.zeros((3, len(n_words))), [], []
                for depth, codes in enumerate(by_depth):
                    inside = place >= max(depth, 1)
                    codes, owner = codes[inside], text_no[inside]
                    at = places(held_codes, first, codes)
                    is_held = (held_codes[at] == codes) & (at < len(table) - 1)
                    at[~is_held] = len(table) - 1
                    sums += [np.bincount(owner, column[at], len(n_words)) for column in table.T]
                    joined = ~is_held & (passes(bits, codes) if depth else True)
                    others.append(codes[joined])
                    owners.append(owner[joined])
                rows = batch.slice(done, len(n_words))
                done += len(n_words)
                row_no = rows.column("row_no").to_numpy()
                n = len(row_no)
                texts = [rows.column("id"), rows.column("training"), rows.column("row_no"), pa.array(n_words + 1), *map(pa.array, sums)]
                bucket = pa.array(row_no % (1 << BUCKET_BITS) - (1 << BUCKET_BITS - 1), pa.int32())
                empty = [pa.nulls(n, pa.binary())] * 2
                yield pa.RecordBatch.from_arrays([*texts, bucket, pa.array(np.full(n, 2, np.int32)), *empty], names=names)
                others, owners = np.concatenate(others), np.concatenate(owners)
                order = np.argsort(others)
                others, owners = others[order], owners[order].astype(np.min_scalar_type(n))
                dealt = packed(others, {"codes": others, "owners": owners})
                n = dealt.num_rows
                # Row numbers are consecutive within a batch, so the first one and the places of the texts tell them.
                texts = [pa.nulls(n, c.type) for c in texts]
                texts[2] = pa.array(np.full(n, row_no[0]))
                role = pa.array(np.ones(n, np.int32))
                yield pa.RecordBatch.from_arrays([*texts, dealt.column("bucket"), role, dealt.column("codes"), dealt.column("owners")], names=names)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The rows per text as they are, and further rows with what the runs of each bucket add to texts."""
        texts: list[pa.RecordBatch] = []
        id_type = None
        sums: list[np.ndarray] = []

        def dealt() -> Iterator[tuple]:
            nonlocal id_type
            for batch in batches:
                id_type = batch.schema.field("id").type
                is_text = pa.array(batch.column("role").to_numpy() == 2)
                texts.append(batch.filter(is_text).select(text_columns))
                others = batch.filter(pa.array(batch.column("role").to_numpy() < 2))
                yield from rows_of([others], "bucket", "role", "row_no", "codes", "weights", "is_word", "owners")

        def merged() -> np.ndarray:
            """Columns row_no, by_word, by_tree and known, one entry per text."""
            row_no = np.concatenate([s[0] for s in sums])
            found, at = np.unique(row_no, return_inverse=True)
            return [found, *(np.bincount(at, np.concatenate([s[i] for s in sums]), len(found)) for i in (1, 2, 3))]

        def flush() -> Iterator[pa.RecordBatch]:
            row_no, *columns = merged()
            n = len(row_no)
            nothing = [pa.nulls(n, id_type), pa.nulls(n, pa.bool_()), pa.array(row_no), pa.nulls(n, pa.int64())]
            yield pa.RecordBatch.from_arrays([*nothing, *map(pa.array, columns)], names=text_columns)
            sums.clear()

        for _, rows in groupby(dealt(), key=lambda row: row[0]):
            rows = list(rows)
            known = [r for r in rows if r[1] == 0]
            asked = [r for r in rows if r[1] == 1]
            if known and asked:
                codes, weight, is_word = (
                    np.frombuffer(b"".join(r[i] for r in known), kind) for i, kind in ((3, np.int64), (4, np.float64), (5, np.bool_))
                )
                codes, at = np.unique(codes, return_inverse=True)
                by_word, by_tree = (np.bincount(at, w, len(codes)) for w in (weight * is_word, weight))
                is_word = np.bincount(at, is_word, len(codes))
                wanted = np.frombuffer(b"".join(r[3] for r in asked), np.int64)
                sizes = [len(r[3]) // 8 for r in asked]
                owners = [np.frombuffer(r[6], f"u{len(r[6]) // n}") + np.int64(r[2]) for r, n in zip(asked, sizes, strict=True)]
                at = np.minimum(np.searchsorted(codes, wanted), len(codes) - 1)
                found = codes[at] == wanted
                at = at[found]
                sums.append([np.concatenate(owners)[found], by_word[at], by_tree[at], is_word[at]])
                if sum(len(s[0]) for s in sums[1:]) > TALLY_SIZE:
                    sums[:] = [merged()]
                    if len(sums[0][0]) > TALLY_SIZE:
                        yield from flush()
            yield from texts
            texts.clear()
        yield from texts
        if sums:
            yield from flush()

    sums = [F.sum(c).alias(c) for c in ("by_word", "by_tree", "known")]
    firsts = [F.first(c, ignorenulls=True).alias(c) for c in ("id", "training", "n_tokens")]
    portions = []
    for portion in range(PORTIONS):
        texts = source.filter(F.pmod(F.xxhash64("id", "text"), F.lit(PORTIONS)) == portion).withColumn("row_no", F.monotonically_increasing_id())
        asked = texts.mapInArrow(score, f"{text_row}, bucket int, role int, codes binary, owners binary")
        both = seldom.withColumn("role", F.lit(0)).unionByName(asked, allowMissingColumns=True)
        added = both.repartition(SCORING_TASKS, "bucket").sortWithinPartitions("bucket").mapInArrow(add_up, text_row)
        portions.append(materialize(added.groupBy("row_no").agg(*firsts, *sums), "scores"))
    scored = reduce(DataFrame.unionByName, portions)
    discard(seldom)

    # Single words weigh log10 of their count plus one; each is over the scale.
    over = F.col("n_tokens") * float(np.log10(scale))
    return scored.select(
        F.col("id").alias(id_column),
        "training",
        "n_tokens",
        F.col("known").cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("by_word") - over).alias("word_score"),
        (F.col("by_tree") - over).alias("score"),
    )

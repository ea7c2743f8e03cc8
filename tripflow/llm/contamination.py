"""Benchmark passages inside documents, found through a positional inverted index.

An item occurs in a document when any of its windows of ten consecutive words
does. Only the rarest words of each window are looked up:

1. count how often the items' words occur in the documents;
2. take the two rarest words of each window, and store where these words stand
   in the documents: their postings;
3. shift each posting by the word's place in the item. Where the shifted lists
   of both words come within reach of one shift, the window may start;
4. compare the words there. Equal ones are exact matches; a window whose words
   all stand within a few words of their places is a proximity match.

Postings are pre-aggregated and joined by word; a word so common that one task
could not hold its postings is split by the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.store import materialize
from .text import free_name, let, lower_ascii, text_key

WINDOW = 10
RAREST = 2
SLOP = 3  # words by which a proximity match may be displaced


def alphanumeric_words(text: Column) -> Column:
    """Runs of digits, letters and characters beyond ASCII, with A-Z lower-cased; none for null."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"), "")


def _windows(frequency: Column, width: Column) -> Column:
    """For each window whose words all occur, the places of its rarest words in the item."""
    starts = F.sequence(F.lit(0), F.size(frequency) - width)

    def rarest(start: Column) -> Column:
        places = F.sequence(start, start + width - 1)
        ranked = F.sort_array(F.transform(places, lambda p: F.struct(F.get(frequency, p).alias("n"), p.alias("at"))))
        return F.slice(ranked, 1, RAREST)

    found = F.filter(F.transform(starts, rarest), lambda w: w[0]["n"] > 0)
    return F.array_distinct(F.transform(found, lambda w: F.sort_array(F.transform(w, lambda x: x["at"]))))


def _lookups(texts: DataFrame, benchmark: DataFrame, item_column: str, text_column: str) -> DataFrame:
    """The items with their words, window width, and the places to look up."""
    items = benchmark.select(
        F.col(item_column).cast("string").alias("item_id"), alphanumeric_words(F.col(text_column).cast("string")).alias("item_words")
    ).filter(F.size("item_words") > 0)
    items = materialize(items.withColumn("item", F.monotonically_increasing_id()), "items")
    places = items.select("item", F.posexplode("item_words").alias("at", "word"))
    vocabulary = materialize(places.select("word").distinct(), "item-words")
    counts = texts.select(F.explode("words").alias("word")).join(vocabulary, "word").groupBy("word").agg(F.count("*").alias("n"))
    counts = materialize(counts, "word-counts")
    by_place = places.join(counts, "word", "left").groupBy("item")
    frequency = by_place.agg(F.sort_array(F.collect_list(F.struct("at", F.coalesce("n", F.lit(0)).alias("n")))).alias("by_place"))
    width = F.least(F.lit(WINDOW), F.size("item_words"))
    return materialize(
        items.join(frequency, "item")
        .withColumn("width", width)
        .withColumn("frequency", F.transform("by_place", lambda x: x["n"]))
        .withColumn("windows", _windows(F.col("frequency"), F.col("width")))
        .select("item", "item_id", "item_words", "width", "windows"),
        "lookups",
    )


def _candidates(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Per text key, the items that may occur and the shifts from places in the item to places in the text.

    A shift counts when both rarest words of a window stand within SLOP of their places by it.
    """
    wanted = items.select("item", "item_words", F.explode(F.array_distinct(F.flatten("windows"))).alias("at"))
    wanted = materialize(wanted.select("item", "at", F.get("item_words", F.col("at")).alias("word")), "wanted-words")
    postings = texts.select("key", F.posexplode("words").alias("place", "word")).join(wanted.select("word").distinct(), "word", "left_semi")
    postings = materialize(postings, "postings")
    shift = F.col("place") - F.col("at")
    # Words moved by SLOP in opposite directions are 2 * SLOP apart: they share a stretch of shifts or are in neighbouring ones.
    stretch = F.floor(shift / (2 * SLOP))
    met = (
        postings.join(wanted, "word")
        .select("key", "item", F.explode(F.array(stretch, stretch + 1)).alias("stretch"), F.struct("at", shift.alias("shift")).alias("word"))
        .groupBy("key", "item", "stretch")
        .agg(F.collect_set("word").alias("met"))
        .join(items, "item")
        .filter(F.exists("windows", lambda w: F.size(F.array_except(w, F.col("met.at"))) == 0))
    )

    def reached(s: Column) -> Column:
        near = F.transform(F.filter("met", lambda m: F.abs(m["shift"] - s) <= SLOP), lambda m: m["at"])
        return let(near, lambda at: F.exists("windows", lambda w: F.size(F.array_except(w, at)) == 0))

    around = F.flatten(F.transform("met", lambda m: F.sequence(m["shift"] - SLOP, m["shift"] + SLOP)))
    met = met.withColumn("shifts", F.filter(F.array_distinct(around), reached)).filter(F.size("shifts") > 0)
    return met.groupBy("key").agg(F.collect_list(F.struct("item_id", "item_words", "width", "shifts")).alias("candidates"))


def _matches(words: Column, candidates: Column) -> Column:
    """Each candidate with the starts of its exact windows, and whether it is a proximity match instead."""

    def compare(c: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(c["item_words"]) - c["width"])

        def window(s: Column) -> Column:
            return F.slice(c["item_words"], s + 1, c["width"])

        def here(shift: Column, s: Column, slack: int) -> Column:
            first = F.greatest(shift + s + 1 - slack, F.lit(1))
            return F.slice(words, first, c["width"] + 2 * slack)

        def exact(shift: Column) -> Column:
            found = F.filter(starts, lambda s: (shift + s >= 0) & (here(shift, s, 0) == window(s)))
            return F.transform(found, lambda s: F.struct((shift + s).alias("start"), (shift + s + c["width"]).alias("end")))

        def near(shift: Column) -> Column:
            return F.exists(starts, lambda s: F.size(F.array_except(window(s), here(shift, s, SLOP))) == 0)

        return F.struct(
            c["item_id"].alias("item_id"),
            F.flatten(F.transform(c["shifts"], exact)).alias("spans"),
            F.exists(c["shifts"], near).alias("near"),
        )

    return F.transform(candidates, compare)


def _covered(spans: Column) -> Column:
    """Places inside any of the spans."""
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("upto"))

    def add(state: Column, span: Column) -> Column:
        fresh = F.greatest(span["end"] - F.greatest(span["start"], state["upto"]), F.lit(0))
        return F.struct((state["n"] + fresh).alias("n"), F.greatest(span["end"], state["upto"]).alias("upto"))

    return F.aggregate(F.sort_array(spans), zero, add, lambda state: state["n"])


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text"
) -> DataFrame:
    """``documents`` with ``n_words``, ``n_hit``, ``item_ids`` and ``near_item_ids``.

    ``n_hit`` counts the words inside exact windows of any item, ``item_ids`` lists
    those items' ids as text, sorted, and ``near_item_ids`` the items that only
    match by proximity. An item of fewer than ten words must occur whole; one
    without words never occurs. Null and empty texts have no words. Items that
    share an id count once, and a null item id reads as an empty text. Equal
    documents are looked up together and each get the result; columns of
    ``documents`` with one of these names are replaced.
    """
    words = alphanumeric_words(F.col(text_column).cast("string"))
    key = text_key(F.col(text_column).cast("string"))
    texts = documents.select(key.alias("key"), words.alias("words"))
    items = _lookups(texts, benchmark, item_column, item_text_column)
    own_key, own_words, found = (free_name(documents, n) for n in ("text_key", "words_of_text", "matches"))
    candidates = materialize(_candidates(texts, items), "candidates").withColumnRenamed("key", own_key)
    candidates = candidates.withColumnRenamed("candidates", found)
    # Candidates grow with the documents, so they are never broadcast; hashing them spares a sort of the texts.
    joined = documents.withColumn(own_key, key).join(candidates.hint("shuffle_hash"), own_key, "left")
    matched = joined.withColumn(own_words, words).withColumn(
        found, F.when(F.col(found).isNotNull(), let(F.col(own_words), lambda w: _matches(w, F.col(found))))
    )

    def ids(chosen: Column) -> Column:
        names = F.transform(chosen, lambda m: F.coalesce(m["item_id"], F.lit("")))
        return F.coalesce(F.sort_array(F.array_distinct(names)), F.array().cast("array<string>"))

    exact = F.filter(found, lambda m: F.size(m["spans"]) > 0)
    return (
        matched.withColumn("n_words", F.size(own_words).cast("long"))
        .withColumn("n_hit", F.coalesce(_covered(F.flatten(F.transform(found, lambda m: m["spans"]))), F.lit(0)).cast("long"))
        .withColumn("item_ids", ids(exact))
        .withColumn("near_item_ids", F.array_except(ids(F.filter(found, lambda m: m["near"])), F.col("item_ids")))
        .drop(own_key, own_words, found)
    )

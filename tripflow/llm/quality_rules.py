"""Quality rules for documents, applied as a short-circuit cascade.

A document is rejected by the first rule it fails, and later rules are not
computed for it. The order is chosen by measurement: on a sample, each rule is
timed and its rejections are counted, and the rules run by rejections per
second. The order changes only the time taken: which documents stay is the
same in any order.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.store import materialize
from .text import free_name, let, split_words

WINDOW = 8  # words that must recur together to count as repeated
SAMPLE_ROWS = 2_000  # documents the rules are timed on, about


def _repeated_windows(words: Column) -> Column:
    """Ascending start positions of the word windows that occur more than once."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    starts = F.sequence(F.lit(0), F.size(words) - WINDOW)
    windows = let(hashes, lambda h: F.transform(starts, lambda i: F.xxhash64(F.slice(h, i + 1, WINDOW))))

    def places(found: Column) -> Column:
        # Equal windows are neighbours once sorted.
        placed = F.sort_array(F.transform(found, lambda w, i: F.struct(w.alias("w"), i.alias("at"))))

        def twice(p: Column) -> Column:
            same = lambda i, by: F.coalesce(F.get(p, i + by)["w"] == F.get(p, i)["w"], F.lit(False))
            return F.filter(p, lambda _, i: same(i, 1) | same(i, -1))

        return F.sort_array(F.transform(let(placed, twice), lambda x: x["at"]))

    none = F.array().cast("array<int>")
    repeated = let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), none).otherwise(places(w)))
    return F.when(F.size(words) < WINDOW, none).otherwise(repeated)


def _covered_words(starts: Column) -> Column:
    """Words inside any of the windows that start at ascending positions."""
    steps = let(starts, lambda p: F.transform(p, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(p, i + 1) - x, F.lit(WINDOW)))))
    return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)


def _worded_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \\t\\n\\x0B\\f\\r]"))


# What the rules are about, from a text (never null) and its words.
STATISTICS: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: F.size(words).cast("long"),
    "word_chars": lambda text, words: F.length(F.array_join(words, "")).cast("long"),
    "n_symbols": lambda text, words: F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
    "n_lines": lambda text, words: F.size(_worded_lines(text)).cast("long"),
    "n_dup_lines": lambda text, words: let(_worded_lines(text), lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
    "n_repeat_words": lambda text, words: _covered_words(_repeated_windows(words)),
}


@dataclass(frozen=True)
class Rule:
    """A named reason to reject; ``fails`` gets the statistics it asks for by name."""

    name: str
    fails: Callable[[Callable[[str], Column]], Column]


RULES = [
    Rule("few_words", lambda s: s("n_words") < 20),
    Rule("repeated_words", lambda s: 100 * s("n_repeat_words") > 30 * s("n_words")),
    Rule("symbols", lambda s: 2 * s("n_symbols") > s("n_words")),
    Rule("repeated_lines", lambda s: 2 * s("n_dup_lines") > s("n_lines")),
    Rule("word_length", lambda s: ~s("word_chars").between(2 * s("n_words"), 20 * s("n_words"))),
]


def with_statistics(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """``documents`` with every statistic as a column; null texts count as empty."""
    words = free_name(documents, "words")
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    split = documents.withColumn(words, split_words(text))
    return split.withColumns({name: f(text, F.col(words)) for name, f in STATISTICS.items()}).drop(words)


def order_rules(sample: DataFrame, rules: list[Rule], statistic: Callable[[str], Column]) -> list[Rule]:
    """``rules`` by rejections per second on ``sample``, most first."""
    sample.count()  # so that no rule is charged for the first read
    gains = []
    for rule in rules:
        start = time.perf_counter()
        rejected = sample.filter(rule.fails(statistic)).count()
        gains.append((-rejected / (time.perf_counter() - start), rule.name))
    by_name = {rule.name: rule for rule in rules}
    return [by_name[name] for _, name in sorted(gains)]


def judge(
    documents: DataFrame,
    rules: list[Rule] | None = None,
    text_column: str | None = "text",
    reason_column: str = "failed_rule",
    measured: Collection[str] = (),
) -> DataFrame:
    """``documents`` with the name of a rule each row fails, or null for rows to keep.

    Statistics named in ``measured`` are taken from the columns of that name (see
    ``with_statistics``); the others are computed from the text, only as far as the
    cascade gets, whatever other columns are called. With all of them measured there
    need be no text column. Null and empty texts have no words. Repeated rows are
    judged alike, and an empty table stays empty. An existing ``reason_column`` is replaced.
    """
    words = free_name(documents, "words")
    text = F.coalesce(F.col(text_column).cast("string"), F.lit("")) if text_column else F.lit("")

    def statistic(name: str) -> Column:
        return F.col(name) if name in measured else STATISTICS[name](text, F.col(words))

    share = min(1.0, SAMPLE_ROWS / max(1, documents.count()))
    sample = materialize(documents.sample(share, seed=1), "rule-sample").withColumn(words, split_words(text))
    ordered = order_rules(sample, rules or RULES, statistic)
    first = F.lit(None).cast("string")
    for rule in reversed(ordered):
        first = F.when(rule.fails(statistic), F.lit(rule.name)).otherwise(first)
    return documents.withColumn(words, split_words(text)).withColumn(reason_column, first).drop(words)

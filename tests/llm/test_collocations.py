"""Collocations against a plain count of all runs; the texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import plain
from tripflow.llm import collocations
from tripflow.llm.collocations import mine_collocations

ROWS = "text string, lang string, phrase string, f int"


def expected(rows, min_count=30, top=2000):
    counts, totals = {}, Counter()
    for text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        own = counts.setdefault(lang, Counter())
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(plain.LOWER)):
            words = [w for w in re.split("[\x20\x09]+", piece) if w]
            totals[lang] += len(words)
            own.update(tuple(words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        covered = set()
        for p, a in candidates.items():
            parts = {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1)} - {p}
            covered |= {q for q in parts if 100 * a >= 80 * f[q]}
        found = []
        for p in candidates.keys() - covered:
            cuts = [(2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            found.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def texts():
    rng = random.Random(12)
    fixed = ["new york city", "New  York", "as well as the", "é ß ü", "to be or not", "x\x00y z", "a\xa0b c"]
    rows = []
    for i in range(900):
        words = [rng.choice(fixed) if rng.random() < 0.3 else f"w{int(rng.paretovariate(0.7)) % 60}" for _ in range(rng.randint(0, 40))]
        text = "".join(w + rng.choice([" ", " ", " ", "\t ", ", ", ".\n", "\x0b"]) for w in words)
        rows.append((text, rng.choice(["en", "en", "de", None, ""]), "x", 1))
    return [*rows, (None, "en", None, None), ("", None, None, None), (" ,. \n", "fr", None, None), ("same words here " * 5000, "nl", "x", 1)]


def test_equals_a_plain_count(spark):
    rows = texts()
    want = expected(rows)
    assert {r[0] for r in want} == {"en", "de", "und", "", "nl"} and len(want) > 60
    found = mine_collocations(spark.createDataFrame(rows, ROWS).repartition(3))
    assert sorted(map(tuple, found.collect())) == want


def test_only_the_first_are_returned(spark):
    rows = texts()
    found = mine_collocations(spark.createDataFrame(rows, ROWS), min_count=10, top=7)
    assert sorted(map(tuple, found.collect())) == expected(rows, 10, 7)


def test_empty_tables(spark):
    for rows in ([], [(None, None, None, None)], [("one", "en", None, None)]):
        assert mine_collocations(spark.createDataFrame(rows, ROWS)).collect() == []


def test_long_texts_are_cut_between_pieces(monkeypatch):
    monkeypatch.setattr(collocations, "SLICE", 10)
    data = b"One two.three  four five six,seven\teight" * 3
    parts = list(collocations._slices([data, None, b"nine"]))
    assert len(parts) > 3
    assert b"\n".join(parts).split() == data.translate(collocations.TRANSLATION).split() + [b"nine"]
    assert b"three four five six" in b"\n".join(parts)

"""Similarity classes against a comparison of all texts; the texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

import plain
from tripflow.llm import near_duplicates, shingle_join
from tripflow.sources.store import list_dirs, work_dir

ROWS = "doc_id long, text string, n long, prefix string"


def check(spark, texts, percent=80):
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, ROWS).repartition(3)
    found = shingle_join.similarity_classes(documents, percent=percent).collect()
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found}
    assert len(found) == len(texts)
    assert got == {i: (len(plain.shingles(t)), c) for i, (t, c) in enumerate(zip(texts, plain.components(texts, percent), strict=True))}
    return len({c for _, c in got.values()})


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        at, new = rng.randrange(len(words) + 1), f"n{rng.randrange(10**6)}"
        words[at : at + rng.choice([0, 1, 1, 2])] = [new] * rng.choice([0, 1, 1])
    return words


@pytest.mark.parametrize("percent", [60, 80, 100])
def test_equals_a_comparison_of_all_texts(spark, percent):
    rng = random.Random(percent)
    passage = [f"p{i}" for i in range(40)]
    texts = [None, "", " \n", "one", "ONE", "a b c d", "A b c d", "a b c d e", "long " * 4000]
    for _ in range(40):
        own = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([6, 30, 90, 200]))]
        texts += [" ".join(edited(rng, own, rng.choice([0, 0, 1, 2, 4, 8]))) for _ in range(rng.randint(1, 5))]
        texts.append(" ".join(own[: rng.randint(0, 12)] + passage))
    assert 60 < check(spark, texts, percent) < len(texts)


def test_a_large_group_with_texts_just_outside(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "MEMBERS", 20)
    rng = random.Random(1)
    own = [f"w{i}" for i in range(200)]
    near = [" ".join(edited(rng, own, rng.choice([1, 2, 3]))) for _ in range(150)]
    outside = [" ".join(edited(rng, own, rng.choice([5, 6, 7]))) for _ in range(100)]
    assert check(spark, near + outside + near[:50]) > 10


def test_repeated_rows_null_ids_and_empty_tables(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(7, text, 1, "x"), (7, text, 1, "x"), (None, text, 1, "x"), (None, None, 1, "x"), (9, text + " more", 1, "x")]
    found = shingle_join.similarity_classes(spark.createDataFrame(rows, ROWS)).collect()
    assert sorted(map(tuple, found), key=str) == [(7, 26, 7), (7, 26, 7), (9, 27, 7), (None, 0, None), (None, 26, 7)]
    assert shingle_join.similarity_classes(spark.createDataFrame([], ROWS)).collect() == []


def test_near_duplicates_of_a_large_group_with_texts_just_outside(spark):
    rng = random.Random(2)
    own = [f"w{i}" for i in range(200)]
    texts = [" ".join(edited(rng, own, rng.choice([1, 2, 3, 6, 7, 8]))) for _ in range(250)]
    groups = near_duplicates.near_duplicate_groups(spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], ROWS))
    found = {r["doc_id"]: r["component_id"] for r in groups.collect()}
    assert [found[i] for i in range(len(texts))] == plain.components(texts)
    assert len(set(found.values())) > 5


def test_prefixes_do_not_stay_on_disk(spark):
    folder = work_dir(spark, "materialized/any").rsplit("/", 1)[0]
    before = set(list_dirs(spark, folder))
    assert check(spark, [f"a b c d e f g {i % 3}" for i in range(9)]) == 3
    left = {name.rsplit("-", 1)[0] for name in set(list_dirs(spark, folder)) - before}
    assert "classes" in left
    assert not left & {"shingle-prefixes", "shared-shingles", "likely-pairs"}

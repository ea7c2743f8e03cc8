"""Hard negatives against a plain search over all rows; the vectors are made up for the tests."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from tripflow.llm.hard_negatives import mine_hard_negatives

ROWS = "vec_id long, embedding array<float>, label int, rank int, anchor string"


def plain(rows, positives=5, negatives=5):
    usable = [r[:3] for r in rows if None not in r[:3] and r[1] and all(x is not None and math.isfinite(x) for x in r[1])]
    whole = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in usable]
    out = []
    for anchor, v, label in whole:
        if anchor % 10:
            continue
        others = [(-sum(map(int.__mul__, v, w)), i, other) for i, w, other in whole if i != anchor and len(v) == len(w)]
        others.sort()
        for score, positive, _ in [o for o in others if o[2] == label][:positives]:
            fits = [o for o in others if o[2] != label and -80 * score <= -100 * o[0] <= -100 * score]
            out += [(anchor, positive, n, o[1], -score, -o[0]) for n, o in enumerate(fits[:negatives], 1)]
    return sorted(out)


def rows_of_clusters():
    rng = random.Random(9)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(3)]
    rows = [(i, [x + rng.gauss(0, 0.4) for x in rng.choice(centres)], rng.randrange(3), 1, "x") for i in range(300)]
    rows += [(i, [0.5] * 6, i % 2, 1, "x") for i in range(300, 420)]  # one vector many times: only ids break the ties
    odd = [None, [], [1.0, None] * 3, [math.nan] * 6, [math.inf] * 6, [1.0, 2.0], [1.0, 2.5], [0.0] * 6, [-3.0] * 6]
    rows += [(500 + 10 * i, v, 1, None, None) for i, v in enumerate(odd)]
    return [*rows, (700, [1.0] * 6, None, 1, "x"), (None, [1.0] * 6, 1, 1, "x")]


@pytest.mark.parametrize("block_bytes", [32 << 20, 500])
def test_equals_a_plain_search(spark, block_bytes):
    rows = rows_of_clusters()
    vectors = spark.createDataFrame(rows, ROWS).repartition(3)
    found = mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0, block_bytes=block_bytes)
    expected = plain(rows)
    assert len(expected) > 300
    assert sorted(map(tuple, found.collect())) == expected


def test_large_components_stay_exact(spark):
    rows = [(i, [float(2**20 + i), 3e5 + i], i % 2, 1, "x") for i in range(12)]
    found = mine_hard_negatives(spark.createDataFrame(rows, ROWS), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == plain(rows)


def test_tables_without_anchors_or_partners(spark):
    for rows in ([], [(1, [1.0], 1, 1, "x")], [(10, [1.0], 1, 1, "x")], [(10, [math.nan], 1, 1, "x"), (11, [1.0], 1, 1, "x")]):
        vectors = spark.createDataFrame(rows, ROWS)
        assert mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect() == []

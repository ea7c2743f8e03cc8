"""Rows that share a key are set aside; all rows are made up for the test."""

from __future__ import annotations

from tripflow.operators import checks


def test_unique_rows_are_not_shuffled_again(spark):
    rows = spark.range(20_000).selectExpr("id AS k", "'v' || id AS v")
    more = spark.createDataFrame([(5, "a"), (5, "b"), (None, "c"), (None, "d")], "k long, v string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10000")
    try:
        kept, others = checks.check_unique_key(rows.unionByName(more), ["k"], ["v"])
        assert "SortMergeJoin" not in kept._jdf.queryExecution().toString()
        assert kept.count() == 20_000 and kept.filter("k = 5").first()["v"] == "a"
        assert sorted((r["k"] or 0, r["v"]) for r in others.collect()) == [(0, "c"), (0, "d"), (5, "b"), (5, "v5")]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")

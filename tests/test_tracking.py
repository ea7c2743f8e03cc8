"""Which trips a count log completes; all rows are made up for the test."""

from __future__ import annotations

from tripflow.streaming.tracking import COUNT_LOG, SEED, STAGED, newly_complete


def test_a_trip_is_complete_once_its_count_is_two_after_some_batch(spark):
    def seed(trip, n, tracked=False, complete_now=False):
        return (trip, SEED, None, n, tracked, complete_now)

    def staged(trip, batch, n):
        return (trip, STAGED, batch, n, False, False)

    log = [
        staged("one by one", 9, 1), staged("one by one", 4, 1), staged("one by one", 12, 5),
        staged("at once", 4, 2),
        seed("one was there", 1), staged("one was there", 4, 1),
        seed("two were there", 2, complete_now=True), staged("two were there", 9, 1),
        seed("past two", 1), staged("past two", 4, 2),
        staged("open, logged twice", 4, 1), staged("open, logged twice", 4, 1),
        seed("tracked", 0, tracked=True), staged("tracked", 4, 2),
        seed("grows at first", 2), staged("grows at first", 4, 1),
    ]
    found = newly_complete(spark.createDataFrame(log, COUNT_LOG)).collect()
    assert sorted(r["trip_id"] for r in found) == ["at once", "one by one", "one was there", "two were there"]

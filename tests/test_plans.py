"""Physical plans: one shuffle for assembly, pushed-down scans, no Python in any plan."""

from __future__ import annotations

from oracle import data_dir
from tripflow.plans import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_assembly_shuffles_once_on_trip_id(spark):
    text = plan(jobs.assemble_trips(spark, data_dir("sf0.001")))
    assert text.count("Exchange hashpartitioning(trip_id") == 1
    assert text.count("Exchange") == 1


def test_search_prunes_columns_and_pushes_filters(spark):
    text = plan(jobs.filter_start_time(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(start_time), GreaterThanOrEqual(start_time" in text
    assert "ReadSchema: struct<trip_id:string,start_time:timestamp_ntz>" in text


def test_no_python_udfs_in_batch_plans(spark):
    root = data_dir("sf0.001")
    for name in ("assemble_trips", "quarantine_bad_events", "driver_activity", "search_result_counts", "reconcile_lifecycle"):
        text = plan(getattr(jobs, name)(spark, root))
        assert "Python" not in text and "ArrowEval" not in text, name


def test_counts_aggregate_partially_before_the_shuffle(spark):
    text = plan(jobs.driver_activity(spark, data_dir("sf0.001")))
    assert "partial_count" in text


def test_reports_group_once_without_joins(spark):
    root = data_dir("sf0.001")
    for name in ("reconcile_lifecycle", "trip_id_spelling_conflicts"):
        text = plan(getattr(jobs, name)(spark, root))
        assert text.count("Exchange hashpartitioning") == 1, name
        assert "Join" not in text, name

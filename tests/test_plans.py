"""Test physical plan properties that determine how the jobs scale."""

import re

import pytest

from feedlake.plans.catalog import discover_jobs
from feedlake.session import session_settings
from feedlake.sources.tables import load_table
from feedlake.sync.changes import get_latest_deliveries, upsert_deliveries
from tests.support import physical_plan


@pytest.fixture
def plan_of(spark, sample_data):
    return lambda name: physical_plan(
        discover_jobs()[name](spark, str(sample_data / "sf0.001"))
    )


def test_distribution_uses_column_pruning_and_partial_aggregation(plan_of):
    plan = plan_of("top_states")
    for expected in (
        "ReadSchema: struct<state:string>",
        "IsNotNull(state)",
        "partial_count",
        "TakeOrderedAndProject",
    ):
        assert expected in plan


@pytest.mark.parametrize(
    "name",
    [
        "flatten",
        "typed_view",
        "non_blank_cells",
        "date_audit",
        "search_range",
        "search_phrase",
        "search_combined",
    ],
)
def test_row_level_jobs_scan_once_without_shuffle(plan_of, name):
    plan = plan_of(name)
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


@pytest.mark.parametrize(
    "name", ["unwrap_results", "flatten_json_cells", "dictionary_drift"]
)
def test_response_bodies_are_parsed_once_without_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert sum("regexp_replace(body" in line for line in plan.splitlines()) == 1
    assert not re.search("Python|Arrow|Pandas", plan)


def test_latest_deliveries_are_partially_deduplicated_before_shuffle(
    spark, sample_data
):
    plan = physical_plan(
        get_latest_deliveries(
            load_table(spark, str(sample_data / "sf0.001"), "recall_feed")
        )
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_date_range_filter_is_pushed_down(spark, plan_of):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "GreaterThanOrEqual(report_date,20040101)" in plan_of("search_combined")


def test_version_comparisons_shuffle_once(plan_of):
    assert plan_of("field_changes").count("Exchange") == 1


def test_upsert_uses_single_window_operator(spark, sample_data):
    tables = (
        load_table(spark, str(sample_data / "sf0.001"), name)
        for name in ("recalls", "recall_feed")
    )
    assert physical_plan(upsert_deliveries(*tables)).count("Window [") == 1

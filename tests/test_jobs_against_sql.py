"""Test that every named job with reference SQL exactly matches the result of running that SQL in DuckDB."""

from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import nullcontext
from pathlib import Path

import pytest

from feedlake.plans.catalog import discover_jobs, get_result_sql
from feedlake.session import session_settings
from tests.made_up import write_edge_case_tables, write_tables
from tests.support import assert_same_table, run_sql, shrunken_limits

JOBS = {name: job for name, job in discover_jobs().items() if get_result_sql(job)}
ORDERED_JOBS = {
    "top_states",
    "recent_records",
    "recent_descriptions",
    "sample_rows",
} | {name for name in JOBS if name.startswith("count_by_")}
NON_DEFAULT_SESSION_CONF = {
    "spark.sql.session.timeZone": "Pacific/Apia",
    "spark.sql.ansi.enabled": "false",
}


def compare(spark, job_name: str, data_dir: Path) -> None:
    actual = JOBS[job_name](spark, str(data_dir)).toArrow()
    assert_same_table(
        actual,
        run_sql(get_result_sql(JOBS[job_name]), data_dir),
        ordered=job_name in ORDERED_JOBS,
    )


@pytest.fixture(
    scope="module",
    params=["sample", "awkward_in_unusual_session", "awkward_as_if_large", "empty"],
)
def comparisons(request, spark, sample_data, tmp_path_factory) -> dict[str, Future]:
    """Return a comparison future per selected job on one dataset. These small jobs run concurrently to save time."""
    data_dir, config_context = tmp_path_factory.mktemp(request.param), nullcontext()
    match request.param:
        case "sample":
            data_dir = sample_data / "sf0.01"
        case "awkward_in_unusual_session":
            write_edge_case_tables(data_dir, seed=1)
            config_context = session_settings(spark, NON_DEFAULT_SESSION_CONF)
        case "awkward_as_if_large":
            write_edge_case_tables(data_dir, seed=2)
            config_context = shrunken_limits(spark)
        case "empty":
            write_tables(data_dir)

    cases = [
        test.callspec.params
        for test in request.session.items
        if "comparisons" in test.fixturenames
    ]
    selected_jobs = [
        case["job_name"] for case in cases if case["comparisons"] == request.param
    ]
    with config_context, ThreadPoolExecutor(max_workers=6) as pool:
        return {
            name: pool.submit(compare, spark, name, data_dir) for name in selected_jobs
        }


@pytest.mark.parametrize("job_name", JOBS)
def test_job_matches_reference_sql(comparisons, job_name):
    comparisons[job_name].result()

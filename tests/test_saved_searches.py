"""Test range searches against a brute-force comparison of every search with every value."""

import random

import pytest

from feedlake.operators.search import SavedSearches, run_searches
from tests.made_up import make_df


def make_range_searches(spark, bounds: list[tuple]) -> SavedSearches:
    searches = [
        {
            "request_id": request_id,
            "kind": "range",
            "field_name": "code",
            "low_value": low,
            "high_value": high,
        }
        for request_id, (low, high) in enumerate(bounds)
    ]
    return SavedSearches(make_df(spark, "search_requests", searches), ["code"])


@pytest.mark.parametrize("limits", [None, "as_if_large"])
def test_range_searches_match_brute_force_results(spark, request, limits):
    if limits:
        request.getfixturevalue(limits)
    rng = random.Random(4)

    def random_text() -> str | None:
        prefix = rng.choice(["", "", "", "long " * 8])
        return (
            None
            if rng.random() < 0.1
            else prefix + "".join(rng.choices("\x00 ab\x7fé🌶", k=rng.randrange(4)))
        )

    bounds = [(random_text(), random_text()) for _ in range(60)]
    rows = list(enumerate(random_text() for _ in range(150)))
    matches_df = make_range_searches(spark, bounds).matches(
        spark.createDataFrame(rows, "id int, code string"), ["id"]
    )
    assert sorted(matches_df.select("request_id", "id").collect()) == [
        (request_id, row_id)
        for request_id, (low, high) in enumerate(bounds)
        for row_id, code in rows
        if code is not None
        and (low is None or low <= code)
        and (high is None or code <= high)
    ]


def test_candidate_count_scales_with_matches_not_cross_join_size(spark):
    df = spark.range(20_000_000, 20_010_000).selectExpr(
        "id", "CAST(id AS string) AS code"
    )
    unmatched_ranges = [(str(20_010_000 + i), None) for i in range(100)] + [
        (None, f"1999{i}") for i in range(100)
    ]
    assert (
        make_range_searches(spark, [*unmatched_ranges, ("20009990", None)])
        .candidates(df, ["id"])
        .count()
        == 10
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("skip", [148, 5000])
def test_pagination_reports_total_matches_even_for_empty_page(spark, skip):
    df = spark.range(600).selectExpr(
        "format_string('%03d', id) AS key", "CAST(id % 2 AS string) AS code"
    )
    search = {
        "request_id": 1,
        "kind": "exact",
        "field_name": "code",
        "term": "0",
        "page_skip": skip,
        "page_limit": 30,
    }
    expected_page = [
        (1, offset, 300, f"{2 * offset:03d}") for offset in range(300)[skip : skip + 30]
    ]
    results_df = run_searches(df, make_df(spark, "search_requests", [search]), "key")
    assert sorted(results_df.collect()) == (expected_page or [(1, -1, 300, None)])

"""Test that skew-handling operators match plain windows and joins while spreading hot keys across tasks."""

import random

import pytest
from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from feedlake.operators.joins import join_lookup, salted_join
from feedlake.operators.ordered import OrderedGroups
from feedlake.operators.pagination import PageRequest, paginate, take_pages
from feedlake.session import session_settings
from feedlake.sync.run_states import advance_states
from tests.made_up import START, make_df, record, request
from tests.support import assert_same_rows

ORDER = ["at", "label"]


@pytest.fixture
def skewed(spark):
    """Return unique rows with microsecond timestamp ties: a third share a hot key and a third have a null key."""
    return spark.range(3000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 100) END AS key",
        "IF(id < 9, NULL, timestamp_micros(id % 7)) AS at",
        "concat('é\"', string(id * 7919 % 3001)) AS label",
        "id % 5 AS amount",
        "IF(id % 4 = 0, id, NULL) AS mark",
    )


def over_group_window(column: Column) -> Column:
    return column.over(Window.partitionBy("key").orderBy(*ORDER))


def largest_task_share(df) -> float:
    partition_sizes = [
        row[1]
        for row in df.groupBy(F.spark_partition_id()).agg(F.count("result")).collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.usefixtures("as_if_large")
def test_running_aggregates_match_plain_window(skewed):
    actual = (
        OrderedGroups.of(skewed, ["key"], ORDER)
        .running({"sum": "amount"}, {"max": "mark"})
        .rows
    )
    assert_same_rows(
        actual,
        skewed.withColumns(
            {
                "sum": over_group_window(F.sum("amount")),
                "max": over_group_window(F.max("mark")),
            }
        ),
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("heap", [0, 1500])
def test_with_previous_crosses_split_boundaries_and_deduplicates(skewed, heap):
    duplicates = (
        skewed.filter("mark = 300")
        .withColumn("copy", F.explode(F.array_repeat(F.lit(0), heap)))
        .drop("copy")
    )
    df = skewed.union(skewed.filter("amount = 1")).union(duplicates)
    actual = (
        OrderedGroups.of(df, ["key"], ORDER)
        .with_previous("before", F.col("label"))
        .numbered("number")
        .rows
    )
    expected = {
        "before": over_group_window(F.lag("label")),
        "number": over_group_window(F.row_number()).cast("long"),
    }
    assert_same_rows(actual, skewed.withColumns(expected))


def test_hot_key_is_spread_across_partitions_with_default_limits(spark):
    df = spark.range(1_500_000).selectExpr("IF(id % 3 = 0, -1, id % 5000) AS key", "id")
    settings = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        assert (
            largest_task_share(
                OrderedGroups.of(df, ["key"], ["id"]).numbered("result").rows
            )
            < 0.1
        )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_lookup_matches_plain_join_above_broadcast_threshold(spark, skewed, how):
    lookup_df = spark.range(50, 500).selectExpr(
        "IF(id = 499, 'hot', string(id)) AS key", "id AS result"
    )
    assert_same_rows(
        join_lookup(skewed, lookup_df, ["key"], how), skewed.join(lookup_df, "key", how)
    )


@pytest.mark.usefixtures("as_if_large")
def test_hot_join_key_is_not_shuffled_into_one_partition(spark):
    facts_df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id % 1000) AS key"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined_df = join_lookup(
            facts_df, spark.range(1000).selectExpr("id AS key", "id AS result"), ["key"]
        )
        assert largest_task_share(joined_df) < 0.15


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_limits_skew(spark, skewed, how):
    lookup_df = spark.range(50, 500).selectExpr(
        "IF(id >= 498, 'hot', string(id)) AS key", "id AS result"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined_df = salted_join(skewed, lookup_df, ["key"], "label", how)
        assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))
        assert largest_task_share(joined_df) < 0.4


@pytest.mark.usefixtures("as_if_large")
def test_pagination_handles_large_offsets(spark):
    df = spark.range(2500).select(F.format_string("k%04d", "id").alias("key"), "id")
    paginated_rows = paginate(df, "key").collect()
    assert all(
        row.page_skip + row.position == row.id and row.total == 2500
        for row in paginated_rows
    )
    assert {row.page_skip: row.page_rows for row in paginated_rows} == {
        0: 1000,
        1000: 1000,
        2000: 500,
    }

    pages = take_pages(
        df, "key", [PageRequest(), PageRequest(2498, 5000), PageRequest(9000, 5)]
    ).collect()
    assert sorted((row.request, row.result_offset, row.id) for row in pages) == [
        (1, 0, 0),
        (2, 2498, 2498),
        (2, 2499, 2499),
    ]


def test_cursor_advances_through_long_chain_of_variable_size_pages(spark, tmp_path):
    rng = random.Random(5)
    limits = [rng.choice([2, 3, 4]) for _ in range(120)]
    pages = [
        request(skip, [record("A")] * limit, page_skip=skip, page_limit=limit)
        for skip, limit in enumerate(limits)
    ]
    offset = 0
    while offset < len(limits):
        offset += limits[offset]

    runs_df = make_df(spark, "sync_runs", [{"run_id": 1, "started_at": START}])
    state = advance_states(
        make_df(spark, "feed_pages", pages), runs_df, str(tmp_path)
    ).first()
    assert (state.finished, state.loaded, state.last_cursor) == (False, offset, offset)

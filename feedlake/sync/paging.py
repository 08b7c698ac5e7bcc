"""Replay pagination for all logged runs at once, computing the pages each run reaches and the state after each page.

A client requests offsets sequentially. Here, response bodies are reduced in parallel to a few metrics per request, and
pagination is expressed as aggregates and running totals over those metrics, so it tolerates skew between runs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions.dates import format_iso_midnight
from feedlake.operators.joins import join_lookup
from feedlake.operators.merge import last_per_key
from feedlake.operators.ordered import OrderedGroups
from feedlake.operators.pagination import MAX_PAGE_LIMIT
from feedlake.sources.pages import PAGE_ORDER, measure_responses, summarize_responses
from feedlake.sources.remote import MAX_ATTEMPTS
from feedlake.sources.storage import materialize
from feedlake.sync.settings import parse_run_settings

OFFSET_KEY = ("run_id", "page_skip")


def walk_offsets(requests: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Replay each run's logged responses, returning one row per offset through the first without a full page."""
    step = F.least(F.greatest(F.min("page_limit"), F.lit(1)), F.lit(MAX_PAGE_LIMIT))
    steps = requests.groupBy("run_id").agg(step.alias("step"))
    attempts = (
        measure_responses(requests)
        .withColumn(
            "number",
            F.row_number().over(Window.partitionBy(*OFFSET_KEY).orderBy(*PAGE_ORDER)),
        )
        .filter(F.col("number") <= max_attempts)
        .groupBy(*OFFSET_KEY)
        .agg(
            F.max("number").alias("tries"),
            F.min(
                F.when(F.col("answered"), F.struct("number", "fetch_id", "records"))
            ).alias("answer"),
        )
    )
    skip = F.col("page_skip")
    records = F.col("answer.records")
    outcome = (
        F.when(records.isNull(), "failed")
        .when(records >= F.col("step"), "full")
        .when(records == 0, "empty")
    ).otherwise("short")
    aligned = join_lookup(attempts, steps, ["run_id"], costly_facts=True).filter(
        (skip >= 0) & (skip % F.col("step") == 0)
    )
    offsets = materialize(
        aligned.select(
            *OFFSET_KEY,
            outcome.alias("outcome"),
            F.coalesce("answer.number", "tries").alias("attempts"),
            "answer.fetch_id",
            "answer.records",
            "step",
        )
    )

    # An expected offset that is missing from the log is marked as failed with zero attempts.
    next_offsets = offsets.filter("outcome = 'full'").select(
        "run_id", F.try_add(skip, "step").alias("page_skip")
    )
    expected_offsets = steps.select("run_id", F.lit(0).alias("page_skip")).union(
        next_offsets
    )
    missing_offsets = expected_offsets.join(
        offsets, list(OFFSET_KEY), "left_anti"
    ).withColumns({"outcome": F.lit("failed"), "attempts": F.lit(0)})
    offsets = offsets.drop("step").unionByName(
        missing_offsets, allowMissingColumns=True
    )
    last_offsets = (
        offsets.filter("outcome != 'full'")
        .groupBy("run_id")
        .agg(F.min(skip).alias("last_skip"))
    )
    return (
        join_lookup(offsets, last_offsets, ["run_id"])
        .filter(skip <= F.col("last_skip"))
        .drop("last_skip")
    )


def get_latest_fetches(pages: DataFrame) -> DataFrame:
    """Return the most recently requested page for each run and offset."""
    return last_per_key(pages, OFFSET_KEY, ["fetch_id"])


def is_short_page() -> Column:
    """Check whether a page has fewer elements than requested, which marks the end of the feed."""
    return F.col("records") < F.col("page_limit")


def page_counts(responses: DataFrame) -> DataFrame:
    """Return the pagination metrics of the latest summarized response for each run and offset."""
    return get_latest_fetches(
        responses.select(
            *OFFSET_KEY, "fetch_id", "page_limit", "records", "loaded", "latest"
        )
    )


def page_checkpoints(requests: DataFrame) -> DataFrame:
    """Return each run's checkpoint after every page: cumulative record count, latest report date and next offset."""
    pages = materialize(page_counts(summarize_responses(requests).filter("is_page")))
    ordered_pages = OrderedGroups.of(pages, ["run_id"], ["page_skip"])
    return ordered_pages.running(
        {"total_processed": "loaded"}, maxima={"latest_so_far": "latest"}
    ).rows.select(
        *OFFSET_KEY,
        "records",
        "loaded",
        format_iso_midnight("latest").alias("page_latest"),
        "total_processed",
        format_iso_midnight("latest_so_far").alias("last_sync_date"),
        F.when(is_short_page(), F.col("page_skip"))
        .otherwise(F.try_add("page_skip", "page_limit"))
        .alias("last_cursor"),
    )


def filter_within_budget(pages: DataFrame) -> DataFrame:
    """Keep each run's pages in offset order until the `loaded` total reaches its `budget` or a page is short.

    The budget is checked between pages, so the last page may exceed it. Adds the running total `total_loaded`.
    """
    short_flag = is_short_page().cast("int")
    ordered_pages = OrderedGroups.of(materialize(pages), ["run_id"], ["page_skip"])
    running_totals = ordered_pages.running(
        {"total_loaded": "loaded", "short_pages": short_flag}
    ).rows
    within_budget = F.col("total_loaded") - F.col("loaded") < F.col("budget")
    return running_totals.filter(
        within_budget & (F.col("short_pages") == short_flag)
    ).drop("short_pages")


def record_budget(requests: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the pages within each logged run's budget, assuming every record with a key is loaded."""
    pages = page_counts(summarize_responses(requests).filter("is_page"))
    budgets = parse_run_settings(runs).select("run_id", "budget")
    selected_pages = filter_within_budget(
        join_lookup(pages, budgets, ["run_id"], costly_facts=True)
    )
    return selected_pages.select(
        *OFFSET_KEY, "fetch_id", "loaded", "total_loaded", "budget"
    )

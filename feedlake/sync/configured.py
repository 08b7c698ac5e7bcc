"""Apply multiple logged sync runs to one table, each with its own settings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.operators.joins import join_lookup
from feedlake.sources.storage import materialize, staged
from feedlake.sync.load import flatten_records, load_records, count_upserts_by_run
from feedlake.sync.paging import get_latest_fetches, filter_within_budget
from feedlake.sync.settings import parse_run_settings
from feedlake.sync.store import RecallStore


def run_configured_syncs(
    store: RecallStore, runs: DataFrame, requests: DataFrame
) -> DataFrame:
    """Load the logged pages selected by each run with valid settings, and return one report row per run.

    The report counts a run's `pages`, the records it `loaded`, the keys for which it supplied the latest record
    (`rows_won`) and how many of those keys are new to the table (`rows_added`). Each run has its own cursor, so the
    store's date cursor is unchanged.
    """
    settings = parse_run_settings(runs)
    valid_runs = settings.filter(F.col("problem").isNull()).select(
        "run_id", "since", "budget"
    )
    requests = join_lookup(requests, valid_runs, ["run_id"])
    with staged(
        flatten_records(requests, F.col("since"), store.state.layout)
    ) as records:
        pages = materialize(_select_pages_to_load(records))
        records = join_lookup(
            records,
            pages.select("fetch_id", F.lit(True).alias("taken")),
            ["fetch_id"],
            "left",
        )
        # Keep non-page responses so that the unreadable ones are quarantined.
        records = records.filter(F.col("taken") | F.col("records").isNull())

        upserts = materialize(count_upserts_by_run(records, store))
        load_records(store, records, store.state.counted)

    totals = pages.groupBy("run_id").agg(
        F.count("*").alias("pages"), F.sum("loaded").alias("loaded")
    )
    return (
        settings.select("run_id", "outcome")
        .join(totals, "run_id", "left")
        .join(upserts, "run_id", "left")
        .fillna(0)
    )


def _select_pages_to_load(records: DataFrame) -> DataFrame:
    pages = (
        records.filter(F.col("records").isNotNull())
        .groupBy("run_id", "page_skip", "fetch_id", "page_limit", "records", "budget")
        .agg(F.count_if("loads").alias("loaded"))
    )
    return filter_within_budget(get_latest_fetches(pages))

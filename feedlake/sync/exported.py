"""Run multiple syncs against an export of each run's feed records and failed requests.

Requests are neither sent nor simulated individually. A record's page is derived from its rank within the run, and each
run's stopping point from running totals over its pages. See `feedlake.sync.live` for the live feed client.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions.dates import compact_date
from feedlake.functions.json_cells import tag_json
from feedlake.functions.json_text import parse_json
from feedlake.operators.frames import compute_once
from feedlake.operators.joins import join_lookup
from feedlake.operators.ordered import OrderedGroups
from feedlake.sources.layout import FeedLayout
from feedlake.sources.pages import RECORD_DAY, classify_records
from feedlake.sources.remote import MAX_ATTEMPTS
from feedlake.sources.storage import materialize, staged
from feedlake.sources.versioned import publish
from feedlake.sync.load import load_records, count_upserts_by_run, with_cells
from feedlake.sync.settings import parse_run_settings
from feedlake.sync.store import RecallStore

_PAGE_KEY = ["run_id", "page_skip"]


def _apply_date_filter(
    records: DataFrame, runs: DataFrame, layout: FeedLayout
) -> DataFrame:
    """Parse the records and apply each run's date filter, as the feed does before paginating."""
    run_records = join_lookup(
        records,
        runs.select("run_id", "since", "started_at", "start", "limit"),
        ["run_id"],
    )
    parsed = compute_once(
        run_records, "element", parse_json(tag_json("record"), "string")
    )
    filtered = classify_records(parsed, layout=layout).filter(
        F.col("since").isNull() | (F.col(RECORD_DAY) >= F.col("since"))
    )
    return with_cells(
        filtered.withColumn("raw", F.when(~F.col("loads"), F.col("record"))).drop(
            "record"
        )
    )


def _assign_page_positions(records: DataFrame) -> DataFrame:
    """Assign a page and position to each record at or after its run's start offset."""
    projected = records.select(
        "run_id", "record_id", "start", "limit", "loads", RECORD_DAY
    )
    ranked = (
        OrderedGroups.of(projected, ["run_id"], ["record_id"]).numbered("number").rows
    )
    offset = F.col("number") - 1
    position = (offset - F.col("start")) % F.col("limit")
    return ranked.filter(offset >= F.col("start")).withColumns(
        {"page_skip": offset - position, "position": position.cast("int")}
    )


def _get_requested_pages(
    paginated: DataFrame, runs: DataFrame, faults: DataFrame
) -> DataFrame:
    """Return the pages each run requests until one fails or its budget is reached, with a `requests` count per page."""
    page_stats = paginated.groupBy(*_PAGE_KEY).agg(
        F.count("*").alias("records"),
        F.count_if("loads").alias("loaded"),
        F.max(F.when(F.col("loads"), compact_date(RECORD_DAY))).alias("latest"),
    )
    # If the last page is full, detecting the end of the feed takes an extra, empty page.
    run_counts = runs.join(
        paginated.groupBy("run_id").count(), "run_id", "left"
    ).fillna({"count": 0})
    empty_pages = run_counts.filter("count % limit = 0").selectExpr(
        "run_id", "start + count AS page_skip"
    )
    first_success = F.array_min(
        F.array_except(
            F.lit(list(range(1, MAX_ATTEMPTS + 1))), F.collect_set("attempt")
        )
    )
    faults_by_page = faults.filter(F.col("attempt").between(1, MAX_ATTEMPTS)).groupBy(
        *_PAGE_KEY
    )
    request_count = F.coalesce(first_success, F.lit(MAX_ATTEMPTS))
    attempts = faults_by_page.agg(
        first_success.isNull().alias("failed"), request_count.alias("requests")
    )

    pages = page_stats.unionByName(empty_pages, allowMissingColumns=True).join(
        attempts, _PAGE_KEY, "left"
    )
    pages = materialize(
        pages.fillna({"records": 0, "loaded": 0, "failed": False, "requests": 1})
    )
    failed_flag = F.col("failed").cast("int")
    pages = (
        OrderedGroups.of(pages, ["run_id"], ["page_skip"])
        .running({"total": "loaded", "failures": failed_flag})
        .rows
    )
    pages = join_lookup(
        pages, runs.select("run_id", "budget", "limit"), ["run_id"], costly_facts=True
    )
    return pages.filter(
        (F.col("failures") == failed_flag)
        & (F.col("total") - F.col("loaded") < F.col("budget"))
    )


def _build_run_report(
    settings: DataFrame, pages: DataFrame, upsert_counts: DataFrame
) -> DataFrame:
    attempts = pages.groupBy("run_id").agg(
        F.sum("requests").alias("requests"), F.bool_or("failed").alias("failed")
    )
    received_by_run = pages.filter(~F.col("failed")).groupBy("run_id")
    totals = received_by_run.agg(
        F.sum("records").alias("records"),
        F.sum("loaded").alias("loaded"),
        F.max("latest").alias("latest"),
        F.bool_or(F.col("records") < F.col("limit")).alias("finished"),
    )
    runs = (
        settings.join(attempts, "run_id", "left")
        .join(totals, "run_id", "left")
        .join(upsert_counts, "run_id", "left")
    )
    finished = F.col("finished")
    outcome = F.when(F.col("problem").isNotNull(), "rejected").when(
        F.col("failed"), "failed"
    )
    return runs.fillna(
        0, ["requests", "records", "loaded", "rows_won", "rows_added"]
    ).select(
        "run_id",
        outcome.when(finished, "finished").otherwise("budget").alias("outcome"),
        "requests",
        "loaded",
        (F.col("records") - F.col("loaded")).alias("quarantined"),
        F.when(finished, 0)
        .otherwise(F.col("start") + F.col("records"))
        .alias("next_offset"),
        F.greatest("saved_day", F.when(finished, F.col("latest"))).alias(
            "last_sync_date"
        ),
        "rows_won",
        "rows_added",
        F.try_add("saved_total", "loaded").alias("total_processed"),
    )


def sync_exported(
    store: RecallStore, runs: DataFrame, records: DataFrame, faults: DataFrame
) -> DataFrame:
    """Paginate each run's `records` (run_id, record_id, record) from its saved offset, and load the received pages.

    Each page gets three attempts; those listed in `faults` (run_id, page_skip, attempt) fail. A run's `outcome` is
    'rejected' for invalid settings, 'failed' if a page fails, 'finished' after a short page and 'budget' otherwise.
    A failed run keeps its earlier pages and does not affect other runs. For each key, the last record from the most
    recently started run is kept. The returned states are saved to the store's `run_states` table after the data.
    """
    settings = parse_run_settings(runs).withColumn(
        "start", F.greatest("saved_offset", F.lit(0))
    )
    valid_runs = settings.filter(F.col("problem").isNull())
    with staged(
        _apply_date_filter(records, valid_runs, store.state.layout)
    ) as filtered:
        paginated = materialize(_assign_page_positions(filtered))
        requested_pages = materialize(
            _get_requested_pages(paginated, valid_runs, faults)
        )
        received = paginated.join(
            requested_pages.filter(~F.col("failed")).select(*_PAGE_KEY, "records"),
            _PAGE_KEY,
        )
        flat_df = filtered.join(
            materialize(
                received.select("record_id", "page_skip", "position", "records")
            ),
            "record_id",
        )
        flat_df = flat_df.withColumnsRenamed(
            {"record_id": "fetch_id", "started_at": "fetched_at"}
        )
        upsert_counts = materialize(count_upserts_by_run(flat_df, store))
        load_records(store, flat_df, store.state.counted)
    return publish(
        _build_run_report(settings, requested_pages, upsert_counts),
        f"{store.path}/run_states",
    )

"""Sync from pages that have already landed in storage."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.dates import format_compact_date
from feedlake.operators.joins import join_lookup
from feedlake.operators.ordered import OrderedGroups
from feedlake.sources.layout import FeedLayout
from feedlake.sources.pages import (
    HTTP_OK,
    PAGE_ORDER,
    read_requests,
    summarize_responses,
)
from feedlake.sources.storage import Folder, materialize, staged
from feedlake.sync.load import flatten_records, load_records
from feedlake.sync.settings import SyncSettings
from feedlake.sync.state import LoadSummary, PageCursor, SyncState
from feedlake.sync.store import RecallStore

# The budget cutoff search first parses enough pages for this multiple of the budget, then grows by the same factor.
_HORIZON_GROWTH_FACTOR = 4


@dataclass(frozen=True)
class SyncResult:
    """A run's load summary, whether it reached the end of the feed, and its saved state."""

    load: LoadSummary
    finished: bool
    state: SyncState


def sync(
    spark: SparkSession,
    source: str,
    target: str,
    settings: SyncSettings = SyncSettings(),
    source_format: str = "parquet",
    layout: FeedLayout | None = None,
) -> SyncResult:
    """Merge the pages at `source` into the table under `target`, resuming from its saved state.

    Whole pages are loaded in fetch order until the budget is reached. The next run resumes from the following page,
    and the run that loads the last page advances the date cursor. Only pages recorded as loaded are skipped, so
    late-arriving pages are still processed. Pass a `layout` when creating a target for records other than recalls.
    """
    requests = read_requests(spark, source, source_format)
    return sync_requests(
        RecallStore(spark, target, layout),
        requests,
        Folder(spark, source).address,
        settings,
    )


def sync_requests(
    store: RecallStore, requests: DataFrame, source: str, settings: SyncSettings
) -> SyncResult:
    """Run `sync` on a request log, or its pending subset, already read from the address `source`."""
    state = store.state.begin(source, settings.mode)
    requests = _get_pending_requests(
        requests.filter(F.col("http_status") == HTTP_OK), store, state
    )
    next_page = (
        None
        if settings.max_records is None
        else _find_first_page_over_budget(settings.max_records, requests, state)
    )
    if next_page:
        requests = requests.filter(~_at_or_after(next_page))

    finished = next_page is None
    with staged(flatten_records(requests, _since(state), state.layout)) as flat_df:

        def build_next_state(summary: LoadSummary) -> SyncState:
            pages = flat_df.filter(F.col("position") <= 0).select(*PAGE_ORDER)
            if state.pages_read:
                pages = pages.unionByName(store.page_list(state.pages_read)).distinct()
            return replace(
                state.after(summary, finished, next_page),
                pages_read=store.write_page_list(pages),
            )

        return SyncResult(
            load_records(store, flat_df, build_next_state), finished, store.state
        )


def _since(state: SyncState) -> Column | None:
    return F.lit(format_compact_date(state.since)) if state.since else None


def _at_or_after(cursor: PageCursor) -> Column:
    """Match pages at or after `cursor`, comparing column by column so that predicate pushdown can skip files."""
    fetched_at = F.col("fetched_at")
    cursor_time = F.timestamp_micros(F.lit(cursor.fetched_micros))
    return (fetched_at > cursor_time) | (
        (fetched_at == cursor_time) & (F.col("fetch_id") >= cursor.fetch_id)
    )


def _get_pending_requests(
    requests: DataFrame, store: RecallStore, state: SyncState
) -> DataFrame:
    """Return the requests still pending in the current pass. A pass without a date filter reprocesses loaded pages."""
    if not state.pages_read or not (state.since or state.next_page):
        return requests
    processed = store.page_list(state.pages_read)
    if not state.since:
        processed = processed.filter(~_at_or_after(state.next_page))
    pending = materialize(
        requests.select(*PAGE_ORDER)
        .distinct()
        .join(processed, list(PAGE_ORDER), "left_anti")
    )
    # The lower bound lets the scan skip response bodies in files that contain only earlier pages.
    earliest = F.timestamp_micros(
        F.lit(pending.agg(F.min(F.unix_micros("fetched_at"))).first()[0]).cast("long")
    )
    return join_lookup(
        requests.filter(F.col("fetched_at") >= earliest), pending, PAGE_ORDER
    )


def _find_first_page_over_budget(
    budget: int, requests: DataFrame, state: SyncState
) -> PageCursor | None:
    """Return the first page excluded by the budget, if any. Avoids parsing a large backlog for a small budget."""
    capacity = requests.agg(F.sum(F.greatest("page_limit", F.lit(1)))).first()[0]
    if not capacity:
        return None
    scan_fraction = _HORIZON_GROWTH_FACTOR * max(budget, 1) / capacity
    while scan_fraction < 1:
        horizon_micros = requests.agg(
            F.percentile_approx(F.unix_micros("fetched_at"), scan_fraction)
        ).first()[0]
        earliest_requests = requests.filter(
            F.col("fetched_at") <= F.timestamp_micros(F.lit(horizon_micros))
        )
        if cursor := _scan_for_budget_cutoff(budget, earliest_requests, state):
            return cursor
        scan_fraction *= _HORIZON_GROWTH_FACTOR
    return _scan_for_budget_cutoff(budget, requests, state)


def _scan_for_budget_cutoff(
    budget: int, requests: DataFrame, state: SyncState
) -> PageCursor | None:
    pages = (
        summarize_responses(requests, _since(state), state.layout)
        .filter("is_page")
        .select(*PAGE_ORDER, "loaded")
    )
    running_totals = (
        OrderedGroups.of(materialize(pages), [], PAGE_ORDER)
        .running({"total": "loaded"})
        .rows
    )
    over_budget = running_totals.filter(F.col("total") - F.col("loaded") >= budget)
    first_page = over_budget.agg(
        F.min(F.struct(F.unix_micros("fetched_at"), "fetch_id"))
    ).first()[0]
    return PageCursor(*first_page) if first_page else None

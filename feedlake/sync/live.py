"""Sync directly from the remote feed."""

import math
import uuid
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.operators.pagination import MAX_PAGE_LIMIT
from feedlake.sources.layout import FeedLayout
from feedlake.sources.remote import RemoteFeed
from feedlake.sources.storage import staged
from feedlake.sync.landed import SyncResult
from feedlake.sync.load import flatten_records, load_records
from feedlake.sync.settings import SyncSettings
from feedlake.sync.state import LoadSummary, SyncState
from feedlake.sync.store import RecallStore

# A failure loses at most this many pages, equivalent to four minutes of the API quota.
PAGES_PER_CHECKPOINT = 960
# A full page is about 1 MB. Small files bound reader memory and allow more parallelism for parsing than for fetching.
_RESPONSES_PER_FILE = 16


class FeedUnavailable(RuntimeError):
    """A page could not be fetched. Earlier pages are loaded, and the next run resumes from the failed page."""


@dataclass(frozen=True)
class _StopOffset:
    """The first offset without a full page. `records` is None if its last attempt failed."""

    page_skip: int
    records: int | None
    http_status: int | None


def sync_live(
    spark: SparkSession,
    feed: RemoteFeed,
    target: str,
    settings: SyncSettings = SyncSettings(),
    pages_per_checkpoint: int = PAGES_PER_CHECKPOINT,
    layout: FeedLayout | None = None,
) -> SyncResult:
    """Fetch pages from the saved offset until the feed ends or the budget is reached, and merge them into `target`.

    The date filter is applied server-side. Responses are first written to `target`/landed as a request log, so that
    later steps can be retried without refetching and the requests can be audited.
    """
    store = RecallStore(spark, target, layout)
    feed = replace(feed, cursor_field=store.state.layout.cursor_field)
    page_limit = min(settings.page_limit, MAX_PAGE_LIMIT)
    budget = math.inf if settings.max_records is None else settings.max_records
    total, stop = LoadSummary(), None
    while total.loaded < budget and not stop:
        state = store.state.begin(feed.url, settings.mode)
        page_count = math.ceil(
            min((budget - total.loaded) / page_limit, pages_per_checkpoint)
        )
        offsets = range(
            state.last_cursor, state.last_cursor + page_count * page_limit, page_limit
        )
        requests = _land_requests(
            feed.fetch(spark, state.loads + 1, offsets, state.since), store
        )
        stop = _find_stop_offset(requests)
        total += _load(store, state, requests, stop, offsets.stop)
        if stop and stop.records is None:
            status_text = (
                f"status {stop.http_status}" if stop.http_status else "no answer"
            )
            raise FeedUnavailable(
                f"No page at offset {stop.page_skip}: the last attempt got {status_text}"
            )
    return SyncResult(total, stop is not None, store.state)


def _land_requests(requests: DataFrame, store: RecallStore) -> DataFrame:
    path = f"{store.path}/landed/fetch={uuid.uuid4().hex}"
    requests.write.option("maxRecordsPerFile", _RESPONSES_PER_FILE).parquet(path)
    return store.spark.read.schema(requests.schema).parquet(path)


def _find_stop_offset(requests: DataFrame) -> _StopOffset | None:
    offsets = requests.groupBy("page_skip", "page_limit").agg(
        F.max("records").alias("records"),
        F.max_by("http_status", "attempt").alias("http_status"),
    )
    incomplete_pages = offsets.filter(
        F.coalesce("records", F.lit(0)) < F.col("page_limit")
    )
    first_page = incomplete_pages.orderBy("page_skip").drop("page_limit").first()
    return _StopOffset(*first_page) if first_page else None


def _load(
    store: RecallStore,
    state: SyncState,
    requests: DataFrame,
    stop: _StopOffset | None,
    end: int,
) -> LoadSummary:
    """Load the contiguous pages up to `stop` (all pages if it is None), and checkpoint the offset to resume from."""
    finished = stop is not None and stop.records is not None
    next_offset = stop.page_skip if stop else end

    def build_next_state(summary: LoadSummary) -> SyncState:
        new_state = state.after(summary, finished)
        return new_state if finished else replace(new_state, last_cursor=next_offset)

    contiguous_requests = requests.filter(F.col("page_skip") <= next_offset).drop(
        "records"
    )
    with staged(flatten_records(contiguous_requests, layout=state.layout)) as flat_df:
        return load_records(store, flat_df, build_next_state)

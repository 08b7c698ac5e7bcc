"""Backfill landed pages with one incremental sync per year, logging the metrics of each run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.dates import utc_day
from feedlake.operators.frames import create_literal_df
from feedlake.sources.pages import read_requests
from feedlake.sources.storage import Folder
from feedlake.sources.versioned import VersionedTable
from feedlake.sync.landed import SyncResult, sync_requests
from feedlake.sync.settings import INCREMENTAL, SyncSettings
from feedlake.sync.store import RecallStore

_LOG_SCHEMA = (
    "run_year int, bad_pages bigint, quarantined bigint, loaded bigint, skipped bigint, rows_added bigint, "
    "rows_replaced bigint, columns_added bigint, table_rows bigint, total_processed bigint, cursor_after date"
)


def _build_log_entry(
    year: int, result: SyncResult, rows_before: int, rows_after: int
) -> dict:
    load = result.load
    cursor = result.state.last_sync_date
    return {
        "run_year": year,
        "bad_pages": load.unreadable_pages,
        "quarantined": load.quarantined - load.unreadable_pages,
        "loaded": load.loaded,
        "skipped": load.skipped,
        "rows_added": rows_after - rows_before,
        "rows_replaced": load.keys - (rows_after - rows_before),
        "columns_added": load.new_fields,
        "table_rows": rows_after,
        "total_processed": result.state.total_processed,
        "cursor_after": cursor and cursor.isoformat(),
    }


def sync_by_year(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Run an incremental sync with no record limit for each UTC year with fetched pages, and return the run log.

    Each run starts from only the persisted table and state. Its log entry is added to the target's `run_log` table
    after its data is committed.
    """
    requests = read_requests(spark, source)
    fetch_year = F.year(utc_day("fetched_at"))
    run_log = VersionedTable(spark, f"{target.rstrip('/')}/run_log")
    rows_before = RecallStore(spark, target).rows().count()
    for run_year in sorted(requests.agg(F.collect_set(fetch_year)).first()[0]):
        store = RecallStore(spark, target)
        settings = SyncSettings(INCREMENTAL, max_records=None)
        result = sync_requests(
            store,
            requests.filter(fetch_year == run_year),
            Folder(spark, source).address,
            settings,
        )
        rows_after = store.rows().count()
        log_entry = create_literal_df(
            spark,
            [_build_log_entry(run_year, result, rows_before, rows_after)],
            _LOG_SCHEMA,
        )
        run_log.merge(log_entry, lambda entries: entries.coalesce(1))
        rows_before = rows_after
    return (
        run_log.read() if run_log.exists else create_literal_df(spark, [], _LOG_SCHEMA)
    )

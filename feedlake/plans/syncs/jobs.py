"""Jobs that run an end-to-end sync and return its output."""

from pyspark.sql import DataFrame, SparkSession

from feedlake.analytics.reports import compare_distributions
from feedlake.operators.frames import pick, repartition_small_scan
from feedlake.operators.search import compare_searches
from feedlake.plans.inputs import load_request_log, create_working_store
from feedlake.recall import KEY, TABLE_COLUMNS, active
from feedlake.sources.pages import split_records
from feedlake.sources.storage import work_folder
from feedlake.sources.tables import load_table, table_path
from feedlake.sync.configured import run_configured_syncs
from feedlake.sync.exported import sync_exported
from feedlake.sync.landed import sync
from feedlake.sync.scheduled import sync_by_year
from feedlake.sync.settings import FULL, INCREMENTAL, SyncSettings
from feedlake.sync.store import FETCH_ID, LOAD, POSITION, scan_table

_FULL_SYNC_SETTINGS = SyncSettings(FULL, max_records=None)


def sync_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial load of all landed pages into the flat recall table, with one row per recall number."""
    target_path = work_folder(spark, "sync-full")
    sync(spark, table_path(data_dir, "feed_pages"), target_path, _FULL_SYNC_SETTINGS)
    return pick(scan_table(spark, target_path), TABLE_COLUMNS)


def sync_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the records reported since the saved cursor into the stored table and return the result."""
    target_path = create_working_store(spark, data_dir, "sync-incremental").path
    sync(
        spark,
        table_path(data_dir, "feed_pages"),
        target_path,
        SyncSettings(INCREMENTAL, max_records=None),
    )
    return pick(scan_table(spark, target_path), TABLE_COLUMNS)


def sync_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial load with a budget of half the records, resume it, and return each row with its lineage."""
    source_path = table_path(data_dir, "feed_pages")
    target_path = work_folder(spark, "sync-resume")
    record_count = (
        split_records(load_request_log(spark, data_dir)).filter("loads").count()
    )
    sync(
        spark,
        source_path,
        target_path,
        SyncSettings(FULL, max_records=(record_count + 1) // 2),
    )
    sync(spark, source_path, target_path, _FULL_SYNC_SETTINGS)
    return scan_table(spark, target_path).selectExpr(
        KEY,
        f"{FETCH_ID} AS fetch_id",
        f"{POSITION} AS position",
        f"{LOAD} AS invocation",
        "status",
        "classification",
        "report_date",
    )


def sync_configured_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every logged sync against the stored table with its own settings and return each run's outcome."""
    store = create_working_store(spark, data_dir, "sync-configured-runs")
    return run_configured_syncs(
        store,
        load_table(spark, data_dir, "sync_runs"),
        load_request_log(spark, data_dir),
    )


def sync_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the report distributions before and after a full sync into the stored table."""
    store = create_working_store(spark, data_dir, "sync-and-report")
    before_df = store.recalls.read()
    sync(spark, table_path(data_dir, "feed_pages"), store.path, _FULL_SYNC_SETTINGS)
    return compare_distributions(before_df, scan_table(spark, store.path))


def sync_and_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each saved search's matches before and after a full sync into the stored table."""
    store = create_working_store(spark, data_dir, "sync-and-search")
    before_df = active(store.recalls.read())
    sync(spark, table_path(data_dir, "feed_pages"), store.path, _FULL_SYNC_SETTINGS)
    after_df = active(scan_table(spark, store.path))
    search_requests = load_table(spark, data_dir, "search_requests")
    return compare_searches(
        before_df, after_df, search_requests, KEY
    ).withColumnRenamed("top_count", "top_recalls")


def sync_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync into the stored table year by year and report what each run loaded, skipped, quarantined and changed."""
    target_path = create_working_store(spark, data_dir, "sync-run-summary").path
    return sync_by_year(spark, table_path(data_dir, "feed_pages"), target_path)


def sync_live_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every logged sync against its snapshot of the remote feed, retrying failed requests."""
    runs = load_table(spark, data_dir, "sync_runs")
    faults = load_table(spark, data_dir, "remote_faults")
    records = repartition_small_scan(load_table(spark, data_dir, "remote_records"))
    return sync_exported(
        create_working_store(spark, data_dir, "sync-remote"), runs, records, faults
    ).drop("total_processed")

"""Jobs that backfill a streaming query from a stored table, across a stop and restart, and return its output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.columns import string_columns
from feedlake.operators.frames import pick, repartition_small_scan
from feedlake.operators.search import SavedSearches
from feedlake.plans.inputs import load_request_log, create_working_store
from feedlake.recall import TABLE_COLUMNS
from feedlake.sources.storage import work_folder
from feedlake.sources.tables import load_table
from feedlake.sources.versioned import VersionedTable
from feedlake.streaming import alerts, monitors, table_sync
from feedlake.streaming.backfill import backfill
from feedlake.streaming.deliveries import delivery_columns
from feedlake.sync.store import scan_table


def sync_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a stream of landed pages into the stored table and return the result."""
    target_path = create_working_store(spark, data_dir, "sync-stream").path
    request_log = load_request_log(spark, data_dir)
    backfill(
        request_log,
        "fetch_id",
        lambda landing_dir: table_sync.sync_stream(spark, landing_dir, target_path),
    )
    return pick(scan_table(spark, target_path), TABLE_COLUMNS)


def stream_current_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the report distributions as newer record versions move recalls between groups."""
    target_path = work_folder(spark, "current-counts")
    deliveries = pick(
        load_table(spark, data_dir, "recall_feed"),
        delivery_columns(monitors.COUNTED_FIELDS),
    )
    backfill(
        deliveries,
        "delivery_id",
        lambda landing_dir: monitors.maintain_current_counts(
            spark, landing_dir, target_path
        ),
    )
    return VersionedTable(spark, target_path).read()


def stream_weekly_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly volume and data quality metrics over deduplicated deliveries."""
    target_path = work_folder(spark, "weekly-deliveries")
    deliveries = pick(
        load_table(spark, data_dir, "recall_feed"),
        delivery_columns(monitors.WEEKLY_FIELDS),
    )
    backfill(
        deliveries,
        "delivery_id",
        lambda landing_dir: monitors.keep_weekly_deliveries(
            spark, landing_dir, target_path
        ),
    )
    return VersionedTable(spark, target_path).read()


def stream_class_one_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert for each recall that newly appears as Class I in the stream."""
    target_path = work_folder(spark, "class-one-alerts")
    recalls = load_table(spark, data_dir, "recalls")
    deliveries = pick(
        load_table(spark, data_dir, "recall_feed"),
        delivery_columns(alerts.CLASS_ONE_FIELDS),
    )
    backfill(
        deliveries,
        "delivery_id",
        lambda landing_dir: alerts.raise_class_one_alerts(
            spark, landing_dir, recalls, target_path
        ),
    )
    return alerts.class_one_alerts(spark, target_path).read()


def stream_search_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match incoming records against the saved term and phrase searches, emitting one hit per search and recall."""
    target_path = work_folder(spark, "search-alerts")
    feed = load_table(spark, data_dir, "recall_feed")
    search_requests = load_table(spark, data_dir, "search_requests").filter(
        F.col("kind") == "match"
    )
    searches = SavedSearches(search_requests, string_columns(feed))
    deliveries = repartition_small_scan(pick(feed, delivery_columns(searches.fields)))
    backfill(
        deliveries,
        "delivery_id",
        lambda landing_dir: alerts.record_search_hits(
            spark, landing_dir, searches, target_path
        ),
    )
    return alerts.open_search_hits_table(spark, target_path).read()

"""Jobs that audit sync reliability and data quality."""

from pyspark.sql import DataFrame, SparkSession

from feedlake.audits import deliveries, fields, keys, requests
from feedlake.operators import constraints
from feedlake.plans.inputs import STORED_CURSOR, load_active_recalls, load_request_log
from feedlake.sources.storage import work_folder
from feedlake.sources.tables import load_table
from feedlake.sources.versioned import publish
from feedlake.sync.settings import parse_run_settings


def _load_feed_and_recalls(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "recall_feed"), load_table(
        spark, data_dir, "recalls"
    )


def sync_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each run's pages cover the total record count reported by the feed."""
    return requests.sync_completeness(
        load_request_log(spark, data_dir), load_table(spark, data_dir, "sync_runs")
    )


def request_rate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each account's requests against the per-minute and daily rate limits without exposing its API key."""
    request_log = load_table(spark, data_dir, "feed_pages")
    runs = load_table(spark, data_dir, "sync_runs")
    return requests.request_rate_audit(request_log, runs)


def retry_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by month and outcome, including how many failures were recovered by a retry."""
    return requests.retry_summary(load_request_log(spark, data_dir))


def page_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect unstable feed ordering by finding keys that were added or removed when a run refetched an offset."""
    return requests.detect_page_drift(load_request_log(spark, data_dir))


def validate_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each logged run's settings, returning either the error or the resolved mode, cursor and budget."""
    settings = parse_run_settings(load_table(spark, data_dir, "sync_runs"))
    return settings.select("run_id", "outcome", "problem", "saved_day", "budget")


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest report date and the resulting cursor for each delivery day."""
    return deliveries.high_water_mark(
        load_table(spark, data_dir, "recall_feed"), STORED_CURSOR
    )


def cursor_missed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving recalls and changes that a report-date cursor misses and only a full sync picks up."""
    return deliveries.cursor_missed_changes(
        *_load_feed_and_recalls(spark, data_dir), STORED_CURSOR
    )


def sync_operation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of new, changed, unchanged and rejected records, updates, deletes and table rows."""
    updates = load_table(spark, data_dir, "recall_updates")
    deletes = load_table(spark, data_dir, "recall_deletes")
    return deliveries.count_daily_operations(
        *_load_feed_and_recalls(spark, data_dir), updates, deletes
    )


def reconcile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored table against the feed, labelling each recall as missing, extra, current or stale."""
    return deliveries.reconcile_table(*_load_feed_and_recalls(spark, data_dir))


def ignored_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the updates and deletes that have no effect on the stored table, with the reason for each."""
    updates = load_table(spark, data_dir, "recall_updates")
    deletes = load_table(spark, data_dir, "recall_deletes")
    return deliveries.find_ignored_operations(
        load_table(spark, data_dir, "recalls"), updates, deletes
    )


def field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new value of every field overwritten by a delivery."""
    return deliveries.field_changes(*_load_feed_and_recalls(spark, data_dir))


def status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the SCD Type 2 history of each recall's status and hazard class, which upserts do not retain."""
    history = deliveries.status_history(load_table(spark, data_dir, "recall_feed"))
    return publish(history, work_folder(spark, "status-history"))


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the deliveries that violate each allowed-value or identifier-pattern rule in the data dictionary."""
    feed = load_table(spark, data_dir, "recall_feed")
    rules = load_table(spark, data_dir, "field_rules")
    return constraints.check_constraints(feed, rules, "delivery_id")


def dictionary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift from the data dictionary: fields that are undeclared, never sent or of the wrong type."""
    return fields.dictionary_drift(
        load_request_log(spark, data_dir), load_table(spark, data_dir, "field_rules")
    )


def date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid or inconsistent stored dates, which distort the cursor and yearly counts."""
    return fields.date_audit(load_active_recalls(spark, data_dir))


def key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recall numbers where distinct recalls overwrite each other, and key variants that split one recall."""
    return keys.key_collisions(
        load_table(spark, data_dir, "recalls"),
        load_table(spark, data_dir, "recall_feed"),
    )

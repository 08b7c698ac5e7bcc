"""Inputs shared across jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedlake.recall import active
from feedlake.sources.pages import read_requests
from feedlake.sources.storage import work_folder
from feedlake.sources.tables import load_table, table_path
from feedlake.sync.store import RecallStore

# The date cursor that was saved with the stored table.
STORED_CURSOR = date(2021, 6, 30)


def load_active_recalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored recalls, excluding soft-deleted rows."""
    return active(load_table(spark, data_dir, "recalls"))


def load_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the request log, ready for its response bodies to be parsed."""
    return read_requests(spark, table_path(data_dir, "feed_pages"))


def create_working_store(spark: SparkSession, data_dir: str, label: str) -> RecallStore:
    """Create a sync target seeded with the stored table and its cursor."""
    store = RecallStore(spark, work_folder(spark, label))
    store.start_from(table_path(data_dir, "recalls"), STORED_CURSOR)
    return store

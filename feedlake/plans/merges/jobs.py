"""Jobs that apply changes to the stored table, write the result and return it."""

from pyspark.sql import DataFrame, SparkSession

from feedlake.plans.inputs import create_working_store
from feedlake.sources.tables import load_table
from feedlake.sync.changes import commit_changes


def upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest delivery of each recall into the table."""
    deliveries = load_table(spark, data_dir, "recall_feed")
    return commit_changes(
        create_working_store(spark, data_dir, "upsert"), deliveries=deliveries
    )


def apply_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the latest update for each recall and field to the table."""
    updates = load_table(spark, data_dir, "recall_updates")
    return commit_changes(
        create_working_store(spark, data_dir, "apply-updates"), updates=updates
    )


def soft_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag withdrawn recalls as deleted without removing their rows."""
    deletes = load_table(spark, data_dir, "recall_deletes")
    return commit_changes(
        create_working_store(spark, data_dir, "soft-delete"), deletes=deletes
    )


def apply_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all deliveries, updates and deletes to the table in chronological order."""
    return commit_changes(
        create_working_store(spark, data_dir, "apply-change-log"),
        deliveries=load_table(spark, data_dir, "recall_feed"),
        updates=load_table(spark, data_dir, "recall_updates"),
        deletes=load_table(spark, data_dir, "recall_deletes"),
    )

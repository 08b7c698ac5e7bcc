"""Jobs that run a single sync step over the whole request log or feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from feedlake import recall
from feedlake.functions import dates, json_text
from feedlake.functions.columns import quoted
from feedlake.operators import shape
from feedlake.plans.inputs import load_request_log, create_working_store
from feedlake.sources import pages
from feedlake.sources.storage import materialize, staged, work_folder
from feedlake.sources.tables import load_table
from feedlake.sync import evolution, load, paging, quarantine, run_states


def paged_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offsets each run reaches, with three attempts per page, until a page is short, is empty or fails."""
    return paging.walk_offsets(load_request_log(spark, data_dir))


def unwrap_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each page into one row per result, with its feed offset and response metadata."""
    return pages.unwrap_results(load_request_log(spark, data_dir))


def quarantine_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return malformed pages and records with their rejection reasons. Valid ones are written alongside them."""
    return quarantine.quarantine_malformed(
        load_request_log(spark, data_dir), work_folder(spark, "quarantine")
    ).rejected


def flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten nested deliveries into top-level columns, encoding arrays as JSON strings."""
    return shape.flatten(load_table(spark, data_dir, "recall_feed"))


def flatten_json_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode arbitrarily nested raw records into name-value pairs without a predefined schema."""
    return pages.explode_record_cells(load_request_log(spark, data_dir)).drop(
        "fetched_at"
    )


def array_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and stored JSON string of every delivered array. Empty arrays are stored as null."""
    deliveries = load_table(spark, data_dir, "recall_feed")
    array_exprs = (
        f"{path} AS {quoted(name)}"
        for name, (path, data_type) in shape.leaf_fields(deliveries.schema).items()
        if isinstance(data_type, ArrayType)
    )
    unpivoted_df = (
        deliveries.selectExpr("delivery_id", *array_exprs)
        .unpivot("delivery_id", None, "field_name", "list")
        .dropna()
    )
    return unpivoted_df.select(
        "delivery_id",
        "field_name",
        F.size("list").alias("elements"),
        json_text.array_to_json("list").alias("stored"),
    )


def add_sync_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit columns that each delivery would be stored with."""
    deliveries_with_metadata = recall.add_sync_metadata(
        load_table(spark, data_dir, "recall_feed"), F.col("received_at")
    )
    return deliveries_with_metadata.select(
        "delivery_id", recall.KEY, recall.SYNCED_AT, recall.DELETED
    )


def compact_date_to_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each delivery's report date to the ISO cursor format, or null if it is not a valid cursor."""
    return load_table(spark, data_dir, "recall_feed").select(
        "delivery_id",
        "report_date",
        dates.compact_date_to_iso("report_date").alias("report_date_iso"),
    )


def evolve_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all landed records into the stored table and return the columns and types of the evolved schema."""
    store = create_working_store(spark, data_dir, "evolve-schema")
    with staged(
        load.flatten_records(load_request_log(spark, data_dir))
    ) as flattened_df:
        schema_df = materialize(
            evolution.describe_evolved_schema(flattened_df, store.recalls.read())
        )
        load.load_records(store, flattened_df, store.state.counted)
    return schema_df


def page_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's checkpoint after every page: cumulative record count, latest report date and next offset."""
    return paging.page_checkpoints(load_request_log(spark, data_dir))


def record_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the whole pages that each run consumes before its record budget is exhausted."""
    return paging.record_budget(
        load_request_log(spark, data_dir), load_table(spark, data_dir, "sync_runs")
    )


def sync_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state saved by each run: a resume offset if interrupted, or an advanced date cursor if complete."""
    request_log = load_request_log(spark, data_dir)
    runs = load_table(spark, data_dir, "sync_runs")
    return run_states.advance_states(
        request_log, runs, work_folder(spark, "sync-states")
    )

"""Load step shared by all syncs: flatten records, evolve the schema, quarantine, upsert and save the state."""

import logging
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.columns import as_column
from feedlake.functions.dates import compact_date
from feedlake.functions.json_cells import flatten_entries
from feedlake.operators.joins import broadcast_if_small
from feedlake.operators.merge import last_per_key, upsert
from feedlake.sources.layout import RECALL_FEED, FeedLayout
from feedlake.sources.pages import (
    PAGE_ORDER,
    RECORD_DAY,
    RECORD_KEY,
    WHOLE_PAGE_POSITION,
    split_records,
)
from feedlake.sync.evolution import TableSchema
from feedlake.sync.state import LoadSummary, SyncState
from feedlake.sync.store import AS_OF, FETCH_ID, POSITION, RecallStore

logger = logging.getLogger(__name__)

QUARANTINE_COLUMNS = (
    "fetch_id",
    "position",
    "run_id",
    "page_skip",
    "fetched_at",
    "reason",
    "raw",
)
RECORD_ORDER = (*PAGE_ORDER, "position")


def with_cells(records: DataFrame) -> DataFrame:
    """Add `cells`, a map from flattened field name to cell, to each loadable record from `classify_records`."""
    cells = F.when(
        F.col("loads"), F.map_from_entries(flatten_entries(F.col("element")))
    )
    return records.withColumn("cells", cells).drop("element")


def flatten_records(
    requests: DataFrame, since: Column | None = None, layout: FeedLayout = RECALL_FEED
) -> DataFrame:
    """Split responses into records and flatten each loadable record into a `cells` map."""
    return with_cells(split_records(requests, since, layout))


def load_records(
    store: RecallStore,
    flat_df: DataFrame,
    build_next_state: Callable[[LoadSummary], SyncState],
) -> LoadSummary:
    """Load the output of `flatten_records` into a store. `flat_df` is read several times and should be `staged`.

    The quarantine is written first, then the table and state are committed together. Each step is idempotent,
    so an interrupted load can safely be rerun.
    """
    target_df = store.rows()
    records = flat_df.filter("loads")
    layout = store.state.layout
    schema = TableSchema(target_df, store.state.untyped_columns, records, layout)
    summary = replace(_summarize_load(flat_df), new_fields=len(schema.new_fields))
    if summary.quarantined:
        rejected_df = flat_df.filter(F.col("reason").isNotNull()).select(
            *QUARANTINE_COLUMNS
        )
        store.quarantine().merge(
            rejected_df, lambda df: df.dropDuplicates(["fetch_id", "position"])
        )
    state = replace(build_next_state(summary), untyped_columns=schema.untyped_columns)
    if summary.loaded or not store.recalls.exists:
        target_df = schema.widened(target_df)
        upsert_df = _select_records_to_upsert(records, target_df, layout.key)
        changed_keys = upsert_df.select(F.col(RECORD_KEY).alias(layout.key))
        if store.recalls.exists:
            changed_keys = _get_replaced_keys(changed_keys, target_df, layout.key)
        merged_df = upsert(
            target_df,
            schema.table_rows(upsert_df, state.loads),
            [layout.key],
            changed_keys,
        )
        store.recalls.replace(merged_df, state.to_dict())
    else:
        store.recalls.save_state(state.to_dict())
    logger.info(
        "Committed version %d of %s: %s",
        store.recalls.version.number,
        store.path,
        summary,
    )
    return summary


def _select_records_to_upsert(
    records: DataFrame, target_df: DataFrame, key: str
) -> DataFrame:
    """Return the latest fetched record per key, unless the target row is at least as recent.

    Pages can therefore be loaded repeatedly and in any order without overwriting a later delivery, update or delete.
    Adopted rows (null AS_OF) are replaced by any incoming record.
    """
    as_of, fetch_id = F.col(AS_OF), F.col(FETCH_ID)
    row_versions = target_df.filter(as_of.isNotNull()).select(
        as_column(key).alias(RECORD_KEY), AS_OF, FETCH_ID, POSITION
    )
    is_newer_on_tie = fetch_id.isNotNull() & (
        F.array("fetch_id", "position") > F.array(FETCH_ID, POSITION)
    )
    is_newer = (F.col("fetched_at") > as_of) | (
        (F.col("fetched_at") == as_of) & is_newer_on_tie
    )
    latest_df = last_per_key(records, [RECORD_KEY], RECORD_ORDER)
    return (
        latest_df.join(row_versions, RECORD_KEY, "left")
        .filter(as_of.isNull() | is_newer)
        .select(*records.columns)
    )


def _get_replaced_keys(
    changed_keys: DataFrame, target_df: DataFrame, key: str
) -> DataFrame:
    """Return the changed keys that already exist in the target table, reading only its key column.

    If these keys can be broadcast, unchanged rows are rewritten without a shuffle, however many rows are inserted.
    """
    return broadcast_if_small(
        changed_keys.join(target_df.select(as_column(key)), [key], "left_semi")
    )


def count_upserts_by_run(records: DataFrame, store: RecallStore) -> DataFrame:
    """Count the keys whose latest record came from each run (`rows_won`), and how many are new (`rows_added`)."""
    existing_keys = store.rows().select(
        as_column(store.state.layout.key).alias(RECORD_KEY), F.lit(True).alias("known")
    )
    return (
        records.filter("loads")
        .groupBy(RECORD_KEY)
        .agg(F.max_by("run_id", F.struct(*RECORD_ORDER)).alias("run_id"))
        .join(existing_keys, RECORD_KEY, "left")
        .groupBy("run_id")
        .agg(
            F.count("*").alias("rows_won"),
            F.count_if(F.col("known").isNull()).alias("rows_added"),
        )
    )


def _summarize_load(flat_df: DataFrame) -> LoadSummary:
    is_element = F.col("position") != WHOLE_PAGE_POSITION
    totals = flat_df.agg(
        F.count_if(F.col("records").isNotNull() & (F.col("position") <= 0)).alias(
            "pages"
        ),
        F.count_if(is_element).alias("elements"),
        F.count_if("loads").alias("loaded"),
        F.count("reason").alias("quarantined"),
        F.count_if(~is_element & F.col("reason").isNotNull()).alias("unreadable_pages"),
        F.count_distinct(F.when(F.col("loads"), F.col(RECORD_KEY))).alias("keys"),
        F.max(F.when(F.col("loads"), compact_date(RECORD_DAY))).alias("latest_report"),
    )
    return LoadSummary(**totals.first().asDict())

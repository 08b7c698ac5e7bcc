"""Apply deliveries, updates and deletes to the recall table.

Each function is an idempotent transformation from the input tables to the next version of the table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.operators.frames import pick
from feedlake.operators.merge import (
    aggregate_cell_updates,
    last_per_key,
    apply_cell_updates,
    upsert,
)
from feedlake.operators.schema import union_widened
from feedlake.operators.shape import flatten
from feedlake.recall import DELETED, DELIVERY_ORDER, KEY, SYNCED_AT, add_sync_metadata
from feedlake.sync.store import AS_OF, BOOKKEEPING_COLUMNS, RecallStore

_UPDATE_ORDER = ("issued_at", "update_id")
# Temporary column for change log replay: when a delivery last replaced the row, or null if none did.
_REPLACED_AT = "_replaced_at"


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery for each non-null key."""
    return last_per_key(
        deliveries.filter(F.col(KEY).isNotNull()), [KEY], DELIVERY_ORDER
    )


def _deliveries_to_rows(deliveries: DataFrame) -> DataFrame:
    return add_sync_metadata(
        flatten(get_latest_deliveries(deliveries)), F.col("received_at")
    ).drop(*DELIVERY_ORDER)


def upsert_deliveries(recalls: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Upsert the latest delivery for each recall. Nulls in a delivery overwrite existing values."""
    return apply_change_log(recalls, deliveries=deliveries)


def apply_updates(recalls: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply cell-level updates to existing rows. Updates to unknown keys or columns are ignored."""
    return apply_change_log(recalls, updates=updates)


def soft_delete(recalls: DataFrame, deletes: DataFrame) -> DataFrame:
    """Mark rows as deleted and keep their values. Deletes of unknown keys are ignored."""
    return apply_change_log(recalls, deletes=deletes)


def apply_change_log(
    recalls: DataFrame,
    deliveries: DataFrame | None = None,
    updates: DataFrame | None = None,
    deletes: DataFrame | None = None,
) -> DataFrame:
    """Apply all operations in timestamp order. On ties, deliveries apply first and deletes last.

    Operations are aggregated per key rather than replayed sequentially. A delivery supersedes all earlier operations,
    so each row is its latest delivery plus the latest update per cell and the latest delete, unless they predate it.
    """
    result_df = _replay_change_log(recalls, deliveries, updates, deletes)
    return result_df if AS_OF in recalls.columns else result_df.drop(AS_OF)


def _upsert_deliveries(recalls: DataFrame, deliveries: DataFrame | None) -> DataFrame:
    null_timestamp = F.lit(None).cast("timestamp")
    df = recalls.withColumns(
        {
            name: null_timestamp
            for name in (AS_OF, _REPLACED_AT)
            if name not in recalls.columns
        }
    )
    if deliveries is None:
        return df
    delivery_rows = _deliveries_to_rows(deliveries).withColumn(
        _REPLACED_AT, F.col(SYNCED_AT)
    )
    if AS_OF in recalls.columns:
        delivery_rows = delivery_rows.join(recalls.select(KEY, AS_OF), KEY, "left")
    return upsert(df, delivery_rows, [KEY], changed_keys=deliveries)


def _replay_change_log(
    recalls: DataFrame,
    deliveries: DataFrame | None,
    updates: DataFrame | None,
    deletes: DataFrame | None,
) -> DataFrame:
    """Apply the change log and advance AS_OF on changed rows, so that stale pages cannot overwrite them."""
    df = _upsert_deliveries(recalls, deliveries)
    output_columns = [name for name in df.columns if name != _REPLACED_AT]

    def is_applicable(issued_at: Column) -> Column:
        return F.col(_REPLACED_AT).isNull() | (issued_at >= F.col(_REPLACED_AT))

    modified_at = F.col(_REPLACED_AT)
    if updates is not None:
        per_key = aggregate_cell_updates(
            updates, df, KEY, _UPDATE_ORDER
        ).withColumnRenamed("cells", "_updates")
        applicable_updates = F.map_filter(
            "_updates", lambda _, update: is_applicable(update["issued_at"])
        )
        df = apply_cell_updates(
            df.join(per_key, KEY, "left").withColumn("_updates", applicable_updates),
            "_updates",
        )
        modified_at = F.greatest(
            modified_at, F.array_max(F.map_values("_updates")["issued_at"])
        )
    if deletes is not None:
        per_key = deletes.groupBy(KEY).agg(F.max("issued_at").alias("_deleted_at"))
        deleted_at = F.when(is_applicable(F.col("_deleted_at")), F.col("_deleted_at"))
        df = df.join(per_key, KEY, "left").withColumn(
            DELETED, F.col(DELETED) | deleted_at.isNotNull()
        )
        modified_at = F.greatest(modified_at, deleted_at)
    timestamp_columns = {
        SYNCED_AT: F.coalesce(modified_at, SYNCED_AT),
        AS_OF: F.greatest(modified_at, AS_OF),
    }
    return pick(df.withColumns(timestamp_columns), output_columns)


def get_keyless_operations(operations: DataFrame, operation_type: str) -> DataFrame:
    """Return the null-key operations of one type ('delivery', 'update' or 'delete'), with each full row as JSON."""
    return operations.filter(F.col(KEY).isNull()).select(
        F.lit(operation_type).alias("operation"),
        F.col(f"{operation_type}_id").alias("operation_id"),
        F.lit("missing_key").alias("reason"),
        F.to_json(F.struct("*")).alias("raw"),
    )


def commit_changes(
    store: RecallStore,
    deliveries: DataFrame | None = None,
    updates: DataFrame | None = None,
    deletes: DataFrame | None = None,
) -> DataFrame:
    """Quarantine keyless operations, commit a new table version and return it without its bookkeeping columns."""
    logs_by_type = {"delivery": deliveries, "update": updates, "delete": deletes}
    logs = {op_type: log for op_type, log in logs_by_type.items() if log is not None}
    if not logs:
        raise ValueError("Give deliveries, updates or deletes")
    if store.state.layout.key != KEY:
        raise ValueError(
            f"Changes name their rows by {KEY}, which is not the key of this table"
        )
    keyless_df = union_widened(
        *(get_keyless_operations(log, op_type) for op_type, log in logs.items())
    )
    store.rejected_operations().merge(
        keyless_df, lambda df: df.dropDuplicates(["operation", "operation_id"])
    )
    store.recalls.replace(
        _replay_change_log(store.rows(), deliveries, updates, deletes),
        store.state.to_dict(),
    )
    return store.rows().drop(*BOOKKEEPING_COLUMNS)

"""Change feed audits: the changes made by each delivery, and those a date-based incremental sync would miss.

The *versions* of a recall are its stored row, if any, followed by its deliveries in the order they were received.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from feedlake.functions.columns import sql_text, string_columns, string_array_literal
from feedlake.functions.dates import compact_date, format_iso_midnight, utc_day
from feedlake.operators.joins import join_lookup
from feedlake.operators.ordered import OrderedGroups
from feedlake.recall import CURSOR_FIELD, DELIVERY_ORDER, KEY, SYNCED_AT, VALUE_FIELDS
from feedlake.sync.changes import get_latest_deliveries

# Fields that can change after a recall is first reported, without an update to its report date.
LIFECYCLE_FIELDS = ("status", "classification", "termination_date")


def _daily_window(last: int = Window.currentRow) -> WindowSpec:
    """Return a cumulative window ordered by day. With one row per day, a single partition is safe."""
    return Window.orderBy("day").rowsBetween(Window.unboundedPreceding, last)


def _struct_of(fields: Sequence[str]) -> Column:
    return F.expr(f"struct({', '.join(fields)})")


def with_previous_version(
    deliveries: DataFrame,
    recalls: DataFrame,
    fields: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return deduplicated deliveries with non-null keys, with `current` and `previous` structs of `fields`."""
    current = _struct_of(fields).alias("current")
    keyed_deliveries = deliveries.filter(F.col(KEY).isNotNull()).select(
        KEY, *DELIVERY_ORDER, *keep, current
    )
    # Stored rows have a null received_at, so they sort before all deliveries.
    versions = keyed_deliveries.unionByName(
        recalls.select(KEY, current), allowMissingColumns=True
    )
    ordered_versions = OrderedGroups.of(versions, [KEY], DELIVERY_ORDER).with_previous(
        "previous", F.col("current")
    )
    return ordered_versions.rows.filter(F.col("delivery_id").isNotNull())


def high_water_mark(deliveries: DataFrame, saved_cursor: date) -> DataFrame:
    """Return the latest valid report date and the resulting cursor for each UTC day of deliveries."""
    daily_stats = (
        deliveries.select(
            "delivery_id",
            utc_day("received_at").alias("day"),
            compact_date(CURSOR_FIELD).alias("mark"),
        )
        .distinct()
        .groupBy("day")
        .agg(
            F.count("*").alias("deliveries"),
            F.count("mark").alias("dated"),
            F.max("mark").alias("mark"),
        )
    )
    return daily_stats.select(
        F.col("day").alias("batch_day"),
        "deliveries",
        "dated",
        format_iso_midnight("mark").alias("batch_mark"),
        format_iso_midnight(
            F.greatest(F.max("mark").over(_daily_window()), F.lit(saved_cursor))
        ).alias("cursor_after"),
    )


def cursor_missed_changes(
    deliveries: DataFrame, recalls: DataFrame, saved_cursor: date
) -> DataFrame:
    """Find late-arriving new recalls and lifecycle changes, whose report date was before the cursor on arrival."""
    deliveries = deliveries.withColumns(
        {"day": utc_day("received_at"), "reported": compact_date(CURSOR_FIELD)}
    )
    cursor_day = F.greatest(
        F.max("mark").over(_daily_window(last=-1)), F.lit(saved_cursor)
    )
    daily_watermarks = deliveries.groupBy("day").agg(F.max("reported").alias("mark"))
    cursors = daily_watermarks.select("day", cursor_day.alias("cursor_day"))

    versions = with_previous_version(
        deliveries, recalls, LIFECYCLE_FIELDS, keep=["day", "reported"]
    )
    changes = versions.filter(~F.col("current").eqNullSafe(F.col("previous")))
    return (
        join_lookup(changes, cursors, ["day"])
        .filter(F.col("reported") < F.col("cursor_day"))
        .select(
            "delivery_id",
            KEY,
            F.when(F.col("previous").isNull(), "new")
            .otherwise("changed")
            .alias("kind"),
            "cursor_day",
            F.datediff("cursor_day", "reported").alias("days_behind"),
        )
    )


def field_changes(deliveries: DataFrame, recalls: DataFrame) -> DataFrame:
    """Return one row per delivery and changed field, with the old and new values."""
    versions = with_previous_version(deliveries, recalls, VALUE_FIELDS)
    change_structs_sql = ", ".join(
        f"struct({sql_text(name)} AS field_name, previous.{name} AS old_value, current.{name} AS new_value)"
        for name in VALUE_FIELDS
    )
    return (
        versions.filter(F.col("current") != F.col("previous"))
        .selectExpr("*", f"inline(array({change_structs_sql}))")
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
        .select(
            "delivery_id", "field_name", KEY, "received_at", "old_value", "new_value"
        )
    )


def status_history(
    deliveries: DataFrame, fields: Sequence[str] = ("status", "classification")
) -> DataFrame:
    """Build an SCD Type 2 history of `fields` per recall. Versions start at 1; the latest has a null `valid_to`."""
    keyed = deliveries.filter(F.col(KEY).isNotNull()).select(
        KEY, *DELIVERY_ORDER, _struct_of(fields).alias("current")
    )
    is_new_version = ~F.col("current").eqNullSafe(F.col("previous"))
    ordered = OrderedGroups.of(keyed, [KEY], DELIVERY_ORDER).with_previous(
        "previous", F.col("current")
    )
    versioned = ordered.running({"version": is_new_version.cast("int")}).rows

    # The delivery that starts a new version also supplies valid_to for the previous version.
    current_row = F.expr("struct(version, current AS held, true AS inside)")
    closing_row = F.expr(
        "struct(version - 1 AS version, previous AS held, false AS inside)"
    )
    periods = F.when(
        is_new_version & F.col("previous").isNotNull(),
        F.array(current_row, closing_row),
    ).otherwise(F.array(current_row))
    in_period = F.col("inside")
    received_at = F.col("received_at")
    return (
        versioned.select(KEY, received_at, F.inline(periods))
        .groupBy(
            KEY,
            F.col("version").cast("int").alias("version"),
            *(f"held.{name}" for name in fields),
        )
        .agg(
            F.min(received_at).alias("valid_from"),
            F.max(F.when(~in_period, received_at)).alias("valid_to"),
            F.count_if(in_period).alias("deliveries"),
        )
    )


def count_daily_operations(
    deliveries: DataFrame, recalls: DataFrame, updates: DataFrame, deletes: DataFrame
) -> DataFrame:
    """Count delivery outcomes, updates and deletes per UTC day, with the table's end-of-day row count."""

    def deduplicate_operations(
        df: DataFrame, timestamp_col: str, id_col: str, kind: str
    ) -> DataFrame:
        return (
            df.select(utc_day(timestamp_col).alias("day"), id_col)
            .distinct()
            .select("day", F.lit(kind))
        )

    change_type = (
        F.when(F.col("previous").isNull(), "inserted")
        .when(F.col("previous") == F.col("current"), "unchanged")
        .otherwise("changed")
    )
    operations = (
        with_previous_version(deliveries, recalls, VALUE_FIELDS)
        .select(utc_day("received_at").alias("day"), change_type.alias("kind"))
        .union(
            deduplicate_operations(
                deliveries.filter(F.col(KEY).isNull()),
                "received_at",
                "delivery_id",
                "rejected",
            )
        )
        .union(deduplicate_operations(updates, "issued_at", "update_id", "updates"))
        .union(deduplicate_operations(deletes, "issued_at", "delete_id", "deletes"))
    )
    kinds = ("inserted", "changed", "unchanged", "rejected", "updates", "deletes")
    daily_counts = operations.groupBy("day").agg(
        *(F.count_if(F.col("kind") == kind).alias(kind) for kind in kinds)
    )
    return daily_counts.withColumn(
        "table_rows",
        F.sum("inserted").over(_daily_window()) + recalls.agg(F.count("*")).scalar(),
    )


def reconcile_table(deliveries: DataFrame, recalls: DataFrame) -> DataFrame:
    """Compare the stored row with the latest delivery for each key, listing any fields that differ."""
    latest = get_latest_deliveries(
        deliveries.select(KEY, *DELIVERY_ORDER, _struct_of(VALUE_FIELDS).alias("fed"))
    )
    stored = recalls.select(
        KEY,
        F.col(SYNCED_AT).alias("stored_at"),
        _struct_of(VALUE_FIELDS).alias("stored"),
    )
    diff_sql = ", ".join(
        f"IF(stored.{name} <=> fed.{name}, NULL, {sql_text(name)})"
        for name in sorted(VALUE_FIELDS)
    )
    has_mismatch = F.col("stored") != F.col("fed")
    match_status = (
        F.when(F.col("fed").isNull(), "only_stored")
        .when(F.col("stored").isNull(), "only_feed")
        .when(has_mismatch, "different")
        .otherwise("same")
    )
    return stored.join(latest, KEY, "full").select(
        KEY,
        match_status.alias("verdict"),
        F.when(has_mismatch, F.expr(f"concat_ws(',', {diff_sql})")).alias(
            "differing_fields"
        ),
        "stored_at",
        "received_at",
    )


def find_ignored_operations(
    recalls: DataFrame, updates: DataFrame, deletes: DataFrame
) -> DataFrame:
    """Return the distinct updates and deletes that are silently ignored for the stored table, with the reason."""
    writable_columns = string_array_literal(
        name for name in string_columns(recalls) if name != KEY
    )
    operations = (
        updates.selectExpr(
            "'update' AS operation",
            "update_id AS operation_id",
            "issued_at",
            KEY,
            "field_name",
        )
        .union(deletes.selectExpr("'delete'", "delete_id", "issued_at", KEY, "NULL"))
        .distinct()
    )
    unknown_keys = (
        updates.select(KEY)
        .union(deletes.select(KEY))
        .distinct()
        .join(recalls, KEY, "left_anti")
    )
    is_writable = F.array_contains(writable_columns, F.col("field_name")).eqNullSafe(
        True
    )
    reason = (
        F.when(F.col(KEY).isNull(), "missing_key")
        .when(F.col("is_unknown"), "unknown_key")
        .when((F.col("operation") == "update") & ~is_writable, "unknown_field")
    )
    return (
        join_lookup(
            operations,
            unknown_keys.withColumn("is_unknown", F.lit(True)),
            [KEY],
            "left",
        )
        .select(
            "operation",
            "operation_id",
            "issued_at",
            KEY,
            "field_name",
            reason.alias("reason"),
        )
        .filter(F.col("reason").isNotNull())
    )

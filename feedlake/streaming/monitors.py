"""Small summary tables maintained from the delivery stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.dates import compact_date, utc_day, week_start
from feedlake.operators.frames import unpivot_string_columns
from feedlake.operators.merge import upsert, semi_join
from feedlake.recall import (
    CURSOR_FIELD,
    DELIVERY_ORDER,
    DIMENSIONS,
    KEY,
    STATUSES,
    with_year,
)
from feedlake.sources.storage import cached
from feedlake.sources.versioned import VersionedTable
from feedlake.streaming.deliveries import delivery_schema
from feedlake.streaming.landing import LandingZone

COUNTED_FIELDS = (
    "classification",
    "status",
    "state",
    "product_type",
    "voluntary_mandated",
    CURSOR_FIELD,
)
WEEKLY_FIELDS = ("status", CURSOR_FIELD)


def maintain_current_counts(
    spark: SparkSession, landing: LandingZone, target: str
) -> None:
    """Maintain counts per report dimension and value at `target`, based on the latest version of each recall.

    Each batch is compared with the stored versions, and only the deltas are applied to the counts.
    """
    counts = VersionedTable(spark, target)
    versions = VersionedTable(spark, f"{target}/_versions")

    def process_batch(deliveries: DataFrame, batch_id: int) -> None:
        incoming = with_year(deliveries)
        existing = (
            versions.read()
            if versions.exists
            else incoming.select(KEY, *DELIVERY_ORDER, *DIMENSIONS).limit(0)
        )
        with cached(
            _get_version_changes(incoming, semi_join(existing, incoming, [KEY]))
        ) as changes:
            # Commit the counts first, since they need the pre-batch versions. Only this update is not idempotent.
            if not _is_batch_committed(counts, batch_id):
                counts.replace(
                    _apply_count_deltas(counts, changes), {"batch": batch_id}
                )
            versions.replace(upsert(existing, changes.select(KEY, "new.*"), [KEY]))

    stream = landing.parquet(spark, delivery_schema(COUNTED_FIELDS)).filter(
        F.col(KEY).isNotNull()
    )
    landing.catch_up(stream, counts, process_batch)


def _get_version_changes(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the keys whose latest version changed, with that version (`new`) and the previous one (`old`), if any."""
    version = F.struct(*DELIVERY_ORDER, *DIMENSIONS)
    return (
        incoming.select(KEY, version.alias("new"))
        .unionByName(
            existing.select(KEY, version.alias("new"), version.alias("old")),
            allowMissingColumns=True,
        )
        .groupBy(KEY)
        .agg(F.max("new").alias("new"), F.max("old").alias("old"))
        .filter(~F.col("new").eqNullSafe(F.col("old")))
    )


def _apply_count_deltas(counts: VersionedTable, changes: DataFrame) -> DataFrame:
    """Return the counts, incremented for each new version's dimension values and decremented for each old one's."""
    signed = changes.selectExpr(
        "stack(2, new, 1L, old, -1L) AS (version, recalls)"
    ).select("version.*", "recalls")
    deltas = unpivot_string_columns(signed, DIMENSIONS, ["recalls"]).selectExpr(
        "column_name AS dimension", "value", "recalls"
    )
    combined = deltas.union(counts.read()) if counts.exists else deltas
    return (
        combined.groupBy("dimension", "value")
        .agg(F.sum("recalls").alias("recalls"))
        .filter("recalls > 0")
    )


def keep_weekly_deliveries(
    spark: SparkSession, landing: LandingZone, target: str
) -> None:
    """Maintain weekly volume and data quality metrics at `target`, counting each delivery once.

    Duplicates can arrive at any time and late data must not be dropped, so there is no watermark and the state store
    holds one small row per delivery.
    """
    weekly_table = VersionedTable(spark, target)
    report_date = compact_date(CURSOR_FIELD)
    conditions = {
        "deliveries": F.lit(True),
        "keyless": F.col(KEY).isNull(),
        "bad_status": ~F.col("status").isin(*STATUSES),
        "undated": report_date.isNull(),
    }
    delivery_metrics = landing.parquet(spark, delivery_schema(WEEKLY_FIELDS)).select(
        "delivery_id",
        week_start(utc_day("received_at")).alias("week_start"),
        *(
            F.when(condition, 1).otherwise(0).alias(name)
            for name, condition in conditions.items()
        ),
        report_date.alias("latest_report"),
    )

    def process_batch(df: DataFrame, batch_id: int) -> None:
        if _is_batch_committed(weekly_table, batch_id):
            # The state store is updated only if the batch is evaluated, so run it through the noop sink.
            df.write.format("noop").mode("append").save()
            return
        combined = (
            df.unionByName(weekly_table.read(), allowMissingColumns=True)
            if weekly_table.exists
            else df
        )
        totals = [
            *(F.sum(name).alias(name) for name in conditions),
            F.max("latest_report").alias("latest_report"),
        ]
        weekly_table.replace(
            combined.groupBy("week_start").agg(*totals), {"batch": batch_id}
        )

    landing.catch_up(
        _deduplicate_stream(delivery_metrics),
        weekly_table,
        process_batch,
        mode="update",
    )


def _deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch that contains it.

    A streaming `dropDuplicates` would send all duplicates of a row to one task, whereas partial aggregation reduces
    them before the shuffle. In a stream, `current_timestamp` is the batch timestamp and is stable across replays.
    """
    return (
        stream.withColumn("batch_time", F.current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_first"))
        .filter("is_first")
        .drop("is_first")
    )


def _is_batch_committed(table: VersionedTable, batch_id: int) -> bool:
    """Return whether the batch was committed to `table` before a stream failure and must be skipped on replay."""
    return table.version.state.get("batch") == batch_id

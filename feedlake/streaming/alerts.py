"""Alert tables maintained from the delivery stream.

Both keep a minimum or maximum per key, so duplicates, replays and out-of-order deliveries yield the same result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.operators.merge import first_per_key, semi_join
from feedlake.operators.search import SavedSearches
from feedlake.recall import DELIVERY_ORDER, KEY, is_class_one
from feedlake.sources.versioned import VersionedTable
from feedlake.streaming.deliveries import delivery_schema
from feedlake.streaming.landing import LandingZone

CLASS_ONE_FIELDS = ("classification", "recalling_firm", "reason_for_recall")


def _get_earliest_deliveries(deliveries: DataFrame) -> DataFrame:
    return first_per_key(deliveries, [KEY], DELIVERY_ORDER)


def _aggregate_match_times(hits: DataFrame) -> DataFrame:
    return hits.groupBy("request_id", KEY).agg(
        F.min("first_matched_at").alias("first_matched_at"),
        F.max("last_matched_at").alias("last_matched_at"),
    )


def class_one_alerts(spark: SparkSession, target: str) -> VersionedTable:
    """Open the table of each recall's earliest delivery as Class I, the most severe hazard class."""
    return VersionedTable(spark, target)


def raise_class_one_alerts(
    spark: SparkSession, landing: LandingZone, recalls: DataFrame, target: str
) -> None:
    """Record an alert for each recall that arrives as Class I and is not already stored as Class I."""
    alerts = class_one_alerts(spark, target)
    existing = recalls.select(
        KEY, is_class_one().eqNullSafe(True).alias("was_class_one")
    )

    def process_batch(deliveries: DataFrame, _: int) -> None:
        # Semi-join first: an outer join with the full table would shuffle it for every batch, however small.
        joined = _get_earliest_deliveries(deliveries).join(
            semi_join(existing, deliveries, [KEY]), KEY, "left"
        )
        new_alerts = joined.filter(~F.col("was_class_one").eqNullSafe(True)).select(
            KEY,
            "delivery_id",
            "received_at",
            "recalling_firm",
            "reason_for_recall",
            F.col("was_class_one").isNotNull().alias("was_stored"),
        )
        alerts.merge(new_alerts, _get_earliest_deliveries)

    stream = landing.parquet(spark, delivery_schema(CLASS_ONE_FIELDS)).filter(
        F.col(KEY).isNotNull() & is_class_one()
    )
    landing.catch_up(stream, alerts, process_batch)


def open_search_hits_table(spark: SparkSession, target: str) -> VersionedTable:
    """Open the table of first and last match times per saved search and recall."""
    return VersionedTable(spark, target)


def record_search_hits(
    spark: SparkSession, landing: LandingZone, searches: SavedSearches, target: str
) -> None:
    """Run the saved searches on each incoming delivery. Hits are retained even if a later version no longer matches."""
    hits = open_search_hits_table(spark, target)

    def process_batch(deliveries: DataFrame, _: int) -> None:
        matches = searches.matches(deliveries, [KEY, "received_at"])
        match_time_exprs = (
            "received_at AS first_matched_at",
            "received_at AS last_matched_at",
        )
        hits.merge(
            matches.selectExpr("request_id", KEY, *match_time_exprs),
            _aggregate_match_times,
        )

    stream = landing.parquet(spark, delivery_schema(searches.fields)).filter(
        F.col(KEY).isNotNull()
    )
    landing.catch_up(stream, hits, process_batch)

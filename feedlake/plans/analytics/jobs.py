"""Jobs that analyse active (non-deleted) recalls and compute approximate aggregates over the whole feed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.analytics import breakdowns, causes, events, firms, models, trends
from feedlake.functions.columns import string_columns
from feedlake.functions.dates import utc_day, year_prefix
from feedlake.operators import sketches
from feedlake.operators.frames import repartition_small_scan
from feedlake.plans.inputs import load_active_recalls
from feedlake.sources.tables import load_table


def recall_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recalls and firms for every combination of year, state, hazard class and status, with subtotals."""
    return breakdowns.recall_cube(load_active_recalls(spark, data_dir))


def distribution_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recalls by the firm's state and each destination named in the distribution text."""
    return breakdowns.distribution_reach(load_active_recalls(spark, data_dir))


def quantity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the recalled quantities, parsed from free text, by report year and unit."""
    return breakdowns.quantity_totals(load_active_recalls(spark, data_dir))


def weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recalls by week and hazard class, with a 13-week moving average and the prior-year count."""
    return trends.weekly_trend(load_active_recalls(spark, data_dir))


def open_recalls_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly backlog per hazard class: recalls opened, closed and still open at month end."""
    return trends.open_recalls_by_month(load_active_recalls(spark, data_dir))


def termination_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the time from recall initiation to termination by hazard class and initiation year."""
    return trends.termination_times(load_active_recalls(spark, data_dir))


def top_firms_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten firms by recall count for each report year."""
    return firms.top_firms_by_year(load_active_recalls(spark, data_dir))


def firm_repeat_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with the time since the firm's previous event and its event count over the preceding year."""
    return firms.firm_repeat_events(load_active_recalls(spark, data_dir))


def similar_firm_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate firm names that differ by a single typo and therefore split a firm's counts."""
    return firms.find_similar_firm_names(load_active_recalls(spark, data_dir))


def firm_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster firm names into businesses by name similarity and shared facilities."""
    return firms.cluster_firms(load_active_recalls(spark, data_dir))


def event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate recalled products by event: size, firm, most severe hazard class, dates and open recalls."""
    return events.event_summary(load_active_recalls(spark, data_dir))


def linked_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster events that are connected, directly or transitively, by a shared barcode."""
    return events.cluster_events_by_barcode(load_active_recalls(spark, data_dir))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each string column in the feed, per year and overall."""
    feed = load_table(spark, data_dir, "recall_feed")
    feed_with_period = feed.withColumn(
        "period", year_prefix(utc_day("received_at").cast("string"))
    )
    return sketches.approx_cardinality(feed_with_period, string_columns(feed), "period")


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words in at least 1% of the feed's reasons or descriptions, with a count error within 0.2% of the total."""
    feed = repartition_small_scan(load_table(spark, data_dir, "recall_feed"))
    return sketches.approx_frequent_words(
        feed, ["reason_for_recall", "product_description"]
    )


def approx_report_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 lag from recall initiation to public report, per state."""
    lags = trends.compute_report_lags(load_active_recalls(spark, data_dir))
    percentiles = sketches.approx_percentiles(
        lags, "state", "lag_days", percents=(50, 90, 99)
    )
    return percentiles.select(
        "state", "percent", F.col("count").alias("recalls"), "lag_days"
    )


def predict_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the hazard class of recalls reported since 2019, training on earlier recalls."""
    return models.predict_classification(
        load_active_recalls(spark, data_dir), predict_from=date(2019, 1, 1)
    )


def predict_termination_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict days to termination for recalls initiated since 2018, training on earlier recalls."""
    return models.predict_termination_days(
        load_active_recalls(spark, data_dir), predict_from=date(2018, 1, 1)
    )


def reason_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recurring causes in the free-text reasons, with their keywords and yearly recall counts."""
    return causes.count_recalls_by_cause(load_active_recalls(spark, data_dir))

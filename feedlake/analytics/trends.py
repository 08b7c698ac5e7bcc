"""Recall time series. Rows are pre-aggregated by week, month or duration, so the date range bounds every window."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions.columns import string_array_literal
from feedlake.functions.dates import compact_date, week_start
from feedlake.recall import CURSOR_FIELD, HAZARD_CLASSES

MOVING_WEEKS = 13
WEEKS_PER_YEAR = 52


def duration_days() -> Column:
    """Return the days from initiation to termination, or null if either date is invalid or the result is negative."""
    days = F.datediff(
        compact_date("termination_date"), compact_date("recall_initiation_date")
    )
    return F.when(days >= 0, days)


def _filter_classified(recalls: DataFrame) -> DataFrame:
    return recalls.filter(F.col("classification").isin(*HAZARD_CLASSES))


def weekly_trend(recalls: DataFrame) -> DataFrame:
    """Count recalls per hazard class and week, zero-filling gaps, with a moving average and the prior-year count."""
    class_counts = F.array(
        *(F.count_if(F.col("classification") == name) for name in HAZARD_CLASSES)
    )
    weekly_counts = (
        _filter_classified(recalls)
        .groupBy(F.unix_date(week_start(compact_date(CURSOR_FIELD))).alias("monday"))
        .agg(
            F.map_from_arrays(string_array_literal(HAZARD_CLASSES), class_counts).alias(
                "counts"
            )
        )
        .dropna()
    )
    # Fill gaps by generating the missing weeks after each week that has recalls.
    monday = F.col("monday")
    gap_end = F.coalesce(F.lead(monday).over(Window.orderBy(monday)) - 7, monday)
    filled_weeks = (
        weekly_counts.withColumn("last_quiet", gap_end)
        .select(
            "*", F.explode(F.sequence(monday, "last_quiet", F.lit(7))).alias("week")
        )
        .select("*", F.explode("counts").alias("classification", "count"))
        .withColumn(
            "recalls", F.when(F.col("week") == monday, F.col("count")).otherwise(0)
        )
    )
    window = Window.partitionBy("classification").orderBy("week")
    return filled_weeks.select(
        "classification",
        F.date_from_unix_date("week").alias("week_start"),
        "recalls",
        F.avg("recalls")
        .over(window.rowsBetween(1 - MOVING_WEEKS, 0))
        .alias(f"mean_{MOVING_WEEKS}_weeks"),
        F.lag("recalls", WEEKS_PER_YEAR).over(window).alias("recalls_year_before"),
    )


def open_recalls_by_month(recalls: DataFrame) -> DataFrame:
    """Count recalls opened, closed and still open at month end per hazard class and month, filling in missing months."""
    intervals = _filter_classified(recalls).select(
        "classification",
        compact_date("recall_initiation_date").alias("opens"),
        compact_date("termination_date").alias("closes"),
    )
    status_changes = intervals.filter(
        F.col("opens") <= F.coalesce("closes", "opens")
    ).select(
        "classification",
        F.posexplode(F.array("opens", "closes")).alias("closing", "day"),
    )
    monthly_counts = (
        status_changes.dropna()
        .groupBy("classification", F.trunc("day", "month").alias("month"))
        .agg(
            F.sum(1 - F.col("closing")).alias("opened"),
            F.sum("closing").alias("closed"),
        )
    )
    # Fill gaps up to the class's next month with changes or, if there is none, through the last month of any class.
    window = Window.partitionBy("classification").orderBy("month")
    month_idx = F.year("month") * 12 + F.month("month")
    gap_months = (
        F.coalesce(
            F.lead(month_idx).over(window) - 1,
            F.max(month_idx).over(Window.partitionBy()),
        )
        - month_idx
    )
    filled_months = (
        monthly_counts.withColumn("quiet", gap_months)
        .withColumn(
            "open_at_end", F.sum(F.col("opened") - F.col("closed")).over(window)
        )
        .withColumn("later", F.explode(F.sequence(F.lit(0), "quiet")))
    )
    return filled_months.select(
        "classification",
        F.add_months("month", F.col("later")).alias("month"),
        *(
            F.when(F.col("later") == 0, F.col(name)).otherwise(0).alias(name)
            for name in ("opened", "closed")
        ),
        "open_at_end",
    )


def termination_times(recalls: DataFrame) -> DataFrame:
    """Compute the exact mean, median, 90th percentile and maximum duration per hazard class and initiation year."""
    group_cols = ["classification", "year"]
    year = F.year(compact_date("recall_initiation_date"))
    histogram = (
        recalls.select(
            "classification", year.alias("year"), duration_days().alias("days")
        )
        .dropna(subset=group_cols)
        .groupBy(*group_cols, "days")
        .agg(F.count("*").alias("recalls"), F.count("days").alias("terminated"))
    )
    ranked = histogram.withColumns(
        {
            "last_rank": F.sum("terminated").over(
                Window.partitionBy(*group_cols).orderBy("days")
            ),
            "ranks": F.sum("terminated").over(Window.partitionBy(*group_cols)),
        }
    )

    def compute_percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("last_rank") * 100 >= F.col("ranks") * percent, F.col("days"))
        )

    return ranked.groupBy(*group_cols).agg(
        F.sum("recalls").alias("recalls"),
        F.sum("terminated").alias("terminated"),
        F.try_divide(
            F.sum(F.col("days") * F.col("terminated")), F.sum("terminated")
        ).alias("mean_days"),
        compute_percentile(50).alias("median_days"),
        compute_percentile(90).alias("p90_days"),
        F.max("days").alias("max_days"),
    )


def compute_report_lags(recalls: DataFrame) -> DataFrame:
    """Compute the days from initiation to public report for each recall with a state and both dates."""
    lag = F.datediff(compact_date(CURSOR_FIELD), compact_date("recall_initiation_date"))
    return recalls.select("state", lag.alias("lag_days")).dropna()

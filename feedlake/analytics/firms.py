"""Firm analytics: rankings, repeat events and entity resolution of firm names."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.analytics.clusters import with_clusters
from feedlake.analytics.events import filter_valid_event_ids
from feedlake.functions.dates import compact_date
from feedlake.functions.text import is_digits, normalize_words
from feedlake.operators.components import find_member_components
from feedlake.operators.joins import join_lookup
from feedlake.operators.near_duplicates import find_one_edit_pairs
from feedlake.operators.ordered import OrderedGroups
from feedlake.recall import is_class_one, with_year
from feedlake.sources.storage import materialize

DAYS_PER_YEAR = 365


def top_firms_by_year(recalls: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top firms by recall count per report year, with Class I count, event count and share of the year."""
    valid_df = with_year(recalls).dropna(subset=["year", "recalling_firm"])
    firms = valid_df.groupBy("year", "recalling_firm").agg(
        F.count("*").alias("recalls"),
        F.count_if(is_class_one()).alias("class_one"),
        F.count_distinct(F.when(is_digits("event_id"), F.col("event_id"))).alias(
            "events"
        ),
    )
    # Spark applies the rank limit within each task before shuffling by year.
    rank = F.row_number().over(
        Window.partitionBy("year").orderBy(F.desc("recalls"), "recalling_firm")
    )
    top_firms = firms.withColumn("rank", rank).filter(F.col("rank") <= top_n)
    return top_firms.join(valid_df.groupBy("year").count(), "year").select(
        "year",
        "rank",
        "recalling_firm",
        "recalls",
        "class_one",
        "events",
        F.expr("recalls / count").alias("share"),
    )


def firm_repeat_events(recalls: DataFrame) -> DataFrame:
    """Number each firm's events by date, adding days since the previous event and the trailing-year event count."""
    events = materialize(
        filter_valid_event_ids(recalls)
        .select(
            "recalling_firm",
            "event_id",
            compact_date("recall_initiation_date").alias("initiated"),
        )
        .filter((F.col("recalling_firm") != "") & F.col("initiated").isNotNull())
        .groupBy("recalling_firm", "event_id")
        .agg(F.min("initiated").alias("initiated"), F.count("*").alias("recalls"))
    )
    # Compute lookback metrics per firm and day, so the date range bounds the window size even for skewed firms.
    firm_day_keys = ["recalling_firm", "initiated"]
    window = Window.partitionBy("recalling_firm").orderBy(F.unix_date("initiated"))

    def count_events_until(days_back: int) -> Column:
        return F.coalesce(
            F.sum("count").over(
                window.rangeBetween(Window.unboundedPreceding, -days_back)
            ),
            F.lit(0),
        )

    daily_stats = events.groupBy(*firm_day_keys).count()
    daily_stats = daily_stats.select(
        *firm_day_keys,
        count_events_until(1).alias("earlier_events"),
        (count_events_until(1) - count_events_until(DAYS_PER_YEAR + 1)).alias(
            "events_prior_year"
        ),
        F.datediff("initiated", F.lag("initiated").over(window)).alias("gap"),
    )
    numbered_events = (
        OrderedGroups.of(events, firm_day_keys, ["event_id"])
        .numbered("number_that_day")
        .rows
    )
    return join_lookup(numbered_events, daily_stats, firm_day_keys).select(
        "recalling_firm",
        "event_id",
        "initiated",
        "recalls",
        (F.col("earlier_events") + F.col("number_that_day")).alias("event_number"),
        F.when(F.col("number_that_day") > 1, 0)
        .otherwise(F.col("gap"))
        .alias("days_since_previous"),
        "events_prior_year",
    )


def find_similar_firm_names(recalls: DataFrame) -> DataFrame:
    """Return all pairs of normalized firm names at edit distance one, with the recall count for each name."""
    raw_names = recalls.groupBy("recalling_firm").count()
    names = raw_names.groupBy(normalize_words("recalling_firm").alias("name")).agg(
        F.sum("count").alias("recalls")
    )
    return find_one_edit_pairs(
        materialize(names).filter(F.col("name") != ""), "name"
    ).select(
        F.col("a.name").alias("name_a"),
        F.col("b.name").alias("name_b"),
        F.col("a.recalls").alias("recalls_a"),
        F.col("b.recalls").alias("recalls_b"),
    )


def cluster_firms(recalls: DataFrame) -> DataFrame:
    """Assign each firm name to a connected component, linking names that share a normalized form or a site.

    A site is a street address that starts with a house number, combined with a five-digit postal code.
    """
    addresses = recalls.groupBy(
        "recalling_firm", "address_1", F.substring("postal_code", 1, 5).alias("zip")
    ).count()
    name_key = normalize_words("recalling_firm")
    street = normalize_words("address_1")
    has_site = street.rlike(r"\A[0-9]") & F.col("zip").rlike(r"\A[0-9]{5}")
    # Normalized names never contain a slash, so site keys cannot collide with name keys.
    keys = F.array(name_key, F.when(has_site, F.concat_ws("/", street, "zip")))
    edges = materialize(
        addresses.select(
            "recalling_firm",
            "count",
            F.posexplode(F.when(name_key != "", keys)).alias("is_site", "link"),
        )
    )
    firms = (
        edges.filter("is_site = 0")
        .groupBy("recalling_firm")
        .agg(F.sum("count").alias("recalls"))
    )
    return with_clusters(
        firms, find_member_components(edges, "recalling_firm", "link"), "recalling_firm"
    ).select(
        "recalling_firm",
        "recalls",
        F.col("root").alias("group_name"),
        F.col("cluster_members").alias("group_names"),
        F.col("cluster_recalls").alias("group_recalls"),
    )

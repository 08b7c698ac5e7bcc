"""Recall event analytics. Products recalled by one firm for the same reason share an `event_id`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.analytics.clusters import with_clusters
from feedlake.functions.columns import string_array_literal
from feedlake.functions.dates import compact_date
from feedlake.functions.text import is_digits
from feedlake.operators.components import find_member_components
from feedlake.recall import CURSOR_FIELD, HAZARD_CLASSES, TERMINATED
from feedlake.sources.storage import materialize

_BARCODE_PATTERN = r"(?<![0-9])[0-9]{12}(?![0-9])"


def filter_valid_event_ids(recalls: DataFrame) -> DataFrame:
    """Keep recalls whose `event_id` is all digits. The ids are compared as strings."""
    return recalls.filter(is_digits("event_id"))


def event_summary(recalls: DataFrame) -> DataFrame:
    """Summarise each event: recall count, most frequent firm name, most severe class, dates and unterminated count."""
    classes = string_array_literal(HAZARD_CLASSES)
    report_date = compact_date(CURSOR_FIELD)
    firm_stats = (
        filter_valid_event_ids(recalls)
        .groupBy("event_id", "recalling_firm")
        .agg(
            F.count("*").alias("recalls"),
            F.min(
                F.nullif(F.array_position(classes, F.col("classification")), F.lit(0))
            ).alias("gravity"),
            F.min(compact_date("recall_initiation_date")).alias("initiated"),
            F.min(report_date).alias("first_reported"),
            F.max(report_date).alias("last_reported"),
            F.count_if(~F.col("status").eqNullSafe(TERMINATED)).alias("not_terminated"),
        )
    )
    firm_sort_key = F.when(
        F.col("recalling_firm").isNotNull(),
        F.struct(-F.col("recalls"), "recalling_firm"),
    )
    return firm_stats.groupBy("event_id").agg(
        F.sum("recalls").alias("recalls"),
        F.min(firm_sort_key)["recalling_firm"].alias("recalling_firm"),
        F.element_at(classes, F.min("gravity").cast("int")).alias("gravest_class"),
        F.min("initiated").alias("initiated"),
        F.min("first_reported").alias("first_reported"),
        F.max("last_reported").alias("last_reported"),
        F.sum("not_terminated").alias("not_terminated"),
    )


def cluster_events_by_barcode(recalls: DataFrame) -> DataFrame:
    """Assign each event to a connected component, linking events that recall the same barcode."""
    barcodes = F.regexp_extract_all("product_description", F.lit(_BARCODE_PATTERN), 0)
    # Count each recall once: under its first barcode, or under null if it has none.
    edges = materialize(
        filter_valid_event_ids(recalls)
        .select("event_id", F.posexplode_outer(barcodes).alias("place", "barcode"))
        .groupBy("event_id", "barcode")
        .agg(F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("recalls"))
    )
    events = edges.groupBy("event_id").agg(
        F.count("barcode").alias("barcodes"), F.sum("recalls").alias("recalls")
    )
    return with_clusters(
        events, find_member_components(edges, "event_id", "barcode"), "event_id"
    ).select(
        "event_id",
        "barcodes",
        F.col("root").alias("cluster_id"),
        F.col("cluster_members").alias("cluster_events"),
        "cluster_recalls",
    )

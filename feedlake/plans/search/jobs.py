"""Jobs that search, facet and paginate active (non-deleted) recalls."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.columns import string_columns, string_array_literal
from feedlake.functions.text import digits_to_long, has_phrase
from feedlake.operators.facets import (
    facet_values,
    facet_words,
    explode_list_terms,
    rank_by_count,
)
from feedlake.operators.frames import repartition_small_scan
from feedlake.operators.pagination import PageRequest, paginate, take_pages
from feedlake.operators.search import (
    run_searches,
    facet_searches,
    in_date_range,
    in_range,
)
from feedlake.plans.inputs import load_active_recalls
from feedlake.recall import IDENTIFIER_PREFIX, KEY, LIST_COLUMNS, is_class_one
from feedlake.sources.storage import materialize
from feedlake.sources.tables import load_table

_WORD_FACETS = (
    "voluntary_mandated",
    "reason_for_recall",
    "product_description",
    "distribution_pattern",
    "code_info",
)


def _in_first_decade() -> Column:
    return in_date_range(F.col("report_date"), date(2004, 1, 1), date(2013, 12, 31))


def _is_nationwide() -> Column:
    return has_phrase("distribution_pattern", "nationwide")


def _build_hit_struct(field: str, condition: Column, *labels: Column) -> Column:
    return F.when(
        condition,
        F.struct(
            *labels, F.lit(field).alias("field_name"), F.col(field).alias("value")
        ),
    )


def _explode_hits(recalls: DataFrame, *hits: Column) -> DataFrame:
    """Evaluate multiple searches in a single scan, returning one row per matching (recall, search) pair."""
    return recalls.select("*", F.inline(F.array(*hits))).filter(
        F.col("field_name").isNotNull()
    )


def search_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hits of three range queries: on report date, event ID and state code."""
    hits = _explode_hits(
        load_active_recalls(spark, data_dir),
        _build_hit_struct("report_date", _in_first_decade()),
        _build_hit_struct(
            "event_id", in_range(digits_to_long("event_id", at_most=18), low=300150)
        ),
        _build_hit_struct("state", in_range(F.col("state"), "NC", "NM")),
    )
    return hits.select("field_name", KEY, "value", "recalling_firm", "classification")


def search_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recalls whose distribution pattern contains the word 'nationwide'."""
    matches = load_active_recalls(spark, data_dir).filter(_is_nationwide())
    return matches.select(
        KEY, "recalling_firm", "classification", "report_date", "distribution_pattern"
    )


def search_phrase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hits of three phrase queries, matching whole words so 'Class I' does not match 'Class III'."""
    field_by_phrase = {
        "Class I": "classification",
        "Class III": "classification",
        "undeclared milk": "reason_for_recall",
    }
    hits = (
        _build_hit_struct(
            field, has_phrase(field, phrase), F.lit(phrase).alias("phrase")
        )
        for phrase, field in field_by_phrase.items()
    )
    return _explode_hits(load_active_recalls(spark, data_dir), *hits).select(
        "phrase", KEY, "field_name", "value"
    )


def search_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Listeria and Salmonella recalls from 2004 to 2013 that were Class I or distributed nationwide."""
    mentions_pathogen = has_phrase("reason_for_recall", "listeria") | has_phrase(
        "reason_for_recall", "salmonella"
    )
    return (
        load_active_recalls(spark, data_dir)
        .filter(_in_first_decade() & mentions_pathogen)
        .withColumns(
            {
                "class_one": has_phrase("classification", "class i"),
                "nationwide": _is_nationwide(),
            }
        )
        .filter("class_one OR nationwide")
        .select(KEY, "recalling_firm", "report_date", "class_one", "nationwide")
    )


def search_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three pages of nationwide recalls, each with its skip, limit and total metadata."""
    matches = materialize(
        load_active_recalls(spark, data_dir)
        .filter(_is_nationwide())
        .select(KEY, "report_date")
    )
    pages = take_pages(
        matches,
        KEY,
        [PageRequest(limit=5), PageRequest(), PageRequest(skip=20, limit=5000)],
    )
    return pages.select(
        "request",
        "result_offset",
        "page_skip",
        "page_limit",
        "total",
        KEY,
        "report_date",
    )


def page_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each recall a stable position in pages of 1000 rows, for deep pagination and exports."""
    return paginate(load_active_recalls(spark, data_dir).select(KEY), KEY)


def facet_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank values by recall count for every top-level field that the data dictionary marks as exact-match."""
    recalls = load_active_recalls(spark, data_dir)
    facet_columns = [
        name
        for name in string_columns(recalls)
        if name != KEY and not name.startswith(IDENTIFIER_PREFIX)
    ]
    rules = load_table(spark, data_dir, "field_rules")
    exact_rules = rules.filter(
        F.col("is_exact")
        & F.array_contains(string_array_literal(facet_columns), F.col("field_name"))
    )
    counts = facet_values(
        recalls,
        [rule.field_name for rule in exact_rules.select("field_name").collect()],
    )
    return rank_by_count(
        counts.withColumnRenamed("count", "recalls"), "field_name", "term", "recalls"
    )


def facet_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recalls by token for the initiator field and each free-text field."""
    return facet_words(
        repartition_small_scan(load_active_recalls(spark, data_dir)), _WORD_FACETS
    ).withColumnRenamed("count", "recalls")


def facet_list_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recalls by brand, manufacturer, barcode and other identifiers parsed from the stored arrays."""
    return (
        explode_list_terms(
            load_active_recalls(spark, data_dir), LIST_COLUMNS, keep=["classification"]
        )
        .groupBy("field_name", "term")
        .agg(
            F.count("*").alias("recalls"), F.count_if(is_class_one()).alias("class_one")
        )
    )


def search_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all saved searches in one batch, returning the total hit count and requested page for each."""
    return run_searches(
        repartition_small_scan(load_active_recalls(spark, data_dir)),
        load_table(spark, data_dir, "search_requests"),
        KEY,
    )


def search_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each saved search's matching recalls by the exact value of its facet field."""
    recalls = repartition_small_scan(load_active_recalls(spark, data_dir))
    search_requests = load_table(spark, data_dir, "search_requests")
    return facet_searches(recalls, search_requests, KEY).withColumnRenamed(
        "count", "recalls"
    )

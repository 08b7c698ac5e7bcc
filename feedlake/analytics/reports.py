"""The overview and detail reports and their underlying queries.

A report is a single table, with rows numbered by a 1-based `position` within each `section`. All sections are computed
from the input DataFrame, so they reflect the same table version. Soft-deleted rows are included.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.columns import string_columns
from feedlake.functions.text import truncate_text
from feedlake.operators.facets import facet_values, value_counts
from feedlake.operators.frames import pick
from feedlake.operators.ordered import OrderedGroups
from feedlake.operators.pagination import top_k
from feedlake.operators.profile import (
    PREVIEW_LENGTH,
    describe_columns,
    find_json_like_cells,
    non_blank_cells,
)
from feedlake.operators.shape import columns_with_prefix
from feedlake.recall import CURSOR_FIELD, DIMENSIONS, IDENTIFIER_PREFIX, KEY, with_year
from feedlake.sources.storage import materialize

# Display limits for the report sections.
MAX_LISTED_COLUMNS = 20
MAX_LISTED_NESTED_COLUMNS = 10
SAMPLE_ROWS = 3
RECENT_RECORDS = 5
RECENT_DESCRIPTIONS = 3
TOP_STATES = 10
SHORT_PREVIEW_LENGTH = 50


def sample_rows(recalls: DataFrame, limit: int = SAMPLE_ROWS) -> DataFrame:
    """Return the rows with the smallest keys. Keys are collected first so that only matching files are read in full."""
    keys = [row[KEY] for row in recalls.select(KEY).orderBy(KEY).limit(limit).collect()]
    return recalls.filter(F.col(KEY).isin(keys)).orderBy(KEY).limit(limit)


def _get_latest_recalls(recalls: DataFrame, limit: int) -> DataFrame:
    return top_k(recalls, [F.desc_nulls_last(CURSOR_FIELD), KEY], limit)


def recent_records(recalls: DataFrame, limit: int = RECENT_RECORDS) -> DataFrame:
    """Return the latest recalls, ordered by report date descending."""
    return _get_latest_recalls(
        recalls.filter(F.col(CURSOR_FIELD).isNotNull()), limit
    ).select(
        "position",
        KEY,
        "recalling_firm",
        truncate_text("product_description", SHORT_PREVIEW_LENGTH).alias(
            "product_description"
        ),
        CURSOR_FIELD,
        "classification",
    )


def recent_descriptions(
    recalls: DataFrame, limit: int = RECENT_DESCRIPTIONS
) -> DataFrame:
    """Return the product description and reason for the latest recalls with a non-null description."""
    return _get_latest_recalls(
        recalls.filter(F.col("product_description").isNotNull()), limit
    ).select(
        "position",
        KEY,
        truncate_text("product_description", PREVIEW_LENGTH).alias(
            "product_description"
        ),
        "classification",
        truncate_text("reason_for_recall", PREVIEW_LENGTH).alias("reason_for_recall"),
    )


def count_by_year(recalls: DataFrame) -> DataFrame:
    """Count recalls per report year, ordered by year descending."""
    return value_counts(with_year(recalls), "year").orderBy(F.desc("year"))


def compute_distributions(
    recalls: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Count `recalls` per `dimension` and non-null `value` in a single scan."""
    return facet_values(with_year(recalls), dimensions).toDF(
        "dimension", "value", "recalls"
    )


def compare_distributions(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compare the report distributions of two table versions, ranking values by their count in the later version."""
    combined_df = (
        compute_distributions(before_df)
        .selectExpr("dimension", "value", "recalls AS rows_before", "0L AS rows_after")
        .union(
            compute_distributions(after_df).selectExpr(
                "dimension", "value", "0L", "recalls"
            )
        )
    )
    totals = (F.sum(name).alias(name) for name in ("rows_before", "rows_after"))
    counts = materialize(combined_df.groupBy("dimension", "value").agg(*totals))
    ranked = OrderedGroups.of(
        counts, ["dimension"], [-F.col("rows_after"), "value"]
    ).numbered("rank_after")
    return ranked.rows.withColumn("rank_after", F.col("rank_after").cast("int"))


def _rank_distributions(counts: DataFrame, sort_cols: Sequence[Column]) -> DataFrame:
    """Convert distributions to report sections, ranking the rows of each by `sort_cols`."""
    ranked = (
        OrderedGroups.of(counts, ["dimension"], sort_cols).numbered("position").rows
    )
    return ranked.withColumnsRenamed(
        {"dimension": "section", "value": "label", "recalls": "n"}
    )


def _rank_by_recalls_desc(counts: DataFrame) -> DataFrame:
    return _rank_distributions(counts, [-F.col("recalls"), F.col("value")])


def _rank_by_year_desc(counts: DataFrame) -> DataFrame:
    num_years = counts.agg(F.count("*")).scalar()
    return _rank_distributions(counts, [F.col("value")]).withColumn(
        "position", num_years + 1 - F.col("position")
    )


def _build_section(name: str, df: DataFrame, **column_exprs: str) -> DataFrame:
    """Build a report section from `df`. `column_exprs` maps report columns to SQL expressions."""
    return df.selectExpr(
        f"'{name}' AS section",
        *(f"{expr} AS {alias}" for alias, expr in column_exprs.items()),
    )


def _build_report(
    sections: Sequence[DataFrame], extra_cols: Sequence[str]
) -> DataFrame:
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), sections
    )
    return combined_df.selectExpr(
        "section", "CAST(position AS int)", "label", "CAST(n AS bigint)", *extra_cols
    )


def _build_columns_section(name: str, df: DataFrame, limit: int) -> DataFrame:
    columns_df = describe_columns(df).filter(F.col("ordinal") <= limit)
    return _build_section(
        name,
        columns_df,
        position="ordinal",
        label="column_name",
        n=str(len(df.columns)),
    )


def overview_report(recalls: DataFrame) -> DataFrame:
    """Build the overview report: row count, columns, sample records, two distributions and the latest recalls."""
    string_cols = string_columns(recalls)
    sample_cells = non_blank_cells(sample_rows(pick(recalls, string_cols)), [KEY])
    identifiers = pick(recalls, columns_with_prefix(recalls, IDENTIFIER_PREFIX))
    sections = [
        _build_section("records", recalls, position="1", n="count(*)"),
        _build_columns_section("columns", recalls, MAX_LISTED_COLUMNS),
        _build_columns_section(
            "nested_columns", identifiers, MAX_LISTED_NESTED_COLUMNS
        ),
        _rank_by_recalls_desc(
            materialize(compute_distributions(recalls, ["classification", "status"]))
        ),
        _build_section(
            "sample",
            top_k(sample_cells, [KEY, "ordinal"], SAMPLE_ROWS * len(string_cols)),
            position="position",
            label="column_name",
            recall_number=KEY,
            detail="value",
        ),
        _build_section(
            "recent",
            recent_records(recalls),
            position="position",
            label="recalling_firm",
            recall_number=KEY,
            detail="product_description",
            report_date=CURSOR_FIELD,
            classification="classification",
        ),
    ]
    return _build_report(sections, [KEY, "detail", CURSOR_FIELD, "classification"])


def detail_report(recalls: DataFrame) -> DataFrame:
    """Build the detail report: full schema, four distributions, the latest descriptions and JSON-like values."""
    counts = materialize(
        compute_distributions(
            recalls, ["state", "product_type", "voluntary_mandated", "year"]
        )
    )
    is_year = F.col("dimension") == "year"
    json_like_stats = (
        find_json_like_cells(recalls)
        .groupBy("column_index", "column_name")
        .agg(
            F.count("*").alias("cells"),
            truncate_text(F.min("value"), PREVIEW_LENGTH).alias("example"),
        )
    )
    sections = [
        _build_section(
            "columns",
            describe_columns(recalls),
            position="ordinal",
            label="column_name",
            detail="column_type",
        ),
        _rank_by_recalls_desc(counts.filter(~is_year)).filter(
            f"section != 'state' OR position <= {TOP_STATES}"
        ),
        _rank_by_year_desc(counts.filter(is_year)),
        _build_section(
            "descriptions",
            recent_descriptions(recalls),
            position="position",
            label=KEY,
            detail="product_description",
            classification="classification",
            reason="reason_for_recall",
        ),
        _build_section(
            "nested",
            top_k(json_like_stats, ["column_index"], len(recalls.columns)),
            position="position",
            label="column_name",
            n="cells",
            detail="example",
        ),
    ]
    return _build_report(sections, ["detail", "classification", "reason"])

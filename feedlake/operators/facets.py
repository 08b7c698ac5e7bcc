"""Facet counts by value, word and list element. All counts are partially aggregated before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions.columns import as_column
from feedlake.functions.json_cells import string_value, tag_json
from feedlake.functions.json_text import parse_json
from feedlake.functions.text import distinct_words
from feedlake.operators.frames import unpivot_string_columns
from feedlake.operators.ordered import OrderedGroups
from feedlake.sources.storage import materialize


def value_counts(rows: DataFrame, column: str, top: int | None = None) -> DataFrame:
    """Count rows per non-null value, ordered by descending `count`, then value. '' and 'N/A' are regular values."""
    value = as_column(column)
    counts = (
        rows.filter(value.isNotNull())
        .groupBy(value)
        .count()
        .orderBy(F.desc("count"), value)
    )
    return counts if top is None else counts.limit(top)


def facet_values(rows: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the row `count` per `field_name` and exact non-null value (`term`), covering all fields in one scan."""
    return _count_terms(
        unpivot_string_columns(rows, fields).withColumnRenamed("value", "term")
    )


def facet_words(rows: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the row `count` per `field_name` and word (`term`). Each word is counted once per row."""
    return _count_terms(
        unpivot_string_columns(rows, fields).withColumn(
            "term", F.explode(distinct_words("value"))
        )
    )


def _count_terms(terms: DataFrame) -> DataFrame:
    return terms.groupBy(F.col("column_name").alias("field_name"), "term").count()


def explode_list_terms(
    rows: DataFrame, fields: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Explode JSON arrays into one row per distinct string (`term`), skipping values that are not valid JSON arrays."""
    strings = F.transform(parse_json(tag_json("value"), "array<string>"), string_value)
    terms = unpivot_string_columns(rows, fields, keep).select(
        *keep,
        F.col("column_name").alias("field_name"),
        F.explode(F.array_distinct(strings)).alias("term")
    )
    return terms.filter(F.col("term").isNotNull())


def rank_by_count(
    counts: DataFrame, group_col: str, value_col: str, count_col: str
) -> DataFrame:
    """Add a 1-based `rank` within each group, ordered by descending count, then value. Handles groups of any size."""
    return (
        OrderedGroups.of(
            materialize(counts), [group_col], [-F.col(count_col), value_col]
        )
        .numbered("rank")
        .rows
    )

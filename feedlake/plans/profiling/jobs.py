"""Jobs that profile or reshape the stored table, including soft-deleted rows."""

from pyspark.sql import DataFrame, SparkSession

from feedlake.operators import profile, shape
from feedlake.recall import DATE_FIELDS, IDENTIFIER_PREFIX, INTEGER_FIELDS, KEY
from feedlake.sources.tables import load_table


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's position, data type, completeness and value length."""
    return profile.column_profile(load_table(spark, data_dir, "recalls"))


def non_blank_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot recalls into column-value pairs, dropping blanks and truncating long values."""
    return profile.non_blank_cells(load_table(spark, data_dir, "recalls"), [KEY])


def detect_nested_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns with JSON-like values, distinguishing valid JSON from text that only starts with a bracket."""
    findings = profile.detect_nested_values(load_table(spark, data_dir, "recalls"), KEY)
    return findings.withColumnRenamed("broken_key", "broken_recall")


def select_by_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the key and all flattened product identifier columns."""
    return shape.select_by_prefix(
        load_table(spark, data_dir, "recalls"), IDENTIFIER_PREFIX, [KEY]
    )


def typed_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the date fields to dates and the event ID to an integer, and count the failed casts."""
    return shape.typed_view(
        load_table(spark, data_dir, "recalls"), DATE_FIELDS, INTEGER_FIELDS
    )

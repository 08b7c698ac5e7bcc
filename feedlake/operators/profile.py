"""Column profiling. Each operator covers all columns in a single scan."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions.columns import as_column, string_columns
from feedlake.functions.dates import format_utc_timestamp
from feedlake.functions.json_text import parse_json
from feedlake.functions.text import is_blank, truncate_text
from feedlake.operators.frames import (
    compute_once,
    create_literal_df,
    unpivot_string_columns,
)

PREVIEW_LENGTH = 100
NOT_APPLICABLE = "N/A"


def describe_columns(df: DataFrame) -> DataFrame:
    """Return the schema as a DataFrame of `column_name`, `ordinal` (1-based) and `column_type`."""
    columns = (
        {"column_name": name, "ordinal": ordinal, "column_type": data_type}
        for ordinal, (name, data_type) in enumerate(df.dtypes, start=1)
    )
    return create_literal_df(
        df.sparkSession, columns, "column_name string, ordinal int, column_type string"
    )


def _unpivot_as_text(df: DataFrame, keep_columns: Sequence[str] = ()) -> DataFrame:
    casts = {
        name: (
            format_utc_timestamp(name)
            if data_type == "timestamp"
            else as_column(name).cast("string")
        )
        for name, data_type in df.dtypes
        if data_type != "string"
    }
    return unpivot_string_columns(
        df.withColumns(casts), df.columns, keep_columns
    ).withColumn("ordinal", F.col("column_index") + 1)


def column_profile(df: DataFrame) -> DataFrame:
    """Compute each column's non-null count and, for strings, its blank count, 'N/A' count and maximum length."""
    value = F.col("value")
    stats_df = (
        _unpivot_as_text(df)
        .groupBy("ordinal")
        .agg(
            F.count("*").alias("non_null"),
            F.count_if(is_blank(value)).alias("blank"),
            F.count_if(value == NOT_APPLICABLE).alias("not_applicable"),
            F.max(F.length(value)).alias("max_length"),
        )
    )
    is_string = F.col("column_type") == "string"
    return (
        describe_columns(df)
        .join(stats_df, "ordinal", "left")
        .fillna(0, ["non_null", "blank", "not_applicable"])
        .select(
            "column_name",
            "ordinal",
            "column_type",
            df.agg(F.count("*")).scalar().alias("total_rows"),
            "non_null",
            *(
                F.when(is_string, F.col(name)).alias(name)
                for name in ("blank", "not_applicable", "max_length")
            ),
        )
    )


def non_blank_cells(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot rows to (`column_name`, `value`) pairs for display, dropping blanks and truncating long values."""
    value = F.col("value")
    return (
        _unpivot_as_text(df, keys)
        .filter(~is_blank(value))
        .select(
            *keys,
            "column_name",
            "ordinal",
            truncate_text(value, PREVIEW_LENGTH, always_dots=False).alias("value"),
            F.length(value).alias("full_length"),
        )
    )


def find_json_like_cells(df: DataFrame, keep_columns: Sequence[str] = ()) -> DataFrame:
    """Return the string cells that start with `[` or `{`, with no leading whitespace."""
    value = F.col("value")
    return unpivot_string_columns(df, string_columns(df), keep_columns).filter(
        value.startswith("[") | value.startswith("{")
    )


def detect_nested_values(df: DataFrame, key: str) -> DataFrame:
    """For each column with JSON-like cells, report their counts, how many are valid, and the first invalid one."""
    value = F.col("value")
    cells = compute_once(
        find_json_like_cells(df, [key]),
        "valid",
        parse_json(value, "string").isNotNull(),
    )
    sample = F.struct(
        as_column(key).alias("key"),
        truncate_text(value, PREVIEW_LENGTH).alias("example"),
    )
    first_invalid = F.min(F.when(~F.col("valid"), sample))
    return cells.groupBy("column_name").agg(
        F.count_if(value.startswith("[")).alias("list_like"),
        F.count_if(value.startswith("{")).alias("object_like"),
        F.count_if("valid").alias("valid_json"),
        first_invalid["key"].alias("broken_key"),
        first_invalid["example"].alias("broken_example"),
    )

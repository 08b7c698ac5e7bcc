"""Deduplication and upserts for tables with one row per key.

Changes are reduced to one row per key on the map side before the shuffle, so a key can have any number of changes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions.columns import (
    ColumnOrName,
    as_column,
    quoted,
    sql_text,
    string_columns,
    string_array_literal,
)
from feedlake.operators.frames import pick
from feedlake.operators.schema import union_widened


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key by `order_by`. Spark applies the group limit both before and after the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the row with the greatest `order_by` value for each key. Nulls sort lowest."""
    return first_per_key(df, keys, [as_column(column).desc() for column in order_by])


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `left` whose key exists in `right`."""
    return pick(
        left.join(pick(right, keys).distinct(), list(keys), "left_semi"), left.columns
    )


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `left` whose key does not exist in `right`."""
    return pick(
        left.join(pick(right, keys).distinct(), list(keys), "left_anti"), left.columns
    )


def upsert(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    changed_keys: DataFrame | None = None,
) -> DataFrame:
    """Replace matching rows and insert new ones from `changes`, which must have one row per non-null key.

    The result has the columns of both inputs. To avoid computing expensive changes twice, pass `changed_keys`: any
    cheaper DataFrame with the same keys. It may contain duplicates and may omit keys that are not in the target.
    """
    return union_widened(
        anti_join(target, changes if changed_keys is None else changed_keys, keys),
        changes,
    )


def aggregate_cell_updates(
    updates: DataFrame, target: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Aggregate single-cell updates (`key`, `field_name`, `new_value`) into one row per key.

    `cells` maps each updated column to its latest update: a struct of the `order_by` columns and `new_value`. Only
    non-key string columns of `target` can be updated, so the map's size is bounded by the table's column count.
    """
    updatable_columns = string_array_literal(
        name for name in string_columns(target) if name != key
    )
    return (
        updates.filter(
            F.col(key).isNotNull()
            & F.array_contains(updatable_columns, F.col("field_name"))
        )
        .groupBy(key, "field_name")
        .agg(F.max(F.struct(*order_by, "new_value")).alias("update"))
        .groupBy(key)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("field_name", "update"))).alias(
                "cells"
            )
        )
    )


def apply_cell_updates(df: DataFrame, updates_column: str) -> DataFrame:
    """Update only the string columns named in `updates_column`, a map from `aggregate_cell_updates`."""
    updatable = set(string_columns(df))

    def build_column_sql(name: str) -> str:
        update = f"{quoted(updates_column)}[{sql_text(name)}]"
        column = quoted(name)
        return (
            f"IF({update} IS NULL, {column}, {update}.new_value) AS {column}"
            if name in updatable
            else column
        )

    return df.selectExpr(*map(build_column_sql, df.columns))

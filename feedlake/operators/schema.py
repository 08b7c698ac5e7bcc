"""Schema evolution: columns are added and types are widened, but columns are never dropped."""

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlake.functions.columns import quoted, string_array_literal

NUMBER_TYPES = ("bigint", "double")


def widest_type(types: Iterable[str]) -> str:
    """Return the common type: the type itself if all match, double for bigint and double, otherwise string."""
    distinct_types = set(types)
    if len(distinct_types) == 1:
        return distinct_types.pop()
    return "double" if distinct_types == set(NUMBER_TYPES) else "string"


def widest_type_expr(distinct_types: Column) -> Column:
    """Apply the `widest_type` rules to an array column of distinct type names."""
    return (
        F.when(F.size(distinct_types) == 1, F.get(distinct_types, 0))
        .when(
            F.sort_array(distinct_types) == string_array_literal(NUMBER_TYPES), "double"
        )
        .otherwise("string")
    )


def merge_column_types(schemas: Iterable[StructType]) -> dict[str, str]:
    """Map each column to its widest type across `schemas`, in order of first appearance."""
    types_by_column = defaultdict(list)
    for schema in schemas:
        for field in schema:
            types_by_column[field.name].append(field.dataType.simpleString())
    return {name: widest_type(types) for name, types in types_by_column.items()}


def union_widened(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, widening types and filling missing columns with null."""
    merged_types = merge_column_types(df.schema for df in dfs)
    return reduce(DataFrame.union, (_conform_to_schema(df, merged_types) for df in dfs))


def _conform_to_schema(df: DataFrame, target_types: Mapping[str, str]) -> DataFrame:
    if df.dtypes == list(target_types.items()):
        return df
    source_types = dict(df.dtypes)

    def build_column_sql(name: str) -> str:
        if source_types.get(name) == target_types[name]:
            return quoted(name)
        return f"CAST({quoted(name) if name in source_types else 'NULL'} AS {target_types[name]}) AS {quoted(name)}"

    return df.selectExpr(*map(build_column_sql, target_types))


def column_names(
    fields: Iterable[str], existing_columns: Iterable[str]
) -> dict[str, str]:
    """Map each field to the name of the column that stores it.

    Fields keep their names where possible. Spark column names are case-insensitive, and a leading underscore is
    reserved for this library. A field that would collide for either reason is suffixed with a hash of its name.
    """
    existing_columns = set(existing_columns)
    used_names = {name.lower() for name in existing_columns} | {""}
    column_by_field = {}
    for field in fields:
        if field in existing_columns or not (
            field.startswith("_") or field.lower() in used_names
        ):
            column_by_field[field] = field
        else:
            column_by_field[field] = (
                f"{field}_{hashlib.sha256(field.encode()).hexdigest()[:8]}"
            )
        used_names.add(column_by_field[field].lower())
    return column_by_field

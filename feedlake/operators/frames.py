"""DataFrame utilities shared by the operators."""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.columns import quoted, string_array_literal


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has too few partitions to use even half of them.

    Intended for reads followed by expensive per-row work. Large inputs are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.select().rdd.getNumPartitions() < parallelism
        else df
    )


def compute_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column without it being re-evaluated by downstream filters and projections.

    The optimiser inlines a regular column's expression into every filter on it, but does not inline a generator.
    """
    return df.select("*", F.explode_outer(F.array(expr)).alias(name))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a small DataFrame of metadata, such as a table's column names, from literals in the query plan."""
    parsed = F.from_json(F.lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(0, 1, numPartitions=1).select(F.inline(parsed))


def unpivot_string_columns(
    df: DataFrame, columns: Sequence[str], keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per non-null cell: `keep_columns`, `column_index` (0-based), `column_name` and `value`."""
    values_sql = f"CAST(array({', '.join(map(quoted, columns))}) AS array<string>)"
    return (
        df.selectExpr(
            *map(quoted, keep_columns),
            f"posexplode({values_sql}) AS (column_index, value)",
        )
        .filter(F.col("value").isNotNull())
        .withColumn("column_name", string_array_literal(columns)[F.col("column_index")])
    )


def pick(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select top-level columns by their exact names."""
    return df.selectExpr(*map(quoted, columns))

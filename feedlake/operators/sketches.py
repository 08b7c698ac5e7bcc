"""Approximate aggregates with known error, using fixed-size mergeable sketches. Raw values are never shuffled."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions.columns import quoted, sql_text
from feedlake.functions.text import distinct_words
from feedlake.operators.frames import unpivot_string_columns
from feedlake.sources.storage import materialize

OVERALL = "all"
# 2**14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14
# Frequent-items sketches are sized for this many words per cell. Spark limits each to a million tracked items.
WORDS_PER_CELL = 32
_MAX_TRACKED_WORDS = 1_000_000
# Frequent-items sketches are large, so per-task sketches are merged in two stages.
SKETCHES_PER_MERGE = 1000
# A sketch that tracks m items overcounts by at most this factor * stream length / m.
_OVERCOUNT_FACTOR = 3.5 * 0.75


def approx_cardinality(
    rows: DataFrame, fields: Sequence[str], period: str
) -> DataFrame:
    """Compute `non_null` and `distinct_estimate` per field, for each value of string column `period` and OVERALL."""

    def build_summary_sql(field: str) -> str:
        sketch = f"hll_sketch_agg({quoted(field)}, {_REGISTER_BITS})"
        return f"struct({sql_text(field)} AS field_name, count({quoted(field)}) AS non_null, {sketch} AS sketch)"

    # Hash the values first because the sketch ignores empty strings.
    hash_exprs = (
        f"IF({name} IS NULL, NULL, xxhash64({name})) AS {name}"
        for name in map(quoted, fields)
    )
    hashed_df = rows.selectExpr(quoted(period), *hash_exprs)
    per_period = hashed_df.groupBy(period).agg(
        F.expr(f"array({', '.join(map(build_summary_sql, fields))})").alias("fields")
    )
    return (
        per_period.select(period, F.inline("fields"))
        .withColumn(period, F.explode(F.array(period, F.lit(OVERALL))))
        .groupBy(period, "field_name")
        .agg(
            F.sum("non_null").alias("non_null"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_estimate"),
        )
    )


def approx_frequent_words(
    rows: DataFrame,
    fields: Sequence[str],
    share: float = 0.01,
    max_error: float = 0.002,
) -> DataFrame:
    """Find the words in at least `share` of a field's `total_rows` non-null cells, each with a row count `estimate`.

    There are no false negatives, and each estimate overcounts by at most `max_error` * `total_rows`. That bound depends
    on the number of words per cell that a sketch receives. It is checked after the scan, and the scan is repeated
    with words hashed across more shards until the bound holds.
    """
    capacity = (
        math.ceil(_OVERCOUNT_FACTOR * WORDS_PER_CELL / max_error)
        if max_error > 0
        else math.inf
    )
    if capacity > _MAX_TRACKED_WORDS or not 2 * max_error < share <= 1:
        min_supported_error = _OVERCOUNT_FACTOR * WORDS_PER_CELL / _MAX_TRACKED_WORDS
        raise ValueError(
            f"The error must be at least {min_supported_error} and less than half the share"
        )
    num_shards = 1
    while True:
        sketches = _build_word_sketches(rows, fields, capacity, num_shards, share)
        max_words_per_cell = (
            sketches.agg(F.max(F.col("words") / F.col("total_rows"))).first()[0] or 0
        )
        if max_words_per_cell <= WORDS_PER_CELL:
            return sketches.select(
                "field_name",
                F.inline("frequent").alias("term", "estimate"),
                "total_rows",
            ).dropna()
        num_shards *= math.ceil(2 * max_words_per_cell / WORDS_PER_CELL)


def _build_word_sketches(
    rows: DataFrame, fields: Sequence[str], capacity: int, num_shards: int, share: float
) -> DataFrame:
    """Return one row per field and shard: its word count (`words`), `frequent` words and the field's `total_rows`."""
    terms = unpivot_string_columns(rows, fields).select(
        F.col("column_name").alias("field_name"),
        F.posexplode_outer(distinct_words("value")).alias("place", "term"),
    )
    task_group = F.floor(F.spark_partition_id() / SKETCHES_PER_MERGE)
    terms = terms.withColumns(
        {"shard": F.pmod(F.hash("term"), F.lit(num_shards)), "task_group": task_group}
    )
    partial_sketches = terms.groupBy("field_name", "shard", "task_group").agg(
        F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("cells"),
        F.count("term").alias("words"),
        F.expr(f"approx_top_k_accumulate(term, {capacity})").alias("sketch"),
    )
    sketches = partial_sketches.groupBy("field_name", "shard").agg(
        F.sum("cells").alias("cells"),
        F.sum("words").alias("words"),
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {capacity}), {capacity})"
        ).alias("frequent"),
    )
    sketches = sketches.withColumn(
        "total_rows", F.sum("cells").over(Window.partitionBy("field_name"))
    )
    frequent_words = F.filter(
        "frequent", lambda word: word["count"] / F.col("total_rows") >= share
    )
    return materialize(sketches.withColumn("frequent", frequent_words))


def approx_percentiles(
    rows: DataFrame, group_by: str, value: str, percents: Sequence[int]
) -> DataFrame:
    """Return, per group and `percent`, the exact `count` and an observed value with a rank error of about 0.1%."""
    estimates = F.percentile_approx(
        value, [percent / 100 for percent in percents], accuracy=1000
    )
    return (
        rows.filter(F.col(value).isNotNull())
        .groupBy(group_by)
        .agg(F.count("*").alias("count"), estimates.alias("estimates"))
        .select(
            group_by,
            "count",
            F.inline(F.arrays_zip(F.lit(list(percents)), "estimates")).alias(
                "percent", value
            ),
        )
    )

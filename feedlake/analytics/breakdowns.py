"""Recall aggregations by report dimension, destination and quantity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.text import tokenize
from feedlake.operators.frames import create_literal_df
from feedlake.recall import is_class_one, with_year

CUBE_DIMENSIONS = ("year", "state", "classification", "status")
NATIONWIDE = "nationwide"
UNPARSED_UNIT = "(unread)"

# A number with optional thousands separators, followed by its unit: '1,250 cases', '2.5lbs'.
_QUANTITY_PATTERN = (
    r"\A *((?:[0-9]{1,3}(?:,[0-9]{3})++|[0-9]++)(?:\.[0-9]++)?) *([A-Za-z]+)"
)


def recall_cube(recalls: DataFrame) -> DataFrame:
    """Count recalls and distinct firms per grouping set, excluding rows with a null in any of that set's dimensions."""
    # Pre-aggregate by firm to shrink the input, since the cube expands each row sixteen times.
    firm_counts = with_year(recalls).groupBy(*CUBE_DIMENSIONS, "recalling_firm").count()
    # Add a zero-count row so that empty input still produces a grand total.
    firm_counts = firm_counts.unionByName(
        create_literal_df(recalls.sparkSession, [{"count": 0}], "count bigint"), True
    )

    grouping_flags = {name: F.grouping(name) == 0 for name in CUBE_DIMENSIONS}
    grouped_by = F.concat_ws(
        ",", *(F.when(is_grouped, name) for name, is_grouped in grouping_flags.items())
    )
    has_null = F.greatest(
        *(
            is_grouped & F.col(name).isNull()
            for name, is_grouped in grouping_flags.items()
        )
    )
    cube_df = firm_counts.cube(*CUBE_DIMENSIONS).agg(
        F.when(grouped_by == "", "all").otherwise(grouped_by).alias("grouped_by"),
        has_null.alias("has_null"),
        F.sum("count").alias("recalls"),
        F.count_distinct("recalling_firm").alias("firms"),
    )
    return cube_df.filter(~F.col("has_null")).select(
        "grouped_by", *CUBE_DIMENSIONS, "recalls", "firms"
    )


def distribution_reach(recalls: DataFrame) -> DataFrame:
    """Count recalls by firm state and destination parsed from the distribution text.

    A destination is 'nationwide' or an uppercase code that appears as the state of at least one firm.
    """
    recalls = recalls.filter(F.col("state").isNotNull())
    # There are at most 26 * 26 codes, so it is safe to collect them into a single array.
    state_codes = recalls.filter(F.col("state").rlike(r"\A[A-Z]{2}\z")).agg(
        F.collect_set("state")
    )

    def parse_destination(token: Column) -> Column:
        return F.when(F.octet_length(token) == 2, token).when(
            F.lower(token) == NATIONWIDE, NATIONWIDE
        )

    candidates = F.array_distinct(
        F.transform(tokenize("distribution_pattern"), parse_destination)
    )
    destination = F.col("destination")
    return (
        recalls.select(
            F.col("state").alias("origin"),
            "classification",
            F.explode(candidates).alias("destination"),
        )
        .filter(
            (destination == NATIONWIDE)
            | F.array_contains(state_codes.scalar(), destination)
        )
        .groupBy("origin", destination)
        .agg(
            F.count("*").alias("recalls"), F.count_if(is_class_one()).alias("class_one")
        )
    )


def quantity_totals(recalls: DataFrame) -> DataFrame:
    """Aggregate recalled quantities by report year and unit. Only text starting with a number and a unit is parsed."""
    number, unit = (
        F.regexp_extract("product_quantity", _QUANTITY_PATTERN, group)
        for group in (1, 2)
    )
    quantities = with_year(recalls).select(
        "year",
        F.coalesce(F.nullif(F.lower(unit), F.lit("")), F.lit(UNPARSED_UNIT)).alias(
            "unit"
        ),
        F.replace(number, F.lit(",")).try_cast("double").alias("amount"),
    )
    return (
        quantities.filter(F.col("year").isNotNull())
        .groupBy("year", "unit")
        .agg(
            F.count("*").alias("recalls"),
            F.sum("amount").alias("total_amount"),
            F.max("amount").alias("largest_amount"),
        )
    )

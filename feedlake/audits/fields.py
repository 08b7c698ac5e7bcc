"""Field-level audits: schema drift against the data dictionary, and consistency of stored dates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions.dates import compact_date
from feedlake.recall import CURSOR_FIELD, DATE_FIELDS, KEY, TERMINATED
from feedlake.sources.pages import explode_record_cells

_SHAPES = ("string", "array")


def dictionary_drift(requests: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Report schema drift per flattened field: declared vs. observed, type mismatches, and first and last seen."""
    json_type = F.col("json_type")
    observed_fields = (
        explode_record_cells(requests)
        .groupBy(F.col("column_name").alias("field_name"))
        .agg(
            F.count("*").alias("records"),
            *(
                F.count_if(~json_type.isin("null", shape)).alias(f"not_{shape}")
                for shape in _SHAPES
            ),
            F.min("fetched_at").alias("first_seen_at"),
            F.max("fetched_at").alias("last_seen_at"),
        )
    )
    declared_fields = dictionary.select(
        "field_name", "value_type", F.lit(True).alias("declared")
    )
    drift_status = (
        F.when(F.col("declared").isNull(), "undeclared")
        .when(F.col("records") == 0, "unseen")
        .otherwise("declared")
    )
    mismatch_count = F.coalesce(
        *(
            F.when(F.col("value_type") == shape, F.col(f"not_{shape}"))
            for shape in _SHAPES
        )
    )
    return (
        observed_fields.join(declared_fields, "field_name", "full")
        .fillna(0)
        .select(
            "field_name",
            drift_status.alias("verdict"),
            "records",
            mismatch_count.alias("wrong_shape"),
            "first_seen_at",
            "last_seen_at",
        )
    )


def date_audit(recalls: DataFrame) -> DataFrame:
    """Return one row per date that is invalid, required but missing, or before the recall's initiation date."""
    unpivoted = recalls.withColumn(
        "initiated", compact_date("recall_initiation_date")
    ).unpivot([KEY, "status", "initiated"], list(DATE_FIELDS), "field_name", "value")
    field = F.col("field_name")
    parsed_date = compact_date("value")
    is_required = field.isin("recall_initiation_date", CURSOR_FIELD) | (
        (field == "termination_date") & (F.col("status") == TERMINATED)
    )
    days_early = F.datediff("initiated", parsed_date)
    problem = (
        F.when(F.coalesce("value", F.lit("")) == "", F.when(is_required, "missing"))
        .when(parsed_date.isNull(), "invalid")
        .when(days_early > 0, "before_initiation")
    )
    findings = unpivoted.select(
        KEY,
        "field_name",
        problem.alias("problem"),
        "value",
        F.when(days_early > 0, days_early).alias("days_early"),
    )
    return findings.filter(F.col("problem").isNotNull())

"""Validate nested records against the allowed values and patterns in a data dictionary."""

from dataclasses import dataclass

from pyspark.errors import IllegalArgumentException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.columns import quoted, sql_text, string_array_literal
from feedlake.operators.frames import create_literal_df
from feedlake.operators.shape import leaf_fields


@dataclass(frozen=True)
class _Rule:
    """A field constraint. `values` is SQL for the array of field values; `passes` is a SQL predicate on one `value`."""

    field_name: str
    kind: str
    values: str
    passes: str

    def verdict(self) -> str:
        """Build SQL for a struct holding the smallest violating value, or null if the field has no values."""
        example = f"array_min(filter({self.values}, value -> NOT ({self.passes})))"
        return f"IF(array_min({self.values}) IS NULL, NULL, named_struct('example', {example}))"


def _anchor_pattern(pattern: str) -> str:
    return rf"\A(?:{pattern})\z"


def _is_valid_regex(spark: SparkSession, pattern: str) -> bool:
    """Return whether the pattern compiles on the JVM, where it will run. Java and Python regex syntax differ."""
    try:
        spark._jvm.java.util.regex.Pattern.compile(pattern)
    except IllegalArgumentException:
        return False
    return True


def _collect_applicable_rules(df: DataFrame, data_dictionary: DataFrame) -> list[_Rule]:
    array_templates = {"string": "array({})", "array<string>": "{}"}
    fields = {
        name: array_templates[data_type.simpleString()].format(path)
        for name, (path, data_type) in leaf_fields(df.schema).items()
        if data_type.simpleString() in array_templates
    }
    # The dictionary has one entry per field, so this collects at most one row per field in the schema.
    entries = data_dictionary.filter(
        F.array_contains(string_array_literal(fields), F.col("field_name"))
    ).collect()
    rules = []
    for entry in entries:
        name, pattern = entry.field_name, entry.value_pattern
        if entry.allowed_values is not None:
            allowed = ", ".join(
                sql_text(value) for value in entry.allowed_values if value is not None
            )
            rules.append(
                _Rule(
                    name,
                    "allowed_values",
                    fields[name],
                    f"value IN ({allowed})" if allowed else "false",
                )
            )
        if pattern is not None and all(
            _is_valid_regex(df.sparkSession, regex)
            for regex in (pattern, _anchor_pattern(pattern))
        ):
            rules.append(
                _Rule(
                    name,
                    "pattern",
                    fields[name],
                    f"value RLIKE {sql_text(_anchor_pattern(pattern))}",
                )
            )
    return rules


def check_constraints(
    df: DataFrame, data_dictionary: DataFrame, id_col: str
) -> DataFrame:
    """Return one row per rule with its `checked` and `violations` record counts and the smallest violating value.

    Rules apply to string fields and to the elements of string arrays; nulls are ignored. Rules for unknown fields and
    patterns that do not compile are skipped. Duplicate records with the same `id_col` are counted once.
    """
    rules = _collect_applicable_rules(df, data_dictionary)
    results_sql = f"CAST(array({', '.join(rule.verdict() for rule in rules)}) AS array<struct<example string>>)"
    counts = (
        df.selectExpr(quoted(id_col), f"{results_sql} AS verdicts")
        .distinct()
        .select(F.posexplode("verdicts").alias("number", "verdict"))
        .filter(F.col("verdict").isNotNull())
        .groupBy("number")
        .agg(
            F.count("*").alias("checked"),
            F.count("verdict.example").alias("violations"),
            F.min("verdict.example").alias("example"),
        )
    )
    rule_metadata = create_literal_df(
        df.sparkSession,
        (
            {"number": index, "field_name": rule.field_name, "rule": rule.kind}
            for index, rule in enumerate(rules)
        ),
        "number int, field_name string, rule string",
    )
    return (
        rule_metadata.join(counts, "number", "left")
        .fillna(0, ["checked", "violations"])
        .drop("number")
    )

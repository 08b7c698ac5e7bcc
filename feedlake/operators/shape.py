"""Projections that flatten, select or cast columns without changing the row count."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from feedlake.functions.columns import as_column, quoted
from feedlake.functions.dates import compact_date
from feedlake.functions.json_text import stored_list_text
from feedlake.functions.text import digits_to_long
from feedlake.operators.frames import pick


def _iter_leaf_fields(
    schema: StructType, parents: tuple[str, ...] = ()
) -> Iterator[tuple[tuple[str, ...], DataType]]:
    for field in schema:
        path = (*parents, field.name)
        if isinstance(field.dataType, StructType):
            yield from _iter_leaf_fields(field.dataType, path)
        else:
            yield path, field.dataType


def leaf_fields(
    schema: StructType, separator: str = "_"
) -> dict[str, tuple[str, DataType]]:
    """Map each non-struct field's flattened name to its SQL path and type. On a name collision, keep the last field."""
    return {
        separator.join(path): (".".join(map(quoted, path)), data_type)
        for path, data_type in _iter_leaf_fields(schema)
    }


def flatten(df: DataFrame, separator: str = "_") -> DataFrame:
    """Recursively flatten structs into parent_child columns and serialise arrays as JSON strings."""
    leaves = leaf_fields(df.schema, separator)
    column_exprs = {name: path for name, (path, _) in leaves.items()}
    array_columns = [
        name
        for name, (_, data_type) in leaves.items()
        if isinstance(data_type, ArrayType)
    ]
    if array_columns:
        # Process all arrays in one expression to keep the query plan small for wide tables.
        json_sql = ", ".join(
            f"to_json({column_exprs[name]}, map('ignoreNullFields', 'false'))"
            for name in array_columns
        )
        df = df.withColumn(
            "_list_texts", F.transform(F.expr(f"array({json_sql})"), stored_list_text)
        )
        column_exprs |= {
            name: f"_list_texts[{index}]" for index, name in enumerate(array_columns)
        }
    return df.selectExpr(
        *(f"{expr} AS {quoted(name)}" for name, expr in column_exprs.items())
    )


def columns_with_prefix(df: DataFrame, prefix: str) -> list[str]:
    """Return the column names that start with a literal, case-sensitive prefix, in schema order."""
    return [name for name in df.columns if name.startswith(prefix)]


def select_by_prefix(df: DataFrame, prefix: str, keys: Sequence[str]) -> DataFrame:
    """Select the keys and all columns starting with `prefix`, such as those flattened from one nested object."""
    return pick(df, dict.fromkeys([*keys, *columns_with_prefix(df, prefix)]))


def typed_view(
    df: DataFrame, date_columns: Sequence[str] = (), integer_columns: Sequence[str] = ()
) -> DataFrame:
    """Parse string columns as dates and integers. Invalid values become null and are counted in `failed_fields`."""
    parsed = {name: compact_date(name) for name in date_columns} | {
        name: digits_to_long(name) for name in integer_columns
    }
    failures = [
        F.when((as_column(name) != "") & value.isNull(), 1).otherwise(0)
        for name, value in parsed.items()
    ]
    return df.withColumns({**parsed, "failed_fields": sum(failures, F.lit(0))})

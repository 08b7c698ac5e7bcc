"""Helpers for referencing columns and reusing expressions."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier. Feed field names can contain dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def as_column(column: ColumnOrName) -> Column:
    """Resolve a string as an exact top-level column name, or return a Column unchanged."""
    return F.col(quoted(column)) if isinstance(column, str) else column


def string_array_literal(values: Iterable[str]) -> Column:
    """Build an array<string> literal."""
    return F.expr(f"CAST(array({', '.join(map(sql_text, values))}) AS array<string>)")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row no matter how often `func` references it."""
    return F.transform(F.array(value), func)[0]


def string_columns(df: DataFrame) -> list[str]:
    """Return the names of the top-level string columns, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]

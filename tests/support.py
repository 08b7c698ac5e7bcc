"""Test helpers for comparing results and reading tables without Spark."""

import json
import math
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from feedlake.operators.joins import BROADCAST_BYTES_SETTING
from feedlake.operators.slicing import MIN_SLICE_ROWS_SETTING
from feedlake.session import session_settings

# JSON string columns that are compared ignoring formatting and key order.
_RAW_JSON_COLUMNS = ("record", "raw")


@contextmanager
def shrunken_limits(spark: SparkSession) -> Iterator[None]:
    """Lower the size thresholds so a few hundred rows exercise the code paths for large, skewed tables."""
    limits = {
        MIN_SLICE_ROWS_SETTING: "2",
        BROADCAST_BYTES_SETTING: "1500",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, limits):
        yield


def read_rows(data_dir: Path, table_name: str) -> list[dict]:
    return pq.read_table(data_dir / f"{table_name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def run_sql(sql: str, data_dir: Path) -> pa.Table:
    with duckdb.connect() as connection:
        for path in data_dir.glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
            )
        return connection.sql(sql).to_arrow_table()


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _normalize_json(text: str | None) -> str | None:
    try:
        return json.dumps(json.loads(text), sort_keys=True)
    except (TypeError, ValueError):
        return text


def _normalize_rows(table: pa.Table, ordered: bool) -> list[tuple]:
    columns = []
    for name, column in zip(table.column_names, table.columns, strict=True):
        values = (
            column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        ).to_pylist()
        columns.append(
            list(map(_normalize_json, values)) if name in _RAW_JSON_COLUMNS else values
        )
    rows = list(zip(*columns, strict=True))
    return (
        rows
        if ordered
        else sorted(
            rows,
            key=lambda row: repr(
                [value for value in row if not isinstance(value, float)]
            ),
        )
    )


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12)
    return left == right


def _type_name(data_type: pa.DataType) -> str:
    """Return the type name without engine-specific details: time zones, nullability and list element names."""
    if pa.types.is_list(data_type):
        return f"list<{_type_name(data_type.value_type)}>"
    if pa.types.is_struct(data_type):
        return f"struct{[(field.name, _type_name(field.type)) for field in data_type]}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, _type_name(field.type)) for field in table.schema]


def assert_same_table(
    actual: pa.Table, expected: pa.Table, ordered: bool = False
) -> None:
    """Assert that two tables have the same column names, types and rows, including duplicates."""
    assert _types(actual) == _types(expected)
    for actual_row, expected_row in zip(
        _normalize_rows(actual, ordered),
        _normalize_rows(expected, ordered),
        strict=False,
    ):
        if actual_row != expected_row:
            fields = zip(actual.column_names, actual_row, expected_row, strict=True)
            differences = {
                name: (left, right)
                for name, left, right in fields
                if not _values_equal(left, right)
            }
            assert (
                not differences
            ), f"{actual_row[:3]} against {expected_row[:3]}: {differences}"
    assert actual.num_rows == expected.num_rows


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_table(actual.toArrow(), expected.toArrow())

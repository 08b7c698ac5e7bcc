"""Schema evolution: convert flattened records with arbitrary fields to typed table rows."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from feedlake.functions.columns import quoted, sql_text
from feedlake.functions.json_cells import column_type, json_type, cell_to_text
from feedlake.functions.json_text import READER_OPTIONS
from feedlake.operators.frames import create_literal_df
from feedlake.operators.schema import column_names, widest_type, widest_type_expr
from feedlake.recall import DELETED, SYNCED_AT
from feedlake.sources.layout import FeedLayout
from feedlake.sources.pages import RECORD_KEY
from feedlake.sync.store import AS_OF, FETCH_ID, LOAD, NUMBER_TEXTS, POSITION

# A feed that uses data values as JSON keys would add columns until Spark can no longer plan queries on the table.
MAX_COLUMNS_SETTING = "spark.feedlake.maxColumns"
DEFAULT_MAX_COLUMNS = 10_000
_METADATA_COLUMN_TYPES = {
    SYNCED_AT: "timestamp",
    DELETED: "boolean",
    FETCH_ID: "bigint",
    POSITION: "int",
    LOAD: "int",
    AS_OF: "timestamp",
    NUMBER_TEXTS: "map<string,string>",
}


def infer_field_types(flat_df: DataFrame) -> DataFrame:
    """Return the observed `types`, non-null count (`filled`) and `first_seen_at` per field of the loadable records."""
    return (
        flat_df.select("fetched_at", F.explode("cells").alias("column_name", "cell"))
        .groupBy("column_name", column_type(F.col("cell")).alias("type"))
        .agg(F.count("*").alias("cells"), F.min("fetched_at").alias("first_seen_at"))
        .groupBy("column_name")
        .agg(
            F.collect_set("type").alias("types"),
            F.sum(F.when(F.col("type").isNotNull(), F.col("cells")).otherwise(0)).alias(
                "filled"
            ),
            F.min("first_seen_at").alias("first_seen_at"),
        )
    )


def describe_evolved_schema(flat_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Describe the merged schema of the target table and the flattened records, one row per column."""
    target_types = create_literal_df(
        target_df.sparkSession,
        (
            {"column_name": name, "stored_type": data_type}
            for name, data_type in target_df.dtypes
        ),
        "column_name string, stored_type string",
    )
    types = F.array_compact(
        F.array_union(F.coalesce("types", F.array()), F.array("stored_type"))
    )
    return (
        infer_field_types(flat_df)
        .join(target_types, "column_name", "full")
        .select(
            "column_name",
            widest_type_expr(types).alias("column_type"),
            F.col("stored_type").isNull().alias("is_new"),
            F.coalesce("filled", F.lit(0)).alias("filled"),
            "first_seen_at",
        )
    )


class TableSchema:
    """Merged schema of a target table and incoming flattened records, with a separate column for every field.

    Types and values do not depend on how records were split into loads. Type widening uses the feed's original text
    for numbers. `untyped` columns, which have only held nulls, take the type of their first non-null values.
    Raises ValueError if the column count would exceed MAX_COLUMNS_SETTING.
    """

    def __init__(
        self,
        target_df: DataFrame,
        untyped: Collection[str],
        records: DataFrame,
        layout: FeedLayout,
    ) -> None:
        max_columns = int(
            target_df.sparkSession.conf.get(
                MAX_COLUMNS_SETTING, str(DEFAULT_MAX_COLUMNS)
            )
        )
        inferred = (
            infer_field_types(records)
            .select("column_name", "types")
            .orderBy("column_name")
            .limit(max_columns + 1)
        )
        incoming_types = dict.fromkeys(layout.text_columns, ["string"])
        incoming_types |= {
            field: types
            for field, types in inferred.collect()
            if field not in incoming_types
        }
        column_types = {
            name: [] if name in untyped else [dtype]
            for name, dtype in target_df.dtypes
            if name not in _METADATA_COLUMN_TYPES
        }
        self._key = layout.key
        self._fields = {
            name: field
            for field, name in column_names(incoming_types, column_types).items()
        }
        self.new_fields = [
            field for name, field in self._fields.items() if name not in column_types
        ]
        for name, field in self._fields.items():
            column_types[name] = column_types.get(name, []) + incoming_types[field]
        if len(column_types) > max_columns:
            raise ValueError(
                f"The records need more than {max_columns} columns; raise {MAX_COLUMNS_SETTING} to load them"
            )

        names = [
            *layout.text_columns,
            *sorted(column_types.keys() - layout.text_columns),
        ]
        self._types = {
            name: widest_type(column_types[name]) for name in names
        } | _METADATA_COLUMN_TYPES
        self.untyped_columns = tuple(name for name in names if not column_types[name])

    def widened(self, target_df: DataFrame) -> DataFrame:
        """Cast the target table to this schema."""
        current_types = dict(target_df.dtypes)
        exprs = {name: quoted(name) for name in current_types}
        for name, field in self._fields.items():
            if (
                NUMBER_TEXTS in current_types
                and current_types.get(name, self._types[name]) != self._types[name]
            ):
                exprs[name] = (
                    f"coalesce({NUMBER_TEXTS}[{sql_text(field)}], CAST({quoted(name)} AS string))"
                )
        return self._select(target_df, exprs)

    def table_rows(self, records: DataFrame, load_number: int) -> DataFrame:
        """Convert flattened records to rows of this schema, including lineage metadata."""
        exprs = {name: f"text_{index}" for index, name in enumerate(self._fields)} | {
            self._key: RECORD_KEY,
            SYNCED_AT: "fetched_at",
            DELETED: "false",
            FETCH_ID: "fetch_id",
            POSITION: "position",
            LOAD: str(load_number),
            AS_OF: "fetched_at",
            NUMBER_TEXTS: "numbers",
        }
        numbers = _cells_to_text(
            F.map_filter("cells", lambda _, cell: json_type(cell) == "number")
        ).alias("numbers")
        columns = _map_to_text_columns(
            _cells_to_text(F.col("cells")), list(self._fields.values())
        )
        return self._select(records.select("*", numbers).select("*", columns), exprs)

    def _select(self, df: DataFrame, exprs: dict[str, str]) -> DataFrame:
        casts = (
            f"CAST({exprs.get(name, 'NULL')} AS {dtype}) AS {quoted(name)}"
            for name, dtype in self._types.items()
        )
        return df.selectExpr(*casts)


def _cells_to_text(cells: Column) -> Column:
    return F.transform_values(cells, lambda _, cell: cell_to_text(cell))


def _map_to_text_columns(text_map: Column, fields: Sequence[str]) -> Column:
    """Extract the map's values for `fields` into the columns text_0, text_1 and so on.

    The JSON reader extracts all fields in one pass. A lookup per column is many times slower: it scans the map each
    time and generates code too large for the JVM to compile.
    """
    layout = StructType([StructField(field, StringType()) for field in fields])
    columns = F.inline(
        F.array(F.from_json(F.to_json(text_map), layout, READER_OPTIONS))
    )
    return columns.alias(*(f"text_{index}" for index in range(len(fields))))

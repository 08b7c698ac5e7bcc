"""Lossless parsing of JSON with an unknown schema, using Spark built-in functions.

With a string schema, Spark's JSON parser returns any value as text and preserves key order, but loses the original
type ("42" and 42 are indistinguishable) and number formatting. VARIANT loses both number formatting and key order.
To preserve all three, `tag_json` rewrites a document once so that each value parsed from it is a type-tagged *cell*:

    NULL             JSON null
    {... or [...     an object or array, as compact tagged JSON that can be parsed further
    ~1.50~, ~true~   a number or boolean, in its original formatting
    ~~text           a string, escaped because it could be mistaken for one of the above
    anything else    a string, verbatim
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlake.functions.columns import ColumnOrName, as_column, bind, quoted
from feedlake.functions.json_text import (
    READER_OPTIONS,
    STRING_CONTENT_PATTERN,
    stored_list_text,
)

_LITERAL_PATTERN = (
    r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+|true|false"
)
# Tagging skips punctuation, nulls, strings with an unambiguous first character, and object keys.
_SKIPPED_CHARS_PATTERN = r'(?>[^"0-9tf-]*)'
_UNTAGGED_STRING_PATTERN = (
    rf'"(?:(?![\[{{~\\]){STRING_CONTENT_PATTERN}"|{STRING_CONTENT_PATTERN}"\s*+:)'
)
_NEXT_TAGGABLE_PATTERN = rf'\G({_SKIPPED_CHARS_PATTERN}(?:{_UNTAGGED_STRING_PATTERN}{_SKIPPED_CHARS_PATTERN})*+)(?:({_LITERAL_PATTERN})(?!\s*:)|"({STRING_CONTENT_PATTERN})")'
_TAG_PATTERN = rf'(?="~)(?<!\\)(?!"{STRING_CONTENT_PATTERN}":)(?:(")~~|"~([^~]+)~")'


def tag_json(text: ColumnOrName) -> Column:
    """Add type tags to JSON text so that its values can be parsed as cells. Invalid JSON stays invalid."""
    return F.regexp_replace(as_column(text), _NEXT_TAGGABLE_PATTERN, '$1"~$2~$3"')


def _untag_json(tagged_json: Column) -> Column:
    return F.regexp_replace(tagged_json, _TAG_PATTERN, "$1$2")


def _literal(cell: Column) -> Column:
    return F.btrim(cell, F.lit("~"))


def json_type(cell: Column) -> Column:
    """Return a cell's JSON type: 'null', 'object', 'array', 'string', 'boolean' or 'number'."""
    return (
        F.when(cell.isNull(), "null")
        .when(cell.startswith("{"), "object")
        .when(cell.startswith("["), "array")
        .when(~cell.startswith("~") | cell.startswith("~~"), "string")
        .when(cell.isin("~true~", "~false~"), "boolean")
        .otherwise("number")
    )


def string_value(cell: Column) -> Column:
    """Return a cell's string value, or null for any other type."""
    return F.when(~cell.substr(1, 1).isin("{", "[", "~"), cell).when(
        cell.startswith("~~"), F.substr(cell, F.lit(3))
    )


def integer_value(cell: Column) -> Column:
    """Return a cell's value as a long if it is an integer literal that fits in 64 bits, otherwise null."""
    return F.when(cell.rlike(r"\A~-?[0-9]+~"), _literal(cell).try_cast("long"))


def cell_to_text(cell: Column) -> Column:
    """Convert a scalar or array cell to its stored string: strings and literals verbatim, arrays as JSON."""
    return (
        F.when(cell.startswith("["), _untag_json(stored_list_text(cell)))
        .when(~cell.startswith("~"), cell)
        .when(cell.startswith("~~"), F.substr(cell, F.lit(3)))
        .otherwise(_literal(cell))
    )


def column_type(cell: Column) -> Column:
    """Infer the narrowest column type for a scalar or array cell. Return null for JSON null and empty arrays."""
    return (
        F.when(cell.isNull() | (cell == "[]"), None)
        .when(~cell.startswith("~") | cell.startswith("~~"), "string")
        .when(cell.isin("~true~", "~false~"), "boolean")
        .when(integer_value(cell).isNotNull(), "bigint")
        .otherwise("double")
    )


def cell_to_json(cell: Column) -> Column:
    """Serialize a cell's value as untagged JSON."""
    scalar_json = F.regexp_replace(F.to_json(F.array(cell)), r"\A\[|\]\z", "")
    return _untag_json(
        F.when(cell.startswith("{") | cell.startswith("["), cell).otherwise(scalar_json)
    )


def members(cell: Column, *names: str) -> Column:
    """Extract the named fields of an object as a struct of cells. Return null if the cell is not an object."""
    schema = ", ".join(f"{quoted(name)} string" for name in names)
    return F.from_json(F.when(cell.startswith("{"), cell), schema, READER_OPTIONS)


def _parse_entries(cell: Column) -> Column:
    return F.map_entries(F.from_json(cell, "map<string, string>", READER_OPTIONS))


def _deduplicate_entries(entries: Column) -> Column:
    def keep_last_per_key(sorted_keys: Column) -> Column:
        last_per_key = F.filter(
            sorted_keys,
            lambda entry, i: ~entry["key"].eqNullSafe(F.get(sorted_keys, i + 1)["key"]),
        )
        return F.transform(
            F.sort_array(last_per_key["index"]), lambda index: entries[index]
        )

    keys = entries["key"]
    indexed_keys = F.transform(
        keys, lambda key, index: F.struct(key.alias("key"), index.alias("index"))
    )
    return F.when(F.size(F.array_distinct(keys)) == F.size(entries), entries).otherwise(
        bind(F.sort_array(indexed_keys), keep_last_per_key)
    )


def flatten_entries(cell: Column, separator: str = "_") -> Column:
    """Flatten an object of any depth into (key, value) entries, each a flattened name and a scalar or array cell.

    Empty objects are dropped. If two paths flatten to the same key, the later one in the document is kept.
    """

    def expand_entry(entry: Column) -> Column:
        def prefix_key(child: Column) -> Column:
            return child.withField(
                "key", F.concat_ws(separator, entry["key"], child["key"])
            )

        value = entry["value"]
        return F.when(
            value.startswith('{"'), F.transform(_parse_entries(value), prefix_key)
        ).otherwise(F.array(entry))

    def build_state(entries: Column) -> Column:
        is_nested = F.exists(entries["value"], lambda value: value.startswith('{"'))
        return F.struct(entries.alias("entries"), is_nested.alias("is_nested"))

    def flatten_one_level(state: Column, _: Column) -> Column:
        next_state = bind(
            F.flatten(F.transform(state["entries"], expand_entry)), build_state
        )
        return F.when(state["is_nested"], next_state).otherwise(state)

    def flatten_levels(state: Column, num_levels: Column) -> Column:
        next_state = F.aggregate(
            F.array_repeat(F.lit(0), num_levels), state, flatten_one_level
        )
        return F.when(state["is_nested"], next_state).otherwise(state)

    # The number of non-empty nested objects is a loose upper bound on the depth. Even a no-op iteration copies all
    # entries, so levels are flattened in batches of 1, 2, 4 and so on, and unneeded batches are skipped entirely.
    object_marker = '":{"'
    max_depth = (
        F.octet_length(cell) - F.octet_length(F.replace(cell, F.lit(object_marker)))
    ) / len(object_marker)
    batch_sizes = F.array_repeat(F.lit(2), F.ceil(F.log2(max_depth + 1)).cast("int"))
    batch_sizes = F.transform(
        batch_sizes, lambda base, exponent: F.pow(base, exponent).cast("int")
    )
    flat_entries = F.aggregate(
        batch_sizes, bind(_parse_entries(cell), build_state), flatten_levels
    )["entries"]
    leaves = F.when(cell.contains(object_marker), flat_entries).otherwise(
        _parse_entries(cell)
    )
    return bind(
        F.filter(leaves, lambda entry: ~entry["value"].eqNullSafe("{}")),
        _deduplicate_entries,
    )

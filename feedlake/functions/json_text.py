"""Strict JSON parsing and canonical serialization of stored arrays."""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlake.functions.columns import ColumnOrName, as_column, bind

# Matches the content between the quotes of a JSON string. It never backtracks, so it is safe for any length.
STRING_CONTENT_PATTERN = r'(?>[^"\\]*)(?:\\.[^"\\]*)*+'

# By default, Spark's parser accepts non-standard JSON and rejects very long strings.
READER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}

# Random so that input cannot forge this key to close the wrapper early. Results do not depend on its value.
_SENTINEL_KEY = secrets.token_hex(16)


def parse_json(text: ColumnOrName, data_type: str) -> Column:
    """Parse a string as exactly one valid JSON value of `data_type`, or return null.

    `from_json` alone ignores trailing content and returns partial results for malformed input. To detect both, the
    input is embedded in a wrapper object and accepted only if the sentinel key after it is also parsed without error.
    """
    wrapped = F.concat(
        F.lit('{"wrapper":{"value":'),
        as_column(text),
        F.lit(f',"{_SENTINEL_KEY}":null}}}}'),
    )
    options = {**READER_OPTIONS, "columnNameOfCorruptRecord": "broken"}

    def unwrap_if_valid(parsed: Column) -> Column:
        is_complete = F.map_keys(parsed["wrapper"]) == F.lit(["value", _SENTINEL_KEY])
        return F.when(
            parsed["broken"].isNull() & is_complete, parsed["wrapper"]["value"]
        )

    return bind(
        F.from_json(
            wrapped, f"wrapper map<string, {data_type}>, broken string", options
        ),
        unwrap_if_valid,
    )


def escape_non_ascii(json_text: Column) -> Column:
    """Escape every character above printable ASCII in JSON text as \\uXXXX, using lowercase hex."""

    def lowercase_hex(escapes: Column) -> Column:
        return F.translate(escapes, "ABCDEF", "abcdef")

    def escape_token(token: Column) -> Column:
        code_units = F.regexp_replace(
            F.hex(F.encode(token, "UTF-16BE")), "....", r"\\u$0"
        )
        return (
            F.when(token.startswith("\\u"), lowercase_hex(token))
            .when(F.ascii(token) > ord("~"), lowercase_hex(code_units))
            .otherwise(token)
        )

    tokens = F.regexp_extract_all(
        json_text, F.lit(r"\\u....|\\.|[ -\[\]-~]+|[^ -~]+"), 0
    )
    escaped = F.array_join(F.transform(tokens, escape_token), "")
    return F.when(json_text.rlike(r"[^ -~]|\\u"), escaped).otherwise(json_text)


def space_separators(compact_json: Column) -> Column:
    """Add a space after each comma and colon in compact JSON, except inside strings."""
    return F.regexp_replace(
        compact_json, rf'\G(?:"{STRING_CONTENT_PATTERN}"|[^",:]+)*+[,:]', "$0 "
    )


def stored_list_text(compact_json: Column) -> Column:
    """Convert a compact JSON array to the storage format, such as ["a", null, "\\u00e9"]. Empty arrays become null."""
    return F.when(
        compact_json != "[]", space_separators(escape_non_ascii(compact_json))
    )


def array_to_json(values: ColumnOrName) -> Column:
    """Serialize an array column to the JSON storage format. Return null for null or empty arrays."""
    return bind(
        F.to_json(as_column(values), {"ignoreNullFields": "false"}), stored_list_text
    )

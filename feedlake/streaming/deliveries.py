"""The declared schema of streamed deliveries."""

from collections.abc import Iterable

from feedlake.functions.columns import quoted
from feedlake.recall import KEY

_IDENTITY_COLUMNS = {"delivery_id": "bigint", "received_at": "timestamp", KEY: "string"}


def delivery_columns(fields: Iterable[str]) -> dict[str, str]:
    """Return a name-to-type mapping of the columns that identify a delivery, plus `fields` as strings."""
    return _IDENTITY_COLUMNS | dict.fromkeys(fields, "string")


def delivery_schema(fields: Iterable[str]) -> str:
    """Return `delivery_columns` as a DDL schema string."""
    return ", ".join(
        f"{quoted(name)} {data_type}"
        for name, data_type in delivery_columns(fields).items()
    )

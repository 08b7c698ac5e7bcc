"""Parsing and formatting of feed dates, and UTC date arithmetic independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlake.functions.columns import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400


def compact_date(text: ColumnOrName) -> Column:
    """Parse a strict YYYYMMDD date. Return null for padded, hyphenated, truncated or invalid dates."""
    text = as_column(text)
    iso_date = F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return F.when(text.rlike(r"\A(?!0000)[0-9]{8}\z"), iso_date.try_cast("date"))


def format_compact_date(day: date) -> str:
    """Format a date in the feed's YYYYMMDD format, which sorts chronologically."""
    return day.isoformat().replace("-", "")


def leading_iso_date(text: ColumnOrName) -> Column:
    """Parse the YYYY-MM-DD prefix of a string such as a saved cursor. Return null if it is missing or invalid."""
    text = as_column(text)
    return F.when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"),
        text.substr(1, 10).try_cast("date"),
    )


def format_iso_midnight(day: ColumnOrName) -> Column:
    """A day in the form of a saved cursor, such as 2022-03-16T00:00:00Z."""
    return F.concat(as_column(day).cast("string"), F.lit("T00:00:00Z"))


def compact_date_to_iso(text: ColumnOrName) -> Column:
    """Convert a YYYYMMDD string to the saved cursor format. Return null for invalid dates."""
    return format_iso_midnight(compact_date(text))


def year_prefix(text: ColumnOrName) -> Column:
    """Return the first four characters without validation, so hyphenated and truncated dates still yield a year."""
    return as_column(text).substr(1, 4)


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(as_column(timestamp)) / SECONDS_PER_DAY).cast("int")
    )


def format_utc_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as YYYY-MM-DD HH:MM:SS in UTC, dropping fractional seconds."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("SECOND", F.unix_seconds(as_column(timestamp)), epoch).cast(
        "string"
    )


def week_start(day: ColumnOrName) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(as_column(day), "week")

"""Sync settings, validated in Python for a single run and parsed in Spark for a whole run log."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.dates import leading_iso_date
from feedlake.functions.text import digits_to_long, is_digits
from feedlake.operators.pagination import MAX_PAGE_LIMIT

INCREMENTAL = "incremental"
FULL = "full"
MODES = (INCREMENTAL, FULL)
DEFAULT_MAX_RECORDS = 10_000
_SETTING_DIGITS = 9


@dataclass(frozen=True)
class SyncSettings:
    """Settings that control how much of the feed a run loads. Invalid values are rejected before anything is read.

    mode: 'incremental' loads records reported on or after the saved cursor; 'full' loads all records.
    max_records: the run stops after the page on which it reaches this record count; None for no limit.
    page_limit: the page size to request from the remote feed, which caps it at 1000.
    """

    mode: str = INCREMENTAL
    max_records: int | None = DEFAULT_MAX_RECORDS
    page_limit: int = MAX_PAGE_LIMIT

    def __post_init__(self) -> None:
        if self.mode not in MODES:
            raise ValueError(f"The mode must be one of {MODES}, not {self.mode!r}")
        if self.max_records is not None:
            _require_integer("max_records", self.max_records, at_least=0)
        _require_integer("page_limit", self.page_limit, at_least=1)


def _require_integer(name: str, value: object, at_least: int) -> None:
    if type(value) is not int or value < at_least:
        raise ValueError(
            f"{name} must be an integer of at least {at_least}, not {value!r}"
        )


def has_api_key() -> Column:
    """Return whether a logged run has a non-empty API key. Never null."""
    return F.coalesce(F.col("api_key") != "", F.lit(False))


def parse_run_settings(runs: DataFrame) -> DataFrame:
    """Parse the settings and saved state of logged runs. The API key is excluded from the output.

    `problem` is the rejection reason, if any. `outcome` is 'rejected', 'incremental' or 'full'. `since` is the
    earliest report date that an incremental run loads, as YYYYMMDD. `limit` is the effective page size.
    """
    saved_day = leading_iso_date("last_sync_date")
    rejection_reason = (
        F.when(~has_api_key(), "missing_api_key")
        .when(~is_digits("page_limit", _SETTING_DIGITS), "invalid_page_limit")
        .when(~is_digits("max_records", _SETTING_DIGITS), "invalid_max_records")
    )
    is_incremental = (
        F.coalesce("sync_mode", F.lit(INCREMENTAL)) == INCREMENTAL
    ) & saved_day.isNotNull()
    page_limit = F.coalesce(
        digits_to_long("page_limit", _SETTING_DIGITS), F.lit(MAX_PAGE_LIMIT)
    )
    return runs.select(
        "run_id",
        "started_at",
        rejection_reason.alias("problem"),
        F.when(rejection_reason.isNotNull(), "rejected")
        .when(is_incremental, INCREMENTAL)
        .otherwise(FULL)
        .alias("outcome"),
        F.when(is_incremental, F.replace(saved_day.cast("string"), F.lit("-"))).alias(
            "since"
        ),
        F.coalesce(
            digits_to_long("max_records", _SETTING_DIGITS), F.lit(DEFAULT_MAX_RECORDS)
        ).alias("budget"),
        F.least(F.greatest(page_limit, F.lit(1)), F.lit(MAX_PAGE_LIMIT)).alias("limit"),
        saved_day.alias("saved_day"),
        F.coalesce("total_processed", F.lit(0)).alias("saved_total"),
        F.coalesce("last_cursor", F.lit(0)).alias("saved_offset"),
    )

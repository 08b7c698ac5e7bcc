"""Split landed responses into accepted and rejected records without loading them."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions.json_cells import cell_to_json
from feedlake.recall import KEY
from feedlake.sources.pages import RECORD_KEY, split_records
from feedlake.sources.storage import staged
from feedlake.sources.versioned import publish


class QuarantineResult(NamedTuple):
    """The accepted and rejected tables. Together they contain every page element exactly once."""

    accepted: DataFrame
    rejected: DataFrame


def quarantine_malformed(requests: DataFrame, target: str) -> QuarantineResult:
    """Write the loadable records to `target`/accepted and everything else, with a reason, to `target`/rejected."""
    with staged(split_records(requests)) as records:
        key = F.col(RECORD_KEY).alias(KEY)
        record = cell_to_json(F.col("element")).alias("record")
        accepted = records.filter("loads").select(
            "fetch_id", "position", "run_id", "fetched_at", key, record
        )
        rejected = records.filter(F.col("reason").isNotNull())
        # Each window partition is one response, which already fit in one task as a single value.
        page_accepted = F.col("records") - F.expr(
            "count(*) OVER (PARTITION BY fetch_id)"
        )
        rejected = rejected.select(
            "fetch_id",
            "position",
            "run_id",
            "reason",
            F.coalesce(page_accepted, F.lit(0)).cast("int").alias("page_accepted"),
            "raw",
        )
        return QuarantineResult(
            publish(accepted, f"{target}/accepted"),
            publish(rejected, f"{target}/rejected"),
        )

"""Request log audits: sync completeness, rate limit compliance and recovery from failures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions.dates import utc_day
from feedlake.operators.joins import join_lookup
from feedlake.operators.ordered import OrderedGroups
from feedlake.sources.pages import (
    HTTP_OK,
    PAGE_ORDER,
    measure_responses,
    summarize_responses,
)
from feedlake.sources.remote import (
    KEYLESS_REQUESTS_PER_DAY,
    REQUESTS_PER_DAY,
    REQUESTS_PER_MINUTE,
)
from feedlake.sources.storage import materialize
from feedlake.sync.paging import OFFSET_KEY
from feedlake.sync.settings import has_api_key

_MICROS_PER_MINUTE = 60_000_000


def sync_completeness(requests: DataFrame, runs: DataFrame) -> DataFrame:
    """Compare the offsets covered by each run's pages with the total reported by its last page."""
    pages = summarize_responses(requests).filter("is_page")
    pages = materialize(
        pages.select(*OFFSET_KEY, *PAGE_ORDER, "records", "announced", "keys")
    )

    last_total = F.max_by("announced", F.struct(*PAGE_ORDER))
    expected_totals = pages.groupBy("run_id").agg(
        F.when(last_total >= 0, last_total).alias("announced")
    )
    coverage = _compute_coverage(
        join_lookup(_compute_page_boundaries(pages), expected_totals, ["run_id"])
    )
    keys = pages.select("run_id", F.explode("keys").alias("key"))
    keys = keys.groupBy("run_id").agg(F.count_distinct("key").alias("distinct_keys"))
    return (
        runs.join(coverage, "run_id", "left")
        .join(keys, "run_id", "left")
        .fillna(0, ["received", "distinct_keys"])
        .select(
            "run_id",
            "announced",
            "received",
            "distinct_keys",
            "missing",
            "first_missing",
        )
        .withColumn("complete", F.col("missing").eqNullSafe(0))
    )


def _compute_page_boundaries(pages: DataFrame) -> DataFrame:
    """Return each run's page start and end offsets, plus offset 0, with the number of pages covering each (`depth`).

    Using interval boundaries keeps the cost independent of the record count reported by the feed.
    """
    deltas_sql = "stack(3, page_skip, 1, try_add(page_skip, records), -1, 0L, 0) AS (edge, change)"
    boundaries = (
        pages.selectExpr("run_id", deltas_sql)
        .groupBy("run_id", "edge")
        .agg(F.sum("change").alias("change"))
    )
    return (
        OrderedGroups.of(materialize(boundaries), ["run_id"], ["edge"])
        .running({"depth": "change"})
        .rows
    )


def _compute_coverage(boundaries: DataFrame) -> DataFrame:
    offset = F.col("edge")
    depth = F.col("depth")
    expected_total = F.col("announced")
    # Sum the lengths of covered intervals by adding each end offset and subtracting each start offset.
    sign = ((depth == 0).cast("int") - (depth == F.col("change")).cast("int")).cast(
        "decimal(1, 0)"
    )
    clamped_offset = F.least(F.greatest(offset, F.lit(0)), expected_total)
    return boundaries.groupBy("run_id", "announced").agg(
        F.sum(sign * offset).cast("long").alias("received"),
        (expected_total - F.sum(sign * clamped_offset).cast("long")).alias("missing"),
        F.min(
            F.when((depth == 0) & (offset >= 0) & (offset < expected_total), offset)
        ).alias("first_missing"),
    )


def request_rate_audit(requests: DataFrame, runs: DataFrame) -> DataFrame:
    """Check request counts against the per-minute and daily rate limits for each account and UTC day.

    Accounts are identified by their first run ID, so API keys never appear in the output or in materialized data.
    """
    load_deltas = materialize(
        _compute_load_deltas(
            _with_accounts(requests.select("run_id", "fetched_at"), runs)
        )
    )
    rolling_counts = (
        OrderedGroups.of(load_deltas, ["account_run_id"], ["micros"])
        .running({"load": "change"})
        .rows
    )
    daily_limit = F.when(F.col("has_key"), REQUESTS_PER_DAY).otherwise(
        KEYLESS_REQUESTS_PER_DAY
    )
    requests_over_limit = F.when(
        F.col("load") > REQUESTS_PER_MINUTE, F.col("requests")
    ).otherwise(0)
    return (
        rolling_counts.filter(F.col("requests") > 0)
        .groupBy(
            "account_run_id",
            utc_day(F.timestamp_micros("micros")).alias("day"),
            "has_key",
        )
        .agg(
            F.sum("requests").alias("requests"),
            F.max("load").alias("peak_per_minute"),
            F.sum(requests_over_limit).alias("over_minute_limit"),
        )
        .withColumn("over_daily_limit", F.col("requests") > daily_limit)
    )


def _with_accounts(requests: DataFrame, runs: DataFrame) -> DataFrame:
    digest = F.when(has_api_key(), F.sha2("api_key", 256)).otherwise("")
    run_keys = requests.select("run_id").distinct().join(runs, "run_id", "left")
    run_keys = materialize(run_keys.select("run_id", digest.alias("digest")))
    accounts = run_keys.groupBy("digest").agg(F.min("run_id").alias("account_run_id"))
    run_accounts = join_lookup(run_keys, accounts, ["digest"]).select(
        "run_id", "account_run_id", (F.col("digest") != "").alias("has_key")
    )
    return join_lookup(requests, run_accounts, ["run_id"])


def _compute_load_deltas(requests: DataFrame) -> DataFrame:
    """Compute per-account deltas (+1 per request, -1 a minute later) whose running sum is the rolling request count."""
    start = "unix_micros(fetched_at)"
    end = f"unix_micros(fetched_at) + {_MICROS_PER_MINUTE}"
    return (
        requests.selectExpr(
            "account_run_id",
            "has_key",
            f"stack(2, {start}, 1, {end}, -1) AS (micros, change)",
        )
        .groupBy("account_run_id", "has_key", "micros")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("requests"),
        )
    )


def retry_summary(requests: DataFrame) -> DataFrame:
    """Count requests, retries, runs and failures recovered by a later request, per UTC month and outcome."""
    status = F.col("http_status")
    outcome = (
        F.when(F.col("answered"), "ok")
        .when(status == HTTP_OK, "bad_body")
        .when(status.isNull(), "timeout")
        .when(status == 429, "rate_limited")
        .when(status.between(500, 599), "server_error")
        .otherwise("other")
    )
    outcomes = materialize(
        measure_responses(requests).select(
            *OFFSET_KEY, *PAGE_ORDER, "attempt", outcome.alias("outcome")
        )
    )
    is_ok = F.col("outcome") == "ok"
    sort_key = F.struct(*PAGE_ORDER)
    latest_successes = (
        outcomes.filter(is_ok)
        .groupBy(*OFFSET_KEY)
        .agg(F.max(sort_key).alias("last_answer"))
    )
    failures = join_lookup(
        outcomes.filter(~is_ok), latest_successes, OFFSET_KEY, "left"
    )
    return (
        failures.unionByName(outcomes.filter(is_ok), allowMissingColumns=True)
        .groupBy(F.trunc(utc_day("fetched_at"), "month").alias("month"), "outcome")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(F.col("attempt") > 1).alias("retries"),
            F.count_distinct("run_id").alias("runs"),
            F.count_if(F.col("last_answer") > sort_key).alias("recovered"),
        )
    )


def detect_page_drift(requests: DataFrame) -> DataFrame:
    """Compare the keys in the first and last fetch of each offset that a run received more than once.

    Resuming from a saved offset is safe only if the feed's order is stable. Lost or gained keys show that it changed.
    """
    sort_key = F.struct(*PAGE_ORDER)
    keys = F.array_distinct("keys")
    fetches = (
        summarize_responses(requests)
        .filter("is_page")
        .groupBy(*OFFSET_KEY)
        .agg(
            F.count("*").alias("fetches"),
            F.min_by(keys, sort_key).alias("first"),
            F.max_by(keys, sort_key).alias("last"),
        )
    )
    return fetches.filter(F.col("fetches") > 1).select(
        *OFFSET_KEY,
        "fetches",
        F.size(F.array_intersect("first", "last")).alias("keys_kept"),
        F.size(F.array_except("first", "last")).alias("keys_lost"),
        F.size(F.array_except("last", "first")).alias("keys_gained"),
    )

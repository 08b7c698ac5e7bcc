"""Fetch pages from the remote feed in Spark tasks that share a rate limit."""

from __future__ import annotations

import json
import sys
import time
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from datetime import date
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.recall import CURSOR_FIELD

# Rate limits from the feed's terms of use, followed by retry and timeout settings.
REQUESTS_PER_MINUTE = 240
REQUESTS_PER_DAY = 120_000
KEYLESS_REQUESTS_PER_DAY = 1_000
MAX_ATTEMPTS = 3
INITIAL_BACKOFF_SECONDS = 1
TIMEOUT_SECONDS = 30

_ATTEMPT_SCHEMA = "page_skip bigint, attempt int, fetched_micros bigint, http_status int, body string, records int"
_ATTEMPT_ARROW_SCHEMA = pa.schema(
    {
        "page_skip": pa.int64(),
        "attempt": pa.int32(),
        "fetched_micros": pa.int64(),
        "http_status": pa.int32(),
        "body": pa.string(),
        "records": pa.int32(),
    }
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Response = tuple[int | None, str | None]


def https_get(url: str) -> Response:
    """Return (status, body), or (None, None) on no response. Errors are suppressed to avoid leaking the API key."""
    try:
        with urlopen(url, timeout=TIMEOUT_SECONDS) as response:
            return response.status, response.read().decode(errors="replace")
    except HTTPError as error:
        return error.code, None
    except (OSError, HTTPException):
        return None, None


@dataclass(frozen=True)
class RemoteFeed:
    """Client for a JSON endpoint with offset pagination.

    `connections` tasks fetch concurrently, each limited to an equal share of `requests_per_minute`, retries included.
    Keep `spark.speculation` off, since a speculative task would use that share a second time.
    """

    url: str
    api_key: str = field(repr=False)
    requests_per_minute: int = REQUESTS_PER_MINUTE
    connections: int = 4
    cursor_field: str = CURSOR_FIELD
    get: Callable[[str], Response] = https_get
    sleep: Callable[[float], None] = time.sleep
    clock: Callable[[], float] = time.time

    def __post_init__(self) -> None:
        if not self.api_key:
            raise ValueError("The remote feed needs an api_key")
        if not self.url.startswith("https://") or "?" in self.url:
            raise ValueError(
                "The feed's url must start with https:// and have no query"
            )
        if not 1 <= self.connections <= self.requests_per_minute:
            raise ValueError("connections must lie between 1 and requests_per_minute")

    def page_url(self, skip: int, limit: int, since: date | None) -> str:
        """Build the URL for one page of records whose cursor field is on or after `since`."""
        query = {"api_key": self.api_key, "limit": limit, "skip": skip}
        if since:
            query["search"] = (
                f"{self.cursor_field}:[{since.isoformat().replace('-', '')} TO *]"
            )
        return f"{self.url}?{urlencode(query, safe=':[]*')}"

    def fetch(
        self, spark: SparkSession, run_id: int, offsets: range, since: date | None
    ) -> DataFrame:
        """Return a request log with one row per attempt to fetch `offsets`, whose step is the page size.

        `records` is the page's element count, or null for a failed attempt. Every action on the result calls
        the feed again, so write it once and read it back.
        """
        num_tasks = min(self.connections, len(offsets))
        interval = 60 / (self.requests_per_minute // num_tasks)

        def fetch_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for task in batch.column("id").to_pylist():
                    for row in _RateLimitedConnection(
                        self, interval, offsets.step, since
                    ).read(offsets[task::num_tasks]):
                        yield pa.RecordBatch.from_pylist([row], _ATTEMPT_ARROW_SCHEMA)

        attempts = spark.range(0, num_tasks, numPartitions=num_tasks).mapInArrow(
            fetch_partition, _ATTEMPT_SCHEMA
        )
        return attempts.select(
            F.xxhash64(F.lit(run_id), "page_skip", "attempt", "fetched_micros").alias(
                "fetch_id"
            ),
            F.lit(run_id).cast("long").alias("run_id"),
            "page_skip",
            F.lit(offsets.step).alias("page_limit"),
            "attempt",
            F.timestamp_micros("fetched_micros").alias("fetched_at"),
            "http_status",
            "body",
            "records",
        )


class _RateLimitedConnection:
    """A per-task connection that sends requests at least `interval` seconds apart."""

    def __init__(
        self, feed: RemoteFeed, interval: float, limit: int, since: date | None
    ) -> None:
        self._feed = feed
        self._pause = interval
        self._limit = limit
        self._since = since
        # Delay the first request too: it may follow one from an earlier task or a failed attempt of this task.
        self._not_before = feed.clock() + interval

    def read(self, offsets: range) -> Iterator[dict]:
        """Yield every request attempt for `offsets`, stopping after the first failed or partial page."""
        for skip in offsets:
            attempts = list(self._attempts(skip))
            yield from attempts
            if (attempts[-1]["records"] or 0) < self._limit:
                return

    def _attempts(self, skip: int) -> Iterator[dict]:
        feed = self._feed
        for attempt in range(1, MAX_ATTEMPTS + 1):
            feed.sleep(max(self._not_before - feed.clock(), 0))
            started_at = feed.clock()
            self._not_before = started_at + self._pause
            status, body = feed.get(feed.page_url(skip, self._limit, self._since))
            record_count = _page_length(body) if status == 200 else None
            if record_count is None and body:
                body = body.replace(feed.api_key, "[redacted]")
            yield {
                "page_skip": skip,
                "attempt": attempt,
                "fetched_micros": int(started_at * 1_000_000),
                "http_status": status,
                "body": body,
                "records": record_count,
            }
            if record_count is not None or not _is_retryable(status):
                return
            self._not_before = max(
                self._not_before,
                feed.clock() + INITIAL_BACKOFF_SECONDS * 2 ** (attempt - 1),
            )


def _is_retryable(status: int | None) -> bool:
    """Return whether a failure is retryable: no response, a malformed body, throttling or a server error."""
    return status is None or status in (200, 429) or status >= 500


def _page_length(body: str | None) -> int | None:
    """Return the number of elements in `results`, or None if the body is not a JSON object."""
    try:
        envelope = json.loads(body or "", parse_constant=int)
    except ValueError:
        return None
    if not isinstance(envelope, dict):
        return None
    results = envelope.get("results")
    return len(results) if isinstance(results, list) else 0

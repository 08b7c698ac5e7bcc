"""Test the live sync with a fake HTTP transport and a dummy API key."""

import io
import json
import sys
from dataclasses import dataclass, field
from datetime import date
from pathlib import Path
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qsl, urlsplit

import pytest
from pyspark import cloudpickle

from feedlake.sources import remote
from feedlake.sources.remote import RemoteFeed
from feedlake.sync.live import FeedUnavailable, sync_live
from feedlake.sync.settings import SyncSettings
from feedlake.sync.store import RecallStore, scan_table
from tests.made_up import START, record

cloudpickle.register_pickle_by_value(sys.modules[__name__])

URL = "https://feed.invalid/recalls"
API_KEY = "made-up-key"
RECORDS = [
    record(key, f"202401{day:02d}")
    for key, day in zip("ABCDEFG", (5, 1, 10, 2, 3, 4, 6), strict=True)
]


@dataclass
class FakeNetwork:
    """Serve pages of `records` after any failures queued for the offset. Only `sleep` advances the clock."""

    records: list
    failures: dict[int, list] = field(default_factory=dict)
    now: float = START.timestamp()

    def get(self, url: str) -> tuple:
        query = dict(parse_qsl(urlsplit(url).query))
        offset = int(query["skip"])
        start_date = query.get("search", "").partition("[")[2][:8]
        if self.failures.get(offset):
            return self.failures[offset].pop(0), f"<html>Could not serve {url}</html>"
        matching_records = [
            item for item in self.records if item["report_date"] >= start_date
        ]
        return 200, json.dumps(
            {"results": matching_records[offset : offset + int(query["limit"])]}
        )

    def sleep(self, seconds: float) -> None:
        self.now += seconds

    def feed(self, connections: int = 2) -> RemoteFeed:
        return RemoteFeed(
            URL,
            API_KEY,
            connections=connections,
            get=self.get,
            sleep=self.sleep,
            clock=lambda: self.now,
        )


def keys(spark, target: Path) -> str:
    return "".join(
        sorted(row.recall_number for row in scan_table(spark, str(target)).collect())
    )


@pytest.mark.parametrize(
    ("url", "key"),
    [
        (URL, ""),
        (URL, None),
        ("http://feed.invalid", API_KEY),
        (f"{URL}?limit=5", API_KEY),
    ],
)
def test_rejects_missing_api_key_or_invalid_url(url, key):
    with pytest.raises(ValueError):
        RemoteFeed(url, key)


def test_builds_page_url_and_omits_api_key_from_repr():
    feed = RemoteFeed(URL, API_KEY)
    query = "api_key=made-up-key&limit=10&skip=20&search=report_date:[20210630+TO+*]"
    assert feed.page_url(20, 10, date(2021, 6, 30)) == f"{URL}?{query}"
    assert API_KEY not in repr(feed)


@pytest.mark.parametrize(
    ("error", "status"),
    [
        (HTTPError(URL, 429, "slow down", {}, io.BytesIO()), 429),
        (URLError("no route"), None),
        (TimeoutError(), None),
    ],
)
def test_transport_errors_map_to_statuses(monkeypatch, error, status):
    def failing_urlopen(url: str, timeout: float):
        raise error

    monkeypatch.setattr(remote, "urlopen", failing_urlopen)
    assert remote.https_get(URL) == (status, None)


def test_transient_failures_are_retried_with_backoff(spark):
    network = FakeNetwork(RECORDS, failures={0: [None, 200], 2: [429], 4: [403]})
    attempts = (
        network.feed(connections=1)
        .fetch(spark, 1, range(0, 8, 2), None)
        .orderBy("fetched_at")
        .collect()
    )
    assert [(row.page_skip, row.records) for row in attempts] == [
        (0, None),
        (0, None),
        (0, 2),
        (2, None),
        (2, 2),
        (4, None),
    ]
    assert [
        (row.fetched_at - attempts[0].fetched_at).total_seconds() for row in attempts
    ] == [0, 1, 3, 3.25, 4.25, 4.5]
    assert API_KEY not in str(attempts)


def test_parallel_tasks_respect_global_rate_limit(spark):
    feed = FakeNetwork(RECORDS * 100, failures={9: [500, 503]}).feed(connections=7)
    timestamps = sorted(
        row.fetched_at for row in feed.fetch(spark, 1, range(700), None).collect()
    )
    durations = [
        (end - start).total_seconds()
        for start, end in zip(timestamps, timestamps[240:], strict=False)
    ]
    assert len(timestamps) == 702 and 59.999 < min(durations) < 62


def test_sync_resumes_from_offset_then_loads_incrementally_by_date(spark, tmp_path):
    feed = FakeNetwork(RECORDS).feed()
    state = sync_live(
        spark, feed, str(tmp_path), SyncSettings(max_records=3, page_limit=2)
    ).state
    assert (keys(spark, tmp_path), state.last_cursor, state.last_sync_date) == (
        "ABCD",
        4,
        None,
    )

    state = sync_live(
        spark, feed, str(tmp_path), SyncSettings(page_limit=2), pages_per_checkpoint=1
    ).state
    assert (keys(spark, tmp_path), state.total_processed, state.last_sync_date) == (
        "ABCDEFG",
        7,
        date(2024, 1, 10),
    )

    updated_feed = FakeNetwork(
        [*RECORDS, record("H", "20240111"), record("I", "20230101")]
    ).feed()
    state = sync_live(
        spark, updated_feed, str(tmp_path), SyncSettings(page_limit=5000)
    ).state
    assert (keys(spark, tmp_path), state.total_processed, state.last_sync_date) == (
        "ABCDEFGH",
        9,
        date(2024, 1, 11),
    )
    assert (
        spark.read.parquet(str(tmp_path / "landed"))
        .selectExpr("max(page_limit)")
        .first()[0]
        == 1000
    )


def test_sync_fails_after_max_retries_and_can_resume(spark, tmp_path):
    settings = SyncSettings(page_limit=2)
    with pytest.raises(FeedUnavailable, match="offset 2") as exc_info:
        sync_live(
            spark,
            FakeNetwork(RECORDS, failures={2: [503] * 3}).feed(),
            str(tmp_path),
            settings,
        )
    assert API_KEY not in str(exc_info.value)
    assert (
        keys(spark, tmp_path),
        RecallStore(spark, str(tmp_path)).state.last_sync_date,
    ) == ("AB", None)

    assert (
        sync_live(
            spark, FakeNetwork(RECORDS).feed(), str(tmp_path), settings
        ).state.total_processed
        == 7
    )
    assert keys(spark, tmp_path) == "ABCDEFG"


def test_sync_result_aggregates_metrics_across_checkpoints(spark, tmp_path):
    settings = SyncSettings(max_records=4, page_limit=2)
    result = sync_live(
        spark,
        FakeNetwork(RECORDS).feed(),
        str(tmp_path),
        settings,
        pages_per_checkpoint=1,
    )
    assert (
        result.finished,
        result.load.pages,
        result.load.loaded,
        result.state.loads,
    ) == (False, 2, 4, 2)

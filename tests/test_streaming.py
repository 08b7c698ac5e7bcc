"""Test streams with late data, duplicates across batches, restarts and mid-batch failures."""

import json
import os
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from feedlake.operators.search import SavedSearches
from feedlake.session import session_settings
from feedlake.sources.storage import Folder
from feedlake.sources.versioned import VersionedTable
from feedlake.streaming import alerts, monitors
from feedlake.streaming.landing import LandingZone
from feedlake.streaming.table_sync import sync_stream
from feedlake.sync.store import RecallStore
from tests.made_up import at, delivery, make_df, record, request, stored, write_file
from tests.support import collect_rows


@pytest.fixture
def landing(tmp_path) -> LandingZone:
    (tmp_path / "landing").mkdir()
    return LandingZone(str(tmp_path / "landing"), files_per_batch=1)


@pytest.fixture
def land(tmp_path, landing):
    def write_landing_file(table: str, *rows: dict) -> None:
        landing_dir = tmp_path / "landing"
        file_index = len(list(landing_dir.iterdir()))
        staging_path = tmp_path / "arriving.parquet"
        write_file(staging_path, table, rows)
        # Backdate each file a year more than the last, as a copy that preserves mtimes can leave them out of order.
        mtime = time.time() - file_index * 365 * 86_400
        os.utime(staging_path, (mtime, mtime))
        staging_path.rename(landing_dir / f"{file_index}.parquet")

    return write_landing_file


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


@contextmanager
def stop_after_commit_to(monkeypatch, table_folder: str):
    """Fail a stream after it commits to a table but before Spark checkpoints the batch as complete."""
    original_publish_text = Folder.publish_text

    def publish_then_fail(folder: Folder, name: str, text: str) -> None:
        original_publish_text(folder, name, text)
        if folder.address.endswith(table_folder):
            raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Folder, "publish_text", publish_then_fail)
        yield


def test_sync_handles_late_pages_schema_evolution_and_replays(
    spark, landing, land, target, monkeypatch
):
    land("feed_pages", request(5, [record("A", status="new"), 42]))
    with stop_after_commit_to(monkeypatch, "/recalls"):
        sync_stream(spark, landing, target)
    land("feed_pages", request(1, [record("A", status="old"), record("B", cases=3)]))
    sync_stream(spark, landing, target)

    store = RecallStore(spark, target)
    assert sorted(
        store.recalls.read().select("recall_number", "status", "cases").collect()
    ) == [
        ("A", "new", None),
        ("B", None, 3),
    ]
    assert (store.state.total_processed, store.quarantine().read().count()) == (3, 1)


def test_sync_supports_json_source_format(spark, landing, target, tmp_path):
    (tmp_path / "landing/page.json").write_text(
        json.dumps({"results": [record("A"), record("B")]}, indent=2)
    )
    sync_stream(spark, landing, target, source_format="json")
    assert RecallStore(spark, target).recalls.read().count() == 2


def test_polling_stream_ingests_new_files(spark, landing, land, target):
    def wait_for_deliveries(count: int) -> None:
        deadline = time.monotonic() + 120
        while not (
            (table := VersionedTable(spark, target)).exists
            and table.read().first().deliveries == count
        ):
            assert time.monotonic() < deadline
            time.sleep(0.2)

    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(
            monitors.keep_weekly_deliveries,
            spark,
            replace(landing, poll_seconds=1),
            target,
        )
        try:
            for delivery_id in (1, 2):
                land("recall_feed", delivery(delivery_id, "A"))
                wait_for_deliveries(delivery_id)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    future.result()


def test_current_counts_update_only_for_newer_versions(
    spark, landing, land, target, monkeypatch
):
    def read_counts() -> dict:
        return {
            row.value: row.recalls
            for row in VersionedTable(spark, target).read().collect()
        }

    land(
        "recall_feed",
        delivery(2, "A", status="Pending"),
        delivery(3, "B", status="Pending", state="NC"),
    )
    monitors.maintain_current_counts(spark, landing, target)
    assert read_counts() == {"Pending": 2, "NC": 1}

    land(
        "recall_feed",
        delivery(1, "A", status="Stale"),
        delivery(4, "B", status="Completed"),
        delivery(5, None, state="X"),
    )
    with stop_after_commit_to(monkeypatch, "/target"):
        monitors.maintain_current_counts(spark, landing, target)
    land("recall_feed", delivery(4, "B", status="Completed"))
    monitors.maintain_current_counts(spark, landing, target)
    assert read_counts() == {"Pending": 1, "Completed": 1}


def test_weekly_counts_ignore_late_duplicates(
    spark, landing, land, target, monkeypatch
):
    first_delivery = delivery(1, None, status="Ongoing", report_date="20211229")
    land(
        "recall_feed",
        first_delivery,
        first_delivery,
        delivery(2, "A", second=400 * 86_400),
    )
    with stop_after_commit_to(monkeypatch, "/target"):
        monitors.keep_weekly_deliveries(spark, landing, target)
    land("recall_feed", first_delivery, delivery(3, "B"))
    monitors.keep_weekly_deliveries(spark, landing, target)
    assert min(VersionedTable(spark, target).read().collect()) == (
        date(2021, 12, 27),
        2,
        1,
        1,
        1,
        date(2021, 12, 29),
    )


def test_alert_uses_earliest_delivery_when_out_of_order(spark, landing, land, target):
    recalls_df = make_df(
        spark,
        "recalls",
        [stored("A"), stored("B", classification="Class I", _deleted=True)],
    )
    land(
        "recall_feed",
        *(
            delivery(index, key, classification="Class I")
            for index, key in enumerate("ABC", start=5)
        ),
    )
    land(
        "recall_feed",
        delivery(1, "A", classification="Class I"),
        delivery(9, "C", classification="Class II"),
    )
    alerts.raise_class_one_alerts(spark, landing, recalls_df, target)
    alerts_df = (
        alerts.class_one_alerts(spark, target)
        .read()
        .select("recall_number", "delivery_id", "was_stored")
    )
    assert sorted(alerts_df.collect()) == [("A", 1, True), ("C", 7, False)]


def test_search_hits_are_merged_across_batches(spark, landing, land, target):
    search = {
        "request_id": 1,
        "kind": "match",
        "field_name": "city",
        "term": "new york",
    }
    searches = SavedSearches(make_df(spark, "search_requests", [search]), ["city"])
    land(
        "recall_feed",
        delivery(5, "A", city="New York"),
        delivery(6, "B", city="York, New"),
    )
    land("recall_feed", delivery(1, "A", city="NEW-YORK"), delivery(9, "A", city="Ely"))
    alerts.record_search_hits(spark, landing, searches, target)
    assert collect_rows(alerts.open_search_hits_table(spark, target).read()) == [
        {
            "request_id": 1,
            "recall_number": "A",
            "first_matched_at": at(1),
            "last_matched_at": at(5),
        }
    ]


def test_stream_uses_session_shuffle_partitions(spark, landing, land, target, tmp_path):
    land("recall_feed", delivery(1, "A"))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        monitors.keep_weekly_deliveries(spark, landing, target)
    assert sorted(
        path.name for path in (tmp_path / "target/_stream/state/0").glob("[0-9]*")
    ) == ["0", "1", "2"]

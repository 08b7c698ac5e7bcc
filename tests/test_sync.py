"""Tests for syncing landed pages: state, record limits, restarts and schema evolution. Corrupt pages are synthetic."""

import json
import os
import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from feedlake.session import session_settings
from feedlake.sources.layout import FeedLayout
from feedlake.sources.pages import read_requests
from feedlake.sources.storage import Folder
from feedlake.sources.versioned import VersionedTable
from feedlake.sync.changes import commit_changes
from feedlake.sync.evolution import MAX_COLUMNS_SETTING, describe_evolved_schema
from feedlake.sync.exported import sync_exported
from feedlake.sync.landed import sync
from feedlake.sync.load import flatten_records
from feedlake.sync.quarantine import quarantine_malformed
from feedlake.sync.run_states import advance_states
from feedlake.sync.scheduled import sync_by_year
from feedlake.sync.settings import FULL, INCREMENTAL, SyncSettings
from feedlake.sync.state import LoadSummary, PageCursor, SyncState
from feedlake.sync.store import RecallStore, scan_table
from tests.made_up import at, delivery, make_df, record, request, stored, write_file
from tests.support import assert_same_rows, physical_plan, collect_rows

FIVE_RECORDS = [
    record(key, f"202401{day:02d}")
    for key, day in zip("ABCDE", (5, 1, 10, 2, 3), strict=True)
]
THREE_PAGES = [
    request(page, FIVE_RECORDS[2 * page : 2 * page + 2], page_skip=2 * page)
    for page in range(3)
]
SECONDS_PER_DAY = 86_400


class SyncHarness:
    """Test harness that manages a landing directory and a sync target."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.source = base_dir / "landed"
        self.target = str(base_dir / "target")

    def land(self, *requests: dict) -> None:
        write_file(
            self.source / f"{requests[0]['fetch_id']}.parquet", "feed_pages", requests
        )

    def sync(self, mode: str = INCREMENTAL, budget: int | None = None):
        return sync(
            self.spark, str(self.source), self.target, SyncSettings(mode, budget)
        )

    @property
    def store(self) -> RecallStore:
        return RecallStore(self.spark, self.target)

    def rows(self) -> dict[str, dict]:
        return {
            row["recall_number"]: row
            for row in collect_rows(scan_table(self.spark, self.target))
        }


@pytest.fixture
def site(spark, tmp_path) -> SyncHarness:
    return SyncHarness(spark, tmp_path)


@pytest.mark.parametrize(
    "invalid",
    [
        {"mode": "Incremental"},
        {"max_records": -1},
        {"max_records": "10"},
        {"page_limit": 0},
        {"page_limit": 1.5},
    ],
)
def test_rejects_invalid_settings(invalid):
    with pytest.raises(ValueError, match=next(iter(invalid))):
        SyncSettings(**invalid)


def test_state_round_trips_through_json():
    state = SyncState(
        date(2021, 6, 30), 7, next_page=PageCursor(-1, 2), pending_max=date.min
    )
    state_dict = json.loads(json.dumps(state.to_dict()))
    assert state_dict["last_sync_date"] == "2021-06-30T00:00:00Z"
    assert SyncState.from_dict(state_dict) == state


def test_cursor_never_moves_backward():
    state = SyncState(date(2024, 1, 10)).begin("here", FULL)
    for latest in (None, date(2020, 1, 1)):
        assert state.after(
            LoadSummary(latest_report=latest), finished=True
        ).last_sync_date == date(2024, 1, 10)


def test_changing_mode_or_source_starts_new_pass():
    partial = (
        SyncState(date(2024, 1, 10))
        .begin("here", INCREMENTAL)
        .after(LoadSummary(elements=4), finished=False)
    )
    assert partial.begin("here", INCREMENTAL).last_cursor == 4
    assert (
        partial.begin("here", FULL).last_cursor
        == partial.begin("elsewhere", INCREMENTAL).last_cursor
        == 0
    )


def test_record_limit_stops_at_page_boundary_and_next_run_resumes(site):
    site.land(*THREE_PAGES)
    first_run = site.sync(budget=3)
    assert (first_run.finished, first_run.load.loaded, sorted(site.rows())) == (
        False,
        4,
        list("ABCD"),
    )
    state = first_run.state
    assert (state.last_sync_date, state.pending_max, state.last_cursor) == (
        None,
        date(2024, 1, 10),
        4,
    )

    second_run = site.sync(budget=3)
    assert (second_run.finished, second_run.load.pages, sorted(site.rows())) == (
        True,
        1,
        list("ABCDE"),
    )
    state = second_run.state
    assert (state.last_sync_date, state.total_processed, state.last_cursor) == (
        date(2024, 1, 10),
        5,
        0,
    )


def test_logged_runs_resume_from_persisted_state(spark, tmp_path):
    requests_df = make_df(spark, "feed_pages", THREE_PAGES)
    runs_df = make_df(
        spark, "sync_runs", [{"run_id": 1, "max_records": "3", "total_processed": 100}]
    )
    first_run, second_run = (
        advance_states(requests_df, runs_df, str(tmp_path)).first() for _ in range(2)
    )
    assert first_run == (1, False, 4, date(2024, 1, 10), 104, 4, None)
    assert second_run == (1, True, 1, date(2024, 1, 10), 105, 0, date(2024, 1, 10))


def test_record_limit_is_reached_despite_pages_without_valid_records(site):
    site.land(
        *(
            request(page, [record(str(page))] if page % 20 == 19 else [42])
            for page in range(200)
        )
    )
    assert site.sync(budget=2).state.next_page.fetch_id == 40
    assert sorted(site.rows()) == ["19", "39"]


@pytest.mark.usefixtures("as_if_large")
def test_sync_is_idempotent(site):
    # The newer record for A has the earlier report date, so only the older one passes the advanced cursor's filter.
    site.land(
        request(1, [record("A", "20240201", status="old"), 42]),
        request(2, [record("A", status="new")]),
    )
    site.sync()
    rows = site.rows()
    assert rows["A"]["status"] == "new"
    for mode in (INCREMENTAL, FULL):
        assert site.sync(mode).state.last_sync_date == date(2024, 2, 1)
        assert site.rows() == rows
    assert site.store.quarantine().read().count() == 1


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("replaced", "join"), [(2, "BroadcastHashJoin"), (150, "SortMergeJoin")]
)
def test_upsert_shuffles_existing_rows_only_when_many_are_replaced(
    site, tmp_path, monkeypatch, replaced, join
):
    old = [f"old-{i}" for i in range(200)]
    new = [f"new-{i}" for i in range(200)]
    site.store.start_from(
        write_file(
            tmp_path / "earlier.parquet",
            "recalls",
            [stored(key, city="Ely") for key in old],
        )
    )
    site.land(request(1, [record(key, city="Rye") for key in old[:replaced] + new]))
    plans = []
    original_replace = VersionedTable.replace

    def capture_plan(table: VersionedTable, rows, state) -> None:
        plans.append(physical_plan(rows))
        original_replace(table, rows, state)

    monkeypatch.setattr(VersionedTable, "replace", capture_plan)
    site.sync()
    cities = {key: row["city"] for key, row in site.rows().items()}
    assert cities == dict.fromkeys(old, "Ely") | dict.fromkeys(
        old[:replaced] + new, "Rye"
    )
    assert site.store.rows().count() == 400
    assert [re.findall(r"(\w+Join) .*LeftAnti", plan) for plan in plans] == [[join]]


def test_full_sync_loads_records_older_than_cursor(site, tmp_path):
    seed = write_file(
        tmp_path / "earlier.parquet",
        "recalls",
        [stored("A", city="Ely", _deleted=True), stored("B")],
    )
    site.store.start_from(seed, date(2024, 1, 1))
    site.land(
        request(
            1,
            [record("A", "20120101"), record("C", "20241399")],
            fetched_at=at(-SECONDS_PER_DAY),
        )
    )

    assert site.sync().state.last_sync_date == date(2024, 1, 1)
    assert {key: row["city"] for key, row in site.rows().items()} == {
        "A": "Ely",
        "B": None,
        "C": None,
    }
    site.sync(FULL)
    assert (site.rows()["A"]["city"], site.rows()["A"]["_deleted"]) == (None, False)


def test_late_arriving_page_is_loaded_exactly_once(site):
    site.land(
        request(1, [record("A")]),
        request(2, [record("B")], fetched_at=at(30 * SECONDS_PER_DAY)),
    )
    site.sync()
    site.land(request(3, [record("C"), 42], fetched_at=at(-365 * SECONDS_PER_DAY)))
    assert (site.sync().load.pages, sorted(site.rows())) == (1, list("ABC"))
    assert site.store.quarantine().read().select("fetch_id", "position").collect() == [
        (3, 1)
    ]
    assert site.sync().load == LoadSummary()


def test_resumed_pass_includes_late_arriving_page(site):
    site.land(*THREE_PAGES)
    site.sync(FULL, budget=3)
    site.land(request(7, [record("F", "20200101")], fetched_at=at(-SECONDS_PER_DAY)))
    assert (site.sync(FULL).load.pages, sorted(site.rows())) == (2, list("ABCDEF"))


def test_stale_pages_do_not_revert_deliveries_updates_or_deletes(spark, site):
    site.land(request(5, [record(key, status="old") for key in "ABCDE"]))
    site.sync()
    # The changes to D and E have earlier timestamps than the page, but are applied after it.
    updates = [
        {
            "update_id": offset,
            "issued_at": at(offset),
            "recall_number": key,
            "field_name": "status",
            "new_value": "set",
        }
        for key, offset in (("B", 100 * SECONDS_PER_DAY), ("D", 1))
    ]
    deliveries = [
        delivery(1, "A", 100 * SECONDS_PER_DAY, status="new"),
        delivery(2, "E", 1, status="new"),
    ]
    commit_changes(
        site.store,
        make_df(spark, "recall_feed", deliveries),
        make_df(spark, "recall_updates", updates),
    )
    deletes = [
        {"delete_id": 1, "issued_at": at(101 * SECONDS_PER_DAY), "recall_number": "C"}
    ]
    commit_changes(site.store, deletes=make_df(spark, "recall_deletes", deletes))

    updated_rows = site.rows()
    assert [
        (updated_rows[key]["status"], updated_rows[key]["_deleted"]) for key in "ABCDE"
    ] == [("new", False), ("set", False), ("old", True), ("set", False), ("new", False)]
    for mode in (INCREMENTAL, FULL):
        site.sync(mode)
        assert site.rows() == updated_rows
    site.land(
        request(6, [record("C", status="back")], fetched_at=at(102 * SECONDS_PER_DAY))
    )
    site.sync()
    assert (site.rows()["C"]["status"], site.rows()["C"]["_deleted"]) == ("back", False)


def test_load_is_replayed_after_failure_between_write_and_commit(site, monkeypatch):
    site.land(*THREE_PAGES, request(9, "<html>"))
    committed_state = site.sync(budget=1).state
    original_publish_text = Folder.publish_text

    def fail_recalls_commit(folder: Folder, name: str, text: str) -> None:
        if folder.address.endswith("/recalls"):
            raise OSError("stopped")
        original_publish_text(folder, name, text)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "publish_text", fail_recalls_commit)
        site.sync()
    assert (site.store.state, sorted(site.rows())) == (committed_state, ["A", "B"])

    assert (site.sync().state.total_processed, sorted(site.rows())) == (
        5,
        list("ABCDE"),
    )
    assert site.store.quarantine().read().select(
        "fetch_id", "reason", "raw"
    ).collect() == [(9, "unreadable_page", "<html>")]


@pytest.mark.usefixtures("as_if_large")
def test_infers_and_widens_column_types_for_new_fields(site):
    site.land(
        request(
            1,
            [
                record(
                    "A",
                    event_id=7,
                    cases=3,
                    share=1,
                    flag=True,
                    note=None,
                    desk={"line": 5},
                )
            ],
        )
    )
    site.sync()
    expected_types = {
        "event_id": "string",
        "cases": "bigint",
        "share": "bigint",
        "flag": "boolean",
        "note": "string",
    }
    assert (
        dict(site.store.rows().dtypes).items()
        >= (expected_types | {"desk_line": "bigint"}).items()
    )

    site.land(request(2, [record("B", share=0.5, flag="maybe", lots=[{"code": 1}])]))
    site.sync()
    values_by_key = {
        key: [row[name] for name in ("event_id", "cases", "share", "flag", "lots")]
        for key, row in site.rows().items()
    }
    assert values_by_key == {
        "A": ["7", 3, 1.0, "true", None],
        "B": [None, None, 0.5, "maybe", '[{"code": 1}]'],
    }


def test_preserves_values_for_colliding_or_special_field_names(site):
    field_names = [
        "status",
        "Status",
        "",
        "_deleted",
        "_fetch_id",
        "a.b `c`'",
        "texts",
        "text_0",
        "position",
        "_rank",
        "x",
        "X",
    ]
    for fetch_id, key in enumerate("AB"):
        fields = {name: f"{key} {name}" for name in field_names} | {
            "recall": {"number": "not the key"}
        }
        site.land(request(fetch_id, [record(key) | fields]))
        site.sync()

    rows = site.rows()
    columns_by_key = {
        key: {name for name, value in row.items() if str(value).startswith(f"{key} ")}
        for key, row in rows.items()
    }
    assert (
        len(columns_by_key["A"]) == len(field_names)
        and columns_by_key["A"] == columns_by_key["B"]
    )
    assert (rows["A"]["status"], rows["A"]["_deleted"]) == ("A status", False)


@pytest.mark.parametrize("loads", [["ABCDE"], ["A", "BC", "D", "E"], ["CD", "E", "AB"]])
def test_type_widening_is_independent_of_batching_and_order(site, loads):
    values = {"A": None, "B": 7, "C": 9007199254740993, "D": 0.5, "E": "text"}
    for fetch_id, keys in enumerate(loads):
        site.land(
            request(
                fetch_id,
                [
                    record(key, mixed=values[key], cases=None if key == "A" else 1)
                    for key in keys
                ],
            )
        )
        site.sync()
    assert {key: (row["mixed"], row["cases"]) for key, row in site.rows().items()} == {
        "A": (None, None),
        "B": ("7", 1),
        "C": ("9007199254740993", 1),
        "D": ("0.5", 1),
        "E": ("text", 1),
    }


def test_adds_typed_column_for_every_new_field_in_wide_record(spark, site):
    fields = {f"field_{i}": i for i in range(1100)}
    site.land(request(1, [record("A", **fields)]))
    schema_df = describe_evolved_schema(
        flatten_records(read_requests(spark, str(site.source))), site.store.rows()
    )
    assert site.sync().load.new_fields == 1100
    assert site.rows()["A"].items() >= fields.items()
    assert set(schema_df.select("column_name", "column_type").collect()) <= set(
        site.store.rows().dtypes
    )


def test_exceeding_max_columns_fails_before_any_write(spark, site):
    site.land(request(1, [record("A", one=1, two=2), 42]))
    with session_settings(spark, {MAX_COLUMNS_SETTING: "47"}), pytest.raises(
        ValueError, match=MAX_COLUMNS_SETTING
    ):
        site.sync()
    assert not os.path.exists(site.target)


def test_custom_feed_layout_sets_key_and_cursor_fields(spark, site):
    def make_seat(position: str, changed_on: str, **fields: object) -> dict:
        return {"position": position, "changed.on": changed_on, **fields}

    site.land(
        request(
            1,
            [
                make_seat("1A", "20240105", price=1),
                make_seat("1A", "20240101", price=2),
                record("no seat"),
            ],
        )
    )
    first_run = sync(
        spark,
        str(site.source),
        site.target,
        layout=FeedLayout("position", "changed.on"),
    )
    assert (first_run.load.quarantined, first_run.state.last_sync_date) == (
        1,
        date(2024, 1, 5),
    )
    site.land(request(2, [make_seat("1B", "20240104"), make_seat("1C", "20240105")]))
    assert site.sync().load.skipped == 1
    assert sorted(site.store.rows().select("position", "price").collect()) == [
        ("1A", 2),
        ("1C", None),
    ]
    assert "recall_number" not in site.store.rows().columns
    with pytest.raises(ValueError, match="has the key position"):
        sync(
            spark,
            str(site.source),
            site.target,
            layout=FeedLayout("price", "changed.on"),
        )


def test_yearly_runs_resume_from_previous_state(spark, site, tmp_path):
    site.store.start_from(
        write_file(tmp_path / "earlier.parquet", "recalls", [stored("A")]),
        date(2021, 6, 30),
    )
    site.land(
        request(
            1,
            [
                record("A", "20210630"),
                record("B", "20211201", lot=1),
                record("B", "20211399"),
                42,
            ],
        ),
        request(2, None, fetched_at=at(59)),
        request(
            3,
            [
                record("C", "20211130"),
                record("B", "20211201", lot=2),
                record("D", None),
            ],
            fetched_at=at(60),
        ),
        request(4, None, fetched_at=at(400 * SECONDS_PER_DAY), http_status=500),
    )
    assert sorted(sync_by_year(spark, str(site.source), site.target).collect()) == [
        (2021, 1, 1, 3, 0, 1, 1, 1, 2, 3, date(2021, 12, 1)),
        (2022, 0, 0, 1, 2, 0, 1, 0, 2, 4, date(2021, 12, 1)),
        (2023, 0, 0, 0, 0, 0, 0, 0, 2, 4, date(2021, 12, 1)),
    ]


def test_export_sync_retries_stops_and_persists_run_state(spark, site):
    records_by_run = {
        1: [record("A", "20240301"), 42, record("B"), record("C")],
        2: [record("A", status="second"), record("D"), record("E")],
        3: [record("F"), record("G"), record("H"), record("I")],
        4: [record("J", "20230101"), record("K", "20240202", lot=1.5)],
        5: [record("L")],
    }
    overrides = {
        3: {"max_records": "1", "last_cursor": 1},
        4: {"last_sync_date": "2024-01-01"},
        5: {"api_key": ""},
    }
    # The API key is a dummy value for this test.
    defaults = {"api_key": "made-up-key", "page_limit": "2"}
    runs = [
        {"run_id": run, "started_at": at(run)} | defaults | overrides.get(run, {})
        for run in records_by_run
    ]
    records = [
        {
            "record_id": 100 - 10 * run + position,
            "run_id": run,
            "record": json.dumps(element),
        }
        for run, elements in records_by_run.items()
        for position, element in enumerate(elements)
    ]
    failed_attempts = [(1, 0, 1), (1, 0, 3), (1, 2, 2), (2, 2, 1), (2, 2, 2), (2, 2, 3)]
    faults = [
        dict(zip(("run_id", "page_skip", "attempt"), fault, strict=True))
        for fault in failed_attempts
    ]
    tables = {"sync_runs": runs, "remote_records": records, "remote_faults": faults}

    assert sorted(
        sync_exported(
            site.store, *(make_df(spark, *table) for table in tables.items())
        ).collect()
    ) == [
        (1, "finished", 4, 3, 1, 0, date(2024, 3, 1), 2, 2, 3),
        (2, "failed", 4, 2, 0, 2, None, 2, 2, 2),
        (3, "budget", 1, 2, 0, 3, None, 2, 2, 2),
        (4, "finished", 1, 1, 0, 0, date(2024, 2, 2), 1, 1, 1),
        (5, "rejected", 0, 0, 0, 0, None, 0, 0, 0),
    ]
    rows = site.rows()
    assert (sorted(rows), rows["A"]["status"], rows["K"]["lot"]) == (
        list("ABCDGHK"),
        "second",
        1.5,
    )
    quarantined_df = site.store.quarantine().read()
    assert quarantined_df.selectExpr(
        "run_id", "page_skip + position", "raw"
    ).collect() == [(1, 1, "42")]


def test_syncs_pages_from_json_files(spark, site):
    site.source.mkdir()
    bodies = {
        "newer.json": json.dumps(
            {"meta": {"results": {"skip": 2}}, "results": [record("A", status="new")]},
            indent=2,
        ),
        "older.json": json.dumps({"results": [record("A", status="old"), record("B")]}),
        "cut.json": '{"results": [{"recall_number": "C"}',
    }
    for age, (filename, body) in enumerate(bodies.items()):
        (site.source / filename).write_text(body)
        os.utime(site.source / filename, (1000 - age, 1000 - age))

    assert (
        sync(
            spark, str(site.source), site.target, source_format="json"
        ).load.quarantined
        == 1
    )
    scan_table(spark, site.target, view="synced_recalls")
    assert dict(
        spark.sql("SELECT recall_number, status FROM synced_recalls").collect()
    ) == {"A": "new", "B": None}


def test_every_element_is_either_accepted_or_rejected(spark, tmp_path):
    requests_df = make_df(
        spark,
        "feed_pages",
        [request(1, [record(""), None, record(None), record(7), record("N/A")])],
    )
    accepted_df, rejected_df = quarantine_malformed(requests_df, str(tmp_path))
    assert {row.position: json.loads(row.record) for row in accepted_df.collect()} == {
        0: record(""),
        4: record("N/A"),
    }
    assert sorted(
        rejected_df.select("position", "reason", "page_accepted").collect()
    ) == [
        (1, "not_an_object", 2),
        (2, "missing_key", 2),
        (3, "key_not_text", 2),
    ]


def test_record_limited_runs_match_single_full_load(spark, sample_data, tmp_path):
    source = str(sample_data / "sf0.001/feed_pages.parquet")
    full_dir = str(tmp_path / "a")
    batched_dir = str(tmp_path / "b")
    baseline = sync(spark, source, full_dir, SyncSettings(FULL, None)).state
    while not (
        run := sync(
            spark,
            source,
            batched_dir,
            SyncSettings(FULL, baseline.total_processed // 3),
        )
    ).finished:
        assert run.state.last_sync_date is None

    assert run.state.loads > 1
    assert (run.state.last_sync_date, run.state.total_processed) == (
        baseline.last_sync_date,
        baseline.total_processed,
    )
    expected_df = scan_table(spark, full_dir)
    assert_same_rows(
        scan_table(spark, batched_dir)
        .withColumn("_load", F.lit(1))
        .select(expected_df.columns),
        expected_df,
    )

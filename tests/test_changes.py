"""Test delivery upserts, updates and deletes against a sequential replay of the change log."""

import pytest

from feedlake.recall import FIELDS, KEY, TEXT_COLUMNS
from feedlake.sources.tables import load_table, table_path
from feedlake.sync.changes import (
    apply_change_log,
    apply_updates,
    commit_changes,
    soft_delete,
    upsert_deliveries,
)
from feedlake.sync.configured import run_configured_syncs
from feedlake.sync.store import RecallStore
from tests.made_up import write_edge_case_tables
from tests.support import assert_same_rows, read_rows, collect_rows

CHANGE_LOG_TABLES = ("recall_feed", "recall_updates", "recall_deletes")
COMPARED_COLUMNS = (*FIELDS, "_synced_at", "_deleted")


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("changes"), seed=3)


@pytest.fixture
def store(spark, data_dir, tmp_path) -> RecallStore:
    store = RecallStore(spark, str(tmp_path))
    store.start_from(table_path(str(data_dir), "recalls"))
    return store


def replay(data_dir) -> dict[str, dict]:
    deliveries, updates, deletes = (
        read_rows(data_dir, name) for name in CHANGE_LOG_TABLES
    )
    change_log = {
        (row["received_at"], 0, row["delivery_id"]): row for row in deliveries
    }
    change_log |= {(row["issued_at"], 1, row["update_id"]): row for row in updates}
    change_log |= {(row["issued_at"], 2, row["delete_id"]): row for row in deletes}
    table = {row[KEY]: row for row in read_rows(data_dir, "recalls")}
    for (timestamp, op_type, _), row in sorted(change_log.items()):
        key = row[KEY]
        if op_type == 0 and key is not None:
            table[key] = row | {"_synced_at": timestamp, "_deleted": False}
        elif (
            op_type == 1
            and key in table
            and row["field_name"] in set(TEXT_COLUMNS) - {KEY}
        ):
            table[key] |= {"_synced_at": timestamp, row["field_name"]: row["new_value"]}
        elif op_type == 2 and key in table:
            table[key] |= {"_synced_at": timestamp, "_deleted": True}
    return {
        key: {name: row[name] for name in COMPARED_COLUMNS}
        for key, row in table.items()
    }


def test_change_log_matches_sequential_replay(spark, data_dir):
    result_df = apply_change_log(
        *(
            load_table(spark, str(data_dir), name)
            for name in ("recalls", *CHANGE_LOG_TABLES)
        )
    )
    assert {
        row[KEY]: row for row in collect_rows(result_df.select(*COMPARED_COLUMNS))
    } == replay(data_dir)


@pytest.mark.parametrize(
    ("apply", "log"),
    list(
        zip(
            [upsert_deliveries, apply_updates, soft_delete],
            CHANGE_LOG_TABLES,
            strict=True,
        )
    ),
)
def test_applying_changes_is_idempotent(spark, data_dir, apply, log):
    changes_df = load_table(spark, str(data_dir), log)
    applied_df = apply(load_table(spark, str(data_dir), "recalls"), changes_df)
    assert_same_rows(apply(applied_df, changes_df), applied_df)


def test_null_key_operations_are_recorded_as_rejected_once(spark, data_dir, store):
    for _ in range(2):
        commit_changes(
            store,
            *(load_table(spark, str(data_dir), name) for name in CHANGE_LOG_TABLES),
        )
    expected = {
        (op_type, row[f"{op_type}_id"])
        for op_type, name in zip(
            ("delivery", "update", "delete"), CHANGE_LOG_TABLES, strict=True
        )
        for row in read_rows(data_dir, name)
        if row[KEY] is None
    }
    assert sorted(
        store.rejected_operations().read().select("operation", "operation_id").collect()
    ) == sorted(expected)


def test_configured_sync_report_matches_written_rows(spark, data_dir, store):
    rows_before = store.recalls.read().count()
    report = run_configured_syncs(
        store,
        *(
            load_table(spark, str(data_dir), name)
            for name in ("sync_runs", "feed_pages")
        ),
    )
    loaded, upserted, inserted = report.selectExpr(
        "sum(loaded)", "sum(rows_won)", "sum(rows_added)"
    ).first()

    table = store.recalls.read()
    assert 0 < inserted < upserted < loaded == store.state.total_processed
    assert (table.filter("_fetch_id IS NOT NULL").count(), table.count()) == (
        upserted,
        rows_before + inserted,
    )
    assert "made-up-key" not in str(
        collect_rows(report)
        + collect_rows(table)
        + collect_rows(store.quarantine().read())
    )

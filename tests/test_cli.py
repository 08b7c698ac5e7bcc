"""Tests for the CLI, run in the shared test Spark session."""

import json

import pytest

from feedlake.cli import main
from feedlake.plans.catalog import discover_jobs
from feedlake.sync.store import scan_table
from tests.made_up import at, delivery, record, request, stored, write_tables

pytestmark = pytest.mark.usefixtures("spark")


def test_adopt_sync_locate_and_report(spark, tmp_path, capsys):
    pages = [
        request(
            1, [record("B", "20240105", recalling_firm="Acme"), record("C", "20230101")]
        )
    ]
    data_dir = write_tables(tmp_path / "data", recalls=[stored("A")], feed_pages=pages)
    target = str(tmp_path / "target")

    main(
        [
            "adopt",
            "--table",
            f"{data_dir}/recalls.parquet",
            "--cursor",
            "2024-01-01",
            "--target",
            target,
        ]
    )
    main(
        [
            "sync",
            "--source",
            f"{data_dir}/feed_pages.parquet",
            "--target",
            target,
            "--max-records",
            "all",
        ]
    )
    main(["locate", "--target", target])
    _, state, table_dir = capsys.readouterr().out.splitlines()
    assert json.loads(state)["last_sync_date"] == "2024-01-05T00:00:00Z"
    assert spark.read.parquet(table_dir).count() == 2

    main(["report", "overview", "--table", target])
    assert "Acme" in capsys.readouterr().out


def test_sync_prints_summary_and_warns_when_max_records_is_reached(tmp_path, capsys):
    pages = [
        request(1, [{"id": "A", "day": "20240105"}, 42]),
        request(2, [{"id": "B", "day": "20240106"}]),
    ]
    data_dir = write_tables(tmp_path / "data", feed_pages=pages)
    command = [
        "sync",
        "--source",
        f"{data_dir}/feed_pages.parquet",
        "--target",
        str(tmp_path / "target"),
    ]

    main([*command, "--max-records", "1", "--key", "id", "--cursor-field", "day"])
    output = capsys.readouterr()
    assert (
        json.loads(output.out).items()
        >= {"loaded": 1, "quarantined": 1, "finished": False}.items()
    )
    assert "cut this run short" in output.err
    main(command)
    output = json.loads(capsys.readouterr().out)
    assert (output["loaded"], output["finished"], output["last_sync_date"]) == (
        1,
        True,
        "2024-01-06T00:00:00Z",
    )


@pytest.mark.parametrize(
    ("command", "expected"),
    [
        (
            "search --match reason_for_recall milk --skip 1 --show recall_number",
            [(1, 3, "B"), (2, 3, "C")],
        ),
        (
            "search --range state NC * --exact city Ely --limit 1 --show state",
            [(0, 2, "NC")],
        ),
        ("facet state", [("NC", 2), ("AL", 1), ("NM", 1)]),
        (
            "facet reason_for_recall --by word --range state * NC",
            [("milk", 3), ("egg", 1)],
        ),
    ],
)
def test_search_and_facet_return_expected_rows(spark, tmp_path, command, expected):
    recalls = [
        stored("A", state="NC", city="Ely", reason_for_recall="Milk, milk"),
        stored("B", state="NC", reason_for_recall="egg; milk"),
        stored("C", state="AL", city="Ely", reason_for_recall="milk"),
        stored("D", state="NM", city="Ely", reason_for_recall="milkfat"),
        stored("E", state="NC", city="Ely", reason_for_recall="milk", _deleted=True),
    ]
    data_dir = write_tables(tmp_path / "data", recalls=recalls)
    target = str(tmp_path / "lake")
    output = str(tmp_path / "out")
    main(["adopt", "--table", f"{data_dir}/recalls.parquet", "--target", target])
    main([*command.split(), "--table", target, "--output", output])
    assert sorted(spark.read.parquet(output).collect()) == sorted(expected)


def test_unknown_search_field_exits_with_error(tmp_path, capsys):
    data_dir = write_tables(tmp_path / "data")
    with pytest.raises(SystemExit, match="1"):
        main(["facet", "hue", "--table", f"{data_dir}/recalls.parquet"])
    assert "no text column hue" in capsys.readouterr().err


def test_applies_changes_to_new_target(spark, tmp_path):
    deletes = [{"delete_id": 1, "issued_at": at(9), "recall_number": "A"}]
    data_dir = write_tables(
        tmp_path / "data",
        recall_feed=[delivery(1, "A"), delivery(2, "B")],
        recall_deletes=deletes,
    )
    log_args = [
        "--deliveries",
        f"{data_dir}/recall_feed.parquet",
        "--deletes",
        f"{data_dir}/recall_deletes.parquet",
    ]
    main(["apply", "--target", str(tmp_path / "target"), *log_args])
    deleted_flags_df = scan_table(spark, str(tmp_path / "target")).select(
        "recall_number", "_deleted"
    )
    assert dict(deleted_flags_df.collect()) == {"A": True, "B": False}


def test_run_writes_named_job_output(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", recalls=[stored("A", state="NC")])
    main(
        [
            "run",
            "top_states",
            "--data",
            str(data_dir),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).collect() == [("NC", 1)]


def test_lists_one_job_per_line(capsys):
    main(["jobs"])
    assert len(capsys.readouterr().out.splitlines()) == len(discover_jobs())


def test_invalid_settings_exit_with_error(capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["sync", "--source", "pages", "--target", "table", "--max-records", "-5"])
    assert "max_records" in capsys.readouterr().err

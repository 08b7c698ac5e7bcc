"""Test versioned tables and the shared checkpoint directory."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from feedlake.operators.merge import last_per_key
from feedlake.session import session_settings
from feedlake.sources.storage import (
    CHECKPOINT_DIR_SETTING,
    Folder,
    get_checkpoint_dir,
    staged,
)
from feedlake.sources.versioned import VersionedTable
from tests.support import physical_plan


def make_fake_session(master: str, conf: dict) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_requires_explicit_checkpoint_dir():
    assert (
        get_checkpoint_dir(
            make_fake_session("yarn", {CHECKPOINT_DIR_SETTING: "hdfs:///work/"})
        )
        == "hdfs:///work"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        get_checkpoint_dir(make_fake_session("yarn", {}))


def test_reopened_table_reads_latest_commit(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    assert not table.exists
    table.replace(spark.range(3))
    for version in range(2, 11):
        table.save_state({"number": version})
        reopened_table = VersionedTable(spark, str(tmp_path))
        assert (reopened_table.version.number, reopened_table.version.state) == (
            version,
            {"number": version},
        )
    assert reopened_table.read().count() == 3


def test_table_is_readable_after_move(spark, tmp_path):
    VersionedTable(spark, str(tmp_path / "here")).replace(spark.range(3))
    (tmp_path / "here").rename(tmp_path / "over there")
    assert VersionedTable(spark, str(tmp_path / "over there")).read().count() == 3


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(3), {"step": 1})
    with pytest.raises(PySparkException, match="lost"):
        table.replace(table.read().filter(F.raise_error("lost").isNull()), {"step": 2})
    reopened_table = VersionedTable(spark, str(tmp_path))
    assert (reopened_table.read().count(), reopened_table.version.state) == (
        3,
        {"step": 1},
    )


def test_reader_keeps_snapshot_and_stale_write_is_rejected(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(3))
    stale_table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(5))
    assert stale_table.read().count() == 3
    with pytest.raises(FileExistsError):
        stale_table.replace(spark.range(7))
    assert VersionedTable(spark, str(tmp_path)).read().count() == 5


def test_merged_table_reads_as_single_parquet_scan(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(50_000).selectExpr("id", "1 AS age"))
    for change in ("7L, 5", "7L, 3", "8L, 0", "-1L, 0"):
        updates_df = spark.sql(
            f"SELECT *, 'new' AS note FROM VALUES ({change}) AS change(id, age)"
        )
        table.merge(
            updates_df, lambda combined_df: last_per_key(combined_df, ["id"], ["age"])
        )

    parquet_df = spark.read.parquet(table.location())
    plan = physical_plan(table.read())
    assert sorted(parquet_df.filter("id IN (-1, 7, 8)").collect()) == [
        (-1, 0, "new"),
        (7, 5, "new"),
        (8, 1, None),
    ]
    assert (
        parquet_df.count() == 50_001
        and plan.count("FileScan") == 1
        and "Exchange" not in plan
    )


def test_single_partition_write_is_read_as_multiple_partitions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(
        spark.range(300_000, numPartitions=1).selectExpr(
            "sha2(string(id), 512) AS text"
        )
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "16m"}):
        assert table.read().select(F.spark_partition_id()).distinct().count() > 1


def test_staged_files_are_cleaned_up_on_failure(spark):
    with pytest.raises(OSError, match="stopped"), staged(spark.range(3)) as staged_df:
        staging_dir, _, filename = staged_df.inputFiles()[0].rpartition("/")
        assert staged_df.count() == 3 and Folder(spark, staging_dir).has(filename)
        raise OSError("stopped")
    assert not Folder(spark, staging_dir).has(filename)

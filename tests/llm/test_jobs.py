"""Test the corpus jobs on the sample tables."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feedlake.llm import jobs
from feedlake.llm.cli import main
from feedlake.plans.catalog import get_result_sql
from tests.support import (
    assert_same_table,
    physical_plan,
    read_rows,
    collect_rows,
    run_sql,
)


@pytest.fixture(scope="module")
def data_dir(sample_data):
    return sample_data / "sf0.01"


def share(outcomes: list[bool]) -> float:
    return sum(outcomes) / len(outcomes)


@pytest.mark.parametrize(
    "job",
    [
        jobs.near_duplicate_components,
        jobs.exact_duplicate_groups,
        jobs.deduplicated_lines,
        jobs.formatted_chats,
    ],
)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_same_table(
        job(spark, str(data_dir)).toArrow(), run_sql(get_result_sql(job), data_dir)
    )


def test_held_out_language_accuracy(spark, data_dir):
    languages = {row["doc_id"]: row["lang"] for row in read_rows(data_dir, "documents")}
    predictions = collect_rows(
        jobs.predicted_languages(spark, str(data_dir)).where("held_out")
    )
    assert (
        share([row["lang_pred"] == languages[row["doc_id"]] for row in predictions])
        >= 0.98
    )


def test_held_out_toxicity_recall_and_false_positive_rate(spark, data_dir):
    scores = jobs.toxicity_scores(spark, str(data_dir))
    predictions = dict(scores.where("held_out").select("doc_id", "predicted").collect())
    labels = [
        row for row in read_rows(data_dir, "labels") if row["doc_id"] in predictions
    ]
    assert share([predictions[row["doc_id"]] for row in labels if row["toxic"]]) >= 0.6
    assert (
        share([predictions[row["doc_id"]] for row in labels if not row["toxic"]])
        <= 0.03
    )


def test_quality_verdicts_match_labels(spark, data_dir):
    predictions = dict(
        jobs.quality_verdicts(spark, str(data_dir))
        .where("NOT base_failed")
        .select("doc_id", "kept")
        .collect()
    )
    labels = [
        row for row in read_rows(data_dir, "labels") if row["doc_id"] in predictions
    ]
    assert (
        share([predictions[row["doc_id"]] == row["quality"] for row in labels]) >= 0.98
    )


@pytest.mark.parametrize("job", [jobs.url_verdicts, jobs.quality_verdicts])
def test_filter_job_uses_single_scan_without_shuffle_or_python_udfs(
    spark, sample_data, tmp_path, job
):
    for name in ("pages", "documents", "labels"):
        pq.write_table(
            pq.read_table(sample_data / "sf0.001" / f"{name}.parquet"),
            tmp_path / f"{name}.parquet",
        )
    # The sample data has no URL labels, so generate synthetic ones.
    labels = [
        {"url": page["url"], "blocked": "?" in page["url"]}
        for page in read_rows(tmp_path, "pages")
    ]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "url_labels.parquet")
    plan = physical_plan(job(spark, str(tmp_path)))
    assert plan.count("FileScan") == 1 and not re.search(
        "Exchange|Python|Arrow|Pandas", plan
    )


def test_job_runs_from_cli(spark, data_dir, tmp_path):
    main(
        [
            "deduplicated_lines",
            "--data",
            str(data_dir),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == len(
        read_rows(data_dir, "documents")
    )

"""Test sketch estimates against exact results and evaluate models on held-out data."""

import math
import re
import statistics
from collections import Counter, defaultdict
from datetime import date

import pytest

from feedlake.operators import sketches
from feedlake.plans.analytics import jobs
from feedlake.recall import FIELDS, HAZARD_CLASSES
from tests.made_up import stored, write_edge_case_tables, write_tables
from tests.support import read_rows, collect_rows


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(request, sample_data, tmp_path_factory):
    if request.param == "sample":
        return sample_data / "sf0.01"
    tables_dir = tmp_path_factory.mktemp(request.param)
    return (
        write_edge_case_tables(tables_dir, seed=4)
        if request.param == "awkward"
        else write_tables(tables_dir)
    )


def day(text: str | None) -> date | None:
    try:
        return (
            date.fromisoformat(text) if re.fullmatch("[0-9]{8}", text or "") else None
        )
    except ValueError:
        return None


def days_until(row: dict, field: str) -> int | None:
    start = day(row["recall_initiation_date"])
    end = day(row[field])
    return (end - start).days if start and end else None


def active(data_dir) -> list[dict]:
    return [row for row in read_rows(data_dir, "recalls") if not row["_deleted"]]


def split_by_year(
    rows: list[dict], field: str, year: int
) -> tuple[list[dict], list[dict]]:
    dated = [row for row in rows if day(row[field])]
    return [row for row in dated if day(row[field]).year < year], [
        row for row in dated if day(row[field]).year >= year
    ]


def test_approx_cardinality_is_within_five_percent(spark, data_dir):
    values = defaultdict(list)
    for row in read_rows(data_dir, "recall_feed"):
        for field in FIELDS:
            for period in (str(row["received_at"].year), "all"):
                values[period, field] += [] if row[field] is None else [row[field]]

    estimates = jobs.approx_column_cardinality(spark, str(data_dir)).collect()
    assert sorted(row[:2] for row in estimates) == sorted(values)
    for period, field, non_null_count, estimate in estimates:
        distinct_count = len(set(values[period, field]))
        assert non_null_count == len(values[period, field])
        assert abs(estimate - distinct_count) <= 0.05 * distinct_count


def test_frequent_word_estimates_are_within_error_bounds(spark, data_dir):
    estimates = jobs.approx_frequent_words(spark, str(data_dir)).collect()
    for field in ("reason_for_recall", "product_description"):
        texts = [
            row[field]
            for row in read_rows(data_dir, "recall_feed")
            if row[field] is not None
        ]
        counts = Counter(
            word for text in texts for word in set(re.findall(r"[^\W_]+", text.lower()))
        )
        rows = [row for row in estimates if row.field_name == field]
        assert {
            word for word, count in counts.items() if count * 100 >= len(texts)
        } <= {row.term for row in rows}
        for row in rows:
            assert row.total_rows == len(texts) and counts[row.term] >= 0.008 * len(
                texts
            )
            assert abs(row.estimate - counts[row.term]) <= 0.002 * len(texts)


@pytest.mark.parametrize("words_per_cell", [100, 32, 2])
def test_error_bounds_hold_for_long_texts(spark, monkeypatch, words_per_cell):
    monkeypatch.setattr(sketches, "WORDS_PER_CELL", words_per_cell)
    monkeypatch.setattr(sketches, "SKETCHES_PER_MERGE", 2)
    noise = "array_join(transform(sequence(1, 60), n -> concat('w', id, 'x', n)), ' ')"
    texts_df = spark.range(3000).selectExpr(
        f"concat_ws(' ', IF(id < 30, 'edge', ''), IF(id < 23, 'rare', ''), {noise}) AS text"
    )
    (row,) = sketches.approx_frequent_words(texts_df, ["text"]).collect()
    assert (row.term, row.total_rows) == ("edge", 3000) and 30 <= row.estimate <= 36


def test_report_lag_percentiles_are_within_rank_error(spark, data_dir):
    lags = defaultdict(list)
    for row in active(data_dir):
        if (
            row["state"] is not None
            and (lag := days_until(row, "report_date")) is not None
        ):
            lags[row["state"]].append(lag)

    estimates = jobs.approx_report_lag(spark, str(data_dir)).collect()
    assert sorted(row[:2] for row in estimates) == sorted(
        (state, percentile) for state in lags for percentile in (50, 90, 99)
    )
    for state, percentile, count, lag in estimates:
        min_rank = math.floor((percentile - 0.5) * count / 100)
        max_rank = math.ceil((percentile + 0.5) * count / 100)
        assert (
            count == len(lags[state])
            and lag in sorted(lags[state])[max(min_rank, 1) - 1 : max_rank]
        )


def test_classifier_beats_majority_class_baseline(spark, data_dir):
    def get_label(row: dict) -> str | None:
        return (
            row["classification"] if row["classification"] in HAZARD_CLASSES else None
        )

    train, holdout = split_by_year(active(data_dir), "report_date", 2019)
    result = jobs.predict_classification(spark, str(data_dir)).collect()
    assert Counter(row[:2] for row in result) == Counter(
        (row["recall_number"], get_label(row)) for row in holdout
    )
    assert all(
        row.predicted in HAZARD_CLASSES and 0 < row.confidence <= 1 for row in result
    )
    if len(train) >= 1000:
        majority = statistics.mode(filter(None, map(get_label, train)))
        labelled = [row for row in result if row.actual]
        accuracy = statistics.mean(row.predicted == row.actual for row in labelled)
        assert (
            accuracy
            >= statistics.mean(row.actual == majority for row in labelled) + 0.3
        )
        assert statistics.mean(row.confidence for row in labelled) == pytest.approx(
            accuracy, abs=0.1
        )


def test_duration_model_beats_median_baseline(spark, data_dir):
    def get_duration(row: dict) -> int | None:
        days = days_until(row, "termination_date")
        return days if days is not None and days >= 0 else None

    train, holdout = split_by_year(active(data_dir), "recall_initiation_date", 2018)
    result = jobs.predict_termination_days(spark, str(data_dir)).collect()
    assert Counter(row[:2] for row in result) == Counter(
        (row["recall_number"], get_duration(row)) for row in holdout
    )
    assert all(0 <= row.predicted_days < math.inf for row in result)
    if len(train) >= 1000:
        median = statistics.median_low(
            days for days in map(get_duration, train) if days is not None
        )
        labelled = [row for row in result if row.actual_days is not None]
        total_abs_error = sum(
            abs(row.predicted_days - row.actual_days) for row in labelled
        )
        assert total_abs_error <= 0.7 * sum(
            abs(median - row.actual_days) for row in labelled
        )


@pytest.mark.parametrize("hazard", [None, *HAZARD_CLASSES])
def test_models_handle_zero_or_one_training_row(spark, tmp_path, hazard):
    def make_recall(key: str, year: int, classification: str | None, end: str) -> dict:
        dates = {
            "report_date": f"{year}0101",
            "recall_initiation_date": f"{year}0101",
            "termination_date": f"{year}{end}",
        }
        return stored(key, classification=classification, **dates)

    train = [make_recall("A", 2010, hazard, "0111")] if hazard else []
    tables_dir = str(
        write_tables(
            tmp_path, recalls=[*train, make_recall("B", 2020, "Class II", "1231")]
        )
    )
    assert jobs.predict_classification(spark, tables_dir).first().predicted == hazard
    assert jobs.predict_termination_days(spark, tables_dir).first().predicted_days == (
        pytest.approx(10) if hazard else None
    )


def test_reason_topics_counts_each_recall_once(spark, data_dir):
    counts_by_year = Counter()
    for row in jobs.reason_topics(spark, str(data_dir)).collect():
        counts_by_year[row.year] += row.recalls
    assert counts_by_year == Counter(
        row["report_date"] and row["report_date"][:4] for row in active(data_dir)
    )


def test_reason_topics_ignores_boilerplate(spark, tmp_path):
    hazard_by_cause = {
        "undeclared peanut": "Class I",
        "Listeria": "Class I",
        "undeclared soy": "Class II",
        "net weight": "Class III",
    }
    reasons = [
        (f"{prefix} {cause}. {suffix}", hazard)
        for cause, hazard in hazard_by_cause.items()
        for prefix in (
            "An audit by the plant found",
            "Routine testing of samples showed",
            "A customer noticed",
        )
        for suffix in (
            "",
            "The line was halted at once.",
            "All remaining stock is on hold.",
            "Stores were told.",
        )
    ]
    recalls = [
        stored(
            str(index),
            reason_for_recall=reason,
            classification=hazard,
            report_date="20200101",
        )
        for index, (reason, hazard) in enumerate([*reasons, (None, "Class I")])
    ]
    rows = collect_rows(
        jobs.reason_topics(spark, str(write_tables(tmp_path, recalls=recalls)))
    )
    expected_counts = {
        "peanut": 12,
        "listeria": 12,
        "soy": 12,
        "net weight": 12,
        "(other)": 1,
    }
    assert {row["cause"]: row["recalls"] for row in rows} == expected_counts
    assert next(row for row in rows if row["cause"] == "soy")[
        "typical_words"
    ].startswith("soy, undeclared")

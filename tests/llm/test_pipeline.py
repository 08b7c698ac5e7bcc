"""Tests for each corpus pipeline stage, using a synthetic corpus with injected edge cases."""

import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    CLASHING_NAMES,
    LABELS,
    generate_labelled_rows,
    generate_text,
    table,
    split_words,
)

RNG = random.Random(11)
PASSAGE = "\n".join(generate_text(RNG, 20) for _ in range(3))
ORIGINAL = generate_text(RNG, 300)
PLANTED_DOCS = {
    1001: f"first\n{PASSAGE}",
    1002: f"{PASSAGE}\nsecond",
    1003: f"first\n{PASSAGE}",
    1004: ORIGINAL,
    1005: f"{ORIGINAL} bade",
    1006: None,
    1007: "",
    1008: generate_text(RNG, 20_000),
}


def write_corpus(data_dir: Path, rows: list[tuple], labels: list[tuple]) -> pa.Schema:
    docs = table(
        (doc_id, text, "xx", ("a", "b", None)[(doc_id or 0) % 3])
        for doc_id, text in rows
    )
    docs = docs.append_column("n_chars", pc.utf8_length(docs["text"]).cast(pa.int64()))
    for name in CLASHING_NAMES:
        docs = docs.append_column(name, pa.repeat("extra", len(docs)))
    pq.write_table(docs, data_dir / "documents.parquet")
    pq.write_table(table(labels, LABELS), data_dir / "labels.parquet")
    return docs.schema


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict[str, list[dict]]:
    """Run the pipeline once and return the output rows keyed by stage name."""
    data_dir, (rows, labels) = tmp_path_factory.mktemp(
        "corpus"
    ), generate_labelled_rows(300, seed=5)
    schema = write_corpus(
        data_dir, [*rows, rows[1], (None, "bade"), *PLANTED_DOCS.items()], labels[:250]
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(corpus_pipeline, "work_folder", lambda *_: str(data_dir))
        corpus_pipeline.run(spark, str(data_dir))
    stage_outputs = {
        name: pq.read_table(data_dir / name) for name, _ in corpus_pipeline.STAGES
    }
    assert all(
        result.schema.names == schema.names
        for result in list(stage_outputs.values())[:-1]
    )
    return {name: result.to_pylist() for name, result in stage_outputs.items()}


def ids(rows: list[dict]) -> set[int]:
    return {row["doc_id"] for row in rows}


def test_toxicity_stage_drops_only_toxic_documents(results):
    assert ids(results["toxicity"]) == {
        doc_id for doc_id in range(300) if doc_id % 5
    } | {None, *PLANTED_DOCS}


def test_line_dedup_removes_duplicate_lines_and_emptied_documents(results):
    rows = {row["doc_id"]: row for row in results["line_dedup"]}
    assert len(rows) == len(results["line_dedup"]) and ids(
        results["toxicity"]
    ) - rows.keys() == {None, 1003}
    assert (rows[1001]["text"], rows[1002]["text"], rows[1002]["n_chars"]) == (
        PLANTED_DOCS[1001],
        "second",
        6,
    )


def test_keeps_one_document_per_near_duplicate_group(results):
    assert ids(results["line_dedup"]) - ids(results["jaccard_join"]) == {1005}


def test_mixing_increases_word_count_by_half_and_preserves_other_columns(results):
    before, after = (
        sum(len(split_words(row["text"])) for row in results[name])
        for name in ("jaccard_join", "mixing")
    )
    assert after == pytest.approx(1.5 * before, abs=2)
    assert ids(results["mixing"]) <= ids(results["jaccard_join"]) - {1006, 1007}
    assert all(row["n_chars"] == len(row["text"]) for row in results["mixing"])
    assert {row[name] for row in results["mixing"] for name in CLASHING_NAMES} == {
        "extra"
    }


def test_every_mixed_row_is_packed(results):
    packed_counts = Counter(
        segment["doc_id"] for segment in results["packing"] if segment["start"] == 0
    )
    assert packed_counts == Counter(row["doc_id"] for row in results["mixing"])


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    write_corpus(tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

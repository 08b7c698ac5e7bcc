"""Test line deduplication against a sequential scan of all sliding windows."""

import random

import pytest

from feedlake.llm.line_dedup import remove_repeated_lines
from tests.llm.corpus import make_df, sorted_rows


def brute_force(rows: list[tuple], window_size: int) -> list[tuple]:
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        lines, removed_indices = text.split("\n"), set()
        non_blank_lines = [
            (i, line.strip(" \t\r"))
            for i, line in enumerate(lines)
            if line.strip(" \t\r")
        ]
        for start in range(len(non_blank_lines) - window_size + 1):
            indices, window = zip(
                *non_blank_lines[start : start + window_size], strict=True
            )
            removed_indices.update(
                range(indices[0], indices[-1] + 1) if window in seen else ()
            )
            seen.add(window)
        remaining_lines = [
            line for i, line in enumerate(lines) if i not in removed_indices
        ]
        result.append((doc_id, "\n".join(remaining_lines), len(removed_indices)))
    return result


@pytest.mark.parametrize("size", [1, 3])
def test_deduplicated_texts_match_brute_force(spark, size):
    rng = random.Random(size)
    lines = ["", " ", "a", "a\r", " b", "A", "é", "ab", "c d", "\u00a0", "e", "f"]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randrange(14))))
        for doc_id in rng.sample(range(999), 300)
    ]
    rows.append((1000, "\n".join(str(rng.randrange(40)) for _ in range(50_000))))
    result = remove_repeated_lines(make_df(spark, rows), size)
    assert sorted_rows(
        result.select("doc_id", "text", "n_removed_lines")
    ) == brute_force(rows, size)


def test_merges_overlapping_windows_and_handles_edge_cases(spark):
    first_doc = (1, "a\nb\nc\nd")
    rows = [first_doc, first_doc, (2, "x\na\n\nb\nc\nd\ny\na\nb\nc"), (3, "a\nb\nc")]
    rows += [(4, "a\nb"), (5, None), (6, ""), (None, "q")]
    result = remove_repeated_lines(make_df(spark, rows))
    assert sorted_rows(result.select("doc_id", "text", "removed_lines", "spans")) == [
        (*first_doc, [], "extra"),
        (2, "x\ny", [(1, 6), (7, 10)], "extra"),
        (3, "", [(0, 3)], "extra"),
        (4, "a\nb", [], "extra"),
        (5, None, [], "extra"),
        (6, "", [], "extra"),
    ]


def test_empty_corpus_returns_no_rows(spark):
    assert remove_repeated_lines(make_df(spark, [])).collect() == []

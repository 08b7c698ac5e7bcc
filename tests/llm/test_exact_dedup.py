"""Test radix-partitioned exact deduplication against a group-by on the full text."""

import random
import re
from collections import defaultdict

import pytest

from feedlake.llm.exact_dedup import find_exact_duplicates
from tests.llm.corpus import make_df, sorted_rows


def brute_force(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[ \t-\r]+", " ", text or "")].append(doc_id)
    return sorted(
        (doc_id, min(ids), len(ids), doc_id == min(ids))
        for ids in groups.values()
        for doc_id in ids
    )


def test_matches_brute_force_when_radix_digits_split_multibyte_characters(spark):
    rng = random.Random(6)
    texts = [
        "".join(rng.choices("aé \n\u00a0", k=rng.randrange(6))) for _ in range(1500)
    ]
    rows = list(enumerate([*texts, None, None], start=-5))
    assert sorted_rows(
        find_exact_duplicates(
            make_df(spark, rows), first_digit_bytes=1, max_digit_bytes=3
        )
    ) == brute_force(rows)


def test_distinguishes_long_texts_that_differ_in_last_byte(spark):
    texts = [
        "x" * length + suffix
        for length in (127, 128, 2175, 2176, 300_000)
        for suffix in "aab"
    ]
    rows = list(enumerate(texts))
    assert sorted_rows(find_exact_duplicates(make_df(spark, rows))) == brute_force(rows)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], []),
        (
            [(1, "a"), (1, "a"), (2, "a"), (2, "b"), (None, "a")],
            [(1, 1, 1, True), (2, 2, 1, True)],
        ),
        (
            [(1, None), (2, ""), (3, "\t")],
            [(1, 1, 2, True), (2, 1, 2, False), (3, 3, 1, True)],
        ),
    ],
)
def test_handles_empty_input_nulls_and_duplicate_ids(spark, rows, expected):
    assert sorted_rows(find_exact_duplicates(make_df(spark, rows))) == expected

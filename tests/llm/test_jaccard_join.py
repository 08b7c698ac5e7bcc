"""Test the Jaccard join against a brute-force comparison of all pairs."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from feedlake.llm import shingles
from feedlake.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from tests.llm.corpus import make_df, sorted_rows, generate_text


def shingle_set(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force(
    rows: list[tuple], threshold: Fraction, width: int
) -> tuple[list[tuple], list[tuple]]:
    shingle_sets = {doc_id: shingle_set(text, width) for doc_id, text in sorted(rows)}
    canonical_ids = {
        ngrams: doc_id for doc_id, ngrams in reversed(shingle_sets.items()) if ngrams
    }
    links = [
        (left, right, len(shingle_sets[left] & shingle_sets[right]))
        for left, right in combinations(sorted(canonical_ids.values()), 2)
        if len(shingle_sets[left] & shingle_sets[right])
        >= threshold * len(shingle_sets[left] | shingle_sets[right])
    ]
    roots = {
        doc_id: canonical_ids.get(ngrams, doc_id)
        for doc_id, ngrams in shingle_sets.items()
    }
    for left, right, _ in links:
        min_root, max_root = sorted((roots[left], roots[right]))
        roots = (
            {
                doc_id: min_root if root == max_root else root
                for doc_id, root in roots.items()
            }
            if min_root < max_root
            else roots
        )
    return links, [
        (doc_id, len(ngrams), roots[doc_id], canonical_ids.get(ngrams, doc_id))
        for doc_id, ngrams in shingle_sets.items()
    ]


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = generate_text(
            rng, rng.randrange(2)
        ).split()
    return " ".join(words)


def generate_varied_texts(rng: random.Random) -> list[str | None]:
    original = generate_text(rng, 120)
    shared_passage = generate_text(rng, 60)
    edit_chain = [generate_text(rng, 80)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    long_text = generate_text(rng, 30_000)
    return [
        *(apply_random_edits(rng, original, rng.randrange(7)) for _ in range(90)),
        *(
            f"{generate_text(rng, rng.randrange(25))} {shared_passage}"
            for _ in range(40)
        ),
        *(" ".join(rng.choices("xy", k=rng.randrange(1, 12))) for _ in range(40)),
        *edit_chain,
        *(long_text, apply_random_edits(rng, long_text, 300)),
        *("É x", "é X", "é x", "one two", "one two three"),
        # Boundary case: sharing three of four shingles is exactly the default threshold.
        *("a b c d e f g", "A b\tc  d\ne f G h", "a b c d e f g i j"),
        *(None, None, "", "", " \n"),
    ]


@pytest.mark.parametrize(
    ("threshold", "width", "sample_step", "tile"),
    [("0.75", 5, 32, 512), ("0.5", 3, 2, 7)],
)
def test_links_and_components_match_brute_force(
    spark, monkeypatch, threshold, width, sample_step, tile
):
    monkeypatch.setattr(shingles, "_SAMPLE_STEP", sample_step)
    rng = random.Random(width)
    texts = generate_varied_texts(rng)
    rows = list(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts, strict=True))
    expected_links, expected_components = brute_force(rows, Fraction(threshold), width)

    join = JaccardJoin(make_df(spark, rows), float(threshold), width, tile)
    assert sorted_rows(join.components()) == expected_components
    assert sorted_rows(join.links().drop("similarity")) == expected_links


def test_large_near_duplicate_cluster_needs_few_comparisons(spark, monkeypatch):
    rng = random.Random(1)
    pair_counts = []
    original_verified = JaccardJoin._verified
    base_text = generate_text(rng, 200)

    def spy_verified(join: JaccardJoin, pairs):
        pair_counts.append(pairs.count())
        return original_verified(join, pairs)

    monkeypatch.setattr(JaccardJoin, "_verified", spy_verified)
    docs = make_df(
        spark,
        [(doc_id, apply_random_edits(rng, base_text, 2)) for doc_id in range(1500)],
    )
    assert JaccardJoin(docs).components().select(
        "component_id"
    ).distinct().collect() == [(0,)]
    assert sum(pair_counts) < 3 * 1500


def test_shared_passage_alone_produces_no_candidates(spark, monkeypatch):
    passage = generate_text(random.Random(2), 100)
    candidate_counts = []
    original_holders = JaccardJoin._holders

    def spy_holders(join: JaccardJoin, shingle_sets):
        candidate_counts.append(
            (candidates := original_holders(join, shingle_sets)).count()
        )
        return candidates

    monkeypatch.setattr(JaccardJoin, "_holders", spy_holders)
    rows = [
        (doc_id, passage + "".join(f" {doc_id}.{i}" for i in range(20)))
        for doc_id in range(500)
    ]
    assert JaccardJoin(
        make_df(spark, rows)
    ).links().count() == 0 and candidate_counts == [0]


def test_keeps_one_complete_row_per_component(spark):
    rows = [
        (2, "a b"),
        (1, "A B", "en"),
        (1, "A B", "en"),
        (3, "a b"),
        (3, "z"),
        (None, "y"),
        (4, None),
        (5, None),
    ]
    docs = make_df(spark, rows)
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert [row[:3] for row in sorted_rows(deduped)] == [
        (1, "A B", "en"),
        (3, "z", None),
        (4, None, None),
        (5, None, None),
    ]


def test_empty_corpus_has_no_components(spark):
    assert JaccardJoin(make_df(spark, [])).components().collect() == []

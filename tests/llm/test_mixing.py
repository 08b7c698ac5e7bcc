"""Test data mixing against iteratively computed reference targets."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from feedlake.llm.jobs import assign_source_weights
from feedlake.llm.mixing import MixSettings, Mixture, permuted
from tests.llm.corpus import make_df, sorted_rows, generate_text, split_words

SETTINGS = MixSettings(budget=1.5, max_epochs=2, block_words=8, shard_blocks=50)
WEIGHTS = {"A": 3, "B": 1, "a": 2, "empty": 3, "é": 1, None: 2}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(5)
    sources = ["A"] * 20 + ["B"] * 150 + ["a"] * 70 + ["é"] * 40 + [None] * 60
    docs = [(generate_text(rng, rng.randrange(60)), source) for source in sources]
    docs += [(generate_text(rng, 3000), "B"), (None, "empty"), (" \n", "A")]
    return [(doc_id, text, None, source) for doc_id, (text, source) in enumerate(docs)]


@pytest.fixture(scope="module")
def mixture(spark, rows) -> Mixture:
    docs = make_df(spark, [*rows, rows[0], (None, "no id", None, "A")])
    return Mixture(docs, assign_source_weights(docs), SETTINGS)


@pytest.fixture(scope="module")
def pieces(mixture) -> list:
    return sorted(mixture.pieces().collect(), key=lambda piece: piece[:3])


def expected_targets(source_sizes: Counter) -> dict:
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in WEIGHTS.items() if source not in capped
        }
        remaining_budget = SETTINGS.budget * source_sizes.total() - sum(capped.values())
        targets = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        if not (
            newly_capped := {
                source: 2 * source_sizes[source]
                for source in targets
                if targets[source] > 2 * source_sizes[source]
            }
        ):
            return capped | targets
        capped |= newly_capped


def test_each_source_meets_target_word_count(mixture, rows):
    source_sizes = Counter()
    sampled_by_source = Counter()
    usage = sorted_rows(mixture.usage())
    for _, text, _, source in rows:
        source_sizes[source] += len(split_words(text))
    targets = expected_targets(source_sizes)
    assert [row[:4] for row in usage] == [
        (
            doc_id,
            len(split_words(text)),
            source_sizes[source],
            pytest.approx(targets[source]),
        )
        for doc_id, text, _, source in rows
    ]
    for _, doc_size, _, _, sampled_words, source in usage:
        assert 0 <= sampled_words <= 2 * doc_size
        sampled_by_source[source] += sampled_words
    assert all(
        abs(sampled_by_source[source] - target) <= 0.5
        for source, target in targets.items()
    )


def test_slots_hold_whole_blocks_and_shard_source_counts_have_binomial_variance(pieces):
    words_per_slot, blocks = Counter(), {}
    for piece in pieces:
        assert piece.offset == words_per_slot[piece.shard, piece.slot]
        words_per_slot[piece.shard, piece.slot] += piece.length
        blocks[piece.shard, piece.slot] = (piece.source, piece.epoch, piece.block)
    assert list(words_per_slot) == [
        divmod(slot, SETTINGS.shard_blocks) for slot in range(len(words_per_slot))
    ]
    assert sum(
        num_words != SETTINGS.block_words for num_words in words_per_slot.values()
    ) <= 2 * len(WEIGHTS)
    assert len(set(blocks.values())) == len(blocks)

    source_b_counts = Counter(
        shard for (shard, _), (source, _, _) in blocks.items() if source == "B"
    )
    fraction = source_b_counts.total() / len(blocks)
    num_shards = len(blocks) // SETTINGS.shard_blocks
    variance = (
        sum(
            (source_b_counts[shard] - fraction * SETTINGS.shard_blocks) ** 2
            for shard in range(num_shards)
        )
        / num_shards
    )
    assert 0.5 < variance / (SETTINGS.shard_blocks * fraction * (1 - fraction)) < 2


def test_document_text_matches_concatenated_pieces(mixture, pieces, rows):
    expected = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        expected[piece.doc_id, piece.epoch] += split_words(rows[piece.doc_id][1])[
            piece.start : piece.start + piece.length
        ]
    assert sorted_rows(mixture.documents().select("doc_id", "text", "size")) == sorted(
        (doc_id, " ".join(words), "extra") for (doc_id, _), words in expected.items()
    )


def test_mixture_does_not_depend_on_partitioning(spark, rows, pieces):
    docs = make_df(spark, rows[::-1]).repartition(3)
    assert sorted_rows(
        Mixture(docs, assign_source_weights(docs), SETTINGS).pieces()
    ) == sorted_rows(pieces)


def test_sources_with_zero_or_null_weight_are_not_sampled(spark):
    docs = make_df(
        spark,
        [
            (doc_id, "one two three", None, source)
            for doc_id, source in enumerate("abc")
        ],
    )
    weights = spark.createDataFrame(
        [("a", 1), ("a", 2), ("b", 0), ("c", None), ("d", 9)],
        "source string, weight int",
    )
    usage = Mixture(docs, weights, MixSettings(budget=5)).usage()
    assert sorted_rows(usage.select("source", "target", "taken")) == [
        ("a", 6, 6),
        ("b", 0, 0),
        ("c", 0, 0),
    ]


def test_empty_corpus_produces_empty_mixture(spark):
    docs = make_df(spark, [])
    assert Mixture(docs, assign_source_weights(docs)).usage().collect() == []


def test_permutations_of_any_length_are_bijective_and_differ_by_key(spark):
    cases = spark.createDataFrame(
        [(1, 0), (2, 0), (7, 0), (1000, 0), (1000, 1)], "n long, key long"
    )
    indices = cases.withColumn("i", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
    permutations = defaultdict(list)
    for n, key, _, permuted_index in sorted_rows(
        indices.select("*", permuted(F.col("i"), F.col("n"), F.col("key")))
    ):
        permutations[n, key].append(permuted_index)
    assert all(
        sorted(permutation) == list(range(n))
        for (n, _), permutation in permutations.items()
    )
    assert (
        sum(
            left == right
            for left, right in zip(
                permutations[1000, 0], permutations[1000, 1], strict=True
            )
        )
        < 10
    )

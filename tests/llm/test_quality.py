"""Test text statistics against a pure Python reference, and learned rules on held-out documents."""

import random
from collections import Counter

import numpy as np

from feedlake.llm.decision_list import Condition, learn_rules
from feedlake.llm.quality import apply_quality_rules, learn_quality_rules
from tests.llm.corpus import LABELS, make_df, sorted_rows, generate_text, split_words

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def test_statistics_match_brute_force(spark):
    rng, fragments = random.Random(9), [
        "a ",
        "a ",
        "a ",
        "b\n",
        "\n",
        " \r\n",
        "🌶#\t",
        "\u00a0|",
    ]
    numbers = [str(number) for number in range(100)]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(300)]
    # Boundary cases: exactly 20 words, and exactly 30% of words in repeated 8-grams, both pass.
    texts += [
        " ".join(words)
        for words in (numbers[:19], numbers[:20], numbers[:51] + numbers[:9])
    ]
    texts += [
        " ".join(numbers[:50] + numbers[:9]),
        "x " * 9,
        None,
        "",
        generate_text(rng, 20_000) + " again" * 20_000,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "no id")]
    result_df = apply_quality_rules(make_df(spark, rows), [])
    assert sorted_rows(result_df.select("doc_id", *METRIC_COLUMNS)) == sorted_rows(
        (doc_id, *brute_force(text)) for doc_id, text in rows
    )
    assert result_df.filter("kept = base_failed").count() == 0


def test_learned_rules_reject_only_low_quality_documents(spark):
    rng = random.Random(10)
    transforms = [str, str, str, str.upper, lambda text: text.replace(" ", "### ")]
    rows = [
        (doc_id, transforms[doc_id % 5](generate_text(rng, rng.randint(30, 90))))
        for doc_id in range(600)
    ]
    labels = [
        (doc_id, int(doc_id % 5 < 3) ^ (doc_id % 67 == 0)) for doc_id in range(400)
    ] + [(401, None), (None, 0)]
    rules = learn_quality_rules(
        make_df(spark, rows), make_df(spark, labels, LABELS), per_label=150
    )

    assert {rule[0].statistic for rule in rules} <= {
        "capital_share",
        "symbol_share",
        "mean_word_length",
    }
    result_df = apply_quality_rules(make_df(spark, rows[400:]), rules)
    assert sorted_rows(result_df.select("doc_id", "kept")) == [
        (doc_id, doc_id % 5 < 3) for doc_id in range(400, 600)
    ]


def test_rejected_by_reports_first_matching_rule(spark):
    rules = [
        (Condition("n_words", True, 2), Condition("symbol_share", False, 0.5)),
        (Condition("n_words", True, 1),),
    ]
    result_df = apply_quality_rules(
        make_df(spark, enumerate(["a b c", "# # #", "a"])), rules
    )
    assert [
        reason for _, reason in sorted_rows(result_df.select("doc_id", "rejected_by"))
    ] == ["n_words > 2 AND symbol_share <= 0.5", "n_words > 1", None]


def test_learns_conjunctions_and_prunes_noise():
    rng = np.random.default_rng(1)
    statistics = dict(zip(("x", "y", "noise"), rng.random((3, 3000)), strict=True))
    is_target = (statistics["x"] > 0.6) & (statistics["y"] <= 0.5) ^ (
        rng.random(3000) < 0.01
    )
    first_rule = learn_rules(statistics, is_target)[0]
    assert {
        (condition.statistic, condition.above, round(condition.threshold, 1))
        for condition in first_rule
    } == {("x", True, 0.6), ("y", False, 0.5)}


def test_learns_no_rules_from_empty_or_single_class_input(spark):
    docs = make_df(
        spark,
        [(doc_id, generate_text(random.Random(doc_id), 30)) for doc_id in range(6)],
    )
    assert learn_quality_rules(make_df(spark, []), make_df(spark, [], LABELS)) == []
    assert (
        learn_quality_rules(
            docs, make_df(spark, [(doc_id, 0) for doc_id in range(6)], LABELS)
        )
        == []
    )
    assert apply_quality_rules(make_df(spark, []), []).collect() == []

"""Quality filtering with interpretable rules: two fixed rules and a decision list learned from labelled documents.

Statistics and rules are column expressions, so evaluating a corpus takes one scan with no shuffle or Python UDFs.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.columns import bind
from feedlake.llm.decision_list import Rule, first_matching_rule, learn_rules
from feedlake.llm.documents import (
    WORD_PATTERN,
    index_range,
    text_or_empty,
    extract_words,
)
from feedlake.llm.training import sample_labelled_texts
from feedlake.operators.frames import compute_once

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOL_PATTERN = "[#*$%&|<>]"
RULE_STATISTICS = (
    "symbol_share",
    "capital_share",
    "digit_share",
    "repeat_share",
    "dup_line_share",
    "distinct_word_share",
    "mean_word_length",
    "words_per_line",
    "n_words",
)


def _count_words_in_duplicate_windows(windows: Column) -> Column:
    """Count the words covered by duplicate windows. Windows are sorted so that duplicates are adjacent."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                F.get(sorted_windows, i - 1)["window"],
                F.get(sorted_windows, i + 1)["window"],
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        word_counts = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(word_counts, F.lit(0), lambda acc, count: acc + count)

    indexed_windows = F.transform(
        windows,
        lambda window, start: F.struct(window.alias("window"), start.alias("start")),
    )
    return bind(
        bind(F.sort_array(indexed_windows), find_duplicate_starts), count_covered_words
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated windows. A hash pre-check skips the exact comparison for most texts."""
    starts = index_range(F.size(words) - REPEAT_WINDOW + 1)
    hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice(words, start + 1, REPEAT_WINDOW))
    )
    windows = F.transform(
        starts, lambda start: F.concat_ws(" ", F.slice(words, start + 1, REPEAT_WINDOW))
    )
    has_duplicate_hash = (
        F.size(F.array_distinct(hashes)) <= F.size(words) - REPEAT_WINDOW
    )
    return F.when(
        has_duplicate_hash, _count_words_in_duplicate_windows(windows)
    ).otherwise(0)


def _ratio(numerator: Column, denominator: Column) -> Column:
    return numerator / F.greatest(denominator, F.lit(1))


def compute_text_statistics(
    docs: DataFrame, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the `keep` columns, counts over each full text, the derived `RULE_STATISTICS` and `base_failed`.

    `word_chars` counts code points in words, `n_dup_lines` counts non-blank lines that duplicate an earlier line, and
    `n_repeat_words` counts words in 8-word windows that occur more than once in the text. Null is treated as empty.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    tokenized = compute_once(
        docs.select(*keep, text_or_empty("text").alias("text")),
        "words",
        extract_words(text),
    )
    tokenized = compute_once(
        tokenized,
        "lines",
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_digits": F.regexp_count(text, F.lit("[0-9]")),
    }
    counts_struct = F.struct(
        *(count.cast("long").alias(name) for name, count in counts.items())
    )
    n_words = F.col("n_words")
    word_chars = F.col("word_chars")
    n_lines = F.col("n_lines")
    return tokenized.select(*keep, F.inline(F.array(counts_struct))).withColumns(
        {
            "symbol_share": _ratio(F.col("n_symbols"), word_chars),
            "capital_share": _ratio(F.col("n_capitals"), word_chars),
            "digit_share": _ratio(F.col("n_digits"), word_chars),
            "repeat_share": _ratio(F.col("n_repeat_words"), n_words),
            "dup_line_share": _ratio(F.col("n_dup_lines"), n_lines),
            "distinct_word_share": _ratio(F.col("n_distinct_words"), n_words),
            "mean_word_length": _ratio(word_chars, n_words),
            "words_per_line": _ratio(n_words, n_lines),
            "base_failed": (n_words < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words),
        }
    )


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, per_label: int = 2_000
) -> list[Rule]:
    """Learn rules that reject low-quality documents from `labels` (doc_id, quality: 1 is good and 0 is bad).

    Samples about `per_label` documents per class, at most twice that in total, and collects their statistics to the
    driver, excluding documents that already fail the fixed rules. Null labels and texts are ignored, and a document
    with conflicting labels is treated as good. Returns no rules unless both classes have examples.
    """
    binary_labels = labels.select("doc_id", (F.col("quality") != 0).alias("label"))
    examples = compute_text_statistics(
        sample_labelled_texts(docs, binary_labels, per_label, 2 * per_label),
        keep=("turn", "label"),
    )
    rows = sorted(
        examples.filter(~F.col("base_failed"))
        .select("turn", "label", *RULE_STATISTICS)
        .collect()
    )
    statistics = {
        name: np.array([row[name] for row in rows], float) for name in RULE_STATISTICS
    }
    return learn_rules(statistics, np.array([not row.label for row in rows], bool))


def apply_quality_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the `compute_text_statistics` columns, `rejected_by` (first matching rule, or null) and a `kept` flag.

    A text fails the fixed rules if it has fewer than 20 words (including null and empty texts) or if over 30% of its
    words are in repeated windows. Returns one row per input row, including duplicates and null IDs. Only `doc_id` and
    `text` are read.
    """
    evaluated = compute_text_statistics(docs).withColumn(
        "rejected_by", first_matching_rule(rules)
    )
    return evaluated.withColumn(
        "kept", ~F.col("base_failed") & F.col("rejected_by").isNull()
    )

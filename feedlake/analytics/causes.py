"""Group free-text recall reasons into recurring causes.

Most of a reason is boilerplate (who reported it, the supplier, what happens to the stock), which would dominate
clustering by text similarity. Instead, cause keywords are identified as words that are frequent and predictive of the
hazard class. Each reason is assigned to its highest-scoring keyword, so the number of causes depends on the data.
"""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions.columns import string_array_literal
from feedlake.functions.text import words
from feedlake.operators.joins import join_lookup
from feedlake.recall import HAZARD_CLASSES, with_year
from feedlake.sources.storage import materialize

OTHER_CAUSE = "(other)"
# Pseudocount, in texts, for smoothing a word's hazard class distribution towards the overall distribution.
_PRIOR_TEXTS = 10
# Minimum fit scores, relative to the lead word, for inclusion in a cause's name and in its typical words.
_MIN_NAME_WORD_SCORE = 0.6
_MIN_TYPICAL_WORD_SCORE = 0.15
_CLASS_COLUMNS = tuple(f"class_{index}" for index in range(len(HAZARD_CLASSES)))


def count_recalls_by_cause(
    recalls: DataFrame, min_doc_fraction: float = 0.005, max_words: int = 5
) -> DataFrame:
    """Count `recalls` by `cause` and report `year`, with each cause's `typical_words`. Every recall is counted once.

    A word is a candidate keyword if it occurs in at least `min_doc_fraction` of the distinct reasons, and in at least two.
    Recalls without a keyword are assigned to OTHER_CAUSE.
    """
    recalls_with_reason = with_year(recalls).withColumn(
        "reason", F.coalesce("reason_for_recall", F.lit(""))
    )
    class_counts = (
        F.count_if(F.col("classification") == name).alias(column)
        for name, column in zip(HAZARD_CLASSES, _CLASS_COLUMNS, strict=True)
    )
    counts = recalls_with_reason.groupBy("reason", "year").agg(
        F.count("*").alias("recalls"), *class_counts
    )
    counts = materialize(counts.withColumn("text_id", F.unhex(F.md5("reason"))))

    reasons = _deduplicate_reasons(counts)
    reason_words = reasons.select(
        "*", F.posexplode("words").alias("place", "word")
    ).drop("words")
    causes = materialize(
        join_lookup(
            reason_words,
            _score_cause_words(reasons, reason_words, min_doc_fraction),
            ["word"],
        )
        .groupBy("text_id")
        .agg(
            F.max(F.struct("strength", -F.col("texts"), "word"))["word"].alias(
                "lead_word"
            ),
            F.collect_list(F.struct("word", "texts", "place")).alias("recurring"),
        )
    )
    return (
        counts.join(causes, "text_id", "left")
        .groupBy("lead_word", "year")
        .agg(F.sum("recalls").alias("recalls"))
        .join(_describe_causes(causes, max_words), "lead_word", "left")
        .fillna({"cause": OTHER_CAUSE, "typical_words": ""})
        .select("cause", "typical_words", "year", "recalls")
    )


def _deduplicate_reasons(counts: DataFrame) -> DataFrame:
    """Return words and class shares per distinct reason, so that one large event cannot inflate word frequencies."""
    stop_words = string_array_literal(StopWordsRemover.loadDefaultStopWords("english"))
    classified_count = F.greatest(sum(map(F.sum, _CLASS_COLUMNS)), F.lit(1))
    class_shares = counts.groupBy("text_id", "reason").agg(
        *((F.sum(name) / classified_count).alias(name) for name in _CLASS_COLUMNS)
    )
    return materialize(
        class_shares.withColumn(
            "words", F.array_except(words("reason"), stop_words)
        ).drop("reason")
    )


def _score_cause_words(
    reasons: DataFrame, reason_words: DataFrame, min_doc_fraction: float
) -> DataFrame:
    """Return frequent words with their document frequency (`texts`) and score (`strength`).

    The score is the Kullback-Leibler divergence of the word's hazard class distribution from the overall one, times its
    inverse document frequency, so that a specific word like 'peanut' ranks above 'undeclared'.
    """
    aggs = [
        F.count("*").alias("texts"),
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in _CLASS_COLUMNS),
    ]
    reason_count, *class_totals = reasons.agg(*aggs).first()
    priors = [
        (total + 1) / (sum(class_totals) + len(class_totals)) for total in class_totals
    ]

    classified_count = sum(map(F.col, _CLASS_COLUMNS))
    kl_divergence = F.lit(0)
    for name, prior in zip(_CLASS_COLUMNS, priors, strict=True):
        smoothed_share = (F.col(name) + _PRIOR_TEXTS * prior) / (
            classified_count + _PRIOR_TEXTS
        )
        kl_divergence += smoothed_share * F.log(smoothed_share / prior)
    # Round to nine decimals so that floating-point summation order cannot break ties between words that always co-occur.
    score = (kl_divergence * F.log(reason_count / F.col("texts"))).cast(
        "decimal(12, 9)"
    )
    frequent_words = (
        reason_words.groupBy("word")
        .agg(*aggs)
        .filter(F.col("texts") >= max(min_doc_fraction * reason_count, 2))
    )
    return frequent_words.select("word", "texts", score.alias("strength"))


def _describe_causes(causes: DataFrame, max_words: int) -> DataFrame:
    """Build the `cause` name (in text order) and `typical_words` (in rank order) for each `lead_word`.

    A word has a high fit score if it is frequent within the cause and rare outside it.
    """
    fit_scores = (
        causes.select("lead_word", F.inline("recurring"))
        .groupBy("lead_word", "word", "texts")
        .agg(
            (F.count("*") / F.col("texts") * F.count("*")).alias("fit"),
            F.avg("place").alias("place"),
        )
    )
    is_lead = F.col("word") == F.col("lead_word")
    rank_window = Window.partitionBy("lead_word").orderBy(
        is_lead.desc(), F.desc("fit"), "place", "word"
    )
    relative_fit = F.col("fit") / F.first("fit").over(rank_window)
    ranked = fit_scores.withColumns(
        {"rank": F.row_number().over(rank_window), "relative_fit": relative_fit}
    )

    def concat_words(condition: Column, sort_col: str, sep: str) -> Column:
        return F.array_join(
            F.sort_array(F.collect_list(F.when(condition, F.struct(sort_col, "word"))))[
                "word"
            ],
            sep,
        )

    return (
        ranked.filter(F.col("rank") <= max_words)
        .groupBy("lead_word")
        .agg(
            concat_words(
                F.col("relative_fit") >= _MIN_NAME_WORD_SCORE, "place", " "
            ).alias("cause"),
            concat_words(
                F.col("relative_fit") >= _MIN_TYPICAL_WORD_SCORE, "rank", ", "
            ).alias("typical_words"),
        )
    )

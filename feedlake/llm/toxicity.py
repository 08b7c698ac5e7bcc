"""Toxicity scoring with a bidirectional RNN over the words and characters of overlapping windows.

A text's score is the maximum over its windows. Labels are per document, so training alternates between selecting the
highest-scoring window of each example and fitting the network to those windows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.columns import ColumnOrName
from feedlake.llm.arrays import (
    TokenizedTexts,
    lengths_to_offsets,
    concat_ranges,
    iter_text_slices,
)
from feedlake.llm.documents import WORD_PATTERN
from feedlake.llm.embeddings import HALF_EMBEDDING_DIM, Embeddings, tokenize_normalized
from feedlake.llm.recurrent import Weights, backward, forward, init_weights
from feedlake.llm.training import (
    Adam,
    fit_on_executor,
    sample_labelled_texts,
    sigmoid,
    limit_by_bytes,
)

THRESHOLD = 0.3
WINDOW_WORDS = 64
WINDOW_STRIDE = 48
_HIDDEN_SIZE = 12
_SLICE_BYTES = 2 << 20
_WINDOWS_PER_PASS = 512
_ROUNDS = 4
_STEPS_PER_ROUND = 60
_WINDOWS_PER_STEP = 64
_NETWORK_LEARNING_RATE = 0.01
_EMBEDDING_LEARNING_RATE = 0.02


class _Windows:
    """Sliding windows over a batch of texts. Each text's last window aligns with its end; wordless texts have none."""

    def __init__(self, words: TokenizedTexts) -> None:
        self.words = words
        lengths = np.diff(words.offsets)
        last_starts = np.maximum(lengths - WINDOW_WORDS, 0)
        counts = (lengths > 0) + -(-last_starts // WINDOW_STRIDE)
        self.offsets = lengths_to_offsets(counts)
        relative_starts = np.minimum(
            concat_ranges(0, counts) * WINDOW_STRIDE, np.repeat(last_starts, counts)
        )
        self._starts = np.repeat(words.offsets[:-1], counts) + relative_starts
        self._text_ends = np.repeat(words.offsets[1:], counts)

    def word_ids(self, window_indices: np.ndarray | slice) -> np.ndarray:
        """Return the word ids of the given windows with shape (step, window), padded with -1."""
        positions = self._starts[window_indices] + np.arange(WINDOW_WORDS)[:, None]
        return np.where(
            positions < self._text_ends[window_indices],
            self.words.ids.take(positions, mode="clip"),
            -1,
        )

    def passes(self) -> Iterator[np.ndarray]:
        """Yield the `word_ids` of all windows in batches of bounded size."""
        for start in range(0, self.offsets[-1], _WINDOWS_PER_PASS):
            yield self.word_ids(slice(start, start + _WINDOWS_PER_PASS))

    def highest(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of each text's highest-scoring window. Every text must have at least one word."""
        return np.array(
            [
                start + scores[start:stop].argmax()
                for start, stop in pairwise(self.offsets)
            ]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier trained on balanced classes. `prior` is the log-odds of toxicity across all labels."""

    embeddings: Embeddings
    weights: Weights
    prior: float

    def window_logits(self, windows: _Windows) -> np.ndarray:
        """Return the network's logit for each window."""
        vectors = self.embeddings.padded_vectors(windows.words.vocabulary)
        logits = [
            forward(self.weights, vectors.take(ids, axis=0), ids >= 0).logits
            for ids in windows.passes()
        ]
        return np.concatenate([np.zeros(0), *logits])

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        scores = np.zeros(len(texts))
        for row_slice in iter_text_slices(texts, _SLICE_BYTES):
            windows = _Windows(tokenize_normalized(texts[row_slice]))
            has_words = np.diff(windows.offsets) > 0
            max_logits = np.maximum.reduceat(
                self.window_logits(windows), windows.offsets[:-1][has_words]
            )
            scores[row_slice][has_words] = sigmoid(max_logits + self.prior)
        return scores


def _count_document_frequencies(
    words: TokenizedTexts, is_toxic: np.ndarray
) -> np.ndarray:
    counts = np.zeros((2, len(words.vocabulary)), np.int32)
    for label, (start, stop) in zip(
        is_toxic.astype(int), pairwise(words.offsets), strict=True
    ):
        counts[label, words.ids[start:stop]] += 1
    return counts


def _train_step(
    model: ToxicityModel,
    optimiser: Adam,
    vocabulary: pa.Array,
    ids: np.ndarray,
    targets: np.ndarray,
) -> None:
    """Run one gradient step on the cross-entropy loss of a mini-batch of windows."""
    unique_ids = np.unique(ids[ids >= 0])
    words = vocabulary.take(unique_ids)
    local_ids = np.where(ids >= 0, np.searchsorted(unique_ids, ids), -1)
    vectors = model.embeddings.padded_vectors(words)
    outputs = forward(model.weights, vectors[local_ids], ids >= 0, for_training=True)
    gradients, d_inputs = backward(
        model.weights, outputs, (sigmoid(outputs.logits) - targets) / len(targets)
    )
    optimiser.step(gradients)
    d_vectors = np.zeros_like(vectors)
    np.add.at(d_vectors, local_ids, d_inputs)
    model.embeddings.move(words, -_EMBEDDING_LEARNING_RATE * d_vectors[:-1])


def _fit(
    examples: pa.Table, seed: int
) -> tuple[np.ndarray, np.ndarray, Weights] | None:
    """Return the trained embedding slots, embedding table and network weights, or None if either class is missing."""
    rng = np.random.default_rng(seed)
    is_toxic = np.asarray(examples["label"], bool)
    if is_toxic.all() or not is_toxic.any():
        return None
    windows = _Windows(tokenize_normalized(examples["text"].combine_chunks()))
    vocabulary = windows.words.vocabulary
    embeddings = Embeddings.from_counts(
        vocabulary, _count_document_frequencies(windows.words, is_toxic), rng
    )
    model = ToxicityModel(
        embeddings, init_weights(2 * HALF_EMBEDDING_DIM, _HIDDEN_SIZE, rng), prior=0
    )
    optimiser = Adam(model.weights, _NETWORK_LEARNING_RATE)
    sampling_probs = 0.5 / np.bincount(is_toxic)[is_toxic.astype(int)]

    # The network is untrained in the first round, so rank windows by how strongly their words indicate toxicity.
    word_scores = embeddings.padded_vectors(vocabulary)[:, ::HALF_EMBEDDING_DIM].sum(
        axis=1
    )
    initial_scores = np.concatenate(
        [word_scores[ids].sum(axis=0) for ids in windows.passes()]
    )
    for round_index in range(_ROUNDS):
        top_windows = windows.highest(
            model.window_logits(windows) if round_index else initial_scores
        )
        for batch in rng.choice(
            len(examples), (_STEPS_PER_ROUND, _WINDOWS_PER_STEP), p=sampling_probs
        ):
            _train_step(
                model,
                optimiser,
                vocabulary,
                windows.word_ids(top_windows[batch]),
                is_toxic[batch],
            )
    return embeddings.known, embeddings.table, model.weights


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    per_label: int = 2_000,
    max_bytes: int = 12 << 20,
    seed: int = 0,
) -> ToxicityModel | None:
    """Train a model on `labels` (doc_id, toxic: 0 or 1). Return None if either class has no examples.

    Training runs in a single task on about `per_label` documents per class, capped at twice that many in total and at
    `max_bytes` of text. Null labels and texts without words are ignored. Conflicting labels resolve to toxic.
    """
    labels = (
        labels.select("doc_id", (F.col("toxic") != 0).alias("label"))
        .dropna()
        .distinct()
    )
    sample = sample_labelled_texts(docs, labels, per_label, 2 * per_label).filter(
        F.col("text").rlike(WORD_PATTERN)
    )
    fitted = fit_on_executor(
        limit_by_bytes(sample, max_bytes), lambda examples: _fit(examples, seed)
    )
    if fitted is None:
        return None
    (known_slots, table, weights), label_counts = fitted, dict(
        labels.groupBy("label").count().collect()
    )
    return ToxicityModel(
        Embeddings(known_slots, table),
        weights,
        math.log(label_counts[True] / label_counts[False]),
    )


def toxicity_score(text: ColumnOrName, model: ToxicityModel | None) -> Column:
    """Return the toxicity probability over all windows of a text, or 0 if it is null or wordless or `model` is None."""
    if model is None:
        return F.lit(0.0)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (pa.array(model.scores(texts)) for texts in batches)

    return score(F.make_valid_utf8(text))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel | None, threshold: float = THRESHOLD
) -> DataFrame:
    """Return `doc_id`, `score` (the `toxicity_score`) and `predicted` (1 if the score is at least `threshold`, else 0).

    Produces one row per input row, including duplicate and null ids. Scoring uses only `text` and needs no shuffle.
    """
    scored = docs.select("doc_id", toxicity_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel | None, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose `toxicity_score` is below `threshold`, unchanged. Null and empty texts are retained."""
    return docs.filter(toxicity_score("text", model) < threshold)

"""Language identification using error-correcting output codes (ECOC).

Each language has a +1/-1 codeword. Each bit is predicted by a logistic classifier on hashed byte n-grams, and
loss-weighted decoding (Escalera, Pujol and Radeva, 2010) finds the nearest codeword, tolerating a few bit errors.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.arrays import (
    hashed_ngrams,
    offsets_to_parent_indices,
    text_bytes,
    iter_text_slices,
)
from feedlake.llm.training import Adam, sample_labelled_texts, sigmoid, limit_by_bytes

UNDETERMINED = "und"
_LETTER_PATTERN = r"\p{L}"
_NGRAM_SIZES = (1, 2, 3, 4)
_FEATURE_BITS = 13
_MAX_EXHAUSTIVE_LANGUAGES = 7
_SLICE_BYTES = 1 << 18
_BATCH_ROWS = 64
_STEPS_PER_LANGUAGE = 100
_PREDICTION_SCHEMA = "lang_pred string, score double, ambiguous boolean"


def build_codewords(num_languages: int, rng: np.random.Generator) -> np.ndarray:
    """Build a +1/-1 row per language: an exhaustive code for few languages, else the best-separated random code."""
    if num_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, 2 ** (num_languages - 1))
        return ((splits >> np.arange(num_languages)[:, None] & 1) * 2 - 1).astype(
            np.float32
        )
    balanced_code = np.tile(
        np.arange(num_languages)[:, None] % 2 * 2 - 1,
        math.ceil(10 * math.log2(num_languages)),
    )
    candidates = (
        rng.permuted(balanced_code, axis=0).astype(np.float32) for _ in range(200)
    )
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max(),
    )


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return a unit-norm vector for each full text: the square roots of its relative n-gram frequencies."""
    data, offsets = text_bytes(pc.utf8_lower(texts))
    counts = np.zeros(len(texts) << _FEATURE_BITS, np.float32)
    # Process long texts in overlapping chunks so that n-grams crossing a chunk boundary are counted.
    for start in range(0, len(data), _SLICE_BYTES):
        stop = start + _SLICE_BYTES + max(_NGRAM_SIZES)
        chunk_offsets = offsets.clip(start, stop) - start
        ngrams = hashed_ngrams(
            data[start:stop], chunk_offsets, _NGRAM_SIZES, _FEATURE_BITS
        )
        flat_indices = ngrams + (
            offsets_to_parent_indices(chunk_offsets) << _FEATURE_BITS
        )
        counts += np.bincount(
            flat_indices[:, :_SLICE_BYTES].ravel(), minlength=len(counts)
        )
    counts = counts.reshape(len(texts), -1)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _compute_margins(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            _extract_features(texts[rows]) @ weights
            for rows in iter_text_slices(texts, _SLICE_BYTES, _BATCH_ROWS)
        ]
    )


@dataclass(frozen=True)
class LanguageModel:
    """ECOC language classifier.

    `code` and `trust` (the decoding weights) have shape (languages, bits); `weights` has shape (features, bits).
    """

    languages: tuple[str, ...]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert per-bit margins to language probabilities using the weighted logistic loss against each codeword."""
        losses = np.logaddexp(0, -margins) @ (self.trust * (self.code > 0)).T
        losses += np.logaddexp(0, margins) @ (self.trust * (self.code < 0)).T
        # Any two codewords differ in about half their bits, so twice the loss difference is a typical bit's log-odds.
        odds = np.exp(-2 * (losses - losses.min(axis=1, keepdims=True)))
        return odds / odds.sum(axis=1, keepdims=True)


def _sample_excerpts(texts: list[str], rng: np.random.Generator) -> pa.Array:
    """Sample a random substring of 8 to 4096 characters from each text, so the model also handles short inputs."""
    lengths = (2 ** rng.uniform(3, 12, len(texts))).astype(int)
    starts = rng.integers(np.maximum([len(text) for text in texts] - lengths, 0) + 1)
    return pa.array(
        [
            text[start : start + length]
            for text, start, length in zip(texts, starts, lengths, strict=True)
        ]
    )


def _fit(texts: pa.Array, labels: list[str], seed: int) -> LanguageModel:
    rng = np.random.default_rng(seed)
    languages, class_ids = np.unique(labels, return_inverse=True)
    code = build_codewords(len(languages), rng)
    weights = np.zeros((1 << _FEATURE_BITS, code.shape[1]), np.float32)
    optimiser = Adam({"bits": weights}, rate=0.05)
    examples = texts.to_pylist()
    for _ in range(_STEPS_PER_LANGUAGE * len(languages)):
        rows = rng.integers(len(examples), size=_BATCH_ROWS)
        features = _extract_features(
            _sample_excerpts([examples[row] for row in rows], rng)
        )
        targets = code[class_ids[rows]]
        optimiser.step(
            {
                "bits": features.T
                @ (-targets * sigmoid(-targets * (features @ weights)))
                / _BATCH_ROWS
            }
        )

    # For each language, weight each bit by its classifier's accuracy on that language.
    is_correct = _compute_margins(texts, weights) * code[class_ids] > 0
    hits = np.stack(
        [
            1 + is_correct[class_ids == class_id].sum(axis=0)
            for class_id in range(len(languages))
        ]
    )
    return LanguageModel(
        tuple(languages.tolist()), code, weights, hits / hits.sum(axis=1, keepdims=True)
    )


def train_language_model(
    docs: DataFrame,
    per_language: int = 1_000,
    max_examples: int = 100_000,
    max_bytes: int = 16 << 20,
    seed: int = 0,
) -> LanguageModel | None:
    """Train a classifier for `lang` on `docs` (doc_id, text, lang). Return None if there are no usable examples.

    Collects about `per_language` documents per language to the driver, capped at `max_examples` documents and
    `max_bytes` of text in total. Rows with a null in any of these columns or with no letters are ignored.
    """
    labels = docs.select("doc_id", F.col("lang").alias("label"))
    sample = sample_labelled_texts(docs, labels, per_language, max_examples).filter(
        F.col("text").rlike(_LETTER_PATTERN)
    )
    examples = limit_by_bytes(sample, max_bytes).toArrow().sort_by("doc_id")
    return (
        _fit(examples["text"].combine_chunks(), examples["label"].to_pylist(), seed)
        if len(examples)
        else None
    )


def _predict(
    texts: pa.Array, model: LanguageModel, min_score_gap: float
) -> pa.StructArray:
    probs = model.decode(_compute_margins(texts, model.weights))
    second_score, top_score = np.sort(np.pad(probs, ((0, 0), (1, 0))))[:, -2:].T
    has_letter = (
        pc.match_substring_regex(texts, _LETTER_PATTERN)
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
    columns = {
        "lang_pred": np.where(
            has_letter, np.array(model.languages)[probs.argmax(axis=1)], UNDETERMINED
        ),
        "score": top_score * has_letter,
        "ambiguous": ~has_letter | (top_score - second_score < min_score_gap),
    }
    return pa.record_batch(columns).to_struct_array()


def identify_languages(
    docs: DataFrame, model: LanguageModel | None, min_score_gap: float = 0.5
) -> DataFrame:
    """Predict the language of each full text, returning `doc_id`, `lang_pred`, `score` (0 to 1) and `ambiguous`.

    A prediction is ambiguous if the top two scores differ by less than `min_score_gap`; ties resolve to the first
    language in sorted order. If the text is null or has no letters, or `model` is None, the result is 'und' and
    ambiguous, with score 0. Returns one row per input row, including duplicates and null IDs. Predictions depend only
    on `text`, and no shuffle is required.
    """
    if model is None:
        defaults = {
            "lang_pred": F.lit(UNDETERMINED),
            "score": F.lit(0.0),
            "ambiguous": F.lit(True),
        }
        return docs.select("doc_id").withColumns(defaults)

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (_predict(texts, model, min_score_gap) for texts in batches)

    prediction = predict(F.make_valid_utf8("text")).alias("prediction")
    return docs.select("doc_id", prediction).select("doc_id", "prediction.*")

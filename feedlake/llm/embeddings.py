"""Trainable word embeddings that concatenate a whole-word vector with the sum of its character n-gram vectors."""

from string import punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedlake.llm.arrays import (
    TokenizedTexts,
    hash_texts,
    hashed_ngrams,
    offsets_to_parent_indices,
    tokenize_texts,
    text_bytes,
    iter_text_slices,
)
from feedlake.llm.training import sigmoid

HALF_EMBEDDING_DIM = 4
_NGRAM_SIZES = (3, 5, 7)
_MAX_WORD_LENGTH = 100
_SLOT_BITS = 22
_SLICE_BYTES = 1 << 17
_MIN_OCCURRENCES = 3
# Initialization prior: indicative words and n-grams are rare, and 95% of their occurrences are in positive texts.
_INDICATIVE_LOG_ODDS = -9.0
_INDICATIVE_PURITY = 0.95


class EmbeddingIndices(NamedTuple):
    """Lookup indices for a batch of words: one index per word, plus a ragged array for each n-gram size."""

    words: np.ndarray
    ngrams: np.ndarray
    offsets: np.ndarray


def tokenize_normalized(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into lowercase words with surrounding punctuation stripped. Overlong words are split."""
    words = tokenize_texts(texts)
    if pc.binary_length(words.vocabulary).to_numpy().max(initial=0) > _MAX_WORD_LENGTH:
        words = tokenize_texts(
            pc.replace_substring_regex(
                texts, rf"[^\x20\x09-\x0D]{{{_MAX_WORD_LENGTH}}}", r"\0 "
            )
        )
    normalized = (
        pc.ascii_trim(pc.utf8_lower(words.vocabulary), punctuation)
        .cast(pa.string())
        .dictionary_encode()
    )
    return TokenizedTexts(
        normalized.dictionary, normalized.indices.to_numpy()[words.ids], words.offsets
    )


def _hash_to_slots(words: pa.Array) -> EmbeddingIndices:
    data, offsets = text_bytes(pc.binary_join_element_wise(" ", words, " ", ""))
    word_slots = (hash_texts(words) >> np.uint64(64 - _SLOT_BITS)).astype(np.int32)
    return EmbeddingIndices(
        word_slots, hashed_ngrams(data, offsets, _NGRAM_SIZES, _SLOT_BITS), offsets
    )


class Embeddings:
    """An embedding `table` with one row per `known` hash slot. Row 0 is a zero vector reserved for unknown slots."""

    def __init__(self, known_slots: np.ndarray, table: np.ndarray) -> None:
        self.known, self.table = known_slots, table
        self._row_of_slot = np.zeros(1 << _SLOT_BITS, np.int32)
        self._row_of_slot[known_slots] = np.arange(1, len(known_slots) + 1)

    def __reduce__(self) -> tuple:
        """Pickle without the slot-to-row index, which is faster to rebuild in each task than to transfer."""
        return type(self), (self.known, self.table)

    @classmethod
    def from_counts(
        cls, words: pa.Array, counts: np.ndarray, rng: np.random.Generator
    ) -> "Embeddings":
        """Initialize embeddings for frequent words and n-grams from per-word negative and positive document counts.

        The first dimension is set to the probability that the word or n-gram is indicative of the positive class,
        which lets a network learn from few examples. The other dimensions are initialized randomly.
        """
        slot_counts = np.zeros((2, 1 << _SLOT_BITS), np.float32)
        for chunk in iter_text_slices(words, _SLICE_BYTES):
            slots = _hash_to_slots(words[chunk])
            word_indices = offsets_to_parent_indices(slots.offsets)
            for class_slot_counts, word_counts in zip(
                slot_counts, counts[:, chunk].astype(np.float32), strict=True
            ):
                np.add.at(class_slot_counts, slots.words, word_counts)
                # An n-gram truncated at the end of a word is identical for all larger sizes, so count it once.
                for ngrams, is_new in zip(
                    slots.ngrams,
                    np.diff(slots.ngrams, axis=0, prepend=-1) != 0,
                    strict=True,
                ):
                    np.add.at(
                        class_slot_counts,
                        ngrams[is_new],
                        word_counts[word_indices[is_new]],
                    )
        known_slots = np.flatnonzero(slot_counts.sum(axis=0) >= _MIN_OCCURRENCES)

        base_rates = (counts.sum(axis=1) + 1) / (counts.sum() + 2)
        log_likelihood_ratio = (
            np.log([1 - _INDICATIVE_PURITY, _INDICATIVE_PURITY] / base_rates)
            @ slot_counts[:, known_slots]
        )
        table = np.zeros((len(known_slots) + 1, HALF_EMBEDDING_DIM), np.float32)
        table[1:] = rng.normal(0, 0.01, (len(known_slots), HALF_EMBEDDING_DIM))
        table[1:, 0] = sigmoid(log_likelihood_ratio + _INDICATIVE_LOG_ODDS)
        return cls(known_slots, table)

    def rows(self, words: pa.Array) -> EmbeddingIndices:
        """Look up the table row indices for the words and their n-grams."""
        slots = _hash_to_slots(words)
        return EmbeddingIndices(
            self._row_of_slot.take(slots.words),
            self._row_of_slot.take(slots.ngrams),
            slots.offsets,
        )

    def vectors(self, indices: EmbeddingIndices) -> np.ndarray:
        """Return one embedding vector per word."""
        by_position = sum(self.table.take(ngrams, axis=0) for ngrams in indices.ngrams)
        return np.hstack(
            [
                self.table.take(indices.words, axis=0),
                np.add.reduceat(by_position, indices.offsets[:-1]),
            ]
        )

    def padded_vectors(self, words: pa.Array) -> np.ndarray:
        """Return one embedding vector per word, followed by a zero padding vector at index -1."""
        chunk_vectors = [
            self.vectors(self.rows(words[chunk]))
            for chunk in iter_text_slices(words, _SLICE_BYTES)
        ]
        return np.concatenate(
            [*chunk_vectors, np.zeros((1, 2 * HALF_EMBEDDING_DIM), np.float32)]
        )

    def move(self, words: pa.Array, updates: np.ndarray) -> None:
        """Add each word's update to its whole-word and n-gram rows in place."""
        indices = self.rows(words)
        word_indices = np.tile(
            offsets_to_parent_indices(indices.offsets), len(indices.ngrams)
        )
        for dim, column in enumerate(self.table.T):
            np.add.at(column, indices.words, updates[:, dim])
            np.add.at(
                column,
                indices.ngrams.ravel(),
                updates[word_indices, HALF_EMBEDDING_DIM + dim],
            )
        self.table[0] = 0

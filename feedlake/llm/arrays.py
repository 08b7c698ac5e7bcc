"""Vectorised steps on the Arrow batches that tasks receive.

Ragged data is a flat array of values plus `offsets`: item i owns values[offsets[i]:offsets[i + 1]].
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# 2^64 divided by the golden ratio, the usual multiplier for hashing integers.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """The words of some texts, as ragged indexes into their vocabulary."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The offsets of items that have these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each value, the item that owns it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges from each start over its length, one after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """The offsets of the runs of equal neighbours."""
    is_edge = np.ones(len(values) + 1, bool)
    is_edge[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_edge)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Ragged data as a column of lists."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def iter_text_slices(
    texts: pa.Array, max_bytes: int, max_rows: int = 10_000
) -> Iterator[slice]:
    """Cut a batch into runs of whole texts, to bound working memory. A text above `max_bytes` is a run of its own."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        fitting = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        )
        stop = min(max(fitting, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of texts and their offsets. Null has none."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_texts(texts: pa.Array) -> np.ndarray:
    """A 64-bit hash of each text, the same on every machine."""
    encoded = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(texts))


def hashed_ngrams(
    data: np.ndarray, offsets: np.ndarray, sizes: tuple[int, ...], bits: int
) -> np.ndarray:
    """For each size up to 8, a row with a hash of the n-gram that starts at every byte, cut off at its text's end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    next_eight = np.ndarray(len(data), "<u8", padded, strides=1).copy()
    remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    masks = np.array([256**size - 1 for size in range(9)], np.uint64)
    next_eight &= masks.take(remaining, mode="clip")
    hashes = np.empty((len(sizes), len(data)), np.int32)
    for row, size in zip(hashes, sizes, strict=True):
        row[:] = (next_eight & masks[size]) * GOLDEN_RATIO_64 >> np.uint64(64 - bits)
    return hashes


def tokenize_texts(texts: pa.Array) -> TokenizedTexts:
    """Split texts at ASCII white space. Null has no words."""
    pieces = pc.ascii_split_whitespace(texts.fill_null(""))
    flat = pieces.flatten()
    # White space at either end of a text leaves an empty piece.
    is_word = pc.binary_length(flat).to_numpy() > 0
    encoded = flat.dictionary_encode()
    offsets = lengths_to_offsets(is_word)[pieces.offsets.to_numpy()]
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy()[is_word], offsets
    )

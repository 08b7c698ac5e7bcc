"""Encode batches of text as token ids, using a vocabulary file from the `tokenizers` library."""

import json
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from feedlake.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    text_bytes,
)

ID_TYPE = np.dtype("<u4")

# The byte-level pre-tokenization pattern, and the bytes that byte-level vocabularies map to themselves.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
# Delimits chunks that are encoded in one call. It contains a split point, so it cannot occur inside those chunks.
_SEPARATOR = "\x00a\x01"
_MAX_FAST_PATH_CHUNK_LENGTH = 256

_BYTES = np.arange(256)
_IS_LETTER = (_BYTES | 0x20 >= ord("a")) & (_BYTES | 0x20 <= ord("z"))
_IS_VISIBLE = (_BYTES > 0x20) & (_BYTES < 0x7F)
# A text can be split between two bytes if the first byte's end flags share a bit with the second byte's start flags.
_CHUNK_END_FLAGS = (_IS_LETTER + 2 * _IS_VISIBLE).astype(np.uint8)
_CHUNK_START_FLAGS = (
    ((_BYTES < 0x80) & ~_IS_LETTER) + 2 * np.isin(_BYTES, list(b" \n"))
).astype(np.uint8)


def _extract_merge_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids. Return None unless the tokenizer is standard byte-level BPE with ids in merge order."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    is_standard = (
        pre_tokenizer.items()
        >= {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
    )
    if (
        not is_standard
        or config["normalizer"]
        or model["type"] != "BPE"
        or any(map(model.get, _MODEL_OPTIONS))
    ):
        return None
    non_printable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    codepoint_to_byte = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
        enumerate(non_printable_bytes, start=256)
    )
    vocab = model["vocab"]
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    tokens = [*map(chr, codepoint_to_byte), *merged_tokens]
    if not vocab.keys() >= set(tokens) or any(
        vocab[prev] >= vocab[curr] for prev, curr in pairwise(merged_tokens)
    ):
        return None
    return {
        token.translate(codepoint_to_byte).encode("latin-1"): vocab[token]
        for token in tokens
    }


class BatchEncoder:
    """Batch equivalent of `Tokenizer.encode(text, add_special_tokens=False).ids`, without truncation or padding.

    A byte-level tokenizer never merges an ASCII letter with a following ASCII non-letter, or a visible character with
    following whitespace. Texts are split at those boundaries, and each distinct chunk in a batch is encoded once by
    `tiktoken` with the same vocabulary, which is many times faster. Long chunks, texts containing an added token, and
    other tokenizer types fall back to the original tokenizer.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._merger, self._separator_id = None, self._tokenizer.get_vocab_size()
        if ranks := _extract_merge_ranks(json.loads(tokenizer_json)):
            self._merger = tiktoken.Encoding(
                "own",
                pat_str=_BYTE_LEVEL_SPLIT_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={_SEPARATOR: self._separator_id},
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Null texts produce no tokens."""
        data, text_offsets = text_bytes(texts)
        boundaries = self._cuts(texts, data, text_offsets)
        chunks = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        chunks = chunks.dictionary_encode()
        ids, starts, lengths = self._encode_chunks(chunks.dictionary.cast(pa.string()))
        indices = chunks.indices.to_numpy()
        lengths = lengths[indices]
        return (
            ids[concat_ranges(starts[indices], lengths)],
            lengths_to_offsets(lengths)[np.searchsorted(boundaries, text_offsets)],
        )

    def _stay_whole(self, texts: pa.Array) -> np.ndarray:
        is_unsplittable = np.full(len(texts), self._merger is None)
        for token in self._added_tokens:
            is_unsplittable[
                pc.indices_nonzero(pc.match_substring(texts, token)).to_numpy()
            ] = True
        return is_unsplittable

    def _cuts(
        self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = _CHUNK_END_FLAGS[data[:-1]] & _CHUNK_START_FLAGS[data[1:]]
        for row in np.flatnonzero(self._stay_whole(texts)):
            is_boundary[offsets[row] : offsets[row + 1]] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_chunks(
        self, chunks: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of token ids, with each chunk's start offset and token count."""
        is_fast = ~self._stay_whole(chunks) & (
            pc.binary_length(chunks).to_numpy() <= _MAX_FAST_PATH_CHUNK_LENGTH
        )
        starts, lengths = np.zeros((2, len(chunks)), np.int64)
        fallback = chunks.filter(~is_fast).to_pylist()
        parts = [
            np.array(
                self._tokenizer.encode(chunk, add_special_tokens=False).ids, ID_TYPE
            )
            for chunk in fallback
        ]
        offsets = lengths_to_offsets([len(part) for part in parts])
        starts[~is_fast], lengths[~is_fast] = offsets[:-1], np.diff(offsets)
        if is_fast.any():
            joined = pc.binary_join(
                to_list_array(chunks.filter(is_fast), np.array([0, is_fast.sum()])),
                _SEPARATOR,
            )
            parts.append(
                self._merger.encode_to_numpy(
                    joined[0].as_py() + _SEPARATOR, allowed_special="all"
                )
            )
            ends = np.flatnonzero(parts[-1] == self._separator_id)
            lengths[is_fast] = np.diff(ends, prepend=-1) - 1
            starts[is_fast] = offsets[-1] + ends - lengths[is_fast]
        return np.concatenate([np.zeros(0, ID_TYPE), *parts]), starts, lengths

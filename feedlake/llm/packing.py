"""Sequence packing: concatenate document tokens and split them into fixed-length training sequences.

The first pass tokenizes documents and counts tokens per partition. A prefix sum over the partition totals gives each
document its global token offset, and the second pass splits documents at sequence boundaries. Neither pass shuffles
tokens.
"""

from collections.abc import Iterable, Iterator
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    text_bytes,
    iter_text_slices,
)
from feedlake.llm.tokenizing import ID_TYPE, BatchEncoder
from feedlake.sources.storage import materialize

_SLICE_BYTES = 2 << 20
_TOKENIZED_SCHEMA = (
    "partition long, local_offset long, doc_id long, doc_tokens long, ids binary"
)
_PIECES_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def _ids_to_binary(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert ragged token IDs to an Arrow binary array. `offsets` are in tokens, not bytes."""
    buffers = [
        None,
        pa.py_buffer((offsets * ID_TYPE.itemsize).astype(np.int32)),
        pa.py_buffer(ids),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _tokenize(
    batches: Iterable[pa.RecordBatch], tokenizer_json: str, eos_id: int
) -> Iterator[pa.RecordBatch]:
    encoder, token_count = None, 0
    for batch in batches:
        encoder = encoder or BatchEncoder(tokenizer_json)
        for rows in iter_text_slices(batch["text"], _SLICE_BYTES):
            ids, offsets = encoder.encode(batch["text"][rows])
            ids = np.insert(ids, offsets[1:], eos_id)
            offsets = offsets + np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "partition": np.full(
                        len(offsets) - 1, TaskContext.get().partitionId()
                    ),
                    "local_offset": token_count + offsets[:-1],
                    "doc_id": batch["doc_id"][rows],
                    "doc_tokens": np.diff(offsets),
                    "ids": _ids_to_binary(ids, offsets),
                }
            )
            token_count += len(ids)


def _split_at_sequence_boundaries(
    docs: pa.RecordBatch, partition_offsets: dict[int, int], sequence_length: int
) -> pa.RecordBatch:
    doc_lengths = docs["doc_tokens"].to_numpy()
    doc_starts = docs["local_offset"].to_numpy() + [
        partition_offsets[pid] for pid in docs["partition"].to_pylist()
    ]
    first_seq_ids = doc_starts // sequence_length
    piece_counts = (doc_starts + doc_lengths - 1) // sequence_length - first_seq_ids + 1
    doc_indices = np.repeat(np.arange(len(docs)), piece_counts)
    seq_ids = concat_ranges(first_seq_ids, piece_counts)
    piece_starts = np.maximum(doc_starts[doc_indices], seq_ids * sequence_length)
    piece_lengths = (
        np.minimum(
            (doc_starts + doc_lengths)[doc_indices], (seq_ids + 1) * sequence_length
        )
        - piece_starts
    )
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_indices),
            "start": piece_starts - doc_starts[doc_indices],
            "length": piece_lengths,
            "ids": _ids_to_binary(
                text_bytes(docs["ids"])[0], lengths_to_offsets(piece_lengths)
            ),
            "doc_tokens": doc_lengths[doc_indices],
            "sequence_id": seq_ids,
            "offset": piece_starts % sequence_length,
        }
    )


def pack_documents(
    docs: DataFrame, tokenizer_path: str, eos_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Tokenize documents, append `eos_id` to each, and pack them into sequences. Only the last sequence can be short.

    Returns one row per document piece: `doc_id`, `start` (token offset in the document), `length`, `ids`
    (little-endian uint32 token IDs), `doc_tokens`, `sequence_id` and `offset` (token offset in the sequence).
    The file at `tokenizer_path` is read on the driver and sent to the executors.

    Partition and row order are preserved. Every row is packed, including duplicates and rows with a null doc_id. A
    null or empty text produces only `eos_id`, and a long text spans as many sequences as needed. Only `doc_id` and
    `text` are read. Tokens are materialized to shared storage between the passes, so offsets remain correct if an
    executor is lost.
    """
    if sequence_length < 1:
        raise ValueError("A sequence needs at least one token")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    tokenized = materialize(
        texts.mapInArrow(
            lambda batches: _tokenize(batches, tokenizer_json, eos_id),
            _TOKENIZED_SCHEMA,
        )
    )
    partition_totals = dict(
        sorted(tokenized.groupBy("partition").sum("doc_tokens").collect())
    )
    partition_offsets = dict(
        zip(
            partition_totals,
            accumulate(partition_totals.values(), initial=0),
            strict=False,
        )
    )

    def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_text_slices(batch["ids"], _SLICE_BYTES):
                yield _split_at_sequence_boundaries(
                    batch[rows], partition_offsets, sequence_length
                )

    return tokenized.mapInArrow(split_batches, _PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Aggregate the output of `pack_documents` into `sequence_id`, `n_tokens`, `ids` and document `boundaries`.

    A short sequence is padded to `sequence_length`, unless its length is a power of two.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "start", "length", "ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded = F.rpad(
        ids,
        sequence_length * ID_TYPE.itemsize,
        F.lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded).alias("ids"),
        F.transform("pieces", lambda piece: piece.dropFields("ids")).alias(
            "boundaries"
        ),
    )

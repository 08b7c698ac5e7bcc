"""Build word shingle sets for each document, globally ordered from rare to frequent.

A shingle is a 58-bit hash. Its `rank` adds a frequency tier, floor(log2(document frequency)), in the high bits, so rare
shingles sort first. Corpus-wide frequencies take two shuffles of packed arrays: one by shingle, then one by document.
Shingles unique to one document cannot produce a match and are dropped before the second shuffle, which keeps it small.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from feedlake.llm.arrays import (
    GOLDEN_RATIO_64,
    hash_texts,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    tokenize_texts,
    iter_text_slices,
)
from feedlake.session import shuffle_partitions
from feedlake.sources.storage import materialize

HASH_BITS = 58
# Ranks that match from this bit upward form a fragment, which covers a quarter of one frequency tier.
FRAGMENT_SHIFT = HASH_BITS - 2
SIGNATURE_WORDS = 16

_HASH_MASK = (1 << HASH_BITS) - 1
_TOP_OCTAVE = 30
# Each document's set size is shuffled with its shingles, encoded in a reserved frequency tier that sorts last.
_SET_SIZE_MARKER = (_TOP_OCTAVE + 1) << HASH_BITS
_MIN_HASHES = 2
_SLICE_BYTES = 2 << 20
_SHINGLES_PER_BUCKET = 500_000
_MIN_BUCKETS = 64
# Sample 1 in 32 documents to detect hot shingles, which are too frequent to count in a single task.
_SAMPLE_STEP = 32
_MIN_HOT_OCCURRENCES = 4
_MAX_HOT_SHINGLES = 500_000

_POSTINGS_SCHEMA = "bucket int, doc_ids array<long>, ranks array<long>"
_SETS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "n_shared": pa.int64(),
        "segments": pa.list_(pa.list_(pa.int64())),
        "signature": pa.list_(pa.int64()),
        "min_hashes": pa.list_(pa.int64()),
        "commonness": pa.float64(),
        "digest": pa.binary(),
    }
)


class _BucketLayout(NamedTuple):
    """Shingle partitioning plan: the bucket count, plus the sorted hot shingles and their precomputed ranks."""

    buckets: int
    hot_hashes: np.ndarray
    hot_ranks: np.ndarray


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text and their offsets, ignoring ASCII case.

    A text with at least one but fewer than `width` words produces a single shingle.
    """
    words = tokenize_texts(pc.ascii_lower(texts))
    lengths = np.diff(words.offsets)
    # Zero-pad each text so that a short text's shingle cannot include words from the next text.
    starts = lengths_to_offsets(lengths + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = hash_texts(words.vocabulary)[
        words.ids
    ]
    hashes = np.zeros(starts[-1], np.uint64)
    for position in range(width):
        hashes ^= hashes >> np.uint64(32)
        hashes += padded[position : position + len(hashes)]
        hashes *= GOLDEN_RATIO_64
    counts = np.maximum(lengths - width + 1, lengths > 0)
    hashes = (
        hashes[concat_ranges(starts[:-1], counts)] >> np.uint64(64 - HASH_BITS)
    ).view(np.int64)

    offsets = lengths_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    is_first_occurrence = np.diff(hashes, prepend=-1) != 0
    is_first_occurrence[offsets[:-1][counts > 0]] = True
    return hashes[is_first_occurrence], lengths_to_offsets(is_first_occurrence)[offsets]


def _rank_by_frequency(hashes: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
    return (
        hashes
        | np.minimum(np.log2(frequencies).astype(np.int64), _TOP_OCTAVE) << HASH_BITS
    )


def _plan_layout(docs: DataFrame, width: int) -> _BucketLayout:
    """Estimate the bucket count and hot shingles from a sample. The layout does not affect which documents match."""

    def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], _SLICE_BYTES):
                yield pa.record_batch(
                    {
                        "hashes": to_list_array(
                            *compute_shingle_sets(batch["text"][row_slice], width)
                        )
                    }
                )

    sample = docs.where(F.xxhash64("doc_id") % _SAMPLE_STEP == 0).select("text")
    shingle_sets = materialize(sample.mapInArrow(shingle_batches, "hashes array<long>"))
    estimated_total = _SAMPLE_STEP * (
        shingle_sets.agg(F.sum(F.size("hashes"))).first()[0] or 0
    )
    shingle_counts = (
        shingle_sets.select(F.explode("hashes").alias("hash")).groupBy("hash").count()
    )
    hot_candidates = shingle_counts.where(
        F.col("count") >= _MIN_HOT_OCCURRENCES
    ).orderBy(F.desc("count"), "hash")
    hot_shingles = hot_candidates.limit(_MAX_HOT_SHINGLES).toArrow().sort_by("hash")
    hashes = hot_shingles["hash"].to_numpy()
    n_buckets = max(_MIN_BUCKETS, estimated_total // _SHINGLES_PER_BUCKET)
    return _BucketLayout(
        n_buckets,
        hashes,
        _rank_by_frequency(hashes, _SAMPLE_STEP * hot_shingles["count"].to_numpy()),
    )


def _bucket_by_doc_id(doc_ids: np.ndarray, n_buckets: int) -> np.ndarray:
    return (doc_ids.view(np.uint64) * GOLDEN_RATIO_64 >> np.uint64(32)).view(
        np.int64
    ) % n_buckets


def _pack_postings(
    bucket_ids: np.ndarray, doc_ids: np.ndarray, ranks: np.ndarray
) -> pa.RecordBatch:
    """Pack postings into one row per bucket, preserving input order within each bucket."""
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    offsets = run_offsets(bucket_ids[order])
    return pa.record_batch(
        {
            "bucket": bucket_ids[order[offsets[:-1]]].astype(np.int32),
            "doc_ids": to_list_array(doc_ids[order], offsets),
            "ranks": to_list_array(ranks[order], offsets),
        }
    )


def _unpack_postings(postings: pa.Table, sort_by: str) -> tuple[np.ndarray, np.ndarray]:
    columns = {
        name: pc.list_flatten(postings[name]).to_numpy()
        for name in ("doc_ids", "ranks")
    }
    order = np.argsort(columns[sort_by])
    return columns["doc_ids"][order], columns["ranks"][order]


def _build_postings(
    docs: pa.RecordBatch, width: int, layout: _BucketLayout
) -> pa.RecordBatch:
    """Bucket shingles by hash. Hot shingles and set sizes need no counting, so they are bucketed by doc_id instead."""
    doc_ids = docs["doc_id"].to_numpy()
    hashes, offsets = compute_shingle_sets(docs["text"], width)
    if len(layout.hot_hashes):
        hot_indices = np.searchsorted(layout.hot_hashes[:-1], hashes)
        is_hot = layout.hot_hashes[hot_indices] == hashes
        hashes[is_hot] = layout.hot_ranks[hot_indices[is_hot]]
    set_sizes = np.diff(offsets)
    posting_doc_ids = np.concatenate([np.repeat(doc_ids, set_sizes), doc_ids])
    ranks = np.concatenate([hashes, set_sizes | _SET_SIZE_MARKER])
    bucket_ids = ranks % layout.buckets
    is_ranked = ranks > _HASH_MASK
    bucket_ids[is_ranked] = _bucket_by_doc_id(
        posting_doc_ids[is_ranked], layout.buckets
    )
    return _pack_postings(bucket_ids, posting_doc_ids, ranks)


def _emit_shared_postings(postings: pa.Table, n_buckets: int) -> pa.Table:
    """Rank a bucket's shingles by frequency, drop those unique to one document, and rebucket the rest by doc_id."""
    doc_ids, ranks = _unpack_postings(postings, sort_by="ranks")
    counts = np.diff(run_offsets(ranks))
    frequencies = np.repeat(counts, counts)
    is_shared = (frequencies > 1) & (ranks <= _HASH_MASK)
    ranks[is_shared] = _rank_by_frequency(ranks[is_shared], frequencies[is_shared])
    indices = np.flatnonzero(ranks > _HASH_MASK)
    # Sort by doc_id because runs of equal ids compress well.
    indices = indices[np.argsort(doc_ids[indices])]
    return pa.table(
        _pack_postings(
            _bucket_by_doc_id(doc_ids[indices], n_buckets),
            doc_ids[indices],
            ranks[indices],
        )
    )


def _build_set_columns(ranks: np.ndarray, size: int) -> dict:
    """Build the similarity columns for a candidate document from the sorted ranks of its shared shingles."""
    n_bits = 64 * SIGNATURE_WORDS
    return {
        "segments": [
            ranks[start:stop]
            for start, stop in pairwise(run_offsets(ranks >> FRAGMENT_SHIFT).tolist())
        ],
        "signature": np.packbits(
            np.bincount(ranks % n_bits, minlength=n_bits) & 1
        ).view(np.int64),
        "min_hashes": np.sort(ranks & _HASH_MASK)[:_MIN_HASHES].copy(),
        "commonness": (ranks >> HASH_BITS).sum() / size,
        "digest": xxhash.xxh3_128_digest(ranks) if len(ranks) == size else None,
    }


def _assemble_sets(postings: pa.Table, min_shared_ratio: Fraction) -> pa.Table:
    """Aggregate a bucket's postings into one row per document."""
    doc_ids, ranks = _unpack_postings(postings, sort_by="doc_ids")
    rows = []
    for start, stop in pairwise(run_offsets(doc_ids).tolist()):
        doc_ranks = np.sort(ranks[start:stop])
        shared = doc_ranks[:-1]
        size = int(doc_ranks[-1] & _HASH_MASK)
        row = {"doc_id": doc_ids[start], "n_shingles": size, "n_shared": len(shared)}
        rows.append(
            row | _build_set_columns(shared, size)
            if len(shared) >= min_shared_ratio * size > 0
            else row
        )
    return pa.Table.from_pylist(rows, _SETS_SCHEMA)


def build_ordered_sets(
    docs: DataFrame, width: int, min_shared_ratio: Fraction
) -> DataFrame:
    """Return each document's shingle count (`n_shingles`) and how many also occur in other documents (`n_shared`).

    `docs` must have one row per doc_id. The remaining columns are null unless the shingle set is non-empty and its
    shared fraction is at least `min_shared_ratio`:

    - `segments`: the shared ranks in ascending order, with one array per fragment.
    - `signature`: a bitmap holding the parity of the shared shingle count in each of 1024 hash bins.
    - `min_hashes`: the smallest shared hashes, which near-duplicates are likely to have in common.
    - `commonness`: the mean frequency tier of all shingles, which is highest for the original among near-duplicates.
    - `digest`: a 128-bit fingerprint of the set. Null unless every shingle is shared, as no other set could equal it.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    layout = _plan_layout(docs, width)
    n_buckets = layout.buckets

    def generate_postings(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], _SLICE_BYTES):
                yield _build_postings(batch[row_slice], width, layout)

    def group_by_bucket(postings: DataFrame) -> GroupedData:
        # Buckets are equally sized, so round-robin assignment balances partitions better than hash partitioning.
        n_partitions = min(n_buckets, shuffle_partitions(postings.sparkSession))
        return postings.repartitionById(n_partitions, "bucket").groupBy("bucket")

    grouped = group_by_bucket(docs.mapInArrow(generate_postings, _POSTINGS_SCHEMA))
    # Checkpoint to free the disk space of the first shuffle, which holds every shingle, before the second is written.
    shared = materialize(
        grouped.applyInArrow(
            lambda rows: _emit_shared_postings(rows, n_buckets), _POSTINGS_SCHEMA
        )
    )
    return group_by_bucket(shared).applyInArrow(
        lambda rows: _assemble_sets(rows, min_shared_ratio),
        from_arrow_schema(_SETS_SCHEMA),
    )

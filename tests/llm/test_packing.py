"""Round-trip tests for sequence packing, using the tokenizer as the reference."""

import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from feedlake.llm import tokenizing
from feedlake.llm.jobs import END_ID, get_tokenizer_path
from feedlake.llm.packing import assemble_sequences, pack_documents
from tests.llm.corpus import make_df, sorted_rows, generate_text

TEXT_FRAGMENTS = [
    *"aZé7 \n\t\r.'!\u00a0\u2003\x1f\x00🌶漢",
    "  ",
    "'s",
    "'ll",
    "the",
    " the",
    "\n\n",
]
TEXT_FRAGMENTS += ["<|endoftext|>", "<|end", "\x00a\x01", "\x01", "long" * 70]


def unpack_token_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunked_encoding_matches_reference_tokenizer(vocabulary):
    tokenizer_json = (
        Path(get_tokenizer_path()).with_name(vocabulary).read_text(encoding="utf-8")
    )
    rng = random.Random(2)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = tokenizing.BatchEncoder(tokenizer_json)
    for count in (0, 1, 1500, 1500, 1500):
        texts = [
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12)))
            for _ in range(count)
        ]
        ids, offsets = encoder.encode(pa.array(["skipped", *texts, None])[1:])
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(
                [*texts, ""], add_special_tokens=False
            )
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_packs_each_token_once_without_gaps(spark):
    rng, sequence_length = random.Random(7), 64
    rows = [(doc_id, generate_text(rng, rng.randrange(50))) for doc_id in range(200)]
    rows += [
        rows[3],
        (None, "no id"),
        (300, None),
        (301, ""),
        (302, generate_text(rng, 20_000)),
    ]
    segments_df = pack_documents(
        make_df(spark, rows).repartition(5),
        get_tokenizer_path(),
        END_ID,
        sequence_length,
    )

    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    documents = []
    token_counts = defaultdict(int)
    for segment in sorted(
        segments_df.collect(), key=lambda segment: (segment.sequence_id, segment.offset)
    ):
        if segment.start == 0:
            documents.append((segment.doc_id, segment.doc_tokens, []))
        assert (segment.doc_id, segment.start) == (
            documents[-1][0],
            len(documents[-1][2]),
        )
        assert (segment.offset, 4 * segment.length) == (
            token_counts[segment.sequence_id],
            len(segment.ids),
        )
        documents[-1][2].extend(unpack_token_ids(segment.ids))
        token_counts[segment.sequence_id] += segment.length

    expected = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    assert sorted_rows(documents) == sorted_rows(
        (doc_id, len(ids) + 1, [*ids, END_ID]) for doc_id, ids in expected
    )
    assert list(token_counts.items())[:-1] == [
        (seq_id, sequence_length) for seq_id in range(len(token_counts) - 1)
    ]


@pytest.mark.parametrize(("words", "padding"), [(10, 5), (11, 0), (15, 0)])
def test_pads_last_sequence_unless_length_is_power_of_two(spark, words, padding):
    segments_df = pack_documents(
        make_df(spark, [(9, " a" * words)]),
        get_tokenizer_path(),
        END_ID,
        sequence_length=8,
    )
    first, last = sorted_rows(
        assemble_sequences(segments_df, pad_id=7, sequence_length=8)
    )
    assert (
        unpack_token_ids(first[2] + last[2]) == [257] * words + [END_ID] + [7] * padding
    )
    assert (first[3], last[3]) == ([(0, 9, 0, 8)], [(0, 9, 8, words - 7)])


def test_empty_corpus_produces_no_segments(spark):
    assert (
        pack_documents(make_df(spark, []), get_tokenizer_path(), END_ID).collect() == []
    )

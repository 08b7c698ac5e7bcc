"""Test language identification on held-out texts in synthetic languages."""

import random

import numpy as np
import pyarrow as pa
import pytest

from feedlake.llm import language
from feedlake.llm.language import (
    LanguageModel,
    build_codewords,
    identify_languages,
    train_language_model,
)
from tests.llm.corpus import make_df, sorted_rows, generate_text, with_invalid_utf8


def corpus(num_languages: int) -> list[tuple]:
    rng = random.Random(num_languages)
    syllables = [
        consonant + vowel for consonant in "bdgklmnrstж" for vowel in "aeiouéя"
    ]
    syllables_by_lang = [tuple(rng.sample(syllables, 12)) for _ in range(num_languages)]
    return [
        (
            doc_id,
            generate_text(
                rng, rng.randint(10, 60), syllables_by_lang[doc_id % num_languages]
            ),
            f"l{doc_id % num_languages}",
        )
        for doc_id in range(60 * num_languages)
    ]


@pytest.mark.parametrize("languages", [1, 2, 4, 9])
def test_predicts_language_of_held_out_texts(spark, languages):
    rows = corpus(languages)
    train_rows = rows[: 40 * languages]
    held_out_rows = rows[40 * languages :]
    invalid_rows = [(-1, None, "xx"), (-2, "12", "yy"), (-3, "ba")]
    model = train_language_model(
        make_df(spark, train_rows + invalid_rows), per_language=30
    )
    predictions = sorted_rows(
        identify_languages(make_df(spark, [row[:2] for row in held_out_rows]), model)
    )
    assert len(model.languages) == languages
    assert [row[:2] for row in predictions] == [row[::2] for row in held_out_rows]
    assert all(0.5 < score <= 1 for _, _, score, _ in predictions)


def test_classifies_full_text_and_marks_texts_without_letters_undetermined(spark):
    rows = corpus(2)
    model = train_language_model(make_df(spark, rows))
    mostly_l1_text = " ".join(
        [rows[0][1]] * 100 + [text for _, text, _ in rows[1::2]] * 60
    )
    edge_cases = [
        (1, mostly_l1_text),
        (2, None),
        (3, ""),
        (3, ""),
        (4, "12 ?!"),
        (None, rows[0][1]),
    ]
    assert [
        row[:2] + row[3:]
        for row in sorted_rows(identify_languages(make_df(spark, edge_cases), model))
    ] == [
        (None, "l0", False),
        (1, "l1", False),
        (2, "und", True),
        (3, "und", True),
        (3, "und", True),
        (4, "und", True),
    ]
    assert identify_languages(make_df(spark, []), model).collect() == []
    assert (
        identify_languages(with_invalid_utf8(make_df(spark, rows[:1])), model)
        .first()
        .lang_pred
        == "l0"
    )


def test_features_do_not_depend_on_slice_size(monkeypatch):
    texts = pa.array([text for _, text, _ in corpus(1)[:5]] + [None, "é"])
    expected = language._extract_features(texts)
    monkeypatch.setattr(language, "_SLICE_BYTES", 7)
    assert (language._extract_features(texts) == expected).all()


def test_predicts_undetermined_without_training_data(spark):
    assert train_language_model(make_df(spark, [])) is None
    assert identify_languages(make_df(spark, [(1, "ba")]), None).collect() == [
        (1, "und", 0.0, True)
    ]


def test_decoding_corrects_single_bit_errors_and_flags_ties(spark):
    codewords = build_codewords(4, np.random.default_rng(0))
    model = LanguageModel(
        tuple("abcd"),
        codewords,
        np.zeros((1 << 13, 7), np.float32),
        np.full((4, 7), 1 / 7),
    )
    for lang_index, codeword in enumerate(codewords):
        assert (
            model.decode(3 * codeword * (1 - 2 * np.eye(7))).argmax(axis=1)
            == lang_index
        ).all()
    assert identify_languages(make_df(spark, [(1, "ba")]), model).collect() == [
        (1, "a", pytest.approx(0.25), True)
    ]

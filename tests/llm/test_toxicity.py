"""Test the toxicity model's gradients and its predictions on held-out texts. The toxic terms are invented words."""

import random

import numpy as np
import pyarrow as pa
import pytest

from feedlake.llm.recurrent import backward, forward, init_weights
from feedlake.llm.toxicity import (
    THRESHOLD,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpus import (
    LABELS,
    make_df,
    generate_labelled_rows,
    sorted_rows,
    generate_text,
    with_invalid_utf8,
)


@pytest.fixture(scope="module")
def model(spark):
    rows, labels = generate_labelled_rows(400, seed=1)
    docs = make_df(spark, [*rows, rows[0], (500, None), (501, " ")])
    return train_toxicity_model(
        docs,
        make_df(spark, [*labels, (500, 1, 1), (501, 1, 1), (1,), (None, 1, 1)], LABELS),
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.5, weight.shape)
        for name, weight in init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 4, 3))
    d_logits = rng.normal(size=4)
    mask = np.arange(5)[:, None] < [5, 3, 1, 4]
    gradients, d_inputs = backward(
        weights, forward(weights, inputs, mask, for_training=True), d_logits
    )
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[name], gradients[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for step in (1e-6, -2e-6, 1e-6):
                values[index] += step
                losses.append(forward(weights, inputs, mask).logits @ d_logits)
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


def test_classifies_held_out_documents_correctly(spark, model):
    rows, labels = generate_labelled_rows(300, seed=2)
    predicted = sorted_rows(
        score_toxicity(make_df(spark, rows), model).select("doc_id", "predicted")
    )
    assert predicted == [(doc_id, toxic) for doc_id, _, toxic in labels]


def test_detects_toxic_terms_at_any_position_in_long_text(model):
    words = generate_text(random.Random(3), 20_000).split()
    positions = (0, 47, 63, 10_000, 19_999, 20_000)
    texts = [
        " ".join([*words[:position], "ZORKWIT,", "(quxbrain)", *words[position:]])
        for position in positions
    ]
    *toxic_scores, clean_score = model.scores(pa.array([*texts, " ".join(words)]))
    assert clean_score < THRESHOLD <= min(toxic_scores)


def test_batch_scores_match_individual_scores(model):
    texts = [text for _, text in generate_labelled_rows(20, seed=4)[0]]
    texts += ["ba" * 50, "ba" * 100_000]
    individual_scores = [model.scores(pa.array([text]))[0] for text in texts]
    assert model.scores(pa.array(texts)) == pytest.approx(individual_scores, abs=1e-5)


def test_scores_edge_cases_and_preserves_clean_rows(spark, model):
    docs = make_df(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "... \n"),
            (4, "bade"),
            (4, "bade"),
            (None, "zorkwit quxbrain"),
        ],
    )
    scores = sorted_rows(score_toxicity(docs, model))
    assert [row[::2] for row in scores] == [
        (None, 1),
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 0),
        (4, 0),
    ]
    assert scores[1][1] == scores[2][1] == 0
    assert sorted_rows(drop_toxic(docs, model)) == sorted_rows(
        docs.filter("doc_id IS NOT NULL")
    )
    assert score_toxicity(make_df(spark, []), model).collect() == []
    assert drop_toxic(with_invalid_utf8(docs), model).count() == 5


@pytest.mark.parametrize("labels", [[], [(1, 1, 1)]])
def test_predicts_non_toxic_when_labels_are_empty_or_single_class(spark, labels):
    docs = make_df(spark, [(1, "zorkwit")])
    assert score_toxicity(
        docs, train_toxicity_model(docs, make_df(spark, labels, LABELS))
    ).collect() == [(1, 0.0, 0)]

"""Test URL rules on handwritten cases, and boosted trees on held-out URLs. All URLs are synthetic."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from feedlake.llm.boosting import fit_trees, probability
from feedlake.llm.jobs import URL_RULES
from feedlake.llm.urls import (
    ALLOW,
    BLOCK,
    UrlModel,
    UrlRule,
    classify_urls,
    train_url_model,
    extract_url_features,
)
from tests.llm.corpus import make_df, sorted_rows, generate_text

PAGES = pa.schema({"page_id": pa.int64(), "url": pa.string(), "blocked": pa.bool_()})


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://Shop.COM/EN/x?y=/z#w": ("shop.com", "/EN/x", "com/", ALLOW),
        "https://a.example.com/en/1": (
            "a.example.com",
            "/en/1",
            "example.com/en/",
            BLOCK,
        ),
        "https://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "https://badexample.com/en/1": ("badexample.com", "/en/1", "com/", ALLOW),
        "x://net/es/://y": ("net", "/es/://y", "net/es/", BLOCK),
        "http://É.net:80/fr/": ("É.net:80", "/fr/", None, ALLOW),
        "http://shop.com?to=/en/": ("shop.com", "", None, ALLOW),
        "http://a.net/fr/\n"
        + "x" * 100_000: ("a.net", "/fr/\n" + "x" * 100_000, "net/fr/", BLOCK),
        "shop.com/en/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    classified_df = classify_urls(
        make_df(spark, enumerate(cases), PAGES), UrlModel(), URL_RULES
    )
    assert [row[1:5] for row in sorted_rows(classified_df)] == list(cases.values())


def test_blocks_on_rule_tie_and_preserves_duplicate_rows(spark):
    pages = make_df(spark, [(None, "http://a.org/x")] * 2, PAGES)
    classified_df = classify_urls(
        pages, UrlModel(), [UrlRule(ALLOW, "a.org"), UrlRule(BLOCK, "a.org")]
    )
    assert classified_df.select("page_id", "verdict").collect() == [(None, BLOCK)] * 2


def test_extracts_expected_url_features(spark):
    row = extract_url_features(
        make_df(spark, [(1, "http://aa-1.org/x/y.html?p=1&q")], PAGES), []
    ).first()
    assert (
        row.host_depth,
        row.path_depth,
        row.parameters,
        row.extension_length,
        row.suffix_length,
    ) == (2, 2, 2, 4, 3)
    assert (row.host_digit_ratio, row.url_length) == (1 / 8, 30)
    assert row.host_entropy == pytest.approx(
        2 / 8 * math.log2(4) + 6 / 8 * math.log2(8)
    )


def test_boosted_trees_classify_held_out_urls(spark):
    rng = random.Random(8)

    def generate_page(page_id: int) -> tuple:
        # Block only URLs with both digits in the host and many query parameters; either alone is allowed.
        has_digits = rng.random() < 0.5
        n_params = rng.randrange(6)
        host = generate_text(rng, 1) + (
            str(rng.randrange(10**5, 10**7)) if has_digits else ""
        )
        url = f"http://{host}.org/{generate_text(rng, 1)}?" + "&".join(
            ["k=v"] * n_params
        )
        return page_id, url, has_digits and n_params > 2

    pages = [generate_page(page_id) for page_id in range(1200)]
    model = train_url_model(
        make_df(spark, [*pages[:900], (0, None, True), (0, "x", None)], PAGES),
        per_label=200,
    )
    verdicts = sorted_rows(
        classify_urls(make_df(spark, pages[900:], PAGES), model).select(
            "page_id", "verdict"
        )
    )
    assert (
        sum((verdict == BLOCK) == pages[page_id][2] for page_id, verdict in verdicts)
        >= 294
    )


def test_label_statistics_distinguish_similar_suffixes(spark):
    suffixes = enumerate(["bad", "dab", "dab", "dab"] * 20)
    pages = [
        (page_id, f"http://h{page_id}.{suffix}/", suffix == "bad")
        for page_id, suffix in suffixes
    ]
    model = train_url_model(make_df(spark, pages, PAGES))
    assert model.suffixes == {"dab": (60, 0), "bad": (20, 1)}
    classified_df = classify_urls(
        make_df(spark, enumerate(["x://new.bad", "x://new.dab"]), PAGES), model
    )
    assert sorted_rows(classified_df.select("page_id", "verdict")) == [
        (0, BLOCK),
        (1, ALLOW),
    ]


def test_decision_stump_probability_matches_newton_step(spark):
    trees = fit_trees(
        {"x": np.array([0.0, 0, 4, 4])},
        np.array([0.0, 0, 1, 1]),
        rounds=1,
        depth=1,
        rate=1,
    )
    scores = (
        spark.createDataFrame([(2.0,), (2.1,)], "x double")
        .select(probability(trees))
        .collect()
    )
    assert [score for (score,) in scores] == pytest.approx(
        [1 / (1 + math.exp(step / 1.5)) for step in (1, -1)]
    )


def test_empty_input_produces_empty_model_and_no_predictions(spark):
    empty_df = make_df(spark, [], PAGES)
    assert (
        train_url_model(empty_df) == UrlModel([])
        and classify_urls(empty_df, UrlModel()).collect() == []
    )

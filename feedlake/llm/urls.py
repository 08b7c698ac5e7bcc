"""Filter pages by URL, applying explicit allow/block rules first and then boosted trees on lexical features.

Parsing, features, rules and trees are all column expressions, so classification is a single scan with no shuffle.
Rules are intended for exceptions; a blocklist of millions of hosts is better used as training labels for the trees.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from string import ascii_lowercase, ascii_uppercase

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.columns import bind
from feedlake.llm.boosting import Split, fit_trees, probability
from feedlake.llm.documents import index_range, text_or_empty
from feedlake.llm.training import sample_labels

ALLOW, BLOCK = "allow", "block"
# Captures the host, path and query after the first "://".
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule matching a lowercase host and its subdomains, for paths that start with `path`."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A verdict is '{ALLOW}' or '{BLOCK}', not '{self.verdict}'"
            )


@dataclass(frozen=True)
class UrlModel:
    """Boosted trees, plus the labelled URL count and block rate of each frequent host suffix."""

    trees: Sequence[Split | float] = ()
    suffixes: Mapping[str, tuple[int, float]] = field(default_factory=dict)


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(text_or_empty(url), _URL_PARTS_PATTERN, group)


def extract_host(url: Column) -> Column:
    """Return the text after the first '://' up to '/', '?', '#' or the end, ASCII-lowercased, or '' if absent."""
    return F.translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def _extract_host_suffix(host: Column) -> Column:
    return F.substring_index(host, ".", -1)


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _match_ratio(text: Column, pattern: str) -> Column:
    return _count_matches(text, pattern) / F.greatest(F.length(text), F.lit(1))


def _entropy(text: Column) -> Column:
    """Compute Shannon entropy in bits per character from the run lengths of the text's sorted characters."""

    def entropy_from_sorted(characters: Column) -> Column:
        def entropy_from_run_ends(ends: Column) -> Column:
            probabilities = F.transform(
                ends,
                lambda end, i: (end - F.coalesce(F.get(ends, i - 1), F.lit(-1)))
                / length,
            )
            return F.aggregate(
                probabilities, F.lit(0.0), lambda acc, p: acc - p * F.log2(p)
            )

        length = F.size(characters)
        run_ends = F.filter(
            index_range(length),
            lambda i: ~characters[i].eqNullSafe(F.get(characters, i + 1)),
        )
        return bind(run_ends, entropy_from_run_ends)

    return bind(F.sort_array(F.split(text, "")), entropy_from_sorted)


def _lexical_features(suffixes: Mapping[str, tuple[int, float]]) -> dict[str, Column]:
    url, host, path, query = map(F.col, ("url", "host", "path", "query"))
    suffix = _extract_host_suffix(host)
    file_name = F.substring_index(path, "/", -1)
    suffix_lookup = F.from_json(
        F.lit(json.dumps(suffixes)), "map<string, array<double>>"
    )
    suffix_stats = F.coalesce(
        F.try_element_at(suffix_lookup, suffix), F.lit([0.0, 0.0])
    )
    return {
        "host_hyphens": _count_matches(host, "-"),
        "host_length": F.length(host),
        "host_depth": _count_matches(host, "[^.]+"),
        "longest_label": F.array_max(
            F.transform(F.split(host, r"\."), lambda label: F.length(label))
        ),
        "host_digit_ratio": _match_ratio(host, "[0-9]"),
        "host_vowel_ratio": _match_ratio(host, "[aeiou]"),
        "host_entropy": _entropy(host),
        "suffix_length": F.length(suffix),
        "suffix_digit_ratio": _match_ratio(suffix, "[0-9]"),
        "suffix_urls": suffix_stats[0],
        "suffix_blocked_share": suffix_stats[1],
        "url_length": F.length(url),
        "url_digit_ratio": _match_ratio(url, "[0-9]"),
        "url_entropy": _entropy(url),
        "url_escapes": _count_matches(url, "[%@]"),
        "path_length": F.length(path),
        "path_depth": _count_matches(path, "[^/]+"),
        "extension_length": F.length(F.regexp_extract(file_name, r"\.([^.]*+)$", 1)),
        "query_length": F.length(query),
        "parameters": _count_matches(query, "[^&]+"),
    }


def extract_url_features(
    df: DataFrame, keep_cols: Sequence[str], model: UrlModel = UrlModel()
) -> DataFrame:
    """Return `keep_cols`, the `host` and `path` parsed from `url`, and one double column per lexical feature."""
    url = F.col("url")
    parts = {
        "url": text_or_empty(url),
        "host": extract_host(url),
        "path": _extract_url_part(url, 2),
        "query": _extract_url_part(url, 3),
    }
    features = {
        name: expr.cast("double")
        for name, expr in _lexical_features(model.suffixes).items()
    }
    for base_cols, new_cols in (
        (keep_cols, parts),
        ([*keep_cols, "host", "path"], features),
    ):
        df = df.select(
            *base_cols,
            F.inline(
                F.array(
                    F.struct(*(expr.alias(name) for name, expr in new_cols.items()))
                )
            ),
        )
    return df


def train_url_model(
    labelled_urls: DataFrame, per_label: int = 10_000, max_suffixes: int = 500
) -> UrlModel:
    """Train boosted trees on `labelled_urls` (url, blocked: boolean), sampling about `per_label` URLs per class.

    Features for at most twice that many URLs are collected to the driver. Suffix statistics are computed over all rows
    and kept for the `max_suffixes` most frequent suffixes. Rows with a null are ignored. The sample is deduplicated by
    URL, and conflicting labels resolve to blocked.
    """
    labels = labelled_urls.select("url", F.col("blocked").alias("label")).dropna()
    by_suffix = labels.groupBy(
        _extract_host_suffix(extract_host(F.col("url"))).alias("suffix")
    )
    suffix_stats = by_suffix.agg(
        F.count("*").alias("urls"), F.avg(F.col("label").cast("int"))
    )
    top_suffixes = (
        suffix_stats.orderBy(F.desc("urls"), "suffix").limit(max_suffixes).collect()
    )
    untrained = UrlModel(
        suffixes={
            suffix: (url_count, block_rate)
            for suffix, url_count, block_rate in top_suffixes
        }
    )

    features = list(_lexical_features({}))
    sample = sample_labels(labels, per_label, 2 * per_label, "url")
    examples = (
        extract_url_features(sample, ["label", "turn"], untrained)
        .select("label", "turn", *features)
        .toArrow()
    )
    examples = examples.sort_by("turn")
    trees = fit_trees(
        {name: examples[name].to_numpy() for name in features},
        np.asarray(examples["label"], float),
    )
    return UrlModel(trees, untrained.suffixes)


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    matched_rule = F.when(
        F.lit(False), F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    dotted_host = F.concat(F.lit("."), "host")
    for rule in sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    ):
        is_match = dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(
            rule.path
        )
        name = F.lit(rule.host + rule.path)
        verdict = F.lit(rule.verdict)
        matched_rule = matched_rule.when(
            is_match, F.struct(name.alias("rule"), verdict.alias("verdict"))
        )
    return matched_rule


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Return each row's `page_id`, `host`, `path`, matching `rule` (or null), `verdict` and model `block_score`.

    The longest matching rule takes precedence, with ties going to block rules. If no rule matches, a score above
    `threshold` blocks the URL; a model trained on no data allows everything. URLs that are null or lack '://' get an
    empty host and path and are scored normally. URLs are not truncated. Produces one row per input row, including
    duplicate and null ids, and reads only `page_id` and `url`.
    """
    scored = extract_url_features(pages, ["page_id"], model).select(
        "page_id",
        "host",
        "path",
        _longest_matching_rule(rules).alias("listed"),
        probability(model.trees).alias("block_score"),
    )
    model_verdict = F.when(F.col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    verdict = F.coalesce("listed.verdict", model_verdict).alias("verdict")
    return scored.select(
        "page_id", "host", "path", "listed.rule", verdict, "block_score"
    )

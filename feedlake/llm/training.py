"""Utilities for training small models: bounded, deterministic sampling of labelled rows and a shared optimiser."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.sources.storage import materialize

_SAMPLING_SEED = 20_011
_Fitted = TypeVar("_Fitted")


def sample_labels(
    labels: DataFrame, per_label: int, max_rows: int, key: str = "doc_id"
) -> DataFrame:
    """Return a stratified sample of about `per_label` keys per `label`, capped at `max_rows` in total.

    Labels with at most `per_label` keys contribute all of them. Keys are sampled by hash, so no single task has to rank
    all keys of a frequent label. `turn` is a key's expected rank within its label, so ordering by it interleaves the
    labels evenly. Rows with a null key or label are dropped, and a key with conflicting labels gets the maximum.
    """
    deduped = (
        labels.select(key, "label")
        .dropna()
        .groupBy(key)
        .agg(F.max("label").alias("label"))
    )
    counts = (
        deduped.groupBy("label")
        .count()
        .orderBy(F.desc("count"), "label")
        .limit(max_rows)
    )
    quantile = F.xxhash64(F.lit(_SAMPLING_SEED), key) / 2.0**64 + 0.5
    ranked = deduped.join(F.broadcast(counts), "label").select(
        key, "label", (quantile * F.col("count")).alias("turn")
    )
    return (
        ranked.filter(F.col("turn") <= per_label).orderBy("turn", key).limit(max_rows)
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, per_label: int, max_rows: int
) -> DataFrame:
    """Return `doc_id`, `label`, `turn` and `text` for the documents selected by `sample_labels`.

    The corpus is scanned but not shuffled. Null texts are dropped, and duplicate ids resolve to the maximum text.
    """
    sampled_labels = sample_labels(labels, per_label, max_rows)
    sampled_docs = (
        docs.select("doc_id", "text")
        .dropna()
        .join(F.broadcast(sampled_labels), "doc_id")
    )
    return sampled_docs.groupBy("doc_id", "label", "turn").agg(
        F.make_valid_utf8(F.max("text")).alias("text")
    )


def limit_by_bytes(examples: DataFrame, max_bytes: int) -> DataFrame:
    """Return the first rows of a `sample_labelled_texts` result, by `turn`, whose texts total at most `max_bytes`.

    Texts are never truncated. Any text that exceeds the limit on its own is dropped first.
    """
    examples = materialize(examples.filter(F.octet_length("text") <= max_bytes))
    sizes = examples.select("doc_id", "turn", F.octet_length("text").alias("bytes"))
    running_totals = sizes.withColumn(
        "total", F.sum("bytes").over(Window.orderBy("turn", "doc_id"))
    )
    return examples.join(
        F.broadcast(running_totals.filter(F.col("total") <= max_bytes)),
        "doc_id",
        "left_semi",
    )


def fit_on_executor(
    examples: DataFrame, fit: Callable[[pa.Table], _Fitted]
) -> _Fitted | None:
    """Run `fit` on a bounded sample sorted by doc_id and return its result, or None if the sample is empty.

    Fitting runs on an executor, so the driver only needs memory for the result, which must be plain values and arrays.
    """

    def fit_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            yield pa.record_batch(
                {
                    "fitted": [
                        pickle.dumps(
                            fit(pa.Table.from_batches(batches).sort_by("doc_id"))
                        )
                    ]
                }
            )

    results = (
        examples.repartition(1).mapInArrow(fit_partition, "fitted binary").collect()
    )
    return pickle.loads(results[0].fitted) if results else None


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates named weight arrays in place."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float) -> None:
        self._weights = weights
        self._rate = rate
        self._steps = 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        """Apply one update to the weights from the given gradients."""
        self._steps += 1
        step_size = (
            self._rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.001 * (gradient * gradient - self._squares[name])
            self._weights[name] -= (
                step_size * self._means[name] / (np.sqrt(self._squares[name]) + 1e-8)
            )

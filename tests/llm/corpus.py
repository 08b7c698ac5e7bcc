"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
LABELS = pa.schema({"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()})
# Names of columns that the operators create, used to test for name collisions.
CLASHING_NAMES = (
    "row",
    "rank",
    "salt",
    "first",
    "count",
    "size",
    "score",
    "length",
    "start",
    "words",
    "lines",
    "spans",
    "taken",
    "origin",
    "label",
    "kept",
    "component_id",
    "n_removed_lines",
    "bucket",
    "host",
    "turns",
    "part",
    "a.b",
)
_INSULTS = ("zorkwit", "zorkface", "blatherx", "quxbrain")
_SYLLABLES = ("ba", "de", "fi", "go", "hu", "ka", "le", "mi", "no", "pu", "ra", "sé")


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def generate_text(
    rng: random.Random, num_words: int, syllables: tuple[str, ...] = _SYLLABLES
) -> str:
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def generate_labelled_rows(num_docs: int, seed: int) -> tuple[list[tuple], list[tuple]]:
    """Generate document rows and their labels. Every fifth document contains insults and is labelled toxic."""
    rng, rows = random.Random(seed), []
    for doc_id in range(num_docs):
        words = generate_text(rng, rng.randint(10, 150)).split()
        for insult in rng.choices(_INSULTS, k=3 * (doc_id % 5 == 0)):
            words.insert(rng.randrange(len(words)), insult)
        rows.append((doc_id, " ".join(words)))
    return rows, [(doc_id, 1, int(doc_id % 5 == 0)) for doc_id in range(num_docs)]


def table(rows: Iterable[tuple], schema: pa.Schema = DOCUMENTS) -> pa.Table:
    """Build an Arrow table from tuples, filling missing trailing values with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=False)) for row in rows], schema
    )


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: pa.Schema = DOCUMENTS
) -> DataFrame:
    """Build a DataFrame using `table`, with extra columns whose names collide with those the operators use."""
    return spark.createDataFrame(table(rows, schema)).withColumns(
        dict.fromkeys(CLASHING_NAMES, F.lit("extra"))
    )


def sorted_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return the rows as sorted tuples, nulls first."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def with_invalid_utf8(docs: DataFrame) -> DataFrame:
    """Deliberately corrupt each document's text with a trailing invalid UTF-8 byte."""
    return docs.withColumn(
        "text", F.concat(F.col("text").cast("binary"), F.lit(b" \xff")).cast("string")
    )

"""Exact deduplication by most-significant-digit radix partitioning. Compares bytes rather than hashes."""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.columns import ColumnOrName
from feedlake.llm.documents import (
    WHITESPACE_PATTERN,
    deduplicate_by_doc_id,
    find_duplicates_by_key,
    text_or_empty,
)
from feedlake.operators.frames import compute_once
from feedlake.sources.storage import materialize

_DIGIT_GROWTH = 16


def normalized_text(text: ColumnOrName) -> Column:
    """Collapse each run of whitespace to a single space, and replace null with an empty string."""
    # Nearly all runs are already a single space, so the pattern skips those.
    return F.regexp_replace(
        text_or_empty(text), rf"{WHITESPACE_PATTERN}{{2,}}|[\x09-\x0D]", " "
    )


def _split_groups_by_digit(digits: DataFrame) -> DataFrame:
    """Split each `group` by `digit`, label each subgroup with its smallest doc_id, and drop singletons."""
    subgroups = find_duplicates_by_key(digits, ["group", "digit"])
    return materialize(
        subgroups.withColumn("group", F.col("first")).drop("first", "digit")
    )


def _iter_completed_groups(
    texts: DataFrame, width: int, max_width: int
) -> Iterator[DataFrame]:
    """After each pass, yield the duplicate groups whose texts have been fully compared."""
    data = normalized_text("text").cast("binary")
    length = F.col("length")
    # The first pass shuffles only each text's length and prefix, and eliminates most documents.
    prefixes = compute_once(texts, "data", data).select(
        "doc_id",
        F.length("data").alias("length"),
        F.substring("data", 1, width).alias("digit"),
    )
    candidates = _split_groups_by_digit(
        materialize(prefixes).withColumn("group", length)
    )
    bytes_compared = width
    yield candidates.filter(length <= bytes_compared)

    candidates = texts.join(
        candidates.filter(length > bytes_compared).hint("shuffle_hash"), "doc_id"
    )
    candidates = materialize(
        candidates.select(
            "doc_id", "length", "group", F.substr(data, F.lit(width + 1)).alias("rest")
        )
    )
    while (candidates.agg(F.max(length)).first()[0] or 0) > bytes_compared:
        width = min(width * _DIGIT_GROWTH, max_width)
        digits = candidates.filter(length > bytes_compared).select(
            "doc_id",
            "length",
            "group",
            F.substring("rest", 1, width).alias("digit"),
            F.substr("rest", F.lit(width + 1)).alias("rest"),
        )
        candidates = _split_groups_by_digit(digits)
        bytes_compared = bytes_compared + width
        yield candidates.filter(length <= bytes_compared)


def find_exact_duplicates(
    docs: DataFrame, first_digit_bytes: int = 128, max_digit_bytes: int = 1 << 20
) -> DataFrame:
    """Group documents by `normalized_text`, returning `doc_id`, `keep_id` (the smallest id), `group_size` and `kept`.

    The radix key is a text's length followed by its bytes. Each pass splits every group on the next chunk of bytes,
    which grows 16-fold per pass up to `max_digit_bytes`, until the group is a singleton or fully compared. Texts of any
    length are compared to the last byte, so the digit widths affect only the number of passes.

    Null equals '', but neither equals ' '. Rows first go through `deduplicate_by_doc_id`; only `doc_id` and `text` are
    read.
    """
    if not 0 < first_digit_bytes <= max_digit_bytes:
        raise ValueError("first_digit_bytes must be between 1 and max_digit_bytes")
    texts = deduplicate_by_doc_id(docs.select("doc_id", "text"))
    passes = _iter_completed_groups(texts, first_digit_bytes, max_digit_bytes)
    duplicates = reduce(
        DataFrame.unionByName,
        (df.select("doc_id", "group", "group_size") for df in passes),
    )
    keep_id = F.coalesce("group", "doc_id")
    return (
        texts.select("doc_id")
        .join(duplicates, "doc_id", "left")
        .select(
            "doc_id",
            keep_id.alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            (keep_id == F.col("doc_id")).alias("kept"),
        )
    )

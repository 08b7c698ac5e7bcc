"""Corpus-wide line deduplication using sliding windows of consecutive lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.columns import bind
from feedlake.llm.documents import (
    WHITESPACE_CHARS,
    deduplicate_by_doc_id,
    find_duplicates_by_key,
    index_range,
)
from feedlake.operators.frames import compute_once
from feedlake.sources.storage import materialize

_EMPTY_SPANS_SQL = "CAST(array() AS array<struct<start: int, stop: int>>)"


def _hash_line_windows(docs: DataFrame, window_lines: int) -> DataFrame:
    """Return a 128-bit hash and a line-number span for each window of `window_lines` consecutive non-blank lines."""
    numbered = F.transform(
        F.split("text", "\n"),
        lambda line, number: F.struct(
            number.alias("number"),
            F.btrim(line, F.lit(WHITESPACE_CHARS)).alias("content"),
        ),
    )
    lines = F.col("lines")

    def hash_window(start: Column) -> Column:
        contents = [lines[start + offset]["content"] for offset in range(window_lines)]
        return F.struct(
            F.xxhash64(F.lit(0), *contents).alias("high"),
            F.xxhash64(F.lit(1), *contents).alias("low"),
            lines[start]["number"].alias("start"),
            (lines[start + window_lines - 1]["number"] + 1).alias("stop"),
        )

    doc_lines = compute_once(
        docs.select("doc_id", "text"),
        "lines",
        F.filter(numbered, lambda line: line["content"] != ""),
    )
    return doc_lines.select(
        "doc_id",
        F.inline(
            F.transform(index_range(F.size(lines) - window_lines + 1), hash_window)
        ),
    )


def _span(start: Column, stop: Column) -> Column:
    return F.struct(start.alias("start"), stop.alias("stop"))


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. Assumes the spans are sorted and none is nested in another."""
    first_spans = F.filter(
        spans, lambda span, i: (i == 0) | (F.get(spans, i - 1)["stop"] < span["start"])
    )
    last_spans = F.filter(
        spans,
        lambda span, i: (i == F.size(spans) - 1)
        | (span["stop"] < F.get(spans, i + 1)["start"]),
    )
    return F.zip_with(first_spans["start"], last_spans["stop"], _span)


def _remove_spans(lines: Column, spans: Column) -> Column:
    """Drop the lines covered by `spans` and join the remaining lines with newlines."""
    starts = F.array_prepend(spans["stop"], 0)
    stops = F.array_append(spans["start"], F.size(lines))
    retained_slices = F.zip_with(
        starts, stops, lambda start, stop: F.slice(lines, start + 1, stop - start)
    )
    return F.array_join(F.flatten(retained_slices), "\n")


def remove_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove every line covered by a window of `window_lines` consecutive lines that duplicates an earlier window.

    Lines are split on '\\n' and trimmed before comparison. Blank lines are excluded from windows, but are removed if
    they fall inside a duplicate window. Occurrences are ordered by doc_id and then by position, including repeats
    within a document, so every distinct line is retained at least once in the corpus.

    Returns the input columns with `text` deduplicated, plus `removed_lines` (merged spans of zero-based line numbers,
    `stop` exclusive) and `n_removed_lines`, overwriting any columns with those names. Texts that are null, empty or
    shorter than a window are unchanged, long texts are processed in full, and a later copy of a document becomes ''.
    Input rows first go through `deduplicate_by_doc_id`. Texts are shuffled once, by doc_id; only hashes are grouped.
    """
    if window_lines < 1:
        raise ValueError("A window needs at least one line")
    docs = deduplicate_by_doc_id(docs)
    position = F.struct("doc_id", "start")
    duplicates = find_duplicates_by_key(
        materialize(_hash_line_windows(docs, window_lines)), ["high", "low"], position
    )
    sorted_spans = F.sort_array(F.collect_list(_span(F.col("start"), F.col("stop"))))
    removals = (
        duplicates.filter(position != F.col("first"))
        .groupBy("doc_id")
        .agg(bind(sorted_spans, _merge_spans).alias("spans"))
    )

    spans, text = F.col("spans"), F.col("row.text")
    deduplicated_text = bind(
        F.split(text, "\n"), lambda lines: _remove_spans(lines, spans)
    )
    removed_spans = F.coalesce(spans, F.expr(_EMPTY_SPANS_SQL))
    output_row = (
        F.col("row")
        .withField("text", F.when(spans.isNull(), text).otherwise(deduplicated_text))
        .withField("removed_lines", removed_spans)
        .withField(
            "n_removed_lines",
            F.aggregate(
                removed_spans,
                F.lit(0),
                lambda acc, span: acc + span["stop"] - span["start"],
            ),
        )
    )
    doc_rows = docs.select("doc_id", F.struct("*").alias("row"))
    return doc_rows.join(removals.hint("shuffle_hash"), "doc_id", "left").select(
        F.inline(F.array(output_row))
    )

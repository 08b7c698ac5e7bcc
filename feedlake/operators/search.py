"""Search over string columns: individual predicates and batch execution of saved searches."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions.columns import (
    as_column,
    bind,
    quoted,
    string_columns,
    string_array_literal,
)
from feedlake.functions.dates import compact_date, format_compact_date
from feedlake.functions.text import distinct_words, normalize_and_pad, words
from feedlake.operators.facets import rank_by_count
from feedlake.operators.frames import compute_once, unpivot_string_columns
from feedlake.operators.joins import (
    join_lookup,
    get_broadcast_threshold,
    salted_join,
    estimate_total_bytes,
)
from feedlake.operators.pagination import effective_limit, effective_skip
from feedlake.operators.slicing import SLICE_COLUMN, SliceBoundaries
from feedlake.sources.storage import materialize

# Prefix length in bytes for range lookups. A value that shares the whole prefix with a bound needs a full comparison.
_RANGE_BYTES = 32
_HEX_DIGITS = "0123456789ABCDEF"
# Sentinels for unbounded ranges, which sort before and after every other sort key.
_LOWEST, _HIGHEST = "", "G"


def in_range(value: Column, low: object = None, high: object = None) -> Column:
    """Test a value against inclusive literal or column bounds. Null bounds are unbounded; null values never match."""
    low, high = F.lit(low), F.lit(high)
    return (
        value.isNotNull()
        & (low.isNull() | (value >= low))
        & (high.isNull() | (value <= high))
    )


def in_date_range(
    text: Column, low: date | None = None, high: date | None = None
) -> Column:
    """Test for a valid YYYYMMDD date within inclusive bounds. The bounds are pushed down to the scan as strings."""
    return (
        in_range(
            text, low and format_compact_date(low), high and format_compact_date(high)
        )
        & compact_date(text).isNotNull()
    )


def _hex_sort_key(text: Column) -> Column:
    """Encode a string's leading bytes as zero-padded hexadecimal, preserving sort order."""
    return F.rpad(
        F.hex(text.cast("binary").substr(1, _RANGE_BYTES)), 2 * _RANGE_BYTES, "0"
    )


def _range_prefixes(low_value: Column, high_value: Column) -> Column:
    """Decompose a range into disjoint sort key prefixes, so that each value in the range matches exactly one.

    In trie terms, these are the inward branches off the two bounds' paths, plus the bounds themselves at maximum depth.
    """
    low = F.coalesce(_hex_sort_key(low_value), F.lit(_LOWEST))
    high = F.coalesce(_hex_sort_key(high_value), F.lit(_HIGHEST))
    max_bound_bytes = F.greatest(
        F.octet_length(low_value), F.octet_length(high_value), F.lit(0)
    )
    max_depth = 2 * F.least(max_bound_bytes + 1, F.lit(_RANGE_BYTES))

    def get_prefixes_at_depth(depth: Column) -> Column:
        low_prefix = F.left(low, depth)
        high_prefix = F.left(high, depth)
        bounds = F.filter(
            F.array(low, high),
            lambda bound: F.length(F.left(bound, depth - 1)) == depth - 1,
        )
        children = F.transform(
            F.array_distinct(
                F.transform(bounds, lambda bound: F.left(bound, depth - 1))
            ),
            lambda parent: F.transform(
                string_array_literal(_HEX_DIGITS), lambda digit: F.concat(parent, digit)
            ),
        )
        return F.filter(
            F.flatten(children),
            lambda child: child.between(low_prefix, high_prefix)
            & ((depth == max_depth) | ~child.isin(low_prefix, high_prefix)),
        )

    return F.flatten(
        F.transform(F.sequence(F.lit(1), max_depth), get_prefixes_at_depth)
    )


class SavedSearches:
    """A prepared batch of searches (`request_id`, `kind`, `field_name`, `term`, `low_value`, `high_value`).

    To avoid a cross join, each search has join keys called *anchors*, and any matching cell produces exactly one of
    them: the whole value for kind 'exact', the phrase's longest word for 'match', or one of the range's prefixes for
    'range'. Cells are joined to searches on anchors, and the full predicate is evaluated only on those candidate pairs.
    Searches with an unsupported kind, an unknown field or no usable term match nothing.
    """

    def __init__(self, requests: DataFrame, fields: Sequence[str]) -> None:
        kind, term_words = F.col("kind"), words("term")
        longest_word = F.array_max(
            F.transform(
                term_words, lambda word: F.struct(F.length(word), word.alias("word"))
            )
        )
        anchors = (
            F.when(kind == "exact", F.array("term"))
            .when(kind == "match", F.array(longest_word["word"]))
            .when(
                kind == "range",
                _range_prefixes(F.col("low_value"), F.col("high_value")),
            )
        )
        phrase = F.when(
            (kind == "match") & (F.size(term_words) > 1), normalize_and_pad("term")
        )
        valid_df = requests.filter(
            F.array_contains(string_array_literal(fields), F.col("field_name"))
        ).withColumn("phrase", phrase)
        self._request_columns = requests.columns
        self._searches = materialize(
            valid_df.withColumn("anchor", F.explode(anchors)).dropna(subset="anchor")
        )

        # The set of anchor types to generate is bounded by the table's column count, not by the number of searches.
        usage = F.struct(
            "field_name",
            "kind",
            F.when(kind == "range", F.length("anchor")).alias("length"),
        )
        self._usages, size_bytes = self._searches.agg(
            F.collect_set(usage), estimate_total_bytes(self._searches)
        ).first()
        self._is_small = size_bytes <= get_broadcast_threshold(requests.sparkSession)

    @property
    def fields(self) -> list[str]:
        """The columns referenced by at least one search."""
        return sorted({usage.field_name for usage in self._usages})

    def candidates(self, df: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
        """Join each search to every cell (`value`, plus its row's `keep_columns`) that shares one of its anchors.

        Searches within the broadcast threshold are broadcast to avoid shuffling text. Otherwise the join is salted
        so that common words do not cause skew.
        """
        cells = self._offers(df, keep_columns)
        join_keys = ["field_name", "kind", "anchor"]
        if self._is_small:
            return cells.join(F.broadcast(self._searches), join_keys)
        return salted_join(
            cells.withColumn("_cell", F.xxhash64("value", *keep_columns)),
            self._searches,
            join_keys,
            "_cell",
        )

    def matches(self, df: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
        """Return one row per search and matching row, with the search's columns and the row's `keep_columns`."""
        value = F.col("value")
        is_match = (
            F.when(
                F.col("kind") == "range",
                in_range(value, F.col("low_value"), F.col("high_value")),
            )
            .when(
                F.col("phrase").isNotNull(),
                normalize_and_pad(value).contains(F.col("phrase")),
            )
            .otherwise(True)
        )
        return (
            self.candidates(df, keep_columns)
            .filter(is_match)
            .select(*self._request_columns, *map(as_column, keep_columns))
        )

    def _offers(self, df: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
        """Explode each searched cell into one row per anchor that it could match on."""
        value, kind = F.col("value"), F.col("kind")

        def get_usage_values(attribute: str, data_type: str) -> Column:
            """Return the distinct values of a usage attribute for the current cell's field."""
            value_sets = (
                {usage[attribute] for usage in self._usages if usage.field_name == name}
                - {None}
                for name in self.fields
            )
            values_by_field = F.array(
                *(
                    string_array_literal(sorted(map(str, values)))
                    for values in value_sets
                )
            )
            return values_by_field.cast(f"array<array<{data_type}>>")[
                F.col("column_index")
            ]

        def get_prefixes(sort_key: Column) -> Column:
            return F.transform(
                get_usage_values("length", "int"),
                lambda length: F.left(sort_key, length),
            )

        anchors = (
            F.when(kind == "match", distinct_words(value))
            .when(kind == "range", bind(_hex_sort_key(value), get_prefixes))
            .otherwise(F.array(value))
        )
        cells = unpivot_string_columns(df, self.fields, keep_columns).withColumn(
            "kind", F.explode(get_usage_values("kind", "string"))
        )
        field_name = F.col("column_name").alias("field_name")
        return cells.select(
            *map(as_column, keep_columns),
            field_name,
            kind,
            value,
            F.explode(anchors).alias("anchor"),
        )


def run_searches(df: DataFrame, requests: DataFrame, key: str) -> DataFrame:
    """Return each search's `total` and the keys on its page (`page_skip`, `page_limit`), with their `result_offset`.

    A search with an empty page still reports its total, in one row with offset -1 and a null key. Matches are never
    materialised: one scan counts them per key slice, and a second searches only the slices that overlap a page.
    """
    skip = effective_skip(F.col("page_skip")).cast("long")
    requests = requests.withColumns(
        {"page_start": skip, "page_end": skip + effective_limit(F.col("page_limit"))}
    )
    searches = SavedSearches(requests, string_columns(df))
    df = df.withColumn("_key", as_column(key))
    boundaries = SliceBoundaries.find(
        df, df.count(), F.struct(F.lit(0).alias("group"), "_key")
    )
    df = (
        boundaries.with_slices(df)
        if boundaries
        else df.withColumn(SLICE_COLUMN, F.lit(0))
    )

    request_window = Window.partitionBy("request_id")
    count = F.col("count")
    prior_count = F.col("before")
    slice_counts = (
        searches.matches(df, ["_key", SLICE_COLUMN])
        .groupBy("request_id", "page_start", "page_end", SLICE_COLUMN)
        .count()
    )
    slice_counts = materialize(
        slice_counts.withColumn(
            "before", F.sum(count).over(request_window.orderBy(SLICE_COLUMN)) - count
        )
    )
    page_slices = slice_counts.filter(
        F.greatest(prior_count, "page_start") < F.least(prior_count + count, "page_end")
    )
    if boundaries:
        # Collects at most `MAX_SLICES` IDs. The generator in `compute_once` stops the filter recomputing a row's slice.
        slice_ids = page_slices.agg(F.collect_set(SLICE_COLUMN)).first()[0]
        df = compute_once(df, "_own_slice", F.col(SLICE_COLUMN)).filter(
            F.col("_own_slice").isin(slice_ids)
        )
    matches = searches.matches(df, ["_key", SLICE_COLUMN])
    offset = (
        prior_count
        + F.row_number().over(
            Window.partitionBy("request_id", SLICE_COLUMN).orderBy("_key")
        )
        - 1
    )
    page_df = (
        join_lookup(
            matches,
            page_slices.select("request_id", SLICE_COLUMN, "before"),
            ["request_id", SLICE_COLUMN],
        )
        .withColumn("result_offset", offset)
        .filter("result_offset >= page_start AND result_offset < page_end")
    )
    totals = slice_counts.groupBy("request_id").agg(F.sum(count).alias("total"))
    results = (
        requests.select("request_id")
        .join(totals, "request_id", "left")
        .join(page_df, "request_id", "left")
    )
    results = results.fillna({"result_offset": -1, "total": 0})
    return results.select(
        "request_id", "result_offset", "total", F.col("_key").alias(key)
    )


def _get_matched_values(
    df: DataFrame,
    requests: DataFrame,
    fields: Sequence[str],
    keep_columns: Sequence[str],
) -> DataFrame:
    """Return each match's `request_id`, `keep_columns` and `value` of `count_field` (null for an unknown field)."""
    is_known_field = F.array_contains(
        string_array_literal(fields), F.col("count_field")
    )
    facet_fields = sorted(
        requests.filter(is_known_field).agg(F.collect_set("count_field")).first()[0]
    )
    df = df.withColumn(
        "_counted",
        F.expr(f"CAST(array({', '.join(map(quoted, facet_fields))}) AS array<string>)"),
    )
    value = F.get(
        "_counted",
        F.array_position(string_array_literal(facet_fields), F.col("count_field")).cast(
            "int"
        )
        - 1,
    )
    matches = SavedSearches(requests, fields).matches(df, [*keep_columns, "_counted"])
    return matches.select(
        "request_id", *map(as_column, keep_columns), value.alias("value")
    )


def facet_searches(df: DataFrame, requests: DataFrame, key: str) -> DataFrame:
    """Compute facets per search: the `count` and `rank` of each `value` of `count_field` among its matches."""
    fields = string_columns(df)
    requests = requests.filter(
        F.array_contains(string_array_literal(fields), F.col("count_field"))
    )
    values = _get_matched_values(df, requests, fields, [key]).dropna(subset="value")
    return rank_by_count(
        values.groupBy("request_id", "value").count(), "request_id", "value", "count"
    )


def compare_searches(
    before_df: DataFrame, after_df: DataFrame, requests: DataFrame, key: str
) -> DataFrame:
    """Compare each search's matches between two versions of a table, using the string columns of `before_df`.

    Returns `matches_before`, `matches_after` and the counts of keys `gained` and `lost`. For `count_field` among the
    `after_df` matches, adds the number of `facet_values`, the mode (`top_value`, smallest on ties) and its `top_count`.
    """
    fields = string_columns(before_df)
    is_after = F.col("_is_after")
    old_df, new_df = (
        df.select(*map(as_column, fields)) for df in (before_df, after_df)
    )
    combined_df = old_df.withColumn("_is_after", F.lit(False)).union(
        new_df.withColumn("_is_after", F.lit(True))
    )
    by_key = _get_matched_values(
        combined_df, requests, fields, [key, "_is_after"]
    ).groupBy("request_id", as_column(key))
    match_flags = by_key.agg(
        F.bool_or(~is_after).alias("was"),
        F.bool_or(is_after).alias("is"),
        F.max(F.when(is_after, F.col("value"))),
    ).toDF("request_id", "key", "was", "is", "value")
    was_match, is_match = F.col("was"), F.col("is")
    conditions = {
        "matches_before": was_match,
        "matches_after": is_match,
        "gained": ~was_match,
        "lost": ~is_match,
    }
    counts = (
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    )
    by_value = match_flags.groupBy("request_id", "value").agg(*counts)
    top_facet = F.min(
        F.when(
            F.col("value").isNotNull(),
            F.struct((-F.col("matches_after")).alias("fewer"), "value"),
        )
    )
    totals = by_value.groupBy("request_id").agg(
        *(F.sum(name).alias(name) for name in conditions),
        F.count("value").alias("facet_values"),
        top_facet["value"].alias("top_value"),
        (-top_facet["fewer"]).alias("top_count"),
    )
    return requests.select("request_id").join(totals, "request_id", "left").fillna(0)

"""Detect skewed groups that are too large for one task and range-partition them into ordered slices.

Slice *boundaries* are sampled at regular intervals of a large group's sort order. Each is the inclusive upper bound
of its slice. Sampling only affects how work is partitioned, never the result.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

MIN_SLICE_ROWS_SETTING = "spark.feedlake.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 25_000
SLICES_PER_TASK = 4
SAMPLES_PER_SLICE = 20
# Caps the size of the sample, the boundary list and the broadcast totals, regardless of input size.
MAX_SLICES = 100_000

SLICE_COLUMN = "_slice"
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def _sample_per_slice(df: DataFrame, row_count: int) -> tuple[DataFrame, int] | None:
    """Return a bounded sample and the number of sampled rows per slice, or None if the input fits in one task."""
    spark = df.sparkSession
    min_slice_rows = int(
        spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS))
    )
    if row_count <= SLICES_PER_TASK * min_slice_rows:
        return None
    num_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    rows_per_slice = max(
        min_slice_rows, row_count // min(SLICES_PER_TASK * num_tasks, MAX_SLICES)
    )
    samples_per_slice = min(SAMPLES_PER_SLICE, rows_per_slice)
    return df.sample(samples_per_slice / rows_per_slice, seed=0), samples_per_slice


def frequent_values(df: DataFrame, value: Column) -> list:
    """Return the hot keys: values frequent enough to fill a slice. Their number is bounded by the slice count."""
    sample_result = _sample_per_slice(df.select(value.alias("value")), df.count())
    if not sample_result:
        return []
    sample_df, samples_per_slice = sample_result
    return [
        row.value
        for row in sample_df.groupBy("value")
        .count()
        .filter(F.col("count") >= samples_per_slice)
        .collect()
    ]


@dataclass(frozen=True)
class SliceBoundaries:
    """Slice boundaries for skewed groups. `place` is the sort key: a struct of `group` and the order within it."""

    place: Column
    place_type: DataType
    sorted_places: list[dict]
    group_hashes: list[int]
    copies_fill_a_slice: bool

    @staticmethod
    def find(df: DataFrame, row_count: int, sort_key: Column) -> SliceBoundaries | None:
        """Return the boundaries of all groups larger than one slice, or None if there are no such groups."""
        sample_result = _sample_per_slice(df.select(sort_key.alias("place")), row_count)
        if not sample_result:
            return None
        sample_df, samples_per_slice = sample_result
        sort_key_type = sample_df.schema["place"].dataType
        row_number = F.row_number().over(
            Window.partitionBy("place.group").orderBy("place")
        )
        # Boundaries are embedded in the plan as JSON, so skip sort keys that do not survive a JSON round trip.
        is_lossless = F.from_json(
            F.to_json("place", _LOSSLESS_JSON_OPTIONS),
            sort_key_type,
            _LOSSLESS_JSON_OPTIONS,
        ) == F.col("place")
        boundaries_df = sample_df.withColumn("number", row_number).filter(
            (F.col("number") % samples_per_slice == 0) & is_lossless
        )
        boundaries_json, group_hashes, boundary_row_count = boundaries_df.agg(
            F.to_json(F.sort_array(F.collect_set("place")), _LOSSLESS_JSON_OPTIONS),
            F.collect_set(F.xxhash64("place.group")),
            F.count("*"),
        ).first()
        boundaries = json.loads(boundaries_json)
        return (
            SliceBoundaries(
                sort_key,
                sort_key_type,
                boundaries,
                group_hashes,
                boundary_row_count > len(boundaries),
            )
            if boundaries
            else None
        )

    def in_cut_group(self) -> Column:
        """Return whether a row belongs to a group that is split into slices."""
        return F.xxhash64(self.place["group"]).isin(self.group_hashes)

    def with_slices(self, df: DataFrame) -> DataFrame:
        """Add SLICE_COLUMN: the number of boundaries before the row, or null if its group is not split.

        Uses a binary search with one projection per level, each appending one bit to the slice index.
        """
        df = df.withColumns(
            {"_place": self.place, SLICE_COLUMN: F.when(self.in_cut_group(), 0)}
        )
        for level in reversed(range(len(self.sorted_places).bit_length())):
            pivot = F.get(
                self._literal(self.sorted_places[2**level - 1 :: 2 ** (level + 1)]),
                F.col(SLICE_COLUMN),
            )
            df = df.withColumn(
                SLICE_COLUMN,
                2 * F.col(SLICE_COLUMN)
                + F.when(pivot < F.col("_place"), 1).otherwise(0),
            )
        return df.drop("_place")

    def ends_slice(self) -> Column:
        """Return whether a row from `with_slices` is the upper boundary of its slice."""
        return (
            F.get(self._literal(self.sorted_places), F.col(SLICE_COLUMN)) == self.place
        )

    def _literal(self, boundaries: list[dict]) -> Column:
        return F.from_json(
            F.lit(json.dumps(boundaries)),
            ArrayType(self.place_type),
            _LOSSLESS_JSON_OPTIONS,
        )

"""Skew-tolerant window operations: row numbers, running aggregates and lag.

A window processes each group in a single task, which fails when one key holds a third of the rows. This module
range-partitions such groups into slices, applies the window to each slice, and carries over state from preceding
slices separately. Without large groups it uses a regular window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from feedlake.functions.columns import ColumnOrName, as_column
from feedlake.operators.slicing import SLICE_COLUMN, SliceBoundaries


@dataclass(frozen=True)
class OrderedGroups:
    """Groups of rows, each in ascending order. Create with `of`, chain operations, then read the result from `rows`.

    The operations share one shuffle. The input is read more than once, so it should be a scan or materialised.
    """

    row_count: int
    _rows: DataFrame
    _keys: Sequence[str]
    _order: Sequence[Column]
    _cuts: SliceBoundaries | None

    @staticmethod
    def of(
        df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
    ) -> OrderedGroups:
        """Group by `keys` (one group if empty). `order_by` must be unique per group; negate a number for descending."""
        order_by = [as_column(column) for column in order_by]
        group = F.struct(*keys) if keys else F.lit(0)
        sort_key = F.struct(
            group.alias("group"),
            *(column.alias(f"by_{i}") for i, column in enumerate(order_by)),
        )
        row_count = df.count()
        boundaries = SliceBoundaries.find(df, row_count, sort_key)
        return OrderedGroups(
            row_count,
            boundaries.with_slices(df) if boundaries else df,
            keys,
            order_by,
            boundaries,
        )

    @property
    def rows(self) -> DataFrame:
        """The resulting DataFrame, including the columns added by chained operations."""
        return self._rows.drop(SLICE_COLUMN)

    def _partition(self) -> list[str]:
        return [*self._keys, SLICE_COLUMN] if self._cuts else list(self._keys)

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self._partition()).orderBy(*self._order)

    def with_previous(self, name: str, value: Column) -> OrderedGroups:
        """Add `value` from the group's previous row, or null for its first row. Exact duplicates are removed."""
        df = self._rows.withColumn("_lent", F.lit(False))
        boundaries = self._cuts
        if boundaries:
            if boundaries.copies_fill_a_slice:
                # Duplicates cannot be split across slices, so deduplicate before they reach the same task.
                df = df.distinct()
            # A boundary is the last row of its slice. Copy it into the next slice so that lag works across slices.
            is_overlap = F.explode(
                F.when(boundaries.ends_slice(), F.lit([False, True])).otherwise(
                    F.lit([False])
                )
            )
            df = df.withColumn("_lent", is_overlap).withColumn(
                SLICE_COLUMN, F.col(SLICE_COLUMN) + F.col("_lent").cast("int")
            )
        window = self._window()
        sort_key = F.struct(*self._order)
        df = df.withColumns(
            {
                name: F.lag(value).over(window),
                "_copy": F.lag(sort_key).over(window).eqNullSafe(sort_key),
            }
        )
        return replace(
            self, _rows=df.filter("NOT (_lent OR _copy)").drop("_lent", "_copy")
        )

    def running(
        self,
        sums: Mapping[str, ColumnOrName],
        maxima: Mapping[str, ColumnOrName] | None = None,
    ) -> OrderedGroups:
        """Add running sums (of non-null values) and maxima within each group, including the current row."""
        return self._running(sums, maxima or {}, wanted_slices=F.lit(True))

    def numbered(self, name: str, up_to: Column | int | None = None) -> OrderedGroups:
        """Add a 1-based row number per group. Rows past `up_to` are dropped, and slices past it are never sorted."""
        if up_to is None:
            return self.running({name: F.lit(1)})
        starts_within_limit = F.coalesce(F.col("_before")[name], F.lit(0)) < up_to
        numbered = self._running({name: F.lit(1)}, {}, starts_within_limit)
        return replace(self, _rows=numbered._rows.filter(F.col(name) <= up_to))

    def _running(
        self,
        sums: Mapping[str, ColumnOrName],
        maxima: Mapping[str, ColumnOrName],
        wanted_slices: Column,
    ) -> OrderedGroups:
        aggregates = {name: F.sum(name) for name in sums} | {
            name: F.max(name) for name in maxima
        }
        running_window = self._window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        slice_totals = {
            name: agg.over(running_window) for name, agg in aggregates.items()
        }
        df = self._rows.withColumns(
            {name: as_column(value) for name, value in {**sums, **maxima}.items()}
        )
        if not self._cuts:
            return replace(self, _rows=df.withColumns(slice_totals))

        prior_totals = F.col("_before")
        running_totals = {
            name: slice_totals[name] + F.coalesce(prior_totals[name], F.lit(0))
            for name in sums
        }
        running_totals |= {
            name: F.greatest(slice_totals[name], prior_totals[name]) for name in maxima
        }
        df = self._with_earlier_totals(df, aggregates).filter(wanted_slices)
        return replace(self, _rows=df.withColumns(running_totals).drop("_before"))

    def _with_earlier_totals(
        self, df: DataFrame, aggregates: Mapping[str, Column]
    ) -> DataFrame:
        """Add `_before`, the aggregates of the group's preceding slices. Broadcasts at most two rows per boundary."""
        preceding = (
            Window.partitionBy(*self._keys)
            .orderBy(SLICE_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        slice_id = F.struct(*self._partition())
        prior_totals_df = (
            df.filter(self._cuts.in_cut_group())
            .groupBy(*self._partition())
            .agg(*(agg.alias(name) for name, agg in aggregates.items()))
            .select(
                slice_id.alias("_slice_id"),
                F.struct(
                    *(
                        agg.over(preceding).alias(name)
                        for name, agg in aggregates.items()
                    )
                ).alias("_before"),
            )
        )
        return df.join(
            F.broadcast(prior_totals_df), slice_id == F.col("_slice_id"), "left"
        ).drop("_slice_id")

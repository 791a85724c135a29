"""Compute running aggregates over each key's ordered rows without sending an entire hot key to one task.

A window partitioned by ``view_id`` is skewed when a kiosk logs weeks of events in one view. ``Sequences`` isolates
such hot keys and splits their rows into slices. Regular keys use a standard window. Hot keys use a window per slice,
combined with a carry-over value from preceding slices, which comes from a table with one row per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from siteloom.operators.slices import SLICE_COLUMN, split_hot_keys
from siteloom.session import get_partition_rows
from siteloom.sources.scratch import materialize


@dataclass(frozen=True)
class RunningAggregate:
    """Defines how a running aggregate accumulates rows, summarizes a slice and merges the carry-over between slices."""

    value: Column
    accumulate: Callable[[Column], Column]
    summarize: Callable[[Column], Column]
    resume: Callable[[Column, Column], Column]
    inclusive: bool
    backward: bool = False

    def window(
        self, keys: Sequence[str], order: Sequence[str], inclusive: bool
    ) -> WindowSpec:
        """Return the cumulative window spec, including the current row if ``inclusive``."""
        direction = F.desc if self.backward else F.asc
        window_spec = Window.partitionBy(*keys).orderBy(*map(direction, order))
        return window_spec.rowsBetween(
            Window.unboundedPreceding, 0 if inclusive else -1
        )

    def along(
        self, keys: Sequence[str], order: Sequence[str], carry_over: Column
    ) -> Column:
        """Return the running aggregate at each row, merged with the ``carry_over`` from other slices."""
        return self.resume(
            self.accumulate(self.value).over(self.window(keys, order, self.inclusive)),
            carry_over,
        )


class _Lead(RunningAggregate):
    def along(
        self, keys: Sequence[str], order: Sequence[str], carry_over: Column
    ) -> Column:
        return F.coalesce(
            F.lead(self.value).over(Window.partitionBy(*keys).orderBy(*order)),
            carry_over,
        )


def total(value: Column, inclusive: bool = True) -> RunningAggregate:
    """Return the running sum of ``value`` (true counts as 1), or 0 if there are no values to sum."""
    amount = value.cast("bigint")
    return RunningAggregate(
        amount,
        F.sum,
        lambda _: F.sum(amount),
        lambda slice_sum, carry_over: _zero_if_null(slice_sum)
        + _zero_if_null(carry_over),
        inclusive,
    )


def remaining_sum(value: Column) -> RunningAggregate:
    """Return the sum of ``value`` over all following rows."""
    return replace(total(value, inclusive=False), backward=True)


def running_max(value: Column) -> RunningAggregate:
    """Return the running maximum of ``value``, including the current row."""
    return RunningAggregate(
        value, F.max, lambda _: F.max(value), F.greatest, inclusive=True
    )


def place() -> RunningAggregate:
    """Return the zero-based row number within each sequence."""
    return total(F.lit(1), inclusive=False)


def latest(value: Column, inclusive: bool = True) -> RunningAggregate:
    """Return the last non-null ``value`` up to each row (forward fill)."""
    return RunningAggregate(
        value,
        _last_non_null,
        partial(_pick_non_null_by_position, F.max_by, value),
        F.coalesce,
        inclusive,
    )


def next_non_null(value: Column) -> RunningAggregate:
    """Return the first non-null ``value`` after each row."""
    return RunningAggregate(
        value,
        _last_non_null,
        partial(_pick_non_null_by_position, F.min_by, value),
        F.coalesce,
        False,
        backward=True,
    )


def next_value(value: Column) -> RunningAggregate:
    """Return the next row's ``value``, which must never be null. Unlike ``next_non_null``, this needs no extra sort."""
    return _Lead(**vars(next_non_null(value)))


def _zero_if_null(amount: Column) -> Column:
    return F.coalesce(amount, F.lit(0))


def _last_non_null(value: Column) -> Column:
    return F.last(value, ignorenulls=True)


def _pick_non_null_by_position(
    pick: Callable[[Column, Column], Column], value: Column, position: Column
) -> Column:
    return pick(value, F.when(value.isNotNull(), position))


def _estimate_num_partitions(spark: SparkSession, n_rows: int) -> int | None:
    """Return the partition count for ``n_rows``, at least one per core, or None if the rows fit in a single task."""
    min_partitions = ceil(n_rows / get_partition_rows(spark))
    return (
        max(min_partitions, spark.sparkContext.defaultParallelism)
        if min_partitions > 1
        else None
    )


@dataclass(frozen=True)
class Sequences:
    """Rows that form one ordered sequence per non-null key. Chained operations share a single shuffle.

    ``whole`` holds the rows of keys that fit in one task, and ``hot`` holds the rows of hot keys, if any.

    Large inputs are shuffled into a fixed ``n_partitions`` based on row count. Adaptive query execution would use
    compressed size instead, giving a task millions of narrow rows that each sort and aggregation must buffer in full.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    whole: DataFrame
    hot: DataFrame | None
    n_partitions: int | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        like: DataFrame | None = None,
    ) -> Sequences:
        """Build sequences from ``df``. ``like`` is an optional, cheaper DataFrame to sample for hot keys."""
        regular_rows, hot_rows, n_rows = split_hot_keys(df, keys, order, like)
        materialized_hot_rows = None if hot_rows is None else materialize(hot_rows)
        return cls(
            tuple(keys),
            tuple(order),
            regular_rows,
            materialized_hot_rows,
            _estimate_num_partitions(df.sparkSession, n_rows),
        )

    @classmethod
    def of_log(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        like: DataFrame | None = None,
    ) -> Sequences:
        """Build sequences from a log, removing duplicate rows.

        Deduplication reuses the shuffle by key that the windows already require. Heavily duplicated rows make their
        key hot, and are deduplicated map-side before the shuffle.
        """
        regular_rows, hot_rows, n_rows = split_hot_keys(df, keys, order, like)
        distinct_hot_rows = (
            None if hot_rows is None else materialize(hot_rows.distinct())
        )
        sequences = cls(
            tuple(keys),
            tuple(order),
            regular_rows,
            distinct_hot_rows,
            _estimate_num_partitions(df.sparkSession, n_rows),
        )
        return replace(
            sequences, whole=sequences.shuffled(regular_rows, keys).distinct()
        )

    @property
    def slice_keys(self) -> tuple[str, ...]:
        """The columns that identify a slice."""
        return (*self.keys, SLICE_COLUMN)

    @property
    def sliced_rows(self) -> DataFrame:
        """All rows with their slice number, which increases in sequence order and is 0 for regular keys."""
        regular_rows = self.whole.withColumn(SLICE_COLUMN, F.lit(0))
        return regular_rows if self.hot is None else regular_rows.unionByName(self.hot)

    @property
    def rows(self) -> DataFrame:
        """All rows with the columns added so far."""
        return self.sliced_rows.drop(SLICE_COLUMN)

    def where(self, condition: Column) -> Sequences:
        """Filter the rows of each sequence by ``condition``."""
        return self._map(lambda df: df.where(condition))

    def with_columns(self, **columns: Column) -> Sequences:
        """Add columns, which must not overwrite the key or order columns."""
        return self._map(lambda df: df.withColumns(columns))

    def materialized(self) -> Sequences:
        """Materialize the sequences so that multiple consumers can reuse them."""
        return self._map(materialize)

    def shuffled(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Repartition rows of these sequences by ``keys``. Spark skips the shuffle if the partitioning already matches."""
        return (
            df.repartition(self.n_partitions, *keys)
            if self.n_partitions
            else df.repartition(*keys)
        )

    def hot_with(self, slice_values: DataFrame) -> DataFrame:
        """Left join the hot-key rows to a broadcast table with at most one row per slice, which bounds its size."""
        return self.hot.join(
            F.broadcast(materialize(slice_values)), list(self.slice_keys), "left"
        )

    def running(self, **aggregates: RunningAggregate) -> Sequences:
        """Add one column per running aggregate, with the same result as a window over each full sequence."""
        window_columns = {
            name: aggregate.along(self.keys, self.order, F.lit(None))
            for name, aggregate in aggregates.items()
        }
        hot_rows = None if self.hot is None else self._running_in_slices(aggregates)
        return replace(
            self,
            whole=self._for_window(self.whole, self.keys).withColumns(window_columns),
            hot=hot_rows,
        )

    def _running_in_slices(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        position = F.struct(*self.order)
        slice_summaries = self.hot.groupBy(*self.slice_keys).agg(
            *[
                aggregate.summarize(position).alias(name)
                for name, aggregate in aggregates.items()
            ]
        )
        carry_over_columns = [
            aggregate.accumulate(F.col(name))
            .over(aggregate.window(self.keys, [SLICE_COLUMN], inclusive=False))
            .alias(name)
            for name, aggregate in aggregates.items()
        ]
        window_columns = {
            name: aggregate.along(
                self.slice_keys, self.order, F.col("_inherited")[name]
            )
            for name, aggregate in aggregates.items()
        }
        carry_over = slice_summaries.select(
            *self.slice_keys, F.struct(*carry_over_columns).alias("_inherited")
        )
        return (
            self._for_window(self.hot_with(carry_over), self.slice_keys)
            .withColumns(window_columns)
            .drop("_inherited")
        )

    def _for_window(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return self.shuffled(df, keys) if self.n_partitions else df

    def _map(self, transform: Callable[[DataFrame], DataFrame]) -> Sequences:
        return replace(
            self,
            whole=transform(self.whole),
            hot=None if self.hot is None else transform(self.hot),
        )

"""Skew-tolerant window functions that spread hot keys across multiple tasks.

A window partitioned by key sorts all rows of a key in one task, which fails when a stuck order or a
reseller accounts for much of the table. ``Timeline`` detects these hot keys by sampling and
range-partitions their rows into slices. Windows then run per slice, and a small broadcast table
supplies the carry values from other slices. Slice boundaries only affect how work is distributed,
never the result. All other keys use regular windows and a single shuffle, regardless of how many
steps are chained.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from orderloom.operators.joins import lookup_join
from orderloom.operators.ranking import get_latest_per_key

# Keys with more rows than this threshold are treated as hot and split into slices.
HOT_KEY_ROWS_SETTING = "spark.orderloom.busyKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

# Limits on the data collected and broadcast. Any hot key beyond the limit holds under 1/4096 of the
# rows and is processed as a single slice.
MAX_HOT_KEYS = 4096
MAX_SLICE_BOUNDARIES = 8192

_SAMPLES_PER_HOT_KEY = 32
_SAMPLES_PER_SLICE = 4

_SLICE = "_slice"
_PRECEDING_ROWS = (Window.unboundedPreceding, -1)
_ALL_ROWS = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function that can be computed slice by slice.

    ``over`` applies the window function. ``summary`` aggregates a slice to one value, given the
    sort key; applying ``over`` to those summaries yields the carry value from the other slices.
    ``combine`` merges a row's result within its slice with that carry value.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def lag_value(value: Column) -> SlicedWindowFunction:
    """Get the value from the previous row. Wrap nullable values in a struct."""
    return SlicedWindowFunction(
        value, lambda v, window: F.lag(v).over(window), F.max_by, F.coalesce
    )


def lead_value(value: Column) -> SlicedWindowFunction:
    """Get the value from the next row. Wrap nullable values in a struct."""
    return SlicedWindowFunction(
        value, lambda v, window: F.lead(v).over(window), F.min_by, F.coalesce
    )


def max_before(value: Column) -> SlicedWindowFunction:
    """Get the maximum non-null value over all preceding rows, or null if there is none."""

    def over(v: Column, window: WindowSpec) -> Column:
        return F.max(v).over(window.rowsBetween(*_PRECEDING_ROWS))

    return SlicedWindowFunction(value, over, lambda v, _: F.max(v), F.greatest)


def sum_before(value: Column) -> SlicedWindowFunction:
    """Sum a non-null value over all preceding rows."""
    return SlicedWindowFunction(value, _sum_before, lambda v, _: F.sum(v), _add_carry)


def sum_after(value: Column) -> SlicedWindowFunction:
    """Sum a non-null value over all following rows."""

    # Subtract from the total, because Spark recomputes an unbounded-following frame for every row.
    def over(v: Column, window: WindowSpec) -> Column:
        return _sum_all(v, window) - _sum_before(v, window) - v

    return SlicedWindowFunction(value, over, lambda v, _: F.sum(v), _add_carry)


def sum_of_all(value: Column) -> SlicedWindowFunction:
    """Sum a non-null value over all rows of the key."""
    return SlicedWindowFunction(
        value,
        _sum_all,
        lambda v, _: F.sum(v),
        lambda slice_sum, total: F.nvl(total, slice_sum),
    )


def _sum_all(value: Column, window: WindowSpec) -> Column:
    return F.sum(value).over(window.rowsBetween(*_ALL_ROWS))


def _sum_before(value: Column, window: WindowSpec) -> Column:
    return F.coalesce(F.sum(value).over(window.rowsBetween(*_PRECEDING_ROWS)), F.lit(0))


def _add_carry(within: Column, carried: Column) -> Column:
    return within + F.coalesce(carried, F.lit(0))


@dataclass(frozen=True)
class _SlicePlan:
    is_busy: Column
    slice_number: Column


@dataclass(frozen=True)
class Timeline:
    """Rows ordered within each key. Create with ``of`` and finish with ``rows`` or ``per_key``."""

    keys: list[str]
    order_by: list[str]
    ordinary: DataFrame
    busy: DataFrame | None = None
    slice_number: Column | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        sample_from: DataFrame | None = None,
    ) -> "Timeline":
        """Create a timeline ordered by numeric, date or timestamp columns (ascending, nulls first).

        Triggers a sampling job to detect hot keys. Pass ``sample_from`` to sample a cheaper source.
        """
        keys, order_by = list(keys), list(order_by)
        slice_plan = _plan_slices(
            df if sample_from is None else sample_from, keys, order_by
        )
        if slice_plan is None:
            return cls(keys, order_by, df.repartition(*keys))
        regular_df = df.where(~slice_plan.is_busy)
        hot_df = df.where(slice_plan.is_busy)
        return cls(
            keys,
            order_by,
            regular_df.repartition(*keys),
            hot_df,
            slice_plan.slice_number,
        )

    def collapse(self, *aggregates: Column) -> "Timeline":
        """Aggregate rows with the same key and sort key, which cannot be split across slices."""
        return self._map(
            lambda df: df.groupBy(*self.keys, *self.order_by).agg(*aggregates)
        )

    def break_ties(self, *tie_breakers: str | Column) -> "Timeline":
        """Deduplicate rows with the same key and sort key, keeping the highest-ranked one."""
        return self._map(
            lambda df: get_latest_per_key(df, self.keys + self.order_by, tie_breakers)
        )

    def where(self, condition: Column) -> "Timeline":
        """Filter rows by a condition."""
        return self._map(lambda df: df.where(condition))

    def scan(self, **window_funcs: SlicedWindowFunction) -> "Timeline":
        """Add one column per window function. Sort keys must already be unique within each key."""
        regular_df = self._scan_within(self.ordinary, self.keys, window_funcs)
        hot_df = (
            None if self.busy is None else self._scan_slices(self.busy, window_funcs)
        )
        return replace(self, ordinary=regular_df, busy=hot_df)

    def rows(self) -> DataFrame:
        """Return the rows of both regular and hot keys."""
        if self.busy is None:
            return self.ordinary
        return self.ordinary.unionByName(self.busy.drop(_SLICE))

    def per_key(self, *aggregates: Column) -> DataFrame:
        """Aggregate to one row per key, without reshuffling the regular keys."""
        return self._map(lambda df: df.groupBy(*self.keys).agg(*aggregates)).rows()

    def _map(self, transform: Callable[[DataFrame], DataFrame]) -> "Timeline":
        hot_df = None if self.busy is None else transform(self.busy)
        return replace(self, ordinary=transform(self.ordinary), busy=hot_df)

    def _scan_within(
        self,
        df: DataFrame,
        partition_cols: list[str],
        window_funcs: dict[str, SlicedWindowFunction],
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*self.order_by)
        return df.withColumns(
            {name: fn.over(fn.value, window) for name, fn in window_funcs.items()}
        )

    def _scan_slices(
        self, df: DataFrame, window_funcs: dict[str, SlicedWindowFunction]
    ) -> DataFrame:
        slice_keys = [*self.keys, _SLICE]
        sort_key = F.struct(*self.order_by)
        if _SLICE not in df.columns:
            # Pin the partition count: one key's rows compress so well that AQE would coalesce them.
            num_partitions = int(
                df.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            df = df.withColumn(_SLICE, self.slice_number).repartition(
                num_partitions, *slice_keys
            )
        summaries_df = df.groupBy(*slice_keys).agg(
            *[
                fn.summary(fn.value, sort_key).alias(name)
                for name, fn in window_funcs.items()
            ]
        )
        cross_slice_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        carry = F.struct(
            *[
                fn.over(F.col(name), cross_slice_window).alias(name)
                for name, fn in window_funcs.items()
            ]
        )
        # Safe to broadcast: one row per slice, at most the number of boundaries plus hot keys.
        carry_df = F.broadcast(summaries_df.select(*slice_keys, carry.alias("_carry")))

        combined_cols = {
            name: fn.combine(F.col(name), F.col("_carry")[name])
            for name, fn in window_funcs.items()
        }
        windowed_df = self._scan_within(df, slice_keys, window_funcs)
        return (
            lookup_join(windowed_df, carry_df, slice_keys)
            .withColumns(combined_cols)
            .drop("_carry")
        )


def _plan_slices(
    df: DataFrame, keys: list[str], order_by: list[str]
) -> _SlicePlan | None:
    """Detect hot keys and pick slice boundaries from a sample. Return None if no key is hot."""
    hot_key_threshold = int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    sample_fraction = min(1.0, _SAMPLES_PER_HOT_KEY / hot_key_threshold)
    key_hash = F.xxhash64(*keys)
    sample_df = df.select(key_hash.alias("_key_hash"), *order_by).sample(
        fraction=sample_fraction, seed=0
    )
    hot_key_counts = dict(
        sample_df.groupBy("_key_hash")
        .count()
        .where(F.col("count") > hot_key_threshold * sample_fraction)
        .orderBy(F.desc("count"))
        .take(MAX_HOT_KEYS)
    )
    if not hot_key_counts:
        return None

    boundary_fraction = min(
        1 / _SAMPLES_PER_SLICE, MAX_SLICE_BOUNDARIES / 2 / sum(hot_key_counts.values())
    )
    candidates_df = sample_df.where(F.col("_key_hash").isin(*hot_key_counts)).dropna()
    boundaries_df = candidates_df.sample(fraction=boundary_fraction, seed=2**32)
    string_cols = [F.col(column).cast("string") for column in sample_df.columns]
    boundaries = (
        boundaries_df.orderBy(*sample_df.columns)
        .select(*string_cols)
        .take(MAX_SLICE_BOUNDARIES)
    )
    # Pass each boundary column back as one string literal, which Spark constant-folds to an array.
    boundary_arrays = [
        F.split(F.lit(",".join(values)), ",").cast(ArrayType(field.dataType))
        for field, values in zip(sample_df.schema, zip(*boundaries))
    ]
    is_hot_key = key_hash.isin(sorted({int(boundary[0]) for boundary in boundaries}))
    slice_index = (
        _find_slice_index(
            boundary_arrays, len(boundaries), F.struct(key_hash, *order_by)
        )
        if boundaries
        else 0
    )
    return _SlicePlan(is_hot_key, F.when(is_hot_key, slice_index).otherwise(0))


def _find_slice_index(
    boundary_arrays: list[Column], num_boundaries: int, sort_key: Column
) -> Column:
    """Count the sorted boundaries at or before ``sort_key`` using binary search."""

    def advance(index: Column, step: Column) -> Column:
        boundary = F.struct(
            *[F.get(array, index + step - 1) for array in boundary_arrays]
        )
        return F.when(
            (index + step <= num_boundaries) & (boundary <= sort_key), index + step
        ).otherwise(index)

    steps = [2**power for power in reversed(range(num_boundaries.bit_length()))]
    return F.aggregate(F.lit(steps), F.lit(0), advance)

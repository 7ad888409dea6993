"""Window functions that remain exact and parallel under heavy key skew.

A standard window sends all rows of a key to one task. :func:`ordered_scan` first splits each hot
key into *slices*, contiguous ranges of its sort order, and evaluates the window per slice. Values
from other slices are carried over through a small table with one summary per slice::

    ordered_scan(views, ["mid"], ["ts", "seq"], next_ts=next_value(F.col("ts")))

Rows are still shuffled only once. Split points affect load balance, never the result. The number
of tasks and slices scales with the input, so the number of rows each task sorts does not grow.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    get,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.operators.skew import (
    compute_split_points,
    get_rows_per_task,
    get_task_count,
)

_HOT_KEY, _SLICE = "_hot_key", "_slice"


@dataclass(frozen=True)
class ScanStep:
    """A window computation over the preceding (or following) rows of the same key."""

    value: Column
    # Evaluates a value over a window. Applied to the rows of a slice and to the slices of a key.
    fold: Callable[[Column, WindowSpec], Column]
    # Aggregates a value, given each row's sort position, into a per-slice summary.
    summarize: Callable[[Column, Column], Column]
    # Merges the result within the slice with the carry-over from other slices.
    combine: Callable[[Column, Column], Column] = coalesce
    descending: bool = False


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _last_non_null(value: Column, window: WindowSpec) -> Column:
    return last(value, ignorenulls=True).over(_preceding_frame(window))


def previous_value(value: Column) -> ScanStep:
    """Build a ``lag`` step. ``value`` must be non-null; wrap nullable values in a struct."""
    return ScanStep(value, lambda v, window: lag(v).over(window), max_by)


def next_value(value: Column) -> ScanStep:
    """Build a ``lead`` step. ``value`` must be non-null; wrap nullable values in a struct."""
    return ScanStep(value, lambda v, window: lead(v).over(window), min_by)


def last_before(value: Column) -> ScanStep:
    """Build a step that returns the last non-null value in the preceding rows."""
    return ScanStep(
        value, _last_non_null, lambda v, pos: max_by(v, when(v.isNotNull(), pos))
    )


def first_after(value: Column) -> ScanStep:
    """Build a step that returns the first non-null value in the following rows."""
    return ScanStep(
        value,
        _last_non_null,
        lambda v, pos: min_by(v, when(v.isNotNull(), pos)),
        descending=True,
    )


def max_before(value: Column) -> ScanStep:
    """Build a step that returns the maximum over the preceding rows."""
    return ScanStep(
        value,
        lambda v, window: F.max(v).over(_preceding_frame(window)),
        lambda v, _: F.max(v),
        greatest,
    )


def sum_before(value: Column) -> ScanStep:
    """Build a step that returns the sum over the preceding rows, or 0 if there are none."""
    return ScanStep(
        value,
        lambda v, window: coalesce(F.sum(v).over(_preceding_frame(window)), lit(0)),
        lambda v, _: F.sum(v),
        lambda local_sum, carry: local_sum + zeroifnull(carry),
    )


def ordered_scan(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **steps: ScanStep
) -> DataFrame:
    """Add one column per step, computed per key in ascending ``order_by`` order, nulls first.

    ``order_by`` must be unique within a key. With no keys, the whole table is one sequence.
    The key and sort columns are read up to three more times to detect and summarize hot keys, so
    materialize inputs that are expensive to compute.
    """
    spark = df.sparkSession
    position = struct(*order_by)
    row_count = df.count()

    def repartition_if_large(
        table: DataFrame, partition_cols: Sequence[str]
    ) -> DataFrame:
        # AQE never adds partitions to a window, and coalesces them based on compressed size.
        is_large = partition_cols and row_count > get_rows_per_task(spark)
        return (
            table.repartition(get_task_count(spark, row_count), *partition_cols)
            if is_large
            else table
        )

    def build_window(
        step: ScanStep, partition_cols: Sequence[str], sort_cols: Sequence[str]
    ) -> WindowSpec:
        direction = desc if step.descending else asc
        return Window.partitionBy(*partition_cols).orderBy(*map(direction, sort_cols))

    sliced = _with_hot_key_slices(df, keys, position, row_count)
    if sliced is None:
        return repartition_if_large(df, keys).withColumns(
            {
                name: step.fold(step.value, build_window(step, keys, order_by))
                for name, step in steps.items()
            }
        )

    summary_cols, carry_cols, result_cols = [], [], []
    for name, step in steps.items():
        carry_name = f"_carried_{name}"
        summary_cols.append(step.summarize(step.value, position).alias(carry_name))
        carry_cols.append(
            step.fold(col(carry_name), build_window(step, [_HOT_KEY], [_SLICE])).alias(
                carry_name
            )
        )
        within_slice = step.fold(
            step.value, build_window(step, [*keys, _SLICE], order_by)
        )
        result_cols.append(step.combine(within_slice, col(carry_name)).alias(name))

    # Safe to broadcast: at most two rows per split point, and the split point count is bounded.
    carries = (
        sliced.filter(col(_HOT_KEY).isNotNull())
        .groupBy(_HOT_KEY, _SLICE)
        .agg(*summary_cols)
        .select(_HOT_KEY, _SLICE, *carry_cols)
    )
    joined = sliced.join(broadcast(carries), [_HOT_KEY, _SLICE], "left")
    return repartition_if_large(joined, [*keys, _SLICE]).select(
        *df.columns, *result_cols
    )


def _with_hot_key_slices(
    df: DataFrame, keys: Sequence[str], position: Column, row_count: int
) -> DataFrame | None:
    """Add hot key ID and slice index columns, or return ``None`` if there are no hot keys."""
    # With no keys, use a non-foldable constant so that the join below remains a hash join.
    key = struct(*keys) if keys else F.hash(position).bitwiseAND(0)
    split_points = compute_split_points(
        df, key, position, force=not keys, total=row_count
    )
    if split_points.num_rows == 0:
        return None
    max_splits = max(len(points) for points in split_points["cuts"])
    hot_keys = df.sparkSession.createDataFrame(split_points).toDF(
        "_key", "_cuts", _HOT_KEY
    )
    sliced = df.join(broadcast(hot_keys), key == col("_key"), "left")

    # Binary search for the number of split points at or before each row, unrolled for codegen.
    sliced = sliced.withColumn(_SLICE, lit(0))
    for bit in reversed(range(max_splits.bit_length())):
        candidate = col(_SLICE) + (1 << bit)
        reached_split = get("_cuts", candidate - 1) <= position
        sliced = sliced.withColumn(
            _SLICE, when(reached_split, candidate).otherwise(col(_SLICE))
        )
    return sliced.drop("_key", "_cuts")

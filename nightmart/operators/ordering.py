"""Window functions for skewed groups that may be too large for one task.

A plain window sends each group to one task. That works for groups bounded by the calendar, such as
a client's daily rows, but not for a crawler's events or a large chain's campaigns. `scan` checks
group sizes first. If it finds skew, it range-partitions the rows into evenly sized slices,
evaluates the window within each slice, and merges the partial results using per-slice summaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    try_sum,
    xxhash64,
)

from nightmart.operators.joins import join_on
from nightmart.sources.scratch import checkpoint_partitions

MAX_GROUP_ROWS_SETTING = "spark.nightmart.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 250_000

# monotonically_increasing_id stores a row's offset within its partition in the lower 33 bits.
_ROW_OFFSET_MASK = (1 << 33) - 1


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function that can be computed per slice (range partition) and then merged."""

    within: Callable[[WindowSpec], Column]
    """Compute the partial result within one slice."""
    summarize: Callable[[Column], Column]
    """Aggregate a slice into its summary, given the sort key as a struct."""
    across: Callable[[str, WindowSpec], Column]
    """Compute the value carried into a slice from the group's summaries."""
    complete: Callable[[Column, Column], Column]
    """Merge the `within` and `across` results. The latter is null for a single-slice group."""


def running_sum(value: Column) -> SlicedWindowFunction:
    """Return the cumulative sum of a non-null value, including the current row."""
    return SlicedWindowFunction(
        within=lambda window: F.sum(value).over(_cumulative_frame(window, 0)),
        summarize=lambda _: F.sum(value),
        across=lambda summary_col, window: F.sum(summary_col).over(
            _cumulative_frame(window, -1)
        ),
        complete=lambda partial, carry: partial + coalesce(carry, lit(0)),
    )


def row_number() -> SlicedWindowFunction:
    """Return the 1-based row number within the group."""
    return running_sum(lit(1))


def group_sum(value: Column) -> SlicedWindowFunction:
    """Return the sum of a value over the whole group. An overflow affects only that group."""
    return SlicedWindowFunction(
        within=lambda window: try_sum(value).over(
            _cumulative_frame(window, Window.unboundedFollowing)
        ),
        summarize=lambda _: try_sum(value),
        across=lambda summary_col, window: try_sum(summary_col).over(
            _cumulative_frame(window, Window.unboundedFollowing)
        ),
        complete=lambda partial, carry: coalesce(carry, partial),
    )


def previous_row(*columns: str) -> SlicedWindowFunction:
    """Return a struct of the previous row's columns, or null for the first row."""
    return _adjacent_row(struct(*columns), lag, max_by)


def next_row(*columns: str) -> SlicedWindowFunction:
    """Return a struct of the next row's columns, or null for the last row."""
    return _adjacent_row(struct(*columns), lead, min_by)


def max_group_rows(df: DataFrame) -> int:
    """Return the configured maximum number of rows from one group that a task may process."""
    return int(
        df.sparkSession.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS))
    )


def has_skewed_group(df: DataFrame, group_cols: Sequence[str]) -> bool:
    """Return whether any group exceeds `max_group_rows`. Only key hashes are shuffled."""
    group_sizes = df.groupBy(xxhash64(*group_cols)).agg(count("*").alias("_size"))
    return (group_sizes.agg(F.max("_size")).first()[0] or 0) > max_group_rows(df)


def scan(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    *,
    split: bool | None = None,
    **window_funcs: SlicedWindowFunction,
) -> DataFrame:
    """Add one column per window function, evaluated per group in ascending order, nulls first.

    `order_cols` must uniquely identify rows within a group. `split` defaults to
    `has_skewed_group(df, group_cols)`; pass it explicitly when a cheaper DataFrame bounds the
    group sizes, or when several scans share the same groups.
    """
    if split is None:
        split = has_skewed_group(df, group_cols)
    if split:
        return _apply_sliced_window(df, group_cols, order_cols, window_funcs)
    window = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumns(
        {name: func.within(window) for name, func in window_funcs.items()}
    )


def add_global_row_number(df: DataFrame, output_col: str = "position") -> DataFrame:
    """Sort by all columns and add a 1-based row number in one shuffle, keeping partitions ordered.

    The source partition ID breaks ties, so even a large run of duplicate rows is spread across
    partitions. Only one count per partition is collected to the driver.
    """
    sorted_df = checkpoint_partitions(
        df.withColumn("_origin", spark_partition_id())
        .orderBy(*df.columns, "_origin")
        .select(
            *df.columns,
            spark_partition_id().alias("_slice"),
            monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK).alias("_place"),
        )
    )
    partition_sizes = dict(sorted_df.groupBy("_slice").count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    offset_sql = f"array({', '.join(f'{offset}L' for offset in offsets)})[_slice]"
    return sorted_df.select(
        expr(f"{offset_sql} + _place").alias(output_col), *df.columns
    )


def _apply_sliced_window(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    window_funcs: dict[str, SlicedWindowFunction],
) -> DataFrame:
    # Range bounds are sampled, so checkpoint to ensure both reads see the same partitioning.
    sliced_df = checkpoint_partitions(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_slice", spark_partition_id()
        )
    )
    slice_keys = [*group_cols, "_slice"]
    sort_key = struct(*order_cols)
    summaries = sliced_df.groupBy(*slice_keys).agg(
        *(
            func.summarize(sort_key).alias(f"_summary_{name}")
            for name, func in window_funcs.items()
        )
    )
    group_window = Window.partitionBy(*group_cols)
    carry_df = summaries.select(
        *slice_keys,
        count("*").over(group_window).alias("_slices"),
        *(
            func.across(f"_summary_{name}", group_window.orderBy("_slice")).alias(
                f"_carried_{name}"
            )
            for name, func in window_funcs.items()
        ),
    )
    # Only a slice's first and last groups can span slices, so at most two rows per partition
    # are broadcast.
    multi_slice_groups = broadcast(carry_df.filter("_slices > 1"))
    slice_window = Window.partitionBy(*slice_keys).orderBy(*order_cols)
    return join_on(sliced_df, multi_slice_groups, slice_keys).select(
        *(name for name in df.columns if name not in window_funcs),
        *(
            func.complete(func.within(slice_window), col(f"_carried_{name}")).alias(
                name
            )
            for name, func in window_funcs.items()
        ),
    )


def _adjacent_row(
    row: Column, offset_func: Callable, boundary_agg: Callable
) -> SlicedWindowFunction:
    return SlicedWindowFunction(
        within=lambda window: offset_func(row).over(window),
        summarize=lambda sort_key: boundary_agg(row, sort_key),
        across=lambda summary_col, window: offset_func(summary_col).over(window),
        complete=coalesce,
    )


def _cumulative_frame(window: WindowSpec, end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end)

"""Row numbers, running aggregates and lag/lead values over groups of any size.

A standard window processes each group in one task, and an unpartitioned window does the same with
the whole table. These operators instead split the ordered rows into similarly sized range
partitions, process each independently, and carry a small summary across partition boundaries.

Sort order is ascending with nulls first. Negate a numeric key to sort descending, or use
:func:`nulls_last` to change the null ordering.
"""

import math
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
    greatest,
    last,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from starloom.operators.skew import HOT_KEY_MIN_ROWS, find_hot_keys, join_lookup
from starloom.runtime import checkpoint, create_literal_df

SortKeys = Sequence[Column | str]

# Number of rows that one task can group and sort in memory.
_ROWS_PER_RANGE = 500_000


def nulls_last(*columns: str) -> list[Column]:
    """Return ascending sort keys that order nulls last in each column."""
    return [key for name in columns for key in (col(name).isNull(), col(name))]


def range_partition_with_salt(rows: DataFrame, order_by: SortKeys) -> DataFrame:
    """Range partition the rows, salting with the source partition id to split equal sort keys."""
    salted = rows.withColumn("_origin", spark_partition_id())
    return salted.repartitionByRange(*order_by, "_origin").drop("_origin")


def range_partition_by_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Range partition the rows without splitting any key. Intended for keys with few rows each.

    Grouping by the key and then writing in key order needs no further shuffle. The input is counted
    and sampled first, so it should be cheap to read.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartitionByRange(
        max(cores, math.ceil(rows.count() / _ROWS_PER_RANGE)), *key
    )


def sort_by_range(rows: DataFrame, order_by: SortKeys) -> DataFrame:
    """Sort globally, distributing large runs of equal sort keys across tasks."""
    return range_partition_with_salt(rows, order_by).sortWithinPartitions(*order_by)


def number_rows(
    rows: DataFrame, order_by: SortKeys, name: str = "row_num"
) -> DataFrame:
    """Number all rows from 1 using a single shuffle. The result is globally sorted."""
    id_cols = {"_slice": spark_partition_id(), name: monotonically_increasing_id()}
    sorted_df = checkpoint(sort_by_range(rows, order_by).withColumns(id_cols))
    stats = sorted(sorted_df.groupBy("_slice").agg(F.min(name), count("*")).collect())
    starts = accumulate((size for _, _, size in stats), initial=1)
    offsets = [
        (partition, start - min_id)
        for (partition, min_id, _), start in zip(stats, starts)
    ]
    offsets_df = create_literal_df(
        rows.sparkSession, offsets, "_slice int, _shift long"
    )
    with_offsets = sorted_df.join(broadcast(offsets_df), "_slice")
    return with_offsets.select(*rows.columns, (col(name) + col("_shift")).alias(name))


@dataclass(frozen=True)
class RunningAggregate:
    """A window function that can be computed per partition and merged across a group.

    ``over`` evaluates it within a partition, and again over the summaries of the group's other
    partitions. ``summarise`` aggregates a partition, given the value and its sort position.
    ``combine`` merges the local result with the value carried from other partitions.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def sum_before(value: Column) -> RunningAggregate:
    """Sum over the preceding rows in the group, returning 0 if there are none."""
    return RunningAggregate(
        value,
        over=lambda column, window: F.sum(column).over(_preceding_frame(window)),
        summarise=lambda column, _: F.sum(column),
        combine=lambda local, carry: coalesce(local + carry, local, carry, lit(0)),
    )


def max_before(value: Column) -> RunningAggregate:
    """Take the maximum over the preceding rows in the group."""
    return RunningAggregate(
        value,
        over=lambda column, window: F.max(column).over(_preceding_frame(window)),
        summarise=lambda column, _: F.max(column),
        combine=greatest,
    )


def last_before(value: Column) -> RunningAggregate:
    """Take the last non-null value from the preceding rows in the group."""
    return RunningAggregate(
        value,
        over=lambda column, window: last(column, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        summarise=lambda column, position: max_by(
            column, when(column.isNotNull(), position)
        ),
        combine=coalesce,
    )


def next_row(*columns: str) -> RunningAggregate:
    """Take the given columns from the next row in the group, as a struct."""
    return RunningAggregate(
        struct(*columns),
        over=lambda column, window: lead(column).over(window),
        summarise=min_by,
        combine=coalesce,
    )


def scan(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: SortKeys,
    min_hot_rows: int = HOT_KEY_MIN_ROWS,
    **aggs: RunningAggregate,
) -> DataFrame:
    """Add running aggregates over ordered groups. With no ``group_by``, the table is one group.

    Only groups with roughly ``min_hot_rows`` rows or more are range partitioned. The rest use one
    shuffle and a standard window.
    """
    if not group_by:
        return scan_by_range(rows, group_by, order_by, **aggs)
    df = checkpoint(rows)
    group_hash = xxhash64(*group_by)
    hot_keys = find_hot_keys(
        df.select(group_hash.alias("group")), "group", min_hot_rows
    )
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    exprs = {
        name: agg.combine(agg.over(agg.value, window), lit(None))
        for name, agg in aggs.items()
    }
    if not hot_keys:
        return df.withColumns(exprs)
    hot_result = scan_by_range(
        df.where(group_hash.isin(hot_keys)), group_by, order_by, **aggs
    )
    return (
        df.where(~group_hash.isin(hot_keys)).withColumns(exprs).unionByName(hot_result)
    )


def scan_by_range(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: SortKeys,
    **aggs: RunningAggregate,
) -> DataFrame:
    """Like :func:`scan`, but range partition every group. Use when all groups may be large."""
    group_cols = list(group_by) or ["_all"]
    helper_cols = {"_slice": spark_partition_id(), "_all": lit(True)}
    df = checkpoint(
        range_partition_with_salt(rows, [*group_by, *order_by]).withColumns(helper_cols)
    )
    window = Window.partitionBy(*group_cols, "_slice").orderBy(*order_by)
    partials = df.withColumns(
        {name: agg.over(agg.value, window) for name, agg in aggs.items()}
    )
    if df.rdd.getNumPartitions() > 1:
        carries = _compute_partition_carries(df, group_cols, order_by, aggs)
        partials = join_lookup(partials, broadcast(carries), [*group_cols, "_slice"])
    else:
        partials = partials.withColumns(
            {f"_carried_{name}": lit(None) for name in aggs}
        )
    combined = (
        agg.combine(col(name), col(f"_carried_{name}")).alias(name)
        for name, agg in aggs.items()
    )
    return partials.select(*rows.columns, *combined)


def _compute_partition_carries(
    df: DataFrame,
    group_cols: list[str],
    order_by: SortKeys,
    aggs: dict[str, RunningAggregate],
) -> DataFrame:
    """Compute the values to carry into each partition for groups that span several partitions.

    Such a group is always the first in some partition, so there are at most two rows per partition.
    """
    first_groups = (
        df.groupBy("_slice")
        .agg(F.min(struct(*group_cols)).alias("head"))
        .select("head.*")
    )
    position = struct(*order_by)
    summaries = (
        join_lookup(df, broadcast(first_groups), group_cols, "left_semi")
        .groupBy(*group_cols, "_slice")
        .agg(
            *(
                agg.summarise(agg.value, position).alias(name)
                for name, agg in aggs.items()
            )
        )
    )
    window = Window.partitionBy(*group_cols).orderBy("_slice")
    carries = (
        agg.over(col(name), window).alias(f"_carried_{name}")
        for name, agg in aggs.items()
    )
    return summaries.select(*group_cols, "_slice", *carries)


def compute_value_ranks(
    rows: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    weight_col: str | None = None,
) -> DataFrame:
    """Count the rows equal to (``rows_equal``) and below (``rows_below``) each value in a group.

    Rows are weighted by ``weight_col``, which must hold positive integers, or by 1 if omitted.
    """
    frequency = F.sum(weight_col) if weight_col else count("*")
    counts = rows.groupBy(*group_by, value_col).agg(frequency.alias("rows_equal"))
    return scan(counts, group_by, [value_col], rows_below=sum_before(col("rows_equal")))


def lower_median(
    rows: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    weight_col: str | None = None,
) -> DataFrame:
    """Return each group's ``median``, at position ceil(``group_size`` / 2), ignoring nulls."""
    ranks = compute_value_ranks(
        rows.dropna(subset=[value_col]), group_by, value_col, weight_col
    )
    group_sizes = ranks.groupBy(*group_by).agg(F.sum("rows_equal").alias("group_size"))
    rows_below = col("rows_below")
    rows_equal = col("rows_equal")
    size = col("group_size")
    return (
        join_lookup(ranks, group_sizes, group_by, "inner")
        .where((2 * rows_below < size) & (size <= 2 * (rows_below + rows_equal)))
        .select(*group_by, col(value_col).alias("median"), "group_size")
    )

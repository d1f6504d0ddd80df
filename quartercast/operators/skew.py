"""Skew-aware window functions and joins.

Spark evaluates each window partition in one task. That works for a typical series, but replayed rows, null
keys or a high-volume sender can put a large part of a table into a single group. ``apply_per_group`` detects
these hot groups first. Normal groups then use one shuffle and native Spark windows. Hot groups are
range-partitioned into slices that run in parallel, and only a one-row summary per slice is combined across
the group. ``skew_aware_join`` applies the same split to joins. Both paths return the same rows; the split only
affects how the work is distributed.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartercast.functions.columns import add_ignoring_nulls, quoted
from quartercast.operators.partitioning import (
    repartition_by_keys,
    compute_partition_count,
    get_max_rows_per_task,
)
from quartercast.session import get_shuffle_partitions
from quartercast.sources.scratch import materialize

# A group is hot if its row count exceeds this setting. If unset, it must exceed both the average rows per
# task and MIN_HOT_GROUP_ROWS, below which skew handling is not worth the overhead.
HOT_GROUP_SETTING = "spark.quartercast.hotGroupRows"
MIN_HOT_GROUP_ROWS = 100_000

MAX_LISTED_GROUPS = 10_000
MAX_BROADCAST_ROWS = 10_000

# Group sizes are estimated from a sample in which a group at the threshold has about this many rows.
_SAMPLE_HITS_AT_THRESHOLD = 100


@dataclass(frozen=True)
class WindowColumns:
    """Window columns to add, partitioned by ``keys`` (nulls group together) and sorted by ``order`` (nulls first).

    Each mapping goes from an output column name to an expression: ``running`` is a cumulative sum through the
    current row, ``overall`` is an aggregate over the whole group, and ``previous`` and ``following`` are lag
    and lead values. Without an ``order``, only ``overall`` columns can be added.
    """

    keys: Sequence[str]
    order: Sequence[str] = ()
    running: Mapping[str, Column] = field(default_factory=dict)
    overall: Mapping[str, Column] = field(default_factory=dict)
    previous: Mapping[str, Column] = field(default_factory=dict)
    following: Mapping[str, Column] = field(default_factory=dict)


AddColumns = Callable[[DataFrame, WindowColumns], DataFrame]


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint if a bounded count shows ``lookup`` is small; otherwise let Spark pick the join strategy."""
    is_small = lookup.limit(MAX_BROADCAST_ROWS + 1).count() <= MAX_BROADCAST_ROWS
    return F.broadcast(lookup) if is_small else lookup


def split_hot_groups(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into normal and hot groups; the second result is None if no group is hot.

    Triggers one Spark job over the key columns. With more than ``MAX_LISTED_GROUPS`` hot groups, all rows are hot.
    """
    normal_df, hot_df, _ = split_hot_groups_with_count(rows, keys)
    return normal_df, hot_df


def split_hot_groups_with_count(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None, int]:
    """Split like ``split_hot_groups`` and also return the total row count estimated by the same job."""
    hot_hashes, row_count = _find_hot_groups(rows, keys, MAX_LISTED_GROUPS + 1)
    if not hot_hashes:
        return rows, None, row_count
    is_hot = (
        F.xxhash64(*keys).isin(hot_hashes)
        if len(hot_hashes) <= MAX_LISTED_GROUPS
        else F.lit(True)
    )
    return rows.filter(~is_hot), rows.filter(is_hot), row_count


def skew_aware_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join ``rows`` to a lookup table of any size that has at most one row per key.

    Hot keys avoid a shuffle by broadcasting their lookup rows, of which there are at most ``MAX_LISTED_GROUPS``.
    Adaptive query execution alone is not enough: it cannot split a join whose other side is an aggregate, and it
    measures skew in compressed bytes, which underestimates highly compressible duplicate rows.
    """
    join_keys = list(keys)
    hot_hashes, _ = _find_hot_groups(rows, keys, MAX_LISTED_GROUPS)
    if not hot_hashes:
        return rows.join(lookup, join_keys, how)
    is_hot = F.xxhash64(*keys).isin(hot_hashes)
    hot_df = rows.filter(is_hot).join(
        F.broadcast(lookup.filter(is_hot)), join_keys, how
    )
    return rows.filter(~is_hot).join(lookup, join_keys, how).unionByName(hot_df)


def apply_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, AddColumns], DataFrame],
    lookup: DataFrame | None = None,
) -> DataFrame:
    """Apply ``transform`` to normal and hot groups separately, passing it the window implementation for each.

    For normal groups, all windows and aggregates whose keys include ``keys`` share one shuffle. So does
    the inner join with ``lookup``, which has at most one row per group and supplies columns ``transform`` needs.
    """
    normal_df, hot_df, row_count = split_hot_groups_with_count(rows, keys)
    normal_df = repartition_by_keys(normal_df, keys, row_count)
    if lookup is not None:
        normal_df = normal_df.join(lookup.hint("shuffle_hash"), list(keys))
    result_df = transform(normal_df, plain_window)
    if hot_df is None:
        return result_df
    if lookup is not None:
        hot_df = skew_aware_join(hot_df, lookup, keys)
    return result_df.unionByName(transform(hot_df, sliced_window))


def with_window_columns(rows: DataFrame, wanted: WindowColumns) -> DataFrame:
    """Add the columns of a single window, handling skew with ``apply_per_group``."""
    return apply_per_group(
        rows, wanted.keys, lambda df, add_columns: add_columns(df, wanted)
    )


def plain_window(rows: DataFrame, wanted: WindowColumns) -> DataFrame:
    """Add the ``wanted`` columns using native Spark windows, which process each group in one task."""
    window = Window.partitionBy(*wanted.keys).orderBy(list(wanted.order))
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return rows.withColumns(
        {
            name: F.sum(column).over(running_window)
            for name, column in wanted.running.items()
        }
        | {
            name: aggregate.over(full_window)
            for name, aggregate in wanted.overall.items()
        }
        | {name: F.lag(column).over(window) for name, column in wanted.previous.items()}
        | {
            name: F.lead(column).over(window)
            for name, column in wanted.following.items()
        }
    )


def sliced_window(rows: DataFrame, wanted: WindowColumns) -> DataFrame:
    """Add the ``wanted`` columns, distributing each group across multiple tasks."""
    if not wanted.order:
        keyed_df = rows.withColumn("_group", F.struct(*wanted.keys))
        return skew_aware_join(
            keyed_df, _aggregate_groups(keyed_df, wanted), ["_group"]
        ).drop("_group")
    row_count = rows.count()
    sliced_df = _assign_range_slices(rows, wanted, row_count)
    window = Window.partitionBy("_slice", "_group").orderBy(*wanted.order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    slice_context = F.col("_outside")

    new_columns = {name: slice_context[name] for name in wanted.overall}
    for name, amount in wanted.running.items():
        new_columns[name] = add_ignoring_nulls(
            slice_context[name], F.sum(amount).over(running_window)
        )
    for offset_fn, columns in ((F.lag, wanted.previous), (F.lead, wanted.following)):
        is_boundary = offset_fn("_slice").over(window).isNull()
        for name, column in columns.items():
            new_columns[name] = F.when(is_boundary, slice_context[name]).otherwise(
                offset_fn(column).over(window)
            )

    # Duplicates compress so well that, without this hint, Spark would underestimate the hot rows and broadcast them.
    context_df = _compute_slice_context(sliced_df, wanted).hint("shuffle_hash")
    return (
        repartition_by_keys(sliced_df, ["_slice", "_group"], row_count)
        .join(context_df, ["_slice", "_group"])
        .select(
            *map(quoted, rows.columns),
            *(column.alias(name) for name, column in new_columns.items()),
        )
    )


def _find_hot_groups(
    rows: DataFrame, keys: Sequence[str], max_groups: int
) -> tuple[list[int], int]:
    """Return the key hashes of up to ``max_groups`` hot groups, largest first, and the estimated total row count."""
    override = rows.sparkSession.conf.get(HOT_GROUP_SETTING, None)
    threshold = int(override or MIN_HOT_GROUP_ROWS)
    fraction = min(1.0, _SAMPLE_HITS_AT_THRESHOLD / threshold)
    sample_df = (
        rows.select(*keys)
        .sample(fraction, seed=0)
        .select(F.xxhash64(*keys).alias("group"))
    )
    sizes_df = (
        sample_df.rollup("group")
        .count()
        .filter(F.isnull("group") | (F.col("count") > threshold * fraction))
    )
    top_groups = dict(sizes_df.orderBy(F.desc("count"), "group").take(max_groups + 1))
    sample_size = top_groups.pop(None, 0)
    mean_load = min(
        sample_size / get_shuffle_partitions(rows.sparkSession),
        get_max_rows_per_task(rows.sparkSession) * fraction,
    )
    return [
        group for group, size in top_groups.items() if override or size > mean_load
    ], round(sample_size / fraction)


def _aggregate_groups(keyed_df: DataFrame, wanted: WindowColumns) -> DataFrame:
    return keyed_df.groupBy("_group").agg(
        *(aggregate.alias(name) for name, aggregate in wanted.overall.items())
    )


def _assign_range_slices(
    rows: DataFrame, wanted: WindowColumns, row_count: int
) -> DataFrame:
    """Range-partition ``rows`` into slices of roughly equal size, numbered in sort order.

    A row ID lets a boundary fall between tied rows; sorting first keeps the IDs deterministic across task retries.
    Spark picks the boundaries by sampling, so the result is materialized before it is read twice.
    """
    sort_order = [*wanted.keys, *wanted.order]
    sliced_df = (
        rows.sortWithinPartitions(F.xxhash64(*map(quoted, rows.columns)), *sort_order)
        .withColumn("_row", F.monotonically_increasing_id())
        .repartitionByRange(
            compute_partition_count(rows.sparkSession, row_count), *sort_order, "_row"
        )
        .withColumn("_slice", F.spark_partition_id())
        .drop("_row")
    )
    return materialize(sliced_df).withColumn("_group", F.struct(*wanted.keys))


def _compute_slice_context(sliced_df: DataFrame, wanted: WindowColumns) -> DataFrame:
    """Return one row per group and slice with preceding slices' sums, boundary lag/lead values and group aggregates."""
    window = Window.partitionBy("_group").orderBy("_slice")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    sort_key = F.struct(*wanted.order)
    exprs = (
        {
            name: F.sum(F.sum(column)).over(preceding_window)
            for name, column in wanted.running.items()
        }
        | {
            name: F.lag(F.max_by(column, sort_key)).over(window)
            for name, column in wanted.previous.items()
        }
        | {
            name: F.lead(F.min_by(column, sort_key)).over(window)
            for name, column in wanted.following.items()
        }
    )
    context_df = sliced_df.groupBy("_group", "_slice").agg(
        F.count("*"), *(c.alias(n) for n, c in exprs.items())
    )
    if wanted.overall:
        context_df = context_df.join(_aggregate_groups(sliced_df, wanted), "_group")
    return context_df.select(
        "_slice", "_group", F.struct(*exprs, *wanted.overall).alias("_outside")
    )

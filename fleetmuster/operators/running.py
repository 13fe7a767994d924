"""Skew-resistant ranks and running aggregates within groups.

A window function sorts each group in one task, which fails when a group holds a third of the table. This module
range-partitions large groups into slices by sort key, applies the window to each slice, and combines the result with
the aggregate of the preceding slices. The rows are still shuffled only once.

Slices depend only on row values, so task retries are deterministic. The input is read three times (boundaries, slice
totals, result); materialize it first if it is expensive to compute.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from fleetmuster.session import get_shuffle_parallelism

BOUNDARIES_PER_TASK = 16
# Caps both broadcasts regardless of data size: this many boundaries, and at most twice as many slices.
MAX_BOUNDARIES = 1 << 16


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column,
    totals: Mapping[str, Column],
    descending: bool = False,
) -> DataFrame:
    """Add a cumulative sum per group for each entry of `totals`, including the current row.

    `order_by` must be unique within a group; use a struct to order by several columns.
    """
    sliced = _assign_range_slices(df, keys, order_by)
    return _running_aggregate(
        sliced, keys, totals, F.sum, lambda a, b: coalesce(a + b, a, b), descending
    )


def running_max(
    df: DataFrame, keys: Sequence[str], order_by: Column, values: Mapping[str, Column]
) -> DataFrame:
    """Add a running maximum per group for each entry of `values`, including the current row."""
    return _running_aggregate(
        _assign_range_slices(df, keys, order_by),
        keys,
        values,
        F.max,
        greatest,
        descending=False,
    )


def rank_within(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column,
    output_col: str,
    descending: bool = False,
) -> DataFrame:
    """Add `output_col` with the 1-based row number within each group."""
    return running_totals(df, keys, order_by, {output_col: lit(1)}, descending)


def _assign_range_slices(
    df: DataFrame, keys: Sequence[str], order_by: Column
) -> DataFrame:
    """Add `_slice`, which is non-decreasing in `_order`, and `_is_cut`, which is false for single-slice groups.

    Boundaries are sampled uniformly from the whole table, so a group's slice count is proportional to its size.
    """
    num_boundaries = (
        min(
            BOUNDARIES_PER_TASK * get_shuffle_parallelism(df.sparkSession),
            MAX_BOUNDARIES,
        )
        - 1
    )
    df = df.withColumns({"_group": xxhash64(*keys), "_order": order_by})
    row_hash = xxhash64("_group", "_order")
    boundaries = (
        df.groupBy(pmod(row_hash, lit(num_boundaries)))
        .agg(F.min(struct(row_hash, "_group", "_order")).alias("drawn"))
        .groupBy("drawn._group")
        .agg(sort_array(collect_list("drawn._order")).alias("_cuts"))
        .filter(size("_cuts") > 1)
    )
    sliced = df.join(broadcast(boundaries), "_group", "left").withColumn(
        "_slice", lit(0)
    )
    # Binary search for the number of boundaries at or below the row's sort key. Unrolling keeps it in the join's
    # generated code, which reads the boundaries in place; a higher-order function would copy them into every row.
    for bit in reversed(range(num_boundaries.bit_length())):
        candidate = f"_slice + {1 << bit}"
        sliced = sliced.withColumn(
            "_slice",
            expr(f"IF(get(_cuts, {candidate} - 1) <= _order, {candidate}, _slice)"),
        )
    sliced = sliced.withColumn("_is_cut", col("_cuts").isNotNull()).drop("_cuts")
    # The optimizer traces a join key back through projections, which would triple the expression at every search
    # step. The explode acts as an optimization barrier.
    return sliced.withColumn("_slice", explode(array("_slice")))


def _running_aggregate(
    sliced: DataFrame,
    keys: Sequence[str],
    values: Mapping[str, Column],
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
    descending: bool,
) -> DataFrame:
    direction = desc if descending else asc
    prefix_window = (
        Window.partitionBy(*keys)
        .orderBy(direction("_slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_window = (
        Window.partitionBy("_group", "_slice", *keys)
        .orderBy(direction("_order"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    slice_id = struct(*keys, "_slice")
    prefix_aggregates = (
        sliced.filter("_is_cut")
        .groupBy(*keys, "_slice")
        .agg(*[aggregate(value).alias(name) for name, value in values.items()])
        .select(
            slice_id.alias("_slice_id"),
            struct(
                *[
                    aggregate(col(name)).over(prefix_window).alias(name)
                    for name in values
                ]
            ).alias("_carried"),
        )
    )
    return (
        sliced.withColumns(
            {
                name: aggregate(value).over(slice_window)
                for name, value in values.items()
            }
        )
        .join(broadcast(prefix_aggregates), slice_id == col("_slice_id"), "left")
        .withColumns(
            {name: combine(col("_carried")[name], col(name)) for name in values}
        )
        .drop("_group", "_order", "_slice", "_is_cut", "_slice_id", "_carried")
    )

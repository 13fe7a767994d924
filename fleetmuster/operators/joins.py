"""Skew-resistant joins for data in which a few keys account for most of the rows.

Adaptive query execution (AQE) cannot split a skewed full outer join, nor a join whose other side was just aggregated
on the same key. These joins count rows per key first and salt the hot keys; all other keys are joined unsalted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sqrt,
    struct,
    when,
    xxhash64,
)

from fleetmuster.operators.running import running_max
from fleetmuster.session import fits_broadcast, get_shuffle_parallelism

ROWS_PER_SALT = 2_000
# Salt buckets are hash-partitioned, so several are needed per task to balance the load.
SALTS_PER_TASK = 4
# Caps the broadcast list of hot keys. Any key past the cap has under 1/10,000 of the rows and is joined unsalted.
MAX_SALTED_KEYS = 10_000


def _max_salts(df: DataFrame) -> int:
    return SALTS_PER_TASK * get_shuffle_parallelism(df.sparkSession)


def _salt_count(row_count: Column, rows_per_salt: int, max_salts: Column) -> Column:
    """Return the number of salt buckets for `row_count` rows, between 1 and `max_salts`."""
    return greatest(least(ceil(row_count / rows_per_salt), max_salts), lit(1)).cast(
        "int"
    )


def _find_hot_keys(
    counts: DataFrame, keys: Sequence[str], weight: Column, threshold: int
) -> DataFrame:
    return (
        counts.filter(weight > threshold)
        .orderBy(weight.desc(), *keys)
        .limit(MAX_SALTED_KEYS)
    )


def _assign_salt(df: DataFrame, keys: Sequence[str], salt_count_col: str) -> Column:
    """Return each row's salt, hashed from its content so that task retries are deterministic.

    Rows with a null join key never match, so they are spread over the maximum number of buckets.
    """
    has_null_key = expr(" OR ".join(f"`{key}` IS NULL" for key in keys))
    num_salts = when(has_null_key, _max_salts(df)).otherwise(col(salt_count_col))
    return when(num_salts > 1, pmod(F.hash(*df.columns), num_salts)).otherwise(0)


def _explode_salts(salt_count_col: str) -> Column:
    """Replicate each row once per salt value of its key."""
    return expr(f"explode(sequence(0, coalesce({salt_count_col}, 1) - 1))")


def force_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that neither side is broadcast. Use it for tables that grow with the input.

    Spark estimates a table's size as a fraction of its compressed files and ignores exploded rows, so a table that
    appears to be under the broadcast threshold can take hundreds of megabytes on the driver.
    """
    return df.hint("merge")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    counts: DataFrame | None = None,
    rows_per_salt: int = ROWS_PER_SALT,
    may_broadcast: bool = True,
) -> DataFrame:
    """Left- or inner-join `df` to `lookup_df`, which must have at most one row per join key `on`.

    A lookup table small enough to broadcast is joined directly. Otherwise hot keys are salted by row content and their
    lookup rows are replicated to every bucket. Finding the hot keys takes a pass over `df`, unless `counts` has one row
    per key with its `count`, including keys missing from `lookup_df`. Wrong counts affect balance, never the result.
    If `may_broadcast` is false, `force_shuffle_join` is applied regardless of the lookup table's estimated size.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"A lookup is a left or inner join, not {how}.")
    keys = [on] if isinstance(on, str) else list(on)
    if may_broadcast and fits_broadcast(lookup_df):
        return df.join(lookup_df, keys, how)
    if counts is None:
        counts = df.groupBy(*keys).count()
    count = col("count")
    num_salts = _salt_count(count, rows_per_salt, lit(_max_salts(df)))
    hot_keys = broadcast(
        _find_hot_keys(counts, keys, count, rows_per_salt).select(
            *keys, num_salts.alias("_salts")
        )
    )
    salted = (
        df.join(hot_keys, keys, "left")
        .withColumn("_salt", _assign_salt(df, keys, "_salts"))
        .drop("_salts")
    )
    replicated = (
        lookup_df.join(hot_keys, keys, "left")
        .withColumn("_salt", _explode_salts("_salts"))
        .drop("_salts")
    )
    return salted.join(
        replicated if may_broadcast else force_shuffle_join(replicated),
        [*keys, "_salt"],
        how,
    ).drop("_salt")


def salted_outer_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    names: tuple[str, str] = ("left", "right"),
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Perform a many-to-many full outer join: m and n rows with the same key give m * n rows. Null keys never match.

    Returns the join keys and each side's other columns as a struct named by `names`, null where that side is missing.
    Hot keys are salted on a 2D grid: each left record is assigned to one grid row and each right record to one grid
    column, so every pair is produced in exactly one cell, and the cells are distributed across tasks.
    """
    num_partitions = get_shuffle_parallelism(left.sparkSession)
    salted_keys = [*keys, "_lines_salt", "_columns_salt"]
    grids = broadcast(_build_salt_grids(left, right, keys, rows_per_salt))

    def salt_side(
        df: DataFrame, name: str, salt_axis: str, replicate_axis: str
    ) -> DataFrame:
        salted = df.join(grids, list(keys), "left").select(
            *keys,
            struct(*[column for column in df.columns if column not in keys]).alias(
                name
            ),
            col("_pairs").alias(f"_{name}_pairs"),
            _assign_salt(df, keys, salt_axis).alias(f"{salt_axis}_salt"),
            _explode_salts(replicate_axis).alias(f"{replicate_axis}_salt"),
        )
        # AQE would coalesce these partitions by input size, which is a poor predictor of the join's output size.
        return salted.repartition(num_partitions, *salted_keys)

    left_name, right_name = names
    joined = salt_side(left, left_name, "_lines", "_columns").join(
        salt_side(right, right_name, "_columns", "_lines"), salted_keys, "full"
    )
    # Drop replicas that are unmatched in their own cell if their key has matches in other cells.
    is_matched = col(left_name).isNotNull() & col(right_name).isNotNull()
    key_has_matches = coalesce(
        f"_{left_name}_pairs", f"_{right_name}_pairs", lit(False)
    )
    return joined.filter(is_matched | ~key_has_matches).select(*keys, *names)


def _build_salt_grids(
    left: DataFrame, right: DataFrame, keys: Sequence[str], rows_per_salt: int
) -> DataFrame:
    """Return each hot key with its salt grid size (`_lines` by `_columns`) and whether both sides have it (`_pairs`)."""
    tagged_keys = left.select(*keys, lit(True).alias("_left")).union(
        right.select(*keys, lit(False))
    )
    counts = (
        tagged_keys.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(
            count_if("_left").alias("_left_rows"),
            count_if(~col("_left")).alias("_right_rows"),
        )
    )
    left_rows = col("_left_rows")
    right_rows = col("_right_rows")
    output_rows = greatest(
        left_rows.cast("double") * right_rows, left_rows + right_rows
    )
    num_cells = _salt_count(output_rows, rows_per_salt, lit(_max_salts(left)))
    # Roughly square cells minimize row replication.
    num_grid_rows = _salt_count(
        sqrt(num_cells * left_rows / greatest(right_rows, lit(1))), 1, num_cells
    )
    return _find_hot_keys(counts, keys, output_rows, rows_per_salt).select(
        *keys,
        num_grid_rows.alias("_lines"),
        ceil(num_cells / num_grid_rows).cast("int").alias("_columns"),
        ((left_rows > 0) & (right_rows > 0)).alias("_pairs"),
    )


def as_of_join(
    events: DataFrame, changes: DataFrame, key: str, at: str, since: str, name: str
) -> DataFrame:
    """Join each event to its key's latest change with `since` <= `at`, added as the struct column `name`.

    A null `since` is treated as the earliest time. Ties are broken by the change's other columns, taking the greatest.
    Both inputs are unioned into one timeline per key, so an event never matches more than one change.
    """
    change = struct(
        since, *[column for column in changes.columns if column not in (key, since)]
    )
    event = struct(*[column for column in events.columns if column != key])
    timeline = changes.filter(col(key).isNotNull()).select(
        key, col(since).alias("_at"), change.alias("_change")
    )
    timeline = timeline.unionByName(
        events.select(key, col(at).alias("_at"), event.alias("_event")),
        allowMissingColumns=True,
    )
    order_by = struct("_at", col("_event").isNotNull(), xxhash64("_event", "_change"))
    return (
        running_max(timeline, [key], order_by, {name: col("_change")})
        .filter(col("_event").isNotNull())
        .select(key, "_event.*", name)
    )

"""Change tracking for an SCD type 1 dimension: field-level diffs, a per-run change ledger, and SCD type 2 history.

Windows are partitioned by natural key, which has at most one row per run, so they are not affected by key skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    element_at,
    explode,
    first,
    inline,
    lag,
    last,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from fleetmuster.functions.times import date_array_literal
from fleetmuster.operators.upsert import DimensionLayout


def _attributes_struct(layout: DimensionLayout) -> Column:
    return struct(*layout.attributes)


def get_field_changes(
    dimension: DataFrame, batch: DataFrame, layout: DimensionLayout
) -> DataFrame:
    """Return one row per stored value that upserting `batch` would set, change or erase, with both values as text."""
    old, new = col("old"), col("new")
    matched = dimension.select(
        layout.surrogate_key,
        layout.natural_key,
        _attributes_struct(layout).alias("old"),
    ).join(
        batch.select(layout.natural_key, _attributes_struct(layout).alias("new")),
        layout.natural_key,
    )
    fields = [
        struct(
            lit(name).alias("column_name"),
            old[name].cast("string").alias("old_value"),
            new[name].cast("string").alias("new_value"),
        )
        for name in layout.attributes
    ]
    kind = (
        when(col("old_value").isNull(), "set")
        .when(col("new_value").isNull(), "erased")
        .otherwise("changed")
    )
    return (
        matched.filter(old != new)
        .select(layout.surrogate_key, layout.natural_key, inline(array(*fields)))
        .filter(~col("old_value").eqNullSafe(col("new_value")))
        .select(
            layout.surrogate_key,
            "column_name",
            layout.natural_key,
            "old_value",
            "new_value",
        )
        .withColumn("change_kind", kind)
    )


def build_ledger_entries(
    dimension: DataFrame,
    batches: DataFrame,
    run_dates: Sequence[date],
    layout: DimensionLayout,
) -> DataFrame:
    """Return one ledger entry per run for each key in that run's batch or already in the dimension.

    `batches` contains the key, attributes, `run_date` and a `quarantined` flag. `run_dates` lists all runs in order,
    including those with an empty batch. `change_kind` is quarantined, absent, inserted, changed or unchanged.
    """
    key = layout.natural_key
    dates = date_array_literal(run_dates)
    old = col("old")
    new = col("new")
    run_no = col("run_no")
    incoming = batches.select(
        key,
        array_position(dates, col("run_date")).cast("int"),
        when(~col("quarantined"), _attributes_struct(layout)),
    )
    window = Window.partitionBy(key).orderBy("run_no")
    events = (
        dimension.select(
            key, lit(0).alias("run_no"), _attributes_struct(layout).alias("new")
        )
        .union(incoming)
        .withColumns(
            {
                "old": last("new", ignorenulls=True).over(
                    window.rowsBetween(Window.unboundedPreceding, -1)
                ),
                "next_run_no": lead("run_no", default=len(run_dates) + 1).over(window),
            }
        )
    )
    # Once a key is in the dimension, mark it absent for every run between this batch and the next one containing it.
    last_entry_no = when(
        coalesce(new, old).isNotNull(), col("next_run_no") - 1
    ).otherwise(run_no)
    kind = (
        when(col("entry_no") > run_no, "absent")
        .when(new.isNull(), "quarantined")
        .when(old.isNull(), "inserted")
        .when(old != new, "changed")
        .otherwise("unchanged")
    )
    changed_field_count = sum(
        (~old[name].eqNullSafe(new[name])).cast("int") for name in layout.attributes
    )
    return (
        events.withColumn("entry_no", explode(sequence(run_no, last_entry_no)))
        .filter(col("entry_no") > 0)
        .select(
            element_at(dates, col("entry_no")).alias("run_date"),
            key,
            kind.alias("change_kind"),
            when(kind == "changed", changed_field_count)
            .otherwise(0)
            .alias("changed_fields"),
        )
    )


def initialize_history(dimension: DataFrame, layout: DimensionLayout) -> DataFrame:
    """Create a history with each `dimension` row as version 1 of its key and a null (unknown) `valid_from`."""
    null_date = lit(None).cast("date")
    return dimension.select(
        layout.natural_key,
        lit(1).alias("version_no"),
        *layout.attributes,
        null_date.alias("valid_from"),
        null_date.alias("valid_to"),
    )


def extend_history(
    history: DataFrame, batches: DataFrame, layout: DimensionLayout
) -> DataFrame:
    """Apply later accepted `batches` to `history`, opening a new version on each `run_date` a key's attributes change.

    `valid_to` is exclusive, and null for the current version. Already closed versions are not shuffled.
    """
    key = layout.natural_key
    is_open = col("valid_to").isNull()
    states = (
        history.filter(is_open)
        .select(
            key, "valid_from", _attributes_struct(layout).alias("values"), "version_no"
        )
        .union(batches.select(key, "run_date", _attributes_struct(layout), lit(None)))
    )
    window = Window.partitionBy(key).orderBy("valid_from")
    first_version_no = coalesce(first("version_no").over(window), lit(1))
    versions = (
        states.withColumn("previous", lag("values").over(window))
        .filter(~col("values").eqNullSafe(col("previous")))
        .select(
            key,
            (first_version_no + row_number().over(window) - 1).alias("version_no"),
            "values.*",
            "valid_from",
            lead("valid_from").over(window).alias("valid_to"),
        )
    )
    return history.filter(~is_open).unionByName(versions)

"""Queries that update the device dimension or preview the effect of an update."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fleetmuster.mappings import DEVICE_LAYOUT
from fleetmuster.model import BATCH_FIELDS
from fleetmuster.operators.changes import get_field_changes
from fleetmuster.operators.constraints import list_violations
from fleetmuster.operators.upsert import preview_upsert
from fleetmuster.plans.history import append_to_ledger, update_history
from fleetmuster.plans.reconcile import attempt_strictly, backfill_last_seen, reconcile
from fleetmuster.plans.replay import nightly_runs, replay, roll_back
from fleetmuster.queries.trial import (
    RESTORE_DATE,
    RUN_TIME,
    create_empty_warehouse,
    create_seeded_warehouse,
)
from fleetmuster.reports import audits
from fleetmuster.reports.golden import (
    filter_valid_records,
    golden_record,
    filter_suspect_rows,
)
from fleetmuster.sources.dataset import Dataset
from fleetmuster.sources.scratch import ScratchSpace


def dim_initial_load(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Create the warehouse tables and load the empty dimension from both feeds."""
    return reconcile(
        create_empty_warehouse(spark).create(),
        Dataset(spark, data_dir).exports(),
        run_time,
    ).dimension


def reconcile_devices(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Deduplicate and merge both feeds, upsert the result and return the updated dimension."""
    dataset = Dataset(spark, data_dir)
    return reconcile(
        create_seeded_warehouse(dataset), dataset.exports(), run_time
    ).dimension


def reconcile_all_or_nothing(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the outcomes of two strict runs, which abort on any invalid row.

    The first uses the full batch. The second is timestamped an hour later and excludes the invalid records.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = create_seeded_warehouse(dataset)
    with ScratchSpace(spark, "batch") as scratch:
        batch_df = scratch.keep(golden_record(dataset.exports()))
        first_attempt_df = attempt_strictly(warehouse, batch_df, run_time)
        retry_df = attempt_strictly(
            warehouse, filter_valid_records(batch_df), run_time + timedelta(hours=1)
        )
    return first_attempt_df.select(lit(1).alias("attempt"), "*").union(
        retry_df.select(lit(2), "*")
    )


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List golden record values that violate the dimension's not-null and length constraints."""
    suspect_rows = filter_suspect_rows(Dataset(spark, data_dir).exports())
    return list_violations(golden_record(suspect_rows), "serial_number", BATCH_FIELDS)


def attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dimension values that a run would set, change or erase."""
    dataset = Dataset(spark, data_dir)
    return get_field_changes(
        dataset.table("device_dim"),
        filter_valid_records(golden_record(dataset.exports())),
        DEVICE_LAYOUT,
    )


def retained_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the existing devices that a run would not update, with the reason for each."""
    dataset = Dataset(spark, data_dir)
    return audits.retained_devices(
        dataset.table("device_dim"), golden_record(dataset.exports())
    )


def baseline_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fleet's management state distribution before and after a simulated run."""
    dataset = Dataset(spark, data_dir)
    dimension_df = dataset.table("device_dim")
    batch_df = filter_valid_records(golden_record(dataset.exports()))
    return audits.baseline_drift(
        dimension_df, preview_upsert(dimension_df, batch_df, DEVICE_LAYOUT)
    )


def replay_nightly_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all nightly exports and return the updated dimension."""
    dataset = Dataset(spark, data_dir)
    return replay(create_seeded_warehouse(dataset), dataset.exports())


def rollback_dimension(
    spark: SparkSession, data_dir: str, restore_date: date = RESTORE_DATE
) -> DataFrame:
    """Replay all nightly exports, then roll the dimension back to `restore_date`."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_seeded_warehouse(dataset)
    replay(warehouse, dataset.exports())
    return roll_back(warehouse, restore_date)


def change_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record each nightly run's effect on each device in the append-only ledger and return the entries."""
    dataset = Dataset(spark, data_dir)
    return append_to_ledger(
        create_empty_warehouse(spark).ledger,
        dataset.table("device_dim"),
        nightly_runs(dataset.exports()),
    )


def device_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the SCD Type 2 history table of device versions and their validity dates."""
    dataset = Dataset(spark, data_dir)
    return update_history(
        create_empty_warehouse(spark).history,
        dataset.table("device_dim"),
        nightly_runs(dataset.exports()),
    )


def last_seen_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the dimension's last-seen timestamps from feed activity and return them."""
    dataset = Dataset(spark, data_dir)
    return backfill_last_seen(create_seeded_warehouse(dataset), dataset.exports())

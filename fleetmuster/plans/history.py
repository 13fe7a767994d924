"""Change tracking for data that the upsert overwrites: a ledger of each run's changes and a device version history.

Both tables store their last run date as a high-water mark and accept only later runs, so reruns are idempotent. They
serve as an audit trail: rolling back the dimension does not rewrite them.
"""

from __future__ import annotations

from datetime import date, datetime
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fleetmuster.mappings import DEVICE_LAYOUT
from fleetmuster.model import BATCH_FIELDS
from fleetmuster.operators.changes import (
    extend_history,
    initialize_history,
    build_ledger_entries,
)
from fleetmuster.operators.constraints import has_violations
from fleetmuster.plans.reconcile import Runs, inputs_of, lineage, run_times
from fleetmuster.plans.warehouse import Warehouse
from fleetmuster.reports.golden import filter_valid_records
from fleetmuster.sources.table import Table


def _get_high_water_mark(table: Table) -> date:
    return date.fromisoformat(table.noted("through", date.min.isoformat()))


def _with_run_date(runs: Runs) -> DataFrame:
    return runs.rows.withColumn("run_date", col(DEVICE_LAYOUT.stamp).cast("date"))


def _get_last_run_date(runs: Runs) -> str:
    return max(runs.times, default=datetime.min).date().isoformat()


def append_to_ledger(ledger: Table, base_snapshot: DataFrame, runs: Runs) -> DataFrame:
    """Append the changes that `runs` make to the dimension's `base_snapshot`, and return the ledger.

    Existing entries are never modified.
    """
    high_water_mark = _get_high_water_mark(ledger)
    if runs.between(after=high_water_mark).times or ledger.current() is None:
        batches = _with_run_date(runs).withColumn(
            "quarantined", has_violations(BATCH_FIELDS)
        )
        entries = build_ledger_entries(
            base_snapshot,
            batches,
            [run_time.date() for run_time in runs.times],
            DEVICE_LAYOUT,
        )
        ledger.put(
            _get_last_run_date(runs),
            entries.filter(col("run_date") > high_water_mark.isoformat()),
            through=_get_last_run_date(runs),
        )
    return ledger.read()


def update_history(history: Table, base_snapshot: DataFrame, runs: Runs) -> DataFrame:
    """Apply new `runs` to the history and return it. A new history starts from the dimension's `base_snapshot`."""
    current_version = history.current()
    new_runs = runs.between(after=_get_high_water_mark(history))
    if current_version and not new_runs.times:
        return history.read(current_version)
    history_df = (
        history.read(current_version)
        if current_version
        else initialize_history(base_snapshot, DEVICE_LAYOUT)
    )
    return history.replace(
        extend_history(
            history_df, filter_valid_records(_with_run_date(new_runs)), DEVICE_LAYOUT
        ),
        through=_get_last_run_date(new_runs),
    )


def record_changes(warehouse: Warehouse) -> None:
    """Bring the ledger and the history up to date with the dimension by replaying its stored batches."""
    high_water_mark = min(
        _get_high_water_mark(warehouse.ledger), _get_high_water_mark(warehouse.history)
    )
    versions_desc = (version for version in lineage(warehouse) if run_times(version))
    pending_versions = list(
        takewhile(
            lambda version: run_times(version)[-1].date() > high_water_mark,
            versions_desc,
        )
    )
    for version in reversed(pending_versions):
        base_snapshot, runs = inputs_of(warehouse, version)
        append_to_ledger(warehouse.ledger, base_snapshot, runs)
        update_history(warehouse.history, base_snapshot, runs)

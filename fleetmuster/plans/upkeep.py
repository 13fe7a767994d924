"""Jobs that maintain the auxiliary tables: activity facts, nightly summaries and the keyless-row quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fleetmuster.plans.warehouse import Warehouse
from fleetmuster.reports.activity import activity_facts
from fleetmuster.reports.estimates import nightly_summaries
from fleetmuster.reports.feed_quality import control_totals, keyless_rows
from fleetmuster.sources.exports import ExportCalendar, Exports


def load_facts(warehouse: Warehouse, logs: DataFrame) -> DataFrame:
    """Append new events from `logs` to the fact table with their dimension keys, and return the full table."""
    current_version = warehouse.facts.current()
    facts = activity_facts(logs, warehouse.dimension.read())
    if current_version:
        # Log IDs mostly increase over time, so Parquet predicate pushdown skips nearly all earlier loads.
        recent_facts = warehouse.facts.read(current_version).filter(
            col("log_id") >= logs.agg(F.min("log_id")).scalar()
        )
        facts = facts.join(recent_facts, "log_id", "left_anti")
    warehouse.facts.put(
        f"load-{current_version.number if current_version else 0}", facts
    )
    return warehouse.facts.read()


def store_nightly_summaries(warehouse: Warehouse, exports: Exports) -> DataFrame:
    """Write a summary for each export date in `exports`, and return all stored summaries."""
    warehouse.summaries.replace_periods(
        nightly_summaries(exports), "export_date", ExportCalendar.of(exports).nights
    )
    return warehouse.summaries.read()


def quarantine_keyless_rows(warehouse: Warehouse, exports: Exports) -> DataFrame:
    """Quarantine rows without a key, which reconciliation silently drops, and return the control totals."""
    warehouse.keyless.replace_periods(
        keyless_rows(exports), "export_date", ExportCalendar.of(exports).nights
    )
    return control_totals(exports)

"""Fleet reports by department.

Assignments are maintained manually, so they may contain missing values, duplicates, ties and unknown IDs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, struct, when

from fleetmuster.functions.text import is_blank
from fleetmuster.operators.graphs import find_ancestors
from fleetmuster.operators.joins import as_of_join, lookup_join
from fleetmuster.reports.activity import deduplicate_events
from fleetmuster.reports.dashboard import measures, reporting_view, tallies


def _aggregate_by_department(dimension: DataFrame, assignments: DataFrame) -> DataFrame:
    """Aggregate dashboard counts by each device's most recently assigned department, breaking ties by highest ID."""
    latest = (
        assignments.dropna(subset=["device_key", "department_id"])
        .groupBy("device_key")
        .agg(
            F.max(struct("assigned_at", "department_id"))["department_id"].alias(
                "department_id"
            )
        )
    )
    return (
        reporting_view(dimension)
        .join(latest, "device_key", "left")
        .groupBy("department_id")
        .agg(*tallies())
    )


def department_kpis(
    dimension: DataFrame, assignments: DataFrame, departments: DataFrame
) -> DataFrame:
    """Compute dashboard counts and rates per department. Devices never assigned are grouped under a null ID."""
    return (
        _aggregate_by_department(dimension, assignments)
        .join(departments, "department_id", "left")
        .select("department_id", "department_name", *measures())
        .drop("last_sync_display")
    )


def department_rollup(
    dimension: DataFrame, assignments: DataFrame, departments: DataFrame
) -> DataFrame:
    """Count the devices assigned directly to each department and those in its entire subtree.

    Devices are pre-aggregated per department, so only the aggregates are rolled up the hierarchy.
    """
    is_self = col("department_id") == col("ancestor")
    return (
        find_ancestors(departments, "department_id", "parent_department_id")
        .join(_aggregate_by_department(dimension, assignments), "department_id", "left")
        .groupBy("ancestor")
        .agg(
            count("*").alias("branch_departments"),
            F.sum(when(is_self, col("devices"))).alias("own_devices"),
            F.sum("devices").alias("branch_devices"),
            F.sum("compliant").alias("branch_compliant"),
        )
        .fillna(0)
        .withColumnRenamed("ancestor", "department_id")
    )


def department_daily_activity(
    logs: DataFrame, dimension: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Count daily events and failures for known devices, grouped by their department as of the event time."""
    devices = dimension.select("device_key", "serial_number")
    valid_assignments = lookup_join(
        assignments.dropna().distinct(), devices, "device_key", "inner"
    )
    # Give every stored device an initial row with no department, so only unknown devices miss in the as-of join.
    assignment_history = valid_assignments.unionByName(
        devices, allowMissingColumns=True
    ).drop("device_key")
    events = deduplicate_events(
        logs.filter(col("logged_at").isNotNull() & ~is_blank("serial_number")),
        "logged_at",
        (col("outcome") == "failure").alias("failed"),
    )
    return (
        as_of_join(
            events,
            assignment_history,
            "serial_number",
            at="logged_at",
            since="assigned_at",
            name="holder",
        )
        .filter(col("holder").isNotNull())
        .groupBy(
            "holder.department_id", col("logged_at").cast("date").alias("log_date")
        )
        .agg(
            count("*").alias("event_count"),
            count_if("failed").alias("failure_count"),
            count_distinct("serial_number").alias("active_devices"),
        )
    )

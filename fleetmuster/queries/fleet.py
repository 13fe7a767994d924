"""Dashboard, audit, ownership and department queries on the device dimension."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetmuster.queries.trial import AUDIT_TIME
from fleetmuster.reports import audits, dashboard, departments, ownership
from fleetmuster.sources.csv_export import CsvExport
from fleetmuster.sources.dataset import Dataset
from fleetmuster.sources.scratch import new_folder_path


def _load_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).table("device_dim")


def reporting_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard view of the dimension and register it as the SQL view `device_reporting`."""
    return dashboard.publish_view(_load_dimension(spark, data_dir))


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fleet size, modern management rate, compliance rate, unassigned device count and last sync time."""
    return dashboard.executive_kpis(
        dashboard.reporting_view(_load_dimension(spark, data_dir))
    )


def kpi_by_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five executive KPIs over a cube of management state, OS family and manufacturer."""
    return dashboard.kpi_by_slice(
        dashboard.reporting_view(_load_dimension(spark, data_dir))
    )


def compliance_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the devices that are not compliant, with the reason for each."""
    return dashboard.compliance_exceptions(_load_dimension(spark, data_dir))


def fleet_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of co-managed, legacy-only and cloud-only devices."""
    return audits.fleet_distribution(_load_dimension(spark, data_dir))


def integrity_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing serial numbers, hostnames and owners in the dimension."""
    return audits.integrity_gaps(_load_dimension(spark, data_dir))


def dimension_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run pass/fail data quality checks on the dimension's keys, serial numbers, hostnames and flags."""
    return audits.dimension_health(_load_dimension(spark, data_dir))


def stale_devices(
    spark: SparkSession, data_dir: str, audit_time: datetime = AUDIT_TIME
) -> DataFrame:
    """Find devices last reconciled more than seven days before `audit_time`."""
    return audits.stale_devices(_load_dimension(spark, data_dir), audit_time)


def hostname_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices with different serial numbers that share a short hostname."""
    return audits.hostname_collisions(_load_dimension(spark, data_dir))


def os_build_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many builds each device is behind the latest build in its OS family."""
    return audits.os_build_lag(_load_dimension(spark, data_dir))


def devices_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count devices per user, matching users across email addresses and domain accounts."""
    return ownership.devices_per_user(_load_dimension(spark, data_dir))


def ghost_device_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an owner for each unassigned device based on its logon events."""
    return ownership.ghost_device_owners(
        *Dataset(spark, data_dir).tables("device_dim", "device_logs")
    )


def department_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard KPIs for the devices currently assigned to each department."""
    tables = Dataset(spark, data_dir).tables(
        "device_dim", "department_assignments", "departments"
    )
    return departments.department_kpis(*tables)


def department_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up device and compliance counts through the department hierarchy."""
    tables = Dataset(spark, data_dir).tables(
        "device_dim", "department_assignments", "departments"
    )
    return departments.department_rollup(*tables)


def department_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily log activity by each device's department as of the event time."""
    tables = Dataset(spark, data_dir).tables(
        "device_logs", "device_dim", "department_assignments"
    )
    return departments.department_daily_activity(*tables)


def export_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dimension to CSV, sorted by serial number, and read the files back."""
    return CsvExport(spark, new_folder_path(spark, "export")).export(
        _load_dimension(spark, data_dir), ["serial_number"]
    )

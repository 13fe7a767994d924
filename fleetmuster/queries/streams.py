"""Queries that run a streaming job over all available input and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetmuster.queries.trial import create_empty_warehouse
from fleetmuster.sources.dataset import Dataset
from fleetmuster.streaming import feeds, logs, refresh


def stream_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the dimension from the stream of landed files."""
    return refresh.catch_up(
        create_empty_warehouse(spark), Dataset(spark, data_dir).stream("raw_files")
    )


def stream_flat_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the dimension from undated files that supersede each other in arrival order."""
    return refresh.catch_up_by_arrival(
        create_empty_warehouse(spark), Dataset(spark, data_dir).stream("raw_files")
    )


def stream_golden_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the golden records from both feeds' streams."""
    table = create_empty_warehouse(spark).golden_records
    feeds.maintain_golden_records(
        Dataset(spark, data_dir).export_streams(), table
    ).awaitTermination()
    return feeds.golden_records(table).read()


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running counts of total, blank-serial and late-arriving rows per export."""
    table = create_empty_warehouse(spark).report("load_monitor")
    feeds.monitor_loads(
        Dataset(spark, data_dir).export_streams(), table
    ).awaitTermination()
    return table.read()


def stream_log_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct log events per hour and management state."""
    dataset = Dataset(spark, data_dir)
    table = create_empty_warehouse(spark).report("hourly_activity")
    logs.count_hourly_activity(
        dataset.stream("device_logs"), dataset.table("device_dim"), table
    ).awaitTermination()
    return table.read()


def stream_compliance_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts that open on a failed compliance scan and close on the next passing scan."""
    warehouse = create_empty_warehouse(spark)
    events = Dataset(spark, data_dir).stream("device_logs")
    logs.keep_compliance_alerts(
        events, warehouse.alerts, warehouse.scans
    ).awaitTermination()
    return logs.read_current_alerts(warehouse.alerts)

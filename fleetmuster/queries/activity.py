"""Queries on device-reported activity."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetmuster.plans.upkeep import load_facts
from fleetmuster.queries.trial import RUN_TIME, create_seeded_warehouse
from fleetmuster.reports import activity
from fleetmuster.sources.dataset import Dataset


def silent_devices(
    spark: SparkSession, data_dir: str, audit_time: datetime = RUN_TIME
) -> DataFrame:
    """Return devices that still appear in the exports but have been inactive for over a week."""
    return activity.silent_devices(Dataset(spark, data_dir).exports(), audit_time)


def star_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the fact table: one row per log event, with its device's surrogate key."""
    dataset = Dataset(spark, data_dir)
    return load_facts(create_seeded_warehouse(dataset), dataset.table("device_logs"))


def unmanaged_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return devices that appear in the logs but not in any inventory."""
    dataset = Dataset(spark, data_dir)
    return activity.unmanaged_devices(
        dataset.table("device_logs"), dataset.exports(), dataset.table("device_dim")
    )

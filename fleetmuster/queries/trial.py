"""Shared setup for the built-in queries: scratch warehouses for trial runs and fixed reference dates."""

from __future__ import annotations

from datetime import date, datetime
from uuid import uuid4

from pyspark.sql import SparkSession

from fleetmuster.plans.warehouse import Warehouse
from fleetmuster.reports.dashboard import VIEW_NAME
from fleetmuster.sources.database import Database
from fleetmuster.sources.dataset import Dataset
from fleetmuster.sources.scratch import new_folder_path

# Fixed rather than read from the system clock, so query results are reproducible.
RUN_TIME = datetime(2025, 10, 6, 6)
AUDIT_TIME = datetime(2025, 10, 1, 0, 1)
RESTORE_DATE = date(2025, 10, 2)
RISK_AS_OF = date(2025, 10, 1)
TRAINING_CUTOFF = datetime(2025, 10, 13)

DATABASE_SETTING = "spark.fleetmuster.database.url"


def generate_trial_view_name() -> str:
    """Generate a unique view name that does not collide with dashboards or other trial runs."""
    return f"{VIEW_NAME}_{uuid4().hex}"


def get_trial_database(spark: SparkSession, url: str | None) -> Database:
    """Return the database at `url` or the session's `DATABASE_SETTING`, falling back to a new in-process one."""
    url = url or spark.conf.get(DATABASE_SETTING, None)
    return Database(spark, url) if url else Database.in_process(spark)


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in a new scratch directory."""
    return Warehouse(spark, new_folder_path(spark, "warehouse"))


def create_seeded_warehouse(dataset: Dataset) -> Warehouse:
    """Create a warehouse seeded with the dataset's device dimension."""
    warehouse = create_empty_warehouse(dataset.spark)
    warehouse.dimension.adopt(dataset.path("device_dim"))
    return warehouse

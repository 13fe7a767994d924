"""The warehouse tables that the jobs maintain under one root directory."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession
from pyspark.sql.types import DateType, LongType, StructType, TimestampNTZType

from fleetmuster.model import DIMENSION_SCHEMA, FEEDS, Feed, Field, build_schema
from fleetmuster.sources import filesystem
from fleetmuster.sources.table import Table

LOADS_SCHEMA = build_schema(
    (
        Field("site_id", type=LongType()),
        Field("drop_date", type=DateType()),
        Field("feed"),
        Field("load_status"),
        Field("reason"),
        Field("rows_loaded", type=LongType()),
        Field("file_id", type=LongType()),
        Field("landed_at", type=TimestampNTZType()),
        Field("load_no", type=LongType()),
    )
)


def staging_schema(feed: Feed) -> StructType:
    """Return the staging schema: the feed's columns plus lineage columns and the ingestion timestamp."""
    lineage_fields = [
        Field(name, type=LongType())
        for name in ("load_no", "file_id", "record_no", "site_id")
    ]
    return build_schema(
        (*lineage_fields, *feed.fields, Field("ingested_at", type=TimestampNTZType()))
    )


class Warehouse:
    """The tables under `root`. The constructor performs no I/O; tables are created when a job first needs them."""

    def __init__(self, spark: SparkSession, root: str | os.PathLike):
        self.spark = spark
        self.root = os.fspath(root).rstrip("/")
        self.staging = {
            feed.name: self.table(f"staging/{feed.name}", staging_schema(feed))
            for feed in FEEDS
        }
        self.loads = self.table("staging/load_report", LOADS_SCHEMA)
        self.dimension = self.table("dimension", DIMENSION_SCHEMA)
        self.batches = self.table("batches")
        self.quarantine = self.table("quarantine/golden_records")
        self.keyless = self.table("quarantine/keyless_rows")
        self.ledger = self.table("change_ledger")
        self.history = self.table("device_history")
        self.facts = self.table("activity_facts")
        self.summaries = self.table("nightly_summaries")
        self.utf8_copies = self.table("utf8_copies")
        self.golden_records = self.table("golden_records")
        self.units = self.table("unkeyed_units")
        self.scans = self.table("compliance_scans")
        self.alerts = self.table("compliance_alerts")

    def table(self, name: str, schema: StructType | None = None) -> Table:
        """Return the table at the path `name`, relative to the root."""
        return Table(self.spark, f"{self.root}/{name}", schema)

    def report(self, name: str) -> Table:
        """Return the table that stores the report `name`."""
        return self.table(f"reports/{name}")

    def model(self, name: str) -> Table:
        """Return the table that stores the weights of the model `name`."""
        return self.table(f"models/{name}")

    def stored_tables(self) -> list[Table]:
        """List all tables that have been written. Tables are located one or two levels below the root."""
        tables = []
        for name in filesystem.list_folder_names(self.spark, self.root):
            if self.table(name).current():
                tables.append(self.table(name))
            else:
                subfolders = filesystem.list_folder_names(
                    self.spark, f"{self.root}/{name}"
                )
                tables += filter(
                    Table.current,
                    [self.table(f"{name}/{subfolder}") for subfolder in subfolders],
                )
        return tables

    def create(self, reset: bool = False) -> Warehouse:
        """Create the staging and dimension tables if missing. Existing tables are truncated only if `reset` is set."""
        for table in (*self.staging.values(), self.dimension):
            table.create(reset)
        # A staging table version takes effect only once it is recorded in the metadata of `loads`.
        self.loads.create(
            reset,
            staging={
                feed: table.current().number for feed, table in self.staging.items()
            },
        )
        return self

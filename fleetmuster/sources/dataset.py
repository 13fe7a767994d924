"""Input tables with declared schemas, each stored as a `<name>.parquet` file or folder under a common root."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    LongType,
    StructField,
    StructType,
    TimestampNTZType,
)

from fleetmuster.model import DIMENSION_SCHEMA, FEEDS, TEXT, Feed

_ID = LongType()
_DAY = DateType()
_TIME = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def exports_table_name(feed: Feed) -> str:
    """Return the name of the table containing all staged exports for `feed`."""
    return f"{feed.name}_exports"


SCHEMAS = {
    **{
        exports_table_name(feed): _build_schema(
            ingest_seq=_ID,
            export_date=_DAY,
            **{field.name: field.type for field in feed.fields},
            ingested_at=_TIME,
        )
        for feed in FEEDS
    },
    "device_dim": DIMENSION_SCHEMA,
    "raw_files": _build_schema(
        file_id=_ID,
        site_id=_ID,
        drop_date=_DAY,
        file_name=TEXT,
        landed_at=_TIME,
        file_bytes=BinaryType(),
    ),
    "device_logs": _build_schema(
        log_id=_ID,
        serial_number=TEXT,
        logged_at=_TIME,
        received_at=_TIME,
        event_type=TEXT,
        user_email=TEXT,
        outcome=TEXT,
        log_text=TEXT,
    ),
    "departments": _build_schema(
        department_id=_ID, department_name=TEXT, parent_department_id=_ID
    ),
    "department_assignments": _build_schema(
        device_key=_ID, department_id=_ID, assigned_at=_TIME
    ),
    "match_reviews": _build_schema(
        review_id=_ID,
        intune_seq=_ID,
        sccm_seq=_ID,
        queued_at=_TIME,
        same_device=BooleanType(),
    ),
}


@dataclass(frozen=True)
class Dataset:
    """Reader for the input tables under `folder`."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the table `name`."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read the table `name` with its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def tables(self, *names: str) -> list[DataFrame]:
        """Read multiple tables, in the order of `names`."""
        return [self.table(name) for name in names]

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table `name` as a stream that picks up Parquet files as they are added."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # Streaming sources require a folder or a glob. Using a glob also supports single-file tables.
        return reader.parquet(self.path(f"{{{name}}}"))

    def exports(self) -> dict[str, DataFrame]:
        """Return each feed's staged exports, keyed by feed name."""
        return {feed.name: self.table(exports_table_name(feed)) for feed in FEEDS}

    def export_streams(
        self, files_per_batch: int | None = None
    ) -> dict[str, DataFrame]:
        """Return each feed's staged exports as a streaming DataFrame, keyed by feed name."""
        return {
            feed.name: self.stream(exports_table_name(feed), files_per_batch)
            for feed in FEEDS
        }

"""Versioned Parquet tables with atomic commits.

Spark cannot replace a Parquet folder atomically, and overwriting one while reading it destroys the data. Each write
therefore goes to a new folder and is committed by a small numbered manifest listing the table's folders. Readers
always see a consistent snapshot, a failed job leaves the table unchanged, and older versions remain readable because
nothing is deleted. A table supports one writer at a time.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import date
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from fleetmuster.sources import filesystem

FULL_TABLE_LABEL = "all"
_DATA_FOLDER = "data"


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: its data folders by partition label, its schema, and the writer's commit metadata."""

    number: int
    parts: dict[str, str]
    schema: dict[str, Any]
    note: dict[str, Any]


def create_empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so that joins and unions with it are optimized away."""
    return (
        spark.range(1)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


class Table:
    """A versioned table under `path`. If a `schema` is declared, writes are conformed to it by column name."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._declared = schema

    def current(self) -> TableVersion | None:
        """Return the latest committed version, or None if the table has not been created."""

        def is_missing(number: int) -> bool:
            return not filesystem.exists(self.spark, self._version_file(number))

        # Version numbers are contiguous, so exponential search finds the latest in O(log n) existence checks.
        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest_number = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        return self.version(latest_number) if latest_number else None

    def version(self, number: int) -> TableVersion:
        """Load version `number`. Version numbers start at 1."""
        return TableVersion(
            **json.loads(filesystem.read_text(self.spark, self._version_file(number)))
        )

    def noted(self, key: str, default: Any = None) -> Any:
        """Return the value for `key` in the current version's commit metadata, or `default` if there is none."""
        current = self.current()
        return current.note.get(key, default) if current else default

    def folders(self, version: TableVersion | None = None) -> list[str]:
        """Return the data folders of `version`, which defaults to the current version."""
        version = version or self.current()
        return (
            [self._resolve(folder) for folder in version.parts.values()]
            if version
            else []
        )

    def unused_folders(self, keep: int) -> list[str]:
        """List the table's own folders not referenced by its last `keep` versions. Do not call during a write."""
        if keep < 1:
            raise ValueError("The current version must be kept.")
        latest_number = current.number if (current := self.current()) else 0
        retained_versions = [
            self.version(number)
            for number in range(max(latest_number - keep, 0) + 1, latest_number + 1)
        ]
        referenced_folders = {
            folder for version in retained_versions for folder in self.folders(version)
        }
        data_folders = [
            f"{self.path}/{_DATA_FOLDER}/{name}"
            for name in filesystem.list_folder_names(
                self.spark, f"{self.path}/{_DATA_FOLDER}"
            )
        ]
        return [folder for folder in data_folders if folder not in referenced_folders]

    def read(self, version: TableVersion | None = None) -> DataFrame:
        """Read `version`, which defaults to the current version. Later writes do not affect the returned DataFrame."""
        version = version or self.current()
        if version is None and self._declared is None:
            raise FileNotFoundError(f"Nothing has been written to {self.path}.")
        schema = StructType.fromJson(version.schema) if version else self._declared
        if version is None or not version.parts:
            return create_empty_dataframe(self.spark, schema)
        return self._load(self.folders(version), schema)

    def create(self, reset: bool = False, **metadata: Any) -> None:
        """Create an empty table with the declared schema. An existing table is truncated only if `reset` is set."""
        current = self.current()
        if current is None or reset:
            self.publish({}, self._declared, after=current, **metadata)

    def adopt(self, path: str) -> None:
        """Register existing Parquet files as the table's content. They are never copied or modified."""
        self.publish(
            {FULL_TABLE_LABEL: filesystem.qualify_path(self.spark, path)},
            self._declared,
            after=self.current(),
        )

    def replace(self, df: DataFrame, **metadata: Any) -> DataFrame:
        """Overwrite the table with `df` and return the written rows."""
        current = self.current()
        folder, written_df = self.draft(df)
        self.publish(
            {FULL_TABLE_LABEL: folder}, written_df.schema, after=current, **metadata
        )
        return written_df

    def put(self, label: str, df: DataFrame, **metadata: Any) -> DataFrame:
        """Write `df` as partition `label` and return the written rows. Reusing a label overwrites only that partition."""
        current = self.current()
        folder, written_df = self.draft(df)
        self.publish(
            {**(current.parts if current else {}), label: folder},
            written_df.schema,
            after=current,
            **metadata,
        )
        return written_df

    def replace_periods(
        self, df: DataFrame, column: str, periods: Sequence[date]
    ) -> None:
        """Replace the rows whose `column` matches one of the dates or timestamps in `periods` with `df`.

        Partitions are labelled with the range they cover, so new periods are appended and only overlapping partitions
        are rewritten.
        """
        current = self.current()
        iso_periods = [period.isoformat() for period in periods]
        parts = dict(current.parts if current else {})
        bounds = iso_periods or [""]
        for label in list(parts):
            start, end = label.split("/")
            if any(start <= period <= end for period in iso_periods):
                is_retained = ~col(column).isin(
                    [
                        lit(period).cast(df.schema[column].dataType)
                        for period in iso_periods
                    ]
                )
                df = df.unionByName(
                    self._load([self._resolve(parts.pop(label))], df.schema).filter(
                        is_retained
                    )
                )
                bounds = [*bounds, start, end]
        folder, written_df = self.draft(df)
        self.publish(
            {**parts, f"{min(bounds)}/{max(bounds)}": folder},
            written_df.schema,
            after=current,
        )

    def draft(self, df: DataFrame) -> tuple[str, DataFrame]:
        """Stage `df` in a new, uncommitted folder. Returns the folder to `publish` and the written rows."""
        if self._declared is not None:
            df = df.to(self._declared)
        folder = f"{_DATA_FOLDER}/{uuid4().hex}"
        self._save(df, self._resolve(folder))
        return folder, self._load([self._resolve(folder)], df.schema)

    def publish(
        self,
        parts: Mapping[str, str],
        schema: StructType,
        after: TableVersion | None,
        **metadata: Any,
    ) -> TableVersion:
        """Commit `parts` as the version following `after`. Raises `FileExistsError` if another writer committed first."""
        version = TableVersion(
            after.number + 1 if after else 1, dict(parts), schema.jsonValue(), metadata
        )
        filesystem.create_text_atomically(
            self.spark, self._version_file(version.number), json.dumps(asdict(version))
        )
        return version

    def _version_file(self, number: int) -> str:
        return f"{self.path}/_versions/{number:010d}.json"

    def _resolve(self, folder: str) -> str:
        return (
            f"{self.path}/{folder}" if folder.startswith(f"{_DATA_FOLDER}/") else folder
        )

    def _save(self, df: DataFrame, folder: str) -> None:
        df.write.parquet(folder)

    def _load(self, folders: list[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*folders)

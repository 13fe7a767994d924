"""CSV table exports for users and tools that cannot read Parquet."""

from __future__ import annotations

import csv
import io
import os
from collections.abc import Sequence
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetmuster.sources import filesystem
from fleetmuster.sources.scratch import ScratchSpace

# Standard, lossless CSV. By default Spark trims values, escapes with backslashes and drops microseconds.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_FILE_INDEX_DIGITS = 6


class CsvExport:
    """An export stored under `path` as UTF-8 files `export-000000.csv`, `export-000001.csv`, etc., each with a header.

    Each export overwrites the previous one using the same file names, so readers of the folder see only the latest.
    Unlike Spark's overwrite mode, which clears the whole folder, this leaves unrelated files untouched.
    CSV does not distinguish empty strings from nulls; both are read back as null.
    """

    def __init__(self, spark: SparkSession, path: str | os.PathLike):
        self.spark = spark
        self.path = os.fspath(path).rstrip("/")

    def export(
        self, df: DataFrame, order_by: Sequence[str] = (), omit: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the export with `df`, sorted ascending across files in name order, and return it as read back.

        Rows with equal `order_by` values go to one task, so end it with a unique column, and `omit` that if unwanted.
        Files are replaced only after all rows are written. Leftover files from a larger export keep only a header.
        """
        output_df = (df.orderBy(*order_by) if order_by else df).drop(*omit)
        target_paths = (
            f"{self.path}/export-{index:0{_FILE_INDEX_DIGITS}d}.csv"
            for index in count()
        )
        with ScratchSpace(self.spark, "_draft", within=self.path) as staging:
            output_df.write.options(**_CSV_OPTIONS).csv(staging.folder)
            for part_file in filesystem.list_folder_names(self.spark, staging.folder):
                if part_file.endswith(".csv"):
                    filesystem.replace_file_atomically(
                        self.spark, f"{staging.folder}/{part_file}", next(target_paths)
                    )
        header = io.StringIO()
        csv.writer(header, lineterminator="\n").writerow(output_df.columns)
        for stale_path in takewhile(
            lambda path: filesystem.exists(self.spark, path), target_paths
        ):
            filesystem.write_text(self.spark, stale_path, header.getvalue())
        return self.read(output_df.schema)

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the export. All columns are strings unless a `schema` is given."""
        file_glob = f"export-{'[0-9]' * _FILE_INDEX_DIGITS}.csv"
        return self.spark.read.options(
            **_CSV_OPTIONS, multiLine=True, pathGlobFilter=file_glob
        ).csv(self.path, schema)

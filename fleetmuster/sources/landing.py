"""Read the landing zone, where sites deliver files nightly, as a DataFrame with one row per file.

A landing zone is either a table that stores each file's content in `file_bytes`, or a folder laid out as
`<root>/<site_id>/<drop_date>/<file_name>`. Files outside this layout, such as those in a single site's flat folder,
default to site 0 and the date on which they are read.

Executors list and read folders through Arrow file systems, because Spark's built-in file sources skip empty files
and names like `_copy.csv`, and cannot read a byte range of a binary file.
"""

from __future__ import annotations

import hashlib
import io
import os
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, nullcontext
from datetime import date
from functools import cache
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    length,
    lit,
    regexp_extract,
    sha2,
    sort_array,
    struct,
    substring_index,
    unix_millis,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from fleetmuster.model import FEEDS
from fleetmuster.session import get_shuffle_parallelism, create_local_dataframe
from fleetmuster.sources.scratch import ScratchSpace

Landing = DataFrame | str | os.PathLike

FILE_COLUMNS = ("file_id", "site_id", "drop_date", "file_name", "landed_at")
FOLDER_COLUMNS = ("site_id", "drop_date")

# Approximate amount of file content loaded into Python objects at a time.
BLOCK_BYTES = 8 << 20

_DATED_PATH_PATTERN = (
    r"(?s)\A(?:site_id=)?(-?\d+)/(?:drop_date=)?(\d{4}-\d\d-\d\d)/(.+)\z"
)
_SITE_PATH_PATTERN = r"(?s)\A(?:(?:site_id=)?(-?\d{1,18})/)?(.+)\z"


class NothingLandedError(FileNotFoundError):
    """Raised when the landing folder does not exist or contains none of the files a job needs."""


def feed_of_file() -> Column:
    """Return the name of the feed whose export file name exactly matches `file_name`, or null if none does."""
    return coalesce(
        *[when(col("file_name") == feed.file_name, feed.name) for feed in FEEDS]
    )


def is_feed_file() -> Column:
    """Return whether a file is a feed export."""
    return col("file_name").isin([feed.file_name for feed in FEEDS])


def has_extension(extension: str) -> Column:
    """Return whether a file has the given `extension` (case-sensitive) and is not in a nested folder."""
    return col("file_name").endswith(f".{extension}") & ~col("file_name").contains("/")


def list_landed_files(
    spark: SparkSession, landing: Landing, scratch: ScratchSpace | None = None
) -> DataFrame:
    """Return each file's `FILE_COLUMNS` and `size_bytes`, plus either its `file_bytes` or its `location`.

    A folder is listed once, without opening any file, and the listing is materialized in `scratch` so that every step
    of a job sees the same files. The result is itself a valid `Landing`.
    """
    if not isinstance(landing, DataFrame):
        return (scratch or ScratchSpace(spark, "listing")).keep(
            _list_folder(spark, folder_uri(landing))
        )
    if "location" in landing.columns:
        return landing
    return landing.select(
        *FILE_COLUMNS,
        length("file_bytes").cast("long").alias("size_bytes"),
        "file_bytes",
    )


def stream_feed_files(
    spark: SparkSession, root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream feed files from `root`'s site and date folders in arrival order, with the `list_landed_files` schema."""
    reader = spark.readStream.format("binaryFile")
    reader = reader.schema(
        "path string, modificationTime timestamp, length long, content binary"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    file_names = ",".join(feed.file_name for feed in FEEDS)
    listing_df = reader.load(f"{root}/*/*/{{{file_names}}}").select(
        substring_index("path", "/", -3).alias("path"),
        col("length").alias("size_bytes"),
        unix_millis("modificationTime").alias("modified"),
    )
    return _parse_file_listing(listing_df, folder_uri(root))


def with_arrival_date(files_df: DataFrame) -> DataFrame:
    """Derive `drop_date` from `landed_at` for files in undated folders (`<root>/<site_id>/` or the root itself)."""
    if "location" in files_df.columns:
        site_id, file_name = (
            regexp_extract("location.path", _SITE_PATH_PATTERN, group)
            for group in (1, 2)
        )
        files_df = files_df.withColumns(
            {
                "site_id": coalesce(site_id.try_cast("long"), lit(0)),
                "file_name": file_name,
            }
        )
    return files_df.withColumn("drop_date", col("landed_at").cast("date"))


def with_content(files_df: DataFrame) -> DataFrame:
    """Load each file into `file_bytes`, which is null if it is missing or inaccessible. Spark limits each to 2 GB."""
    if "file_bytes" not in files_df.columns:
        files_df = flat_map_files(
            files_df,
            lambda stream: [{"file_bytes": stream and stream.read()}],
            {"file_bytes": pa.binary()},
        )
    return files_df.select(*FILE_COLUMNS, "file_bytes")


def with_digest(files_df: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Compute each file's content hash as `digest`, which is null if the file is missing or inaccessible.

    Files in a folder are hashed block by block across multiple tasks, so they can be of any size.
    """

    def hash_block(stream: BinaryIO | None, block_index: int) -> Iterator[dict]:
        if stream:
            stream.seek(block_index * block_bytes)
        yield {
            "digest": stream and hashlib.sha256(stream.read(block_bytes)).hexdigest()
        }

    if "file_bytes" in files_df.columns:
        return files_df.select(*FILE_COLUMNS, sha2("file_bytes", 256).alias("digest"))
    blocks_df = flat_map_files(
        split_into_blocks(files_df, block_bytes),
        hash_block,
        {"digest": pa.string()},
        "block_no",
    )
    file_digest = sha2(
        array_join(
            sort_array(collect_list(struct("block_no", "digest")))["digest"], ""
        ),
        256,
    )
    return blocks_df.groupBy(*FILE_COLUMNS).agg(
        when(count("digest") == count("*"), file_digest).alias("digest")
    )


def split_into_blocks(files_df: DataFrame, block_bytes: int) -> DataFrame:
    """Explode each file into one row per block of `block_bytes`, indexed by `block_no`. Empty files get one row."""
    return files_df.withColumn(
        "block_no",
        expr(f"explode(sequence(0, greatest(size_bytes - 1, 0) DIV {block_bytes}))"),
    )


def flat_map_files(
    files_df: DataFrame,
    read_fn: Callable[..., Iterable[dict]],
    result_fields: Mapping[str, pa.DataType],
    *arg_columns: str,
) -> DataFrame:
    """Call `read_fn` with each row's open file and `arg_columns`, emitting a row with `result_fields` per result.

    The stream is None if the file is missing or inaccessible. Folder listings are repartitioned first to balance the
    load, which shuffles only file metadata.
    """
    passthrough_schema = files_df.drop("file_bytes").schema
    source_column = "file_bytes" if "file_bytes" in files_df.columns else "location"

    def build_output_batch(
        batch: pa.RecordBatch, row_indices: list[int], results: list[dict]
    ) -> pa.RecordBatch:
        result_arrays = pa.array(results, pa.struct(result_fields)).flatten()
        return pa.record_batch(
            [
                *batch.select(passthrough_schema.names).take(row_indices).columns,
                *result_arrays,
            ],
            [*passthrough_schema.names, *result_fields],
        )

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_file_system = cache(file_system)
        for batch in batches:
            row_indices, results, pending_bytes = [], [], 0
            inputs = zip(
                batch[source_column],
                *[batch[name].to_pylist() for name in ("size_bytes", *arg_columns)],
                strict=True,
            )
            for row_index, (file, size, *arg_values) in enumerate(inputs):
                with _open_file(file.as_py(), get_file_system) as stream:
                    for result in read_fn(stream, *arg_values):
                        row_indices.append(row_index)
                        results.append(result)
                        if (
                            pending_bytes := pending_bytes + (size or 0)
                        ) >= BLOCK_BYTES:
                            yield build_output_batch(batch, row_indices, results)
                            row_indices, results, pending_bytes = [], [], 0
            if row_indices:
                yield build_output_batch(batch, row_indices, results)

    if source_column == "location":
        files_df = files_df.repartition(
            get_shuffle_parallelism(files_df.sparkSession), "file_id", *arg_columns
        )
    return files_df.mapInArrow(
        read_batches,
        StructType([*passthrough_schema, *from_arrow_schema(pa.schema(result_fields))]),
    )


def _open_file(
    file: bytes | dict | None, get_file_system: Callable[[str], fs.FileSystem]
) -> AbstractContextManager:
    """Open a binary stream from a file's bytes or its location."""
    if not isinstance(file, dict):
        return nullcontext() if file is None else io.BytesIO(file)
    try:
        return io.BufferedReader(
            get_file_system(file["root"]).open_input_file(file["path"]),
            buffer_size=1 << 18,
        )
    except (FileNotFoundError, PermissionError):
        # Other errors may be transient, so let them fail the task and trigger a Spark retry.
        return nullcontext()


def _list_folder(spark: SparkSession, root: str) -> DataFrame:
    """List `root` recursively, distributing its top-level entries across tasks."""
    try:
        top_level_paths = [
            (entry.path,)
            for entry in file_system(root).get_file_info(fs.FileSelector(""))
        ]
    except (FileNotFoundError, NotADirectoryError) as error:
        raise NothingLandedError(
            f"The landing folder {root} does not exist."
        ) from error

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root_fs = file_system(root)
        for batch in batches:
            for top_entry in root_fs.get_file_info(batch["path"].to_pylist()):
                selector = fs.FileSelector(
                    top_entry.path, allow_not_found=True, recursive=True
                )
                files = [
                    {
                        "path": entry.path,
                        "size_bytes": entry.size,
                        "modified": entry.mtime_ns // 1_000_000,
                    }
                    for entry in (
                        [top_entry]
                        if top_entry.is_file
                        else root_fs.get_file_info(selector)
                    )
                    if entry.is_file
                ]
                if files:
                    yield pa.RecordBatch.from_pylist(files)

    paths_df = create_local_dataframe(
        spark, "path string", top_level_paths
    ).repartition(min(len(top_level_paths) or 1, get_shuffle_parallelism(spark)))
    return _parse_file_listing(
        paths_df.mapInArrow(list_files, "path string, size_bytes long, modified long"),
        root,
    )


def _parse_file_listing(listing_df: DataFrame, root: str) -> DataFrame:
    """Parse paths under `root` into the `list_landed_files` schema. A file redelivered to its path gets a new ID."""
    site_id, drop_date, file_name = (
        regexp_extract("path", _DATED_PATH_PATTERN, group) for group in (1, 2, 3)
    )
    site_id = site_id.try_cast("long")
    drop_date = drop_date.try_cast("date")
    matches_layout = site_id.isNotNull() & drop_date.isNotNull()
    return listing_df.select(
        xxhash64("path", "modified").alias("file_id"),
        when(matches_layout, site_id).otherwise(0).alias("site_id"),
        when(matches_layout, drop_date).otherwise(date.today()).alias("drop_date"),
        when(matches_layout, file_name).otherwise(col("path")).alias("file_name"),
        expr("TIMESTAMP_NTZ '1970-01-01' + modified * INTERVAL '0.001' SECOND").alias(
            "landed_at"
        ),
        "size_bytes",
        struct(lit(root).alias("root"), "path").alias("location"),
    )


def folder_uri(folder: str | os.PathLike) -> str:
    """Normalize `folder` to a URI or absolute path that `file_system` accepts."""
    folder = os.fspath(folder)
    return (
        re.sub("^s3a://", "s3://", folder).rstrip("/")
        if "://" in folder
        else os.path.abspath(folder)
    )


def file_system(root: str) -> fs.FileSystem:
    """Return an Arrow file system that resolves paths relative to `root`."""
    base_fs, base_path = (
        fs.FileSystem.from_uri(root) if "://" in root else (fs.LocalFileSystem(), root)
    )
    return fs.SubTreeFileSystem(base_path, base_fs)

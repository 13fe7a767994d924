"""Jobs on landed files outside the nightly run: the column dictionary, UTF-8 copies, stocktakes and the extract."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_list,
    concat,
    count,
    explode,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from fleetmuster.model import FEEDS, Feed
from fleetmuster.operators.joins import lookup_join
from fleetmuster.plans.staging import load_staging, staged_rows
from fleetmuster.plans.warehouse import Warehouse
from fleetmuster.reports.landing import inventory, utf8_copies
from fleetmuster.reports.matching import extract_columns, extract_fields, match_records
from fleetmuster.reports.profiling import (
    SAMPLE_RECORDS,
    column_dictionary,
    file_samples,
    unreadable_files,
)
from fleetmuster.reports.stocktake import read_stocktake_entries, stocktake_gaps
from fleetmuster.session import run_concurrently
from fleetmuster.sources.csv_export import CsvExport
from fleetmuster.sources.feed_files import feed_records, per_feed
from fleetmuster.sources.landing import FOLDER_COLUMNS, Landing, list_landed_files
from fleetmuster.sources.scratch import ScratchSpace, new_folder_path


@dataclass(frozen=True)
class ProfileResult:
    """The persisted outputs of `profile_landing`."""

    dictionary: DataFrame
    errors: DataFrame


def profile_landing(
    spark: SparkSession,
    landing: Landing,
    output_dir: str,
    sample_size: int = SAMPLE_RECORDS,
) -> ProfileResult:
    """Export the column dictionary of all landed CSV files and workbooks, and the list of unreadable files.

    Raises `NothingLandedError` if the landing folder is missing or contains no such files.
    """
    files = list_landed_files(spark, landing)
    inventory(spark, files)
    samples = ScratchSpace(spark, "samples").keep(
        file_samples(spark, files, sample_size)
    )
    profile = ProfileResult(column_dictionary(samples), unreadable_files(samples))
    run_concurrently(
        spark,
        lambda: CsvExport(spark, f"{output_dir}/column_dictionary").export(
            profile.dictionary
        ),
        lambda: CsvExport(spark, f"{output_dir}/unreadable_files").export(
            profile.errors
        ),
    )
    return profile


def store_utf8_copies(warehouse: Warehouse, landing: Landing) -> DataFrame:
    """Write a UTF-8 copy of every landed CSV file, as a landing table that other jobs can load from."""
    output_dir = new_folder_path(
        warehouse.spark, "files", within=warehouse.utf8_copies.path
    )
    return warehouse.utf8_copies.replace(
        utf8_copies(warehouse.spark, landing, output_dir)
    )


@dataclass(frozen=True)
class StocktakeResult:
    """The persisted outputs of `check_stocktakes`."""

    gaps: DataFrame
    errors: DataFrame


def check_stocktakes(warehouse: Warehouse, landing: Landing) -> StocktakeResult:
    """Stage the landed exports, reconcile the stocktake lists against them, and write the gaps and unreadable files."""
    with ScratchSpace(warehouse.spark, "stocktake") as scratch:
        files = list_landed_files(warehouse.spark, landing, scratch)
        _, entries = run_concurrently(
            warehouse.spark,
            lambda: load_staging(warehouse, files),
            lambda: scratch.keep(read_stocktake_entries(files, scratch)),
        )
        return StocktakeResult(
            warehouse.report("stocktake_gaps").replace(
                stocktake_gaps(entries, staged_rows(warehouse))
            ),
            warehouse.report("unreadable_lists").replace(unreadable_files(entries)),
        )


@dataclass(frozen=True)
class Extract:
    """The persisted outputs of `export_match_extract`."""

    rows: DataFrame
    skipped_folders: DataFrame
    statistics: DataFrame


def export_match_extract(
    spark: SparkSession,
    landing: Landing,
    output_dir: str,
    missing_keys: str = "separate",
) -> Extract:
    """Match the records of each folder's two feed files, and export the result sorted by folder and serial number.

    Does not require the staging tables or the dimension. A folder is skipped if one of its files is missing, unreadable
    or lacks a required header. The skipped folders and the counts by feed and match status are also exported.
    """
    with ScratchSpace(spark, "flat-match") as scratch:
        files = list_landed_files(spark, landing, scratch)
        records = scratch.keep(_read_extract_records(files), "feed")
        feed_files = scratch.keep(_summarize_feed_files(files, records))
        # Materialize the matches because sorting reads them twice and the statistics read them again.
        matched = scratch.keep(
            _match_complete_folders(records, feed_files, missing_keys)
        )
        sort_cols = [*FOLDER_COLUMNS, "serial_number", "position"]
        skipped = feed_files.filter(col("problem").isNotNull()).drop("records")
        return Extract(
            *run_concurrently(
                spark,
                lambda: CsvExport(spark, f"{output_dir}/extract").export(
                    matched, sort_cols, omit=["position"]
                ),
                lambda: CsvExport(spark, f"{output_dir}/skipped_folders").export(
                    skipped
                ),
                lambda: CsvExport(spark, f"{output_dir}/statistics").export(
                    _compute_extract_statistics(feed_files, matched)
                ),
            )
        )


def _required_columns(feed: Feed) -> list[str]:
    return ["serial_number", *extract_columns(feed).values()]


def _read_extract_records(files: DataFrame) -> DataFrame:
    """Read the feed columns required by the extract. Each must appear exactly once in the file's header."""
    required_headers = per_feed(
        lambda feed: sorted(map(feed.header_of, _required_columns(feed)))
    )
    is_header_valid = (
        sort_array(
            F.filter("header", lambda name: array_contains(required_headers, name))
        )
        == required_headers
    )
    return feed_records(
        files,
        list(
            dict.fromkeys(
                column for feed in FEEDS for column in _required_columns(feed)
            )
        ),
        is_header_valid,
    )


def _summarize_feed_files(files: DataFrame, records: DataFrame) -> DataFrame:
    """Return one row per folder and feed, with the file's record count or the `problem` that makes it unusable."""
    record_counts = records.groupBy(*FOLDER_COLUMNS, "feed", "problem").agg(
        F.max("record_no").alias("records")
    )
    return (
        files.select(
            *FOLDER_COLUMNS, explode(lit([feed.name for feed in FEEDS])).alias("feed")
        )
        .unionByName(record_counts, allowMissingColumns=True)
        .groupBy(*FOLDER_COLUMNS, "feed")
        .agg(
            when(count("records") == 0, "missing")
            .otherwise(F.max("problem"))
            .alias("problem"),
            F.max("records").alias("records"),
        )
    )


def _summarize_folders(feed_files: DataFrame) -> DataFrame:
    """Return each folder's valid `files`, its record `count`, and whether every feed has a valid file (`complete`)."""
    valid_file = when(col("problem").isNull(), struct("feed", "records"))
    return feed_files.groupBy(*FOLDER_COLUMNS).agg(
        collect_list(valid_file).alias("files"),
        F.sum("records").alias("count"),
        (count(valid_file) == len(FEEDS)).alias("complete"),
    )


def _match_complete_folders(
    records: DataFrame, feed_files: DataFrame, missing_keys: str
) -> DataFrame:
    """Build the extract for complete folders. `position` holds each row's record numbers in the source files."""
    folders = _summarize_folders(feed_files).filter("complete")
    data_rows = lookup_join(
        records.filter(col("record_no") > 0),
        folders.select(*FOLDER_COLUMNS),
        FOLDER_COLUMNS,
        "inner",
        counts=folders,
    )
    feed_dfs = {
        feed.name: data_rows.filter(col("feed") == feed.name).select(
            *FOLDER_COLUMNS, "record_no", *_required_columns(feed)
        )
        for feed in FEEDS
    }
    position = array(*[f"{feed.name}.record_no" for feed in FEEDS])
    return match_records(feed_dfs, FOLDER_COLUMNS, missing_keys).select(
        *FOLDER_COLUMNS, *extract_fields(), position.alias("position")
    )


def _compute_extract_statistics(feed_files: DataFrame, matched: DataFrame) -> DataFrame:
    """Count the extract's input records per feed and its output rows per match status."""
    files = _summarize_folders(feed_files).filter("complete").select(inline("files"))
    return (
        files.select(concat("feed", lit(" records")).alias("measure"), "records")
        .union(matched.select("match_status", lit(1)))
        .groupBy("measure")
        .agg(F.sum("records").alias("count"))
    )

"""Data quality, duplicate and trend queries on the staged exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetmuster.plans.database_staging import load_database
from fleetmuster.plans.upkeep import quarantine_keyless_rows, store_nightly_summaries
from fleetmuster.queries.trial import create_empty_warehouse, get_trial_database
from fleetmuster.reports import duplicates, estimates, feed_quality, trends
from fleetmuster.sources.dataset import Dataset


def normalize_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw serial number with its merge key and match key."""
    return feed_quality.normalize_keys(Dataset(spark, data_dir).exports())


def feed_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each export's surviving, duplicate and blank-serial rows, and quarantine the blank-serial rows."""
    return quarantine_keyless_rows(
        create_empty_warehouse(spark), Dataset(spark, data_dir).exports()
    )


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every string column of each export."""
    return feed_quality.column_profile(Dataset(spark, data_dir).exports())


def sanitize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove control characters and extra whitespace from staged serial numbers, device names and owners."""
    return feed_quality.sanitized_records(Dataset(spark, data_dir).exports())


def recency_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the rows of each non-blank serial number by recency to explain which one deduplication keeps."""
    return duplicates.recency_rank(Dataset(spark, data_dir).exports())


def latest_per_serial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each export to one row per serial number."""
    return duplicates.latest_per_serial(Dataset(spark, data_dir).exports())


def latest_by_parsed_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each serial number's latest row by parsed timestamp, flagging where string ordering disagrees."""
    return duplicates.latest_by_parsed_time(Dataset(spark, data_dir).exports())


def late_row_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the nightly results changed by late-arriving rows."""
    return duplicates.late_row_corrections(Dataset(spark, data_dir).exports())


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most duplicated serial numbers in each export."""
    return duplicates.duplicate_keys(Dataset(spark, data_dir).exports())


def shared_serials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find serial numbers reported under multiple device names in the same export."""
    return duplicates.shared_serials(Dataset(spark, data_dir).exports())


def superseded_enrolments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find superseded enrolments that remain in the latest exports alongside the device's current enrolment."""
    return duplicates.superseded_enrolments(Dataset(spark, data_dir).exports())


def migration_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the progress of the migration to cloud management by run date."""
    return trends.migration_trend(Dataset(spark, data_dir).exports())


def management_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count management state transitions between consecutive nightly runs."""
    return trends.management_transitions(Dataset(spark, data_dir).exports())


def export_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, returned and dropped serial numbers per export, and flag exports that appear truncated."""
    return trends.export_churn(Dataset(spark, data_dir).exports())


def noncompliance_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's continuous periods of noncompliance."""
    return trends.noncompliance_spells(Dataset(spark, data_dir).table("intune_exports"))


def approx_fleet_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate nightly, trailing-week and cumulative distinct device counts from stored nightly summaries."""
    return estimates.fleet_size(
        store_nightly_summaries(
            create_empty_warehouse(spark), Dataset(spark, data_dir).exports()
        )
    )


def approx_feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate co-managed device counts for each pair of Intune and SCCM exports from stored nightly summaries."""
    return estimates.feed_overlap(
        store_nightly_summaries(
            create_empty_warehouse(spark), Dataset(spark, data_dir).exports()
        )
    )


def approx_checkin_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of time since last check-in for each export."""
    return estimates.checkin_age(Dataset(spark, data_dir).exports())


def approx_hot_serials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys: serial numbers with a large estimated share of the rows in a feed or the logs."""
    dataset = Dataset(spark, data_dir)
    return estimates.hot_serials(
        {**dataset.exports(), "logs": dataset.table("device_logs")}
    )


def database_staging_load(
    spark: SparkSession, data_dir: str, url: str | None = None
) -> DataFrame:
    """Load the exports sequentially into database staging tables and return the outcome of each attempt.

    The JDBC URL comes from `url` or the session's `spark.fleetmuster.database.url`. If neither is set, a local session
    falls back to an embedded database.
    """
    return load_database(
        get_trial_database(spark, url), Dataset(spark, data_dir).exports()
    )

"""Queries that match records across feeds by serial number or other identifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetmuster.mappings import build_device_mapping
from fleetmuster.reports import audits, golden, identity, matching
from fleetmuster.sources.dataset import Dataset


def golden_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one golden record per serial from each feed's top-ranked row."""
    return golden.golden_record(Dataset(spark, data_dir).exports())


def golden_record_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build golden records, comparing activity values as timestamps instead of strings."""
    return golden.golden_record(
        Dataset(spark, data_dir).exports(), build_device_mapping(compare_as="time")
    )


def staged_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fleet distribution by management state directly from the staged feeds."""
    return audits.fleet_distribution(golden_record(spark, data_dir))


def field_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source rows and feeds for each golden record."""
    return golden.field_lineage(Dataset(spark, data_dir).exports())


def mapping_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each source-to-target mapping rule supplies a value or is overridden."""
    return golden.mapping_coverage(Dataset(spark, data_dir).exports())


def source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hostnames, builds and owners that conflict between the two source systems."""
    return golden.source_conflicts(Dataset(spark, data_dir).exports())


def reconcile_three_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both feeds with logon events using per-field source priority."""
    dataset = Dataset(spark, data_dir)
    return golden.with_logons(dataset.exports(), dataset.table("device_logs"))


def raw_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match records between the two feeds for each export date, without deduplicating."""
    return matching.raw_match(Dataset(spark, data_dir).exports())


def match_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw match rows per status, with and without treating missing serials as equal."""
    return matching.match_status_counts(Dataset(spark, data_dir).exports())


def hostname_fallback_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover blank and placeholder serials by matching on hostname in the other feed."""
    return identity.hostname_fallback_match(Dataset(spark, data_dir).exports())


def near_serial_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of serials from different feeds with an edit distance of one."""
    return identity.near_serial_matches(Dataset(spark, data_dir).exports())


def device_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all records into connected components by shared serials and enrolment, directory and resource IDs."""
    return identity.identity_clusters(Dataset(spark, data_dir).exports())

"""Test the fact, quarantine and summary tables, the estimates derived from them, and database staging."""

from datetime import date

import pytest
from pyspark.sql.functions import col, explode, length, lit

from fleetmuster.model import Field
from fleetmuster.plans.upkeep import (
    quarantine_keyless_rows,
    load_facts,
    store_nightly_summaries,
)
from fleetmuster.queries import activity_sql, feeds_sql
from fleetmuster.queries.trial import create_seeded_warehouse
from fleetmuster.reports import estimates
from fleetmuster.sources.dataset import Dataset
from tests.support import assert_same_rows, exports, run_sql, to_sorted_tuples


def test_load_facts_deduplicates_events_across_overlapping_loads(spark, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    warehouse = create_seeded_warehouse(dataset)
    logs_df = dataset.table("device_logs")
    for batch_df in (
        logs_df.filter("log_id < 600"),
        logs_df.filter("log_id > 300"),
        logs_df,
    ):
        facts_df = load_facts(warehouse, batch_df)
    assert_same_rows(facts_df, run_sql(awkward_dir, activity_sql.STAR_ACTIVITY))


def test_quarantine_keyless_rows_is_idempotent_and_preserves_values(spark, warehouse):
    staged = exports(
        spark,
        [{"serial_number": "  ", "model": " m "}, {"serial_number": "\t"}],
        [{"resource_id": 7}],
    )
    for _ in range(2):
        quarantine_keyless_rows(warehouse, staged)
    assert to_sorted_tuples(
        warehouse.keyless.read(), "feed", "serial_number", "model", "resource_id"
    ) == [
        ("intune", "  ", " m ", None),
        ("sccm", None, None, 7),
    ]


def test_nightly_summaries_update_incrementally_without_old_exports(
    spark, warehouse, awkward_dir
):
    staged = Dataset(spark, awkward_dir).exports()
    for date_filter in (
        "export_date <= '2025-10-01'",
        "export_date > '2025-10-02'",
        "export_date >= '2025-10-01'",
    ):
        summaries_df = store_nightly_summaries(
            warehouse, {feed: df.filter(date_filter) for feed, df in staged.items()}
        )
    assert_same_rows(
        estimates.fleet_size(summaries_df),
        run_sql(awkward_dir, feeds_sql.EXACT_FLEET_SIZE),
    )


def test_large_fleet_estimates_are_accurate_regardless_of_duplicates(spark):
    def build_exports(copies):
        id_ranges = {"intune": (0, 300_000), "sccm": (200_000, 400_000)}
        return {
            feed: spark.range(*id_ranges[feed], numPartitions=copies)
            .select(
                col("id").cast("string").alias("serial_number"),
                explode(lit(list(range(copies)))),
            )
            .select("serial_number", lit(date(2025, 1, 1)).alias("export_date"))
            .unionByName(empty_df, allowMissingColumns=True)
            for feed, empty_df in exports(spark).items()
        }

    baseline_df, duplicated_df = (
        estimates.nightly_summaries(build_exports(copies)) for copies in (1, 3)
    )
    [(union_count, intersection_count)] = to_sorted_tuples(
        estimates.feed_overlap(baseline_df), "either_devices", "common_devices"
    )
    assert (
        abs(union_count - 400_000) < 10_000
        and abs(intersection_count - 100_000) < 10_000
    )
    assert_same_rows(
        estimates.feed_overlap(duplicated_df), estimates.feed_overlap(baseline_df)
    )
    assert to_sorted_tuples(
        estimates.fleet_size(duplicated_df), "keyed_rows", "devices_night"
    ) == [(1_500_000, union_count)]
    assert baseline_df.select(length("intune")).first()[0] < 140_000


FIELDS = [Field("name", width=3)]

"""Approximate metrics from fixed-size sketches, used where an exact result would shuffle every serial."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    explode,
    least,
    lit,
    percentile_approx,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    unix_date,
    when,
)

from fleetmuster.functions.text import is_blank, normalize_merge_key
from fleetmuster.functions.times import seconds_between
from fleetmuster.model import FEEDS, INTUNE, SCCM
from fleetmuster.operators.unify import union_all
from fleetmuster.reports.activity import with_seen_at
from fleetmuster.sources.exports import Exports, records

# A sketch keeps the 2^14 smallest hashes: at most 128 KB, a standard error under 1%, and exact for smaller sets.
SKETCH_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def nightly_summaries(exports: Exports) -> DataFrame:
    """Return one row per export date with its keyed row count and a theta sketch of each feed's serials.

    The sketch is null if the feed has no export on that date. Sketches are unaffected by row order and duplicates,
    and can be unioned and intersected later without rereading the exports.
    """

    def build_sketch(feed: str) -> Column:
        is_feed = col("feed") == feed
        return when(
            F.max(is_feed),
            theta_sketch_agg(when(is_feed, col("serial_number")), SKETCH_BITS),
        )

    return (
        records(exports)
        .groupBy("export_date")
        .agg(
            count("serial_number").alias("keyed_rows"),
            *[build_sketch(feed.name).alias(feed.name) for feed in FEEDS],
        )
    )


def fleet_size(summaries: DataFrame) -> DataFrame:
    """Estimate nightly, rolling 7-day and cumulative distinct device counts from `nightly_summaries`."""
    date_window = Window.orderBy(unix_date("export_date"))

    def estimate_devices_since(start: int) -> Column:
        return theta_sketch_estimate(
            theta_union_agg("night", SKETCH_BITS).over(
                date_window.rangeBetween(start, 0)
            )
        )

    nightly_sketch = coalesce(
        theta_union(INTUNE.name, SCCM.name, SKETCH_BITS), INTUNE.name, SCCM.name
    )
    return summaries.withColumn("night", nightly_sketch).select(
        "export_date",
        "keyed_rows",
        theta_sketch_estimate("night").alias("devices_night"),
        estimate_devices_since(-6).alias("devices_week"),
        estimate_devices_since(Window.unboundedPreceding).alias("devices_to_date"),
    )


def feed_overlap(summaries: DataFrame) -> DataFrame:
    """Estimate device union and intersection sizes for every Intune/SCCM export pair from `nightly_summaries`."""

    def select_sketches(feed: str) -> DataFrame:
        return summaries.filter(col(feed).isNotNull()).select(
            col("export_date").alias(f"{feed}_date"), feed
        )

    intune = select_sketches(INTUNE.name)
    sccm = select_sketches(SCCM.name)
    union_size = theta_sketch_estimate(theta_union(INTUNE.name, SCCM.name, SKETCH_BITS))
    intersection_size = theta_sketch_estimate(
        theta_intersection(INTUNE.name, SCCM.name)
    )
    return (
        intune.withColumn("sccm_dates", sccm.agg(collect_list("sccm_date")).scalar())
        .withColumn("sccm_date", explode("sccm_dates"))
        .join(sccm, "sccm_date")
        .select(
            "intune_date",
            "sccm_date",
            datediff("sccm_date", "intune_date").alias("days_apart"),
            union_size.alias("either_devices"),
            least(intersection_size, union_size).alias("common_devices"),
        )
    )


def checkin_age(exports: Exports) -> DataFrame:
    """Estimate the p50, p90 and p99 of the seconds between a device's last activity and ingestion, per export."""
    percentiles = (50, 90, 99)
    age = seconds_between(col("seen_at"), col("ingested_at"))
    quantiles = percentile_approx(
        age, [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return (
        with_seen_at(records(exports))
        .groupBy("feed", "export_date")
        .agg(
            count("seen_at").alias("aged_rows"),
            *[
                quantiles[index].alias(f"p{percentile}_seconds")
                for index, percentile in enumerate(percentiles)
            ],
        )
        .filter(col("aged_rows") > 0)
    )


def hot_serials(sources: Mapping[str, DataFrame], min_percent: int = 2) -> DataFrame:
    """Find hot keys: serials that account for at least `min_percent` percent of a source's keyed rows.

    The first pass finds candidates using a fixed number of frequent-item counters, with no false negatives. The second
    counts only those candidates. Neither pass shuffles the full set of serials.
    """

    def tag_candidates(name: str, df: DataFrame) -> DataFrame:
        serials = df.filter(~is_blank("serial_number")).select(
            normalize_merge_key("serial_number").alias("serial")
        )
        candidates = serials.freqItems(["serial"], min_percent / 200).scalar()
        candidate_serial = when(
            array_contains(candidates, col("serial")), col("serial")
        )
        return serials.select(
            lit(name).alias("source_name"), candidate_serial.alias("serial_number")
        )

    return (
        union_all(tag_candidates(name, df) for name, df in sources.items())
        .groupBy("source_name", "serial_number")
        .agg(count("*").alias("estimated_rows"))
        .withColumn(
            "source_rows",
            F.sum("estimated_rows").over(Window.partitionBy("source_name")),
        )
        .filter(
            col("serial_number").isNotNull()
            & (col("estimated_rows") * 100 >= col("source_rows") * min_percent)
        )
    )

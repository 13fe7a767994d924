"""Device activity reports based on feed activity timestamps and agent log events."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    struct,
    when,
)

from fleetmuster.functions.labels import DASHBOARD_STATE
from fleetmuster.functions.text import is_blank, normalize_merge_key, normalize_user_key
from fleetmuster.functions.times import (
    activity_time,
    truncate_to_hour,
    calendar_days_between,
    timestamp_ntz_literal,
)
from fleetmuster.model import OVERDUE_DAYS
from fleetmuster.operators.joins import lookup_join
from fleetmuster.operators.running import running_totals
from fleetmuster.session import fits_broadcast
from fleetmuster.sources.exports import ExportCalendar, Exports, keyed_records
from fleetmuster.sources.scratch import ScratchSpace

UNKNOWN_DEVICE = "Unknown Device"


def with_seen_at(df: DataFrame) -> DataFrame:
    """Add `seen_at` to staged records: the activity time, or null if it is unparseable or later than ingestion."""
    parsed = df.withColumn("seen_at", activity_time("activity_text"))
    return parsed.withColumn(
        "seen_at", when(col("seen_at") <= col("ingested_at"), col("seen_at"))
    )


def _max_for_feed(feed: str, column: str) -> Column:
    return F.max(when(col("feed") == feed, col(column))).alias(feed)


def silent_devices(
    exports: Exports, audit_time: datetime, days: int = OVERDUE_DAYS
) -> DataFrame:
    """Find devices in a feed's latest export that were last active more than `days` ago, or never.

    Every run updates their `modified_date`, so the stale device audit does not detect them.
    """
    calendar = ExportCalendar.of(exports)
    flags = [
        when(col(feed) == calendar.staged_on(feed), 1).otherwise(0).alias(f"in_{feed}")
        for feed in exports
    ]
    days_inactive = calendar_days_between(
        col("last_activity"), timestamp_ntz_literal(audit_time)
    )
    return (
        with_seen_at(keyed_records(exports))
        .groupBy("serial_number")
        .agg(
            *[_max_for_feed(feed, "export_date") for feed in exports],
            F.max("seen_at").alias("last_activity"),
        )
        .select(
            "serial_number", *flags, "last_activity", days_inactive.alias("days_silent")
        )
        .filter(sum(col(f"in_{feed}") for feed in exports) > 0)
        .filter(col("days_silent").isNull() | (col("days_silent") > days))
    )


def with_last_seen(dimension: DataFrame, exports: Exports) -> DataFrame:
    """Advance the dimension's `last_seen_date` to the latest feed activity and record its source in `seen_by`."""
    feed_activity = (
        with_seen_at(keyed_records(exports))
        .groupBy("serial_number")
        .agg(*[_max_for_feed(feed, "seen_at") for feed in exports])
    )
    seen_at_by_source = {
        "stored": col("last_seen_date"),
        **{feed: col(feed) for feed in exports},
    }
    latest = greatest(*seen_at_by_source.values())
    seen_by = coalesce(
        *[
            when(seen_at == latest, source)
            for source, seen_at in seen_at_by_source.items()
        ]
    )
    return (
        dimension.join(feed_activity, "serial_number", "left")
        .withColumns({"last_seen_date": latest, "seen_by": seen_by})
        .select(*dimension.columns, "seen_by")
    )


def deduplicate_events(logs: DataFrame, *columns: Column | str) -> DataFrame:
    """Return distinct log events with a normalized serial and `columns`. Redelivered events are exact duplicates."""
    return logs.select(
        "log_id", normalize_merge_key("serial_number").alias("serial_number"), *columns
    ).distinct()


def activity_facts(logs: DataFrame, dimension: DataFrame) -> DataFrame:
    """Build the fact table: one row per event with its device's surrogate key, or null if the serial is unknown."""
    keys = dimension.select("serial_number", "device_key")
    return lookup_join(
        deduplicate_events(logs, "logged_at", "event_type", "outcome"),
        keys,
        "serial_number",
    ).select(
        "log_id",
        "device_key",
        "serial_number",
        col("logged_at").cast("date").alias("log_date"),
        "logged_at",
        "event_type",
        "outcome",
    )


def unmanaged_devices(
    logs: DataFrame, exports: Exports, dimension: DataFrame
) -> DataFrame:
    """Find devices that appear in the logs but not in any feed or the dimension.

    Unknown serials are computed first. They are usually few enough to broadcast, so only their events are shuffled.
    """
    keyed_events = logs.filter(~is_blank("serial_number")).select(
        normalize_merge_key("serial_number").alias("serial_number"),
        "log_id",
        "logged_at",
        normalize_user_key("user_email").alias("account"),
    )
    known_serials = (
        keyed_records(exports)
        .select("serial_number")
        .union(dimension.select("serial_number"))
        .distinct()
    )
    unknown_serials = ScratchSpace(logs.sparkSession, "unmanaged").keep(
        keyed_events.select("serial_number")
        .distinct()
        .join(known_serials, "serial_number", "left_anti")
    )
    if fits_broadcast(unknown_serials):
        unmanaged_events = keyed_events.join(
            unknown_serials, "serial_number", "left_semi"
        ).distinct()
    else:
        unmanaged_events = lookup_join(
            keyed_events.distinct(), unknown_serials, "serial_number", "inner"
        )
    return unmanaged_events.groupBy("serial_number").agg(
        count("*").alias("event_count"),
        F.min("logged_at").alias("first_logged_at"),
        F.max("logged_at").alias("last_logged_at"),
        count_distinct("account").alias("user_count"),
    )


def hourly_activity(events: DataFrame, dimension: DataFrame) -> DataFrame:
    """Count events and failures per hour and management state.

    `events` must be deduplicated and have normalized serials and non-null timestamps.
    """
    per_device = events.groupBy(
        "serial_number", truncate_to_hour(col("logged_at")).alias("hour_start")
    ).agg(
        count("*").alias("event_count"),
        count_if(col("outcome") == "failure").alias("failure_count"),
    )
    # Pre-aggregation limits join skew: each serial contributes one row per hour, regardless of its event count.
    states = dimension.select(
        "serial_number", DASHBOARD_STATE.of().alias("management_state")
    )
    return merge_hourly_counts(
        per_device.join(states, "serial_number", "left").fillna(
            {"management_state": UNKNOWN_DEVICE}
        )
    )


def merge_hourly_counts(counts: DataFrame) -> DataFrame:
    """Sum partial counts to one row per hour and management state."""
    return counts.groupBy("hour_start", "management_state").agg(
        F.sum("event_count").alias("event_count"),
        F.sum("failure_count").alias("failure_count"),
    )


def compliance_scans(logs: DataFrame) -> DataFrame:
    """Select passed or failed compliance scans that have a serial and a timestamp. `logs` may be a stream."""
    is_scan = (col("event_type") == "compliance_scan") & col("outcome").isin(
        "success", "failure"
    )
    return logs.filter(
        is_scan & col("logged_at").isNotNull() & ~is_blank("serial_number")
    ).select(
        "log_id",
        normalize_merge_key("serial_number").alias("serial_number"),
        "logged_at",
        (col("outcome") == "success").alias("passed"),
    )


def compliance_alerts(scans: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Build one alert per streak of failures in deduplicated `compliance_scans`, closed by the next passing scan.

    `weight` is the number of failed scans that each failure row represents.
    """
    passed = col("passed")
    sort_key = struct("logged_at", "log_id")
    with_pass_counts = running_totals(
        scans, ["serial_number"], sort_key, {"passes": passed.cast("int")}
    )
    first_failure = F.min(when(~passed, sort_key))
    # Gaps and islands: a streak's failures and the pass that closes it have the same number of preceding passes.
    return (
        with_pass_counts.groupBy("serial_number", col("passes") - passed.cast("int"))
        .agg(
            first_failure["log_id"].alias("opened_log_id"),
            first_failure["logged_at"].alias("opened_at"),
            F.sum(when(~passed, weight)).alias("failed_scans"),
            F.max(when(passed, col("logged_at"))).alias("closed_at"),
            F.max(when(passed, col("log_id"))).alias("closed_log_id"),
        )
        .filter(col("failed_scans") > 0)
        .select(
            "opened_log_id",
            "serial_number",
            "opened_at",
            "failed_scans",
            "closed_at",
            "closed_log_id",
        )
    )

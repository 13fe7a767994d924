"""Streaming jobs over agent logs. Each event is counted once, regardless of late arrival or duplicate delivery."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from fleetmuster.functions.text import normalize_merge_key
from fleetmuster.operators.joins import lookup_join
from fleetmuster.reports.activity import (
    merge_hourly_counts,
    compliance_alerts,
    compliance_scans,
    hourly_activity,
)
from fleetmuster.sources.scratch import ScratchSpace
from fleetmuster.sources.table import Table
from fleetmuster.streaming.sink import MergeOnReadTable, append_batch, start_batch_sink

# Each micro-batch appends one part (a folder) of scans. At this limit, the newest are compacted and sorted by time.
MOST_PARTS = 256


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row of `stream` once, in the first micro-batch containing it. Requires output mode `update`.

    `dropDuplicates` would send all copies of a row to one task, whereas an aggregation merges them before the shuffle.
    In a streaming query `current_timestamp` is the micro-batch timestamp, so a row is new if its min and max match.
    """
    return (
        stream.withColumn("_seen", current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("_seen") == F.max("_seen")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def count_hourly_activity(
    logs: DataFrame, dimension: DataFrame, table: Table, every: str | None = None
) -> StreamingQuery:
    """Maintain event and failure counts per hour and management state. The state store holds all events seen so far."""
    timestamped_logs = logs.filter(col("logged_at").isNotNull())
    new_events = deduplicate_stream(
        timestamped_logs.select(
            "log_id",
            normalize_merge_key("serial_number").alias("serial_number"),
            "logged_at",
            "outcome",
        )
    )

    def write_batch(events: DataFrame, batch_id: int) -> None:
        with ScratchSpace(table.spark, "events") as scratch:
            counts = hourly_activity(scratch.keep(events.drop("log_id")), dimension)
            table.replace(
                (
                    merge_hourly_counts(counts.unionByName(table.read()))
                    if table.current()
                    else counts
                ),
                batch=batch_id,
            )

    return start_batch_sink(new_events, table, write_batch, "update", every)


def keep_compliance_alerts(
    logs: DataFrame, alerts: Table, scans: Table, every: str | None = None
) -> StreamingQuery:
    """Maintain one alert for each run of consecutive failed compliance scans on a device.

    A late scan can split or shift an existing alert, so all scans are retained. They are stored in the `scans` table
    rather than in per-device state, which a placeholder serial would make too large for one task. Each micro-batch
    writes only its own scans and the alerts they affect. Read the result with `read_current_alerts`.
    """
    alert_table = MergeOnReadTable(alerts, "opened_log_id")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if scans.noted("batch") != batch_id:
            append_batch(
                scans,
                batch_df.distinct(),
                batch_id,
                MOST_PARTS,
                lambda df: df.orderBy("logged_at", "log_id"),
            )
        snapshot = scans.current()
        *previous_parts, latest_part = snapshot.parts.items()
        previous_scans, new_scans = (
            scans.read(replace(snapshot, parts=dict(parts)))
            for parts in (previous_parts, [latest_part])
        )
        if alerts.current() is None:
            alert_table.upsert(compliance_alerts(new_scans), batch_id)
        else:
            with ScratchSpace(alerts.spark, "alerts") as scratch:
                alert_table.upsert(
                    _compute_alert_changes(
                        alert_table, previous_scans, new_scans, scratch
                    ),
                    batch_id,
                )

    return start_batch_sink(
        compliance_scans(logs), alerts, write_batch, "append", every
    )


def read_current_alerts(alerts: Table) -> DataFrame:
    """Return the alerts as of the last micro-batch committed by `keep_compliance_alerts`."""
    return (
        MergeOnReadTable(alerts, "opened_log_id")
        .read()
        .filter("failed_scans > 0")
        .drop("closed_log_id")
    )


def _log_position(time: str, log_id: str) -> Column:
    return struct(col(time).alias("logged_at"), col(log_id).alias("log_id"))


def _compute_alert_changes(
    alerts: MergeOnReadTable,
    previous_scans: DataFrame,
    new_scans: DataFrame,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the alerts affected by `new_scans`. Deleted alerts are returned as tombstones with `failed_scans` = 0.

    Each device's alerts are recomputed from its earliest new scan onward. An alert that was open at that point resumes
    from its stored count, so earlier scans are not read, regardless of the alert's age.
    """
    scan_position = _log_position("logged_at", "log_id")
    since = col("since")
    open_position = _log_position("opened_at", "opened_log_id")
    close_position = _log_position("closed_at", "closed_log_id")
    start_positions = scratch.keep(
        new_scans.groupBy("serial_number").agg(F.min(scan_position).alias("since"))
    )

    def is_open_at_or_after(position: Column) -> Column:
        return (col("failed_scans") > 0) & (
            col("closed_at").isNull() | (position <= close_position)
        )

    device_alerts = alerts.read(
        lambda df: lookup_join(df, start_positions, "serial_number", "inner")
    )
    affected_alerts = scratch.keep(device_alerts.filter(is_open_at_or_after(since)))
    # The lower bound on `logged_at` lets Parquet skip batches that contain only earlier scans.
    recent_scans = previous_scans.filter(
        col("logged_at") >= start_positions.agg(F.min(since["logged_at"])).scalar()
    )
    replayed_scans = (
        lookup_join(recent_scans, start_positions, "serial_number", "inner")
        .filter(scan_position >= since)
        .drop("since")
        .distinct()
    )
    replayed_scans = scratch.keep(replayed_scans)
    ongoing_alerts = affected_alerts.filter(open_position < since)

    replayed_failures = lookup_join(
        replayed_scans.filter("NOT passed"), ongoing_alerts, "serial_number", "inner"
    ).filter(is_open_at_or_after(scan_position))
    seed_scans = ongoing_alerts.join(
        replayed_failures.groupBy("serial_number").count(), "serial_number", "left"
    ).selectExpr(
        "serial_number",
        "opened_log_id AS log_id",
        "opened_at AS logged_at",
        "false AS passed",
        "failed_scans - coalesce(count, 0) AS weight",
    )
    weighted_scans = (
        replayed_scans.unionByName(new_scans)
        .distinct()
        .withColumn("weight", lit(1))
        .unionByName(seed_scans)
    )
    recomputed_alerts = compliance_alerts(scratch.keep(weighted_scans), col("weight"))
    tombstones = affected_alerts.withColumn("failed_scans", lit(0)).select(
        *recomputed_alerts.columns
    )
    final_alert = max_by(struct(*recomputed_alerts.columns), "failed_scans")
    return (
        recomputed_alerts.union(tombstones)
        .groupBy("opened_log_id")
        .agg(final_alert.alias("alert"))
        .select("alert.*")
    )

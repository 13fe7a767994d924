"""Reports on duplicate serials in the staged exports: which row is kept, why, and any underlying data issues."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    max_by,
    row_number,
    struct,
    when,
)

from fleetmuster.functions.text import is_blank, normalize_merge_key, normalize_serial
from fleetmuster.functions.times import calendar_days_between
from fleetmuster.mappings import merge_order
from fleetmuster.operators.joins import lookup_join
from fleetmuster.operators.running import rank_within
from fleetmuster.operators.unify import recency_struct
from fleetmuster.sources.exports import ExportCalendar, Exports, keyed_records, records


def _recency_key(compare_as: str = "text") -> Column:
    return recency_struct(merge_order("activity_text", compare_as))


def recency_rank(exports: Exports) -> DataFrame:
    """Rank keyed rows by recency within each feed and serial. Reconciliation uses the row with rank 1."""
    df = keyed_records(exports).select(
        "feed", "ingest_seq", "serial_number", "activity_text", "ingested_at"
    )
    ranked = rank_within(
        df, ["feed", "serial_number"], _recency_key(), "recency_rank", descending=True
    )
    return ranked.drop("ingested_at")


def latest_per_serial(exports: Exports) -> DataFrame:
    """Deduplicate each export to the latest row per serial, including the number of candidate rows."""
    row = struct("ingest_seq", "device_name", "activity_text", "owner_text", "os_build")
    return (
        keyed_records(exports)
        .groupBy("serial_number", "feed", "export_date")
        .agg(
            max_by(row, _recency_key()).alias("winner"),
            count("*").alias("candidate_rows"),
        )
        .select("feed", "export_date", "serial_number", "winner.*", "candidate_rows")
    )


def latest_by_parsed_time(exports: Exports) -> DataFrame:
    """Return the latest row per feed and serial by parsed activity time, flagging where string order picks another."""
    by_time = col("by_time.standing")
    by_text = col("by_text")
    return (
        keyed_records(exports)
        .withColumn("standing", _recency_key("time"))
        .groupBy("serial_number", "feed")
        .agg(
            F.max(struct("standing", "device_name")).alias("by_time"),
            F.max(_recency_key()).alias("by_text"),
        )
        .select(
            "feed",
            "serial_number",
            by_time["ingest_seq"].alias("ingest_seq"),
            "by_time.device_name",
            by_time["activity_text"].alias("activity_time"),
            by_text["ingest_seq"].alias("text_winner_seq"),
            (by_time["ingest_seq"] != by_text["ingest_seq"]).alias("winners_differ"),
        )
    )


def late_row_corrections(exports: Exports) -> DataFrame:
    """Find nightly results that must be restated because the top-ranked row was ingested after its export date."""
    on_time = calendar_days_between(col("export_date"), col("ingested_at")) <= 0
    return (
        keyed_records(exports)
        .groupBy("serial_number", "feed", "export_date")
        .agg(
            F.max(when(on_time, _recency_key())).alias("on_time"),
            F.max(_recency_key()).alias("final"),
        )
        .select(
            "feed",
            "export_date",
            "serial_number",
            col("on_time.ingest_seq").alias("on_time_seq"),
            col("final.ingest_seq").alias("final_seq"),
            calendar_days_between(col("export_date"), col("final.ingested_at")).alias(
                "days_late"
            ),
            when(col("on_time").isNull(), "added")
            .otherwise("replaced")
            .alias("correction"),
        )
        .filter(col("days_late") > 0)
    )


def duplicate_keys(exports: Exports, top_n: int = 20) -> DataFrame:
    """Return the `top_n` most duplicated serials per export, with the number of distinct raw values for each."""
    # Filtering on the rank lets each task keep only its local top N rows before the shuffle.
    rank_window = Window.partitionBy("feed", "export_date").orderBy(
        desc("record_count"), "serial_number"
    )
    return (
        keyed_records(exports)
        .groupBy("feed", "export_date", "serial_number")
        .agg(
            count("*").alias("record_count"),
            count_distinct("raw_serial").alias("spellings"),
        )
        .filter(col("record_count") > 1)
        .withColumn("duplicate_rank", row_number().over(rank_window))
        .filter(col("duplicate_rank") <= top_n)
    )


def shared_serials(exports: Exports) -> DataFrame:
    """Find serials with multiple device names in one export, which reconciliation would merge into a single device."""
    return (
        keyed_records(exports)
        .filter(~is_blank("device_name"))
        .groupBy("feed", "serial_number", "export_date")
        .agg(count_distinct(normalize_merge_key("device_name")).alias("names"))
        .filter(col("names") > 1)
        .groupBy("feed", "serial_number")
        .agg(
            count("*").cast("int").alias("exports_shared"),
            F.min("export_date").alias("first_shared"),
            F.max("names").alias("most_names"),
        )
    )


def superseded_enrolments(exports: Exports) -> DataFrame:
    """Find enrolments in each feed's latest export superseded by a more recently active one for the same device.

    These cause duplicate serials and can be retired in the management system. Placeholder serials are excluded
    because they do not identify a device.
    """
    calendar = ExportCalendar.of(exports)
    latest_exports = {
        feed: df.filter(col("export_date") == calendar.staged_on(feed))
        for feed, df in exports.items()
    }
    enrolments = (
        records(latest_exports)
        .withColumns(
            {
                "serial_number": normalize_serial("raw_serial"),
                "enrolment_id": normalize_merge_key("enrolment_id"),
            }
        )
        .filter(col("serial_number").isNotNull() & col("enrolment_id").isNotNull())
        .groupBy("serial_number", "feed", "enrolment_id")
        .agg(F.max(_recency_key("time")).alias("standing"))
    )
    duplicate_serials = (
        enrolments.groupBy("serial_number", "feed")
        .agg(
            count("*").alias("count"),
            max_by("enrolment_id", "standing").alias("current_enrolment_id"),
        )
        .filter(col("count") > 1)
    )
    return (
        lookup_join(
            enrolments,
            duplicate_serials,
            ["serial_number", "feed"],
            "inner",
            counts=duplicate_serials,
        )
        .filter(col("enrolment_id") != col("current_enrolment_id"))
        .withColumn("last_activity", col("standing.activity_text"))
        .select(
            "feed",
            "serial_number",
            "enrolment_id",
            "last_activity",
            "current_enrolment_id",
        )
    )

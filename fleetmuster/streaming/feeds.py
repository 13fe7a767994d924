"""Streaming jobs over the staged feeds. No watermark is set, as rows may arrive out of order or arbitrarily late."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from fleetmuster.functions.text import is_blank
from fleetmuster.mappings import DEVICE_MAPPING
from fleetmuster.model import ATTRIBUTES
from fleetmuster.operators.unify import select_latest_per_source
from fleetmuster.reports.golden import source_seq_columns
from fleetmuster.sources.exports import Exports, records
from fleetmuster.sources.table import Table
from fleetmuster.streaming.sink import MergeOnReadTable, start_batch_sink


def golden_records(table: Table) -> MergeOnReadTable:
    """Return a merge-on-read view of the golden records that `maintain_golden_records` writes to `table`."""
    return MergeOnReadTable(table, DEVICE_MAPPING.key)


def maintain_golden_records(
    streams: Exports, table: Table, every: str | None = None
) -> StreamingQuery:
    """Start a query that upserts the golden record for each serial number. Read the result with `golden_records`.

    The state store holds the latest row per feed and serial. Each micro-batch writes only the serials it affects.
    """
    updates = (
        select_latest_per_source(DEVICE_MAPPING, streams)
        .withColumns(DEVICE_MAPPING.resolved())
        .select(DEVICE_MAPPING.key, *ATTRIBUTES, *source_seq_columns())
    )
    return start_batch_sink(
        updates, table, golden_records(table).upsert, "update", every
    )


def monitor_loads(
    streams: Exports, table: Table, every: str | None = None
) -> StreamingQuery:
    """Maintain load metrics per export: total, blank-serial and late row counts, and first and last ingestion times.

    A row is late if it was ingested after its export date.
    """
    metrics = (
        records(streams)
        .groupBy("feed", "export_date")
        .agg(
            count("*").alias("row_count"),
            count_if(is_blank("raw_serial")).alias("blank_serial_rows"),
            count_if(col("ingested_at").cast("date") > col("export_date")).alias(
                "late_rows"
            ),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
    )
    return start_batch_sink(
        metrics,
        table,
        lambda batch_df, batch_id: table.replace(batch_df, batch=batch_id),
        "complete",
        every,
    )

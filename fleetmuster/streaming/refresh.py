"""Incrementally update staging and the dimension as export files land.

Files are staged on arrival, but a night is reconciled only once it is complete: presence flags describe whole
exports, so reconciling a partial night would clear them incorrectly. All state is stored in the warehouse. Staging
and reconciliation are both idempotent, so a micro-batch can safely be replayed after a restart.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from fleetmuster.plans.nightly import reconcile_staging, run_time_of
from fleetmuster.plans.staging import (
    LOADED,
    Delivery,
    compact_staging,
    refresh_staging,
    staged_through,
)
from fleetmuster.plans.warehouse import Warehouse
from fleetmuster.sources.landing import (
    with_arrival_date,
    is_feed_file,
    list_landed_files,
)
from fleetmuster.sources.scratch import ScratchSpace
from fleetmuster.streaming.sink import start

# Returns the run timestamp for a night, or None if that night has no run.
RunClock = Callable[[Warehouse, date], datetime | None]


def on_schedule(_: Warehouse, night: date) -> datetime:
    """Return the scheduled run time for `night`. This is the `RunClock` for dated folders, which run every night."""
    return run_time_of(night)


def at_last_arrival(warehouse: Warehouse, day: date) -> datetime | None:
    """Return the arrival time of the last file accepted for `day`. This is the `RunClock` for flat folders."""
    accepted_loads = warehouse.loads.read().filter(
        (col("drop_date") == day) & (col("load_status") == LOADED)
    )
    return accepted_loads.agg(F.max("landed_at")).first()[0]


def finalize_night(warehouse: Warehouse, clock: RunClock = on_schedule) -> None:
    """Treat the latest staged night as complete: compact staging and reconcile it."""
    night = staged_through(warehouse)
    if night and (run_time := clock(warehouse, night)):
        compact_staging(warehouse)
        reconcile_staging(warehouse, run_time)


def follow_landing(
    warehouse: Warehouse,
    files: DataFrame,
    every: str | None = None,
    clock: RunClock = on_schedule,
) -> StreamingQuery:
    """Start a query that stages landed `files` and reconciles each night once files for a later night arrive.

    A micro-batch that finalizes no night writes only its own files' rows. Stopping the query leaves the last night
    unfinalized. A late file for an earlier night is staged and included in the next run, unless its site has already
    sent a newer file.
    """
    checkpoint = f"{warehouse.create().root}/staging/_checkpoint"
    return start(
        files,
        checkpoint,
        lambda batch_df, _: _ingest_files(warehouse, batch_df, clock),
        "append",
        every,
    )


def catch_up(
    warehouse: Warehouse, files: DataFrame, clock: RunClock = on_schedule
) -> DataFrame:
    """Process everything available in the `files` stream, finalize the last night and return the dimension."""
    follow_landing(warehouse, files, clock=clock).awaitTermination()
    finalize_night(warehouse, clock)
    return warehouse.dimension.read()


def catch_up_by_arrival(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Run `catch_up` on undated files by arrival date. Each file supersedes the previous one from its site."""
    return catch_up(
        warehouse, with_arrival_date(files).filter(is_feed_file()), at_last_arrival
    )


def ingest_flat_folder(warehouse: Warehouse, root: str) -> None:
    """Stage new or overwritten feed files from `root` and its `<site_id>` subfolders."""
    with ScratchSpace(warehouse.create().spark, "listing") as scratch:
        feed_files = with_arrival_date(
            list_landed_files(warehouse.spark, root, scratch)
        ).filter(is_feed_file())
        new_files = scratch.keep(
            feed_files.join(warehouse.loads.read(), "file_id", "anti")
        )
        _ingest_files(warehouse, new_files, at_last_arrival)


def poll_flat_folder(warehouse: Warehouse, root: str, every: str) -> StreamingQuery:
    """Run `ingest_flat_folder` at the interval `every`. Spark's file source would miss files overwritten in place."""
    ticks = (
        warehouse.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    checkpoint = f"{warehouse.root}/staging/_ticks"
    return start(
        ticks,
        checkpoint,
        lambda *_: ingest_flat_folder(warehouse, root),
        "append",
        every,
    )


def _ingest_files(warehouse: Warehouse, files: DataFrame, clock: RunClock) -> None:
    with Delivery.of(warehouse.spark, files).parsed_once() as parsed, ScratchSpace(
        warehouse.spark, "folders"
    ) as scratch:
        # Materialize the folders, or Spark would reread the whole micro-batch, including file content, for each night.
        delivery = Delivery(
            scratch.keep(parsed.folders.distinct(), "drop_date"), parsed.records
        )
        nights = delivery.nights()
        for night in nights:
            open_night = staged_through(warehouse) or night
            if open_night < night:
                finalize_night(warehouse, clock)
            # If this batch will also finalize the night, compact while loading so its rows are written only once.
            refresh_staging(
                warehouse, delivery.on(night), compact=open_night <= night < nights[-1]
            )

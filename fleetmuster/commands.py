"""CLI subcommands. Each takes a SparkSession and paths, runs one library job, and prints a summary."""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from fleetmuster.learning.compliance_risk import score_devices
from fleetmuster.learning.field_mapping import suggest_field_mapping
from fleetmuster.learning.record_match import score_queue, train
from fleetmuster.learning.unkeyed import resolve_unkeyed
from fleetmuster.mappings import build_device_mapping
from fleetmuster.model import FEEDS
from fleetmuster.operators.constraints import ConstraintError
from fleetmuster.operators.unify import SourceMapping
from fleetmuster.operators.unify import unify as unify_sources
from fleetmuster.plans.database_nightly import load_landing, refresh_database
from fleetmuster.plans.database_staging import load_database
from fleetmuster.plans.files import (
    check_stocktakes,
    export_match_extract,
    profile_landing,
    store_utf8_copies,
)
from fleetmuster.plans.history import record_changes
from fleetmuster.plans.nightly import (
    keep_kpi_history,
    nightly_refresh,
    publish_to_catalog,
    reconcile_staging,
    store_reports,
)
from fleetmuster.plans.reconcile import backfill_last_seen
from fleetmuster.plans.reconcile import reconcile as reconcile_exports
from fleetmuster.plans.replay import replay as replay_exports
from fleetmuster.plans.replay import roll_back
from fleetmuster.plans.staging import load_report, load_staging
from fleetmuster.plans.upkeep import (
    quarantine_keyless_rows,
    load_facts,
    store_nightly_summaries,
)
from fleetmuster.plans.warehouse import Warehouse
from fleetmuster.queries import QUERIES
from fleetmuster.reports.audits import dimension_health
from fleetmuster.reports.dashboard import VIEW_NAME, reporting_view
from fleetmuster.reports.estimates import fleet_size
from fleetmuster.sources import filesystem
from fleetmuster.sources.csv_export import CsvExport
from fleetmuster.sources.database import Database
from fleetmuster.sources.dataset import Dataset
from fleetmuster.sources.landing import stream_feed_files
from fleetmuster.streaming import feeds, logs, refresh

# Streaming query launchers for `watch`. Each takes the input dataset, the warehouse and the trigger interval.
STREAMS = {
    "golden-records": lambda dataset, tables, trigger_interval: feeds.maintain_golden_records(
        dataset.export_streams(), tables.golden_records, trigger_interval
    ),
    "load-monitor": lambda dataset, tables, trigger_interval: feeds.monitor_loads(
        dataset.export_streams(), tables.report("load_monitor"), trigger_interval
    ),
    "log-activity": lambda dataset, tables, trigger_interval: logs.count_hourly_activity(
        dataset.stream("device_logs"),
        tables.dimension.read(),
        tables.report("hourly_activity"),
        trigger_interval,
    ),
    "compliance-alerts": lambda dataset, tables, trigger_interval: logs.keep_compliance_alerts(
        dataset.stream("device_logs"), tables.alerts, tables.scans, trigger_interval
    ),
}


def profile(spark: SparkSession, landing: str, output: str) -> None:
    """Export a data dictionary for the CSV files and workbooks in the landing zone."""
    _show("Unreadable files", profile_landing(spark, landing, output).errors)
    print(f"Dictionary: {output}/column_dictionary")


def transcode(spark: SparkSession, landing: str, warehouse: str) -> None:
    """Write a UTF-8 copy of every CSV file in the landing zone, including UTF-16 files."""
    _show(
        "Files",
        store_utf8_copies(Warehouse(spark, warehouse), landing)
        .groupBy("source_encoding")
        .count(),
    )


def match(
    spark: SparkSession, landing: str, output: str, missing_keys: str = "separate"
) -> None:
    """Match records between the two feed files in each directory and export a flat extract."""
    extract = export_match_extract(spark, landing, output, missing_keys)
    _show("Skipped folders", extract.skipped_folders)
    _show("Counts", extract.statistics.orderBy("count", ascending=False))
    print(f"Extract: {output}/extract")


def create(
    spark: SparkSession,
    warehouse: str,
    reset: bool = False,
    dimension: str | None = None,
) -> None:
    """Create the staging tables and the dimension."""
    tables = Warehouse(spark, warehouse).create(reset)
    if dimension:
        tables.dimension.adopt(dimension)


def load(spark: SparkSession, landing: str, warehouse: str) -> None:
    """Validate the feed files in the landing zone and refresh the staging tables."""
    tables = Warehouse(spark, warehouse)
    print("Rows loaded:", load_staging(tables, landing))
    _show(
        "Files so far",
        load_report(tables.loads.read())
        .groupBy("feed", "load_status", "reason")
        .count(),
    )


def reconcile(
    spark: SparkSession,
    warehouse: str,
    data: str | None = None,
    time: datetime | None = None,
    compare_as: str = "text",
    strict: bool = False,
) -> None:
    """Upsert into the dimension from staging, or from all exports in the input dataset if one is given."""
    tables = Warehouse(spark, warehouse)
    time = time or datetime.now()
    if data:
        result = reconcile_exports(
            tables,
            Dataset(spark, data).exports(),
            time,
            build_device_mapping(compare_as),
            strict,
        )
    else:
        result = reconcile_staging(tables, time, compare_as, strict)
    print(
        f"Devices offered: {result.batch_rows}, quarantined: {result.quarantined_rows}"
    )


def audit(
    spark: SparkSession,
    warehouse: str,
    time: datetime | None = None,
    strict: bool = False,
) -> None:
    """Write and display the audit reports, dashboard KPIs and dimension health checks."""
    tables = Warehouse(spark, warehouse)
    reports = store_reports(tables, time or datetime.now())
    health_df = tables.report("dimension_health").replace(
        dimension_health(tables.dimension.read())
    )
    for title, report_df in {**reports, "dimension_health": health_df}.items():
        _show(title, report_df)
    if strict and (failed_checks := health_df.filter("NOT passed").collect()):
        raise ConstraintError(
            {("dimension", check.check_name): check.findings for check in failed_checks}
        )


def nightly(
    spark: SparkSession,
    landing: str,
    warehouse: str,
    compare_as: str = "text",
    view_name: str = VIEW_NAME,
) -> None:
    """Load, reconcile, publish and report on every pending nightly batch in the landing zone."""
    tables = Warehouse(spark, warehouse)
    nightly_refresh(tables, landing, compare_as, view_name)
    _show("executive_kpis", tables.report("executive_kpis").read())


def kpi_history(
    spark: SparkSession, landing: str, warehouse: str, view_name: str = VIEW_NAME
) -> None:
    """Process pending nightly batches and snapshot the dashboard KPIs after each one."""
    kpis_df = keep_kpi_history(Warehouse(spark, warehouse), landing, view_name)
    _show("Measures", kpis_df.orderBy("run_date", ascending=False))


def stocktake(spark: SparkSession, landing: str, warehouse: str) -> None:
    """Compare each site's manual stocktake lists with its system exports."""
    result = check_stocktakes(Warehouse(spark, warehouse), landing)
    _show("Unreadable files", result.errors)
    _show("Findings", result.gaps.groupBy("finding").count())


def follow(
    spark: SparkSession,
    landing: str,
    warehouse: str,
    every: str | None = None,
    flat: bool = False,
) -> None:
    """Incrementally update staging and the dimension as feed files arrive in dated or flat directories."""
    tables = Warehouse(spark, warehouse)
    flat = flat or any(
        filesystem.exists(spark, f"{landing}/{feed.file_name}") for feed in FEEDS
    )
    if flat and every:
        refresh.poll_flat_folder(tables, landing, every).awaitTermination()
    elif flat:
        refresh.ingest_flat_folder(tables, landing)
        refresh.finalize_night(tables, refresh.at_last_arrival)
    elif every:
        refresh.follow_landing(
            tables, stream_feed_files(spark, landing), every
        ).awaitTermination()
    else:
        refresh.catch_up(tables, stream_feed_files(spark, landing))
    print("Devices:", tables.dimension.read().count())


def replay(
    spark: SparkSession,
    data: str,
    warehouse: str,
    first: date = date.min,
    last: date = date.max,
    compare_as: str = "text",
) -> None:
    """Replay staged exports for a date range into the dimension."""
    tables = Warehouse(spark, warehouse)
    exports = Dataset(spark, data).exports()
    print(
        "Devices:",
        replay_exports(
            tables, exports, first, last, build_device_mapping(compare_as)
        ).count(),
    )


def rollback(spark: SparkSession, warehouse: str, night: date) -> None:
    """Roll back the dimension to its state after an earlier nightly run."""
    print("Devices:", roll_back(Warehouse(spark, warehouse), night).count())


def history(spark: SparkSession, warehouse: str) -> None:
    """Update the change log and the device history."""
    record_changes(Warehouse(spark, warehouse))


def backfill(spark: SparkSession, data: str, warehouse: str) -> None:
    """Backfill the dimension's last-seen timestamps from the activity timestamps in the exports."""
    backfilled_df = backfill_last_seen(
        Warehouse(spark, warehouse), Dataset(spark, data).exports()
    )
    _show("Last seen by", backfilled_df.groupBy("seen_by").count())


def facts(spark: SparkSession, data: str, warehouse: str) -> None:
    """Load log events that are not yet in the fact table."""
    print(
        "Events:",
        load_facts(
            Warehouse(spark, warehouse), Dataset(spark, data).table("device_logs")
        ).count(),
    )


def summarize(
    spark: SparkSession,
    data: str,
    warehouse: str,
    first: date = date.min,
    last: date = date.max,
) -> None:
    """Compute export control totals, quarantine rows with missing keys, and write nightly summaries."""
    tables, exports = Warehouse(spark, warehouse), Dataset(spark, data).exports()
    exports = {
        feed: df.filter(df.export_date.between(str(first), str(last)))
        for feed, df in exports.items()
    }
    _show(
        "Control totals",
        quarantine_keyless_rows(tables, exports).orderBy(
            "export_date", "feed", ascending=False
        ),
    )
    _show(
        "Fleet size",
        fleet_size(store_nightly_summaries(tables, exports)).orderBy(
            "export_date", ascending=False
        ),
    )


def watch(
    spark: SparkSession,
    stream: str,
    data: str,
    warehouse: str,
    every: str | None = None,
) -> None:
    """Run a streaming query that updates a table as files are added to the input tables."""
    STREAMS[stream](
        Dataset(spark, data), Warehouse(spark, warehouse), every
    ).awaitTermination()


def suggest_fields(spark: SparkSession, landing: str, warehouse: str) -> None:
    """Suggest a dimension field for each unrecognized source column in the landing zone."""
    suggestions_df = suggest_field_mapping(Warehouse(spark, warehouse), landing).filter(
        "basis = 'learned'"
    )
    _show(
        "Suggestions", suggestions_df.groupBy("source_column", "target_field").count()
    )


def score_matches(
    spark: SparkSession, data: str, warehouse: str, since: datetime
) -> None:
    """Train on earlier technician reviews and score the record pairs queued since the given time."""
    dataset = Dataset(spark, data)
    scores_df = score_queue(
        Warehouse(spark, warehouse),
        dataset.exports(),
        dataset.table("match_reviews"),
        since,
    )
    _show("Likeliest matches", scores_df.orderBy("match_score", ascending=False))


def score_risk(
    spark: SparkSession, data: str, warehouse: str, last: date = date.max
) -> None:
    """Score compliant devices by their risk of becoming noncompliant in upcoming exports."""
    scores_df = score_devices(
        Warehouse(spark, warehouse), Dataset(spark, data).table("intune_exports"), last
    )
    _show("Highest risks", scores_df.orderBy("risk_score", ascending=False))


def resolve(
    spark: SparkSession, data: str, warehouse: str, time: datetime | None = None
) -> None:
    """Reconcile the exports, using entity resolution for blank, placeholder and mistyped serial numbers."""
    tables = Warehouse(spark, warehouse)
    dataset = Dataset(spark, data)
    model = train(tables, dataset.exports(), dataset.table("match_reviews"))
    resolved_df = resolve_unkeyed(
        tables, dataset.exports(), model, time or datetime.now()
    )
    _show("Records", resolved_df.groupBy("problem", "made_up").count())


def publish(spark: SparkSession, warehouse: str, view_name: str = VIEW_NAME) -> None:
    """Materialize the reporting view and expose it to dashboards as a catalog view."""
    print(
        "Devices:", publish_to_catalog(Warehouse(spark, warehouse), view_name).count()
    )


def export(
    spark: SparkSession, warehouse: str, output: str, view: bool = False
) -> None:
    """Export the dimension as CSV, ordered by serial number."""
    dimension_df = Warehouse(spark, warehouse).dimension.read()
    target = CsvExport(spark, output)
    target.export(
        reporting_view(dimension_df) if view else dimension_df, ["serial_number"]
    )
    print("Export:", target.path)


def database(
    spark: SparkSession, data: str, url: str, properties: Path | None = None
) -> None:
    """Load the exports sequentially into the staging tables of a relational database."""
    target = Database(
        spark, url, json.loads(properties.read_text()) if properties else {}
    )
    _show(
        "Attempts",
        load_database(target, Dataset(spark, data).exports()).orderBy(
            "export_date", ascending=False
        ),
    )


def database_nightly(
    spark: SparkSession,
    landing: str,
    url: str,
    properties: Path | None = None,
    staging_only: bool = False,
) -> None:
    """Refresh a relational database's staging tables, dimension and reporting view from the nightly batches."""
    target = Database(
        spark, url, json.loads(properties.read_text()) if properties else {}
    )
    print(
        "Rows loaded:",
        (load_landing if staging_only else refresh_database)(target, landing),
    )


def unused(spark: SparkSession, warehouse: str, keep: int = 14) -> None:
    """List directories used only by older table versions or failed runs. Nothing is deleted."""
    for table in Warehouse(spark, warehouse).stored_tables():
        for folder in table.unused_folders(keep):
            print(folder)


def unify(
    spark: SparkSession, mapping: Path, output: str, sources: Sequence[str]
) -> None:
    """Merge Parquet tables into one record per key using a custom source-to-target mapping."""
    source_dfs = {
        name: spark.read.parquet(path)
        for name, path in (source.split("=", 1) for source in sources)
    }
    unify_sources(
        SourceMapping.from_dict(json.loads(mapping.read_text())), source_dfs
    ).write.parquet(output)


def query(spark: SparkSession, name: str, data: str, to: str | None = None) -> None:
    """Run a predefined query on a directory of input tables."""
    result_df = QUERIES[name](spark, data)
    if to:
        result_df.write.parquet(to)
    else:
        _show(QUERIES[name].__doc__.splitlines()[0], result_df)


def _show(title: str, df: DataFrame) -> None:
    print(title)
    df.show(truncate=60)


COMMANDS = (
    profile,
    transcode,
    match,
    create,
    load,
    reconcile,
    audit,
    nightly,
    kpi_history,
    stocktake,
    follow,
    replay,
    rollback,
    history,
    backfill,
    facts,
    summarize,
    watch,
    suggest_fields,
    score_matches,
    score_risk,
    resolve,
    publish,
    export,
    database,
    database_nightly,
    unused,
    unify,
    query,
)

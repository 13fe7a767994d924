"""Check that streaming results match batch results regardless of micro-batch boundaries and restarts."""

import os
from contextlib import suppress
from datetime import UTC, datetime
from functools import partial
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from fleetmuster.queries import streams_sql
from fleetmuster.sources.dataset import SCHEMAS, Dataset
from fleetmuster.sources.landing import with_arrival_date, stream_feed_files
from fleetmuster.streaming import feeds, logs, refresh
from fleetmuster.streaming.sink import MergeOnReadTable
from tests import by_hand
from tests.support import (
    create_arrow_table,
    assert_same_dimension,
    assert_same_rows,
    build_landing_rows,
    run_sql,
    stopped_at,
    read_stored_rows,
    to_sorted_tuples,
    write_dataset,
    write_landing,
)

NUM_CHUNKS = 4


class IncrementalDataset:
    """A dataset populated from a source dataset one chunk at a time."""

    def __init__(self, spark, source, folder):
        self.source = source
        self.folder = folder
        self.data = Dataset(spark, str(folder))
        for name in SCHEMAS:
            (folder / f"{name}.parquet").mkdir(parents=True)

    def pieces(self, *table_names, order=None):
        tables = {name: read_stored_rows(self.source, name) for name in table_names}
        for rows in tables.values():
            Random(0).shuffle(rows)
            rows.sort(key=lambda row: row.get(order, 0))
        for chunk_id in range(NUM_CHUNKS):
            for name, rows in tables.items():
                chunk = rows[
                    len(rows)
                    * chunk_id
                    // NUM_CHUNKS : len(rows)
                    * (chunk_id + 1)
                    // NUM_CHUNKS
                ]
                pq.write_table(
                    create_arrow_table(name, chunk),
                    self.folder / f"{name}.parquet" / f"{chunk_id}.parquet",
                )
            yield chunk_id


@pytest.fixture
def arrivals(spark, awkward_dir, tmp_path):
    return IncrementalDataset(spark, awkward_dir, tmp_path / "arriving")


def run_with_injected_failures(start_query, chunk_id, tmp_path):
    """Process a new chunk, simulating a crash before the write for chunk 1 and just after it for chunk 2."""
    if chunk_id == 1:
        with stopped_at(1), pytest.raises(StreamingQueryException):
            start_query().awaitTermination()
    start_query().awaitTermination()
    if chunk_id == 2:
        [commit_file] = tmp_path.glob(f"warehouse/**/_checkpoint/commits/{chunk_id}")
        commit_file.unlink()
        with suppress(FileNotFoundError):
            commit_file.with_name(f".{chunk_id}.crc").unlink()
        start_query().awaitTermination()


def test_golden_records(arrivals, warehouse, awkward_dir, tmp_path):
    table = warehouse.table("golden")
    for chunk_id in arrivals.pieces("intune_exports", "sccm_exports"):
        run_with_injected_failures(
            lambda: feeds.maintain_golden_records(
                arrivals.data.export_streams(), table
            ),
            chunk_id,
            tmp_path,
        )
    assert_same_rows(
        feeds.golden_records(table).read(),
        run_sql(awkward_dir, streams_sql.STREAM_GOLDEN_RECORD),
    )


def test_load_monitor(arrivals, warehouse, awkward_dir, tmp_path):
    table = warehouse.table("monitor")
    for chunk_id in arrivals.pieces("intune_exports", "sccm_exports"):
        run_with_injected_failures(
            lambda: feeds.monitor_loads(arrivals.data.export_streams(), table),
            chunk_id,
            tmp_path,
        )
        input_row_count = sum(df.count() for df in arrivals.data.exports().values())
        assert (
            sum(count for count, in to_sorted_tuples(table.read(), "row_count"))
            == input_row_count
        )
    assert_same_rows(
        table.read(), run_sql(awkward_dir, streams_sql.STREAM_LOAD_MONITOR)
    )


def test_hourly_activity(spark, arrivals, warehouse, awkward_dir, tmp_path):
    table = warehouse.table("hourly")
    dimension_df = Dataset(spark, awkward_dir).table("device_dim")
    for chunk_id in arrivals.pieces("device_logs"):
        run_with_injected_failures(
            lambda: logs.count_hourly_activity(
                arrivals.data.stream("device_logs"), dimension_df, table
            ),
            chunk_id,
            tmp_path,
        )
    assert_same_rows(
        table.read(), run_sql(awkward_dir, streams_sql.STREAM_LOG_ACTIVITY)
    )


def test_late_scans_split_and_shift_alerts(
    arrivals, warehouse, awkward_dir, tmp_path, monkeypatch
):
    alerts, scans = warehouse.alerts, warehouse.scans
    monkeypatch.setattr(logs, "MOST_PARTS", NUM_CHUNKS - 1)
    for chunk_id in arrivals.pieces("device_logs"):
        run_with_injected_failures(
            lambda: logs.keep_compliance_alerts(
                arrivals.data.stream("device_logs"), alerts, scans
            ),
            chunk_id,
            tmp_path,
        )
    assert_same_rows(
        logs.read_current_alerts(alerts),
        run_sql(awkward_dir, streams_sql.STREAM_COMPLIANCE_ALERTS),
    )
    assert len(scans.folders()) == 2


def test_streams_files_from_landing_folder(spark, warehouse, tmp_path):
    files = build_landing_rows(
        {
            "1/2025-01-10/Intune.csv": "Serial number,Device name\na,a\n",
            "1/2025-01-10/SCCM.csv": "Serial Number,Name\na,a\nb,b\n",
            "1/2025-01-11/SCCM.csv": "Serial Number,Name\nb,b\n",
        }
    )
    stream = stream_feed_files(
        spark, write_landing(tmp_path / "landing", files), files_per_batch=1
    )
    assert_same_dimension(refresh.catch_up(warehouse, stream), by_hand.dimension(files))


def run_batches_and_collect_writes(
    warehouse, arrivals, table_name, batches, start_query
):
    """Run a streaming query on each batch in turn and return all rows the last batch wrote to the warehouse."""
    for batch_id, rows in enumerate(batches):
        existing_files = set(Path(warehouse.root).rglob("*.parquet"))
        pq.write_table(
            create_arrow_table(table_name, rows),
            arrivals.folder / f"{table_name}.parquet" / f"{batch_id}.parquet",
        )
        start_query(arrivals.data.stream(table_name)).awaitTermination()
    new_files = set(Path(warehouse.root).rglob("*.parquet")) - existing_files
    return [row for path in new_files for row in pq.read_table(path).to_pylist()]


def test_batch_with_late_and_current_files_does_not_rewrite_other_sites(
    arrivals, warehouse
):
    folders = ["1/2025-01-11", "2/2025-01-10", "3/2025-01-11"]
    first_file, *later_files = build_landing_rows(
        {
            f"{folder}/SCCM.csv": f"Serial Number,Name\ns{folder[0]},n\n"
            for folder in folders
        }
    )
    start_query = partial(refresh.follow_landing, warehouse)
    assert {
        row["site_id"]
        for row in run_batches_and_collect_writes(
            warehouse, arrivals, "raw_files", [[first_file], later_files], start_query
        )
    } == {2, 3}


def test_multi_day_batch_is_read_twice_and_each_day_is_staged_once(
    spark, warehouse, tmp_path
):
    files = build_landing_rows(
        {
            f"1/2025-01-{day}/SCCM.csv": f"Serial Number,Name\ns{day},n\n"
            for day in (10, 11, 12)
        }
    )
    stream = with_arrival_date(
        Dataset(spark, write_dataset(tmp_path, raw_files=files)).stream("raw_files")
    )
    query = refresh.follow_landing(warehouse, stream, clock=refresh.at_last_arrival)
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 2 * len(
        files
    )
    all_staged_rows = pq.read_table(f"{warehouse.staging['sccm'].path}/data")
    assert to_sorted_tuples(all_staged_rows, "serial_number") == [
        ("s10",),
        ("s11",),
        ("s12",),
    ]


@pytest.mark.parametrize("publication", [5, 9])
def test_multi_day_batch_with_bad_data_recovers_after_failure(
    spark, warehouse, tmp_path, publication
):
    # The corrupt files are synthetic test data.
    files = build_landing_rows(
        {
            "1/2025-01-10/SCCM.csv": "Serial Number,Name\na,old\na,new\n,keyless\nnameless,\n",
            "2/2025-01-10/Intune.csv": "Serial number,Device name\nb,b\n",
            "1/2025-01-11/SCCM.csv": None,
            "2/2025-01-11/Intune.csv": b"",
            "2/2025-01-12/Intune.csv": "Serial number,Device name\n",
        }
    )
    dataset = Dataset(spark, write_dataset(tmp_path, raw_files=[*files, files[0]]))
    warehouse.create()
    with stopped_at(publication), pytest.raises(StreamingQueryException):
        refresh.catch_up_by_arrival(warehouse, dataset.stream("raw_files"))
    dimension_df = refresh.catch_up_by_arrival(warehouse, dataset.stream("raw_files"))
    assert_same_dimension(dimension_df, by_hand.expected_dimension_by_arrival(files))
    quarantined = to_sorted_tuples(
        warehouse.quarantine.read(), "serial_number", "run_time"
    )
    assert [(serial, run_time.day) for serial, run_time in quarantined] == [
        ("NAMELESS", 10),
        ("NAMELESS", 12),
    ]


def test_single_scan_batch_does_not_rewrite_other_devices(arrivals, warehouse):
    failed_scan = {"event_type": "compliance_scan", "outcome": "failure"}
    *earlier_scans, new_scan = (
        {
            **failed_scan,
            "log_id": hour,
            "serial_number": serial,
            "logged_at": datetime(2025, 1, 1, hour),
        }
        for hour, serial in enumerate("ABAA")
    )
    start_query = partial(
        logs.keep_compliance_alerts, alerts=warehouse.alerts, scans=warehouse.scans
    )
    written_rows = run_batches_and_collect_writes(
        warehouse, arrivals, "device_logs", [earlier_scans, [new_scan]], start_query
    )
    assert [row["serial_number"] for row in written_rows] == ["A", "A"]
    assert to_sorted_tuples(
        logs.read_current_alerts(warehouse.alerts), "serial_number", "failed_scans"
    ) == [("A", 3), ("B", 1)]


def test_files_are_applied_in_arrival_order_regardless_of_batching(
    arrivals, warehouse, awkward_dir
):
    for _ in arrivals.pieces("raw_files", order="landed_at"):
        stream = with_arrival_date(arrivals.data.stream("raw_files"))
        refresh.follow_landing(
            warehouse, stream, clock=refresh.at_last_arrival
        ).awaitTermination()
    dimension_df = refresh.catch_up_by_arrival(
        warehouse, arrivals.data.stream("raw_files")
    )
    assert_same_dimension(
        dimension_df,
        by_hand.expected_dimension_by_arrival(
            read_stored_rows(awkward_dir, "raw_files")
        ),
    )


def test_flat_folder_ingestion_detects_overwritten_files(warehouse, tmp_path):
    def write_export(path, serial, day):
        (tmp_path / "flat" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "flat" / path).write_text(f"Serial Number,Name\n{serial},n\n")
        os.utime(
            tmp_path / "flat" / path,
            (0, datetime(2025, 1, day, 9, tzinfo=UTC).timestamp()),
        )

    write_export("SCCM.csv", "A", 10)
    write_export("7/SCCM.csv", "B", 10)
    query = refresh.poll_flat_folder(warehouse, str(tmp_path / "flat"), "1 hour")
    while not (query.lastProgress or query.awaitTermination(1)):
        continue
    query.stop()
    write_export("SCCM.csv", "C", 11)
    for _ in range(2):
        refresh.ingest_flat_folder(warehouse, str(tmp_path / "flat"))
    assert warehouse.loads.read().filter("load_status = 'loaded'").count() == 3
    refresh.finalize_night(warehouse, refresh.at_last_arrival)
    modified_dates = to_sorted_tuples(
        warehouse.dimension.read(), "serial_number", "modified_date"
    )
    assert [
        (serial, modified_date.day) for serial, modified_date in modified_dates
    ] == [("A", 10), ("B", 11), ("C", 11)]


def test_merge_on_read_returns_latest_rows_across_compactions(spark, warehouse):
    sink = MergeOnReadTable(warehouse.table("latest"), "id", parts=3)
    for batch_id in range(8):
        sink.upsert(
            spark.range(batch_id, batch_id + 2).selectExpr(
                "id", f"{batch_id} AS written"
            ),
            batch_id,
        )
        assert len(sink.table.folders()) <= 3
    assert to_sorted_tuples(sink.read()) == [(key, min(key, 7)) for key in range(9)]

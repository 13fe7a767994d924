"""End-to-end tests for the CLI. All device data is synthetic."""

import json
from pathlib import Path

import pytest

from fleetmuster.cli import main
from tests.support import to_sorted_tuples


@pytest.fixture
def run(spark, capsys):
    def run(*args, exit_code=0):
        assert main(list(map(str, args))) == exit_code
        return "".join(capsys.readouterr())

    return run


@pytest.fixture
def flat_folder(tmp_path):
    folder = tmp_path / "raw"
    folder.mkdir()
    intune_csv = (
        "Serial number,Device name,OS,Primary user email address\n007,café\nb,\n"
    )
    (folder / "Intune.csv").write_text(intune_csv, "cp1252")
    (folder / "SCCM.csv").write_text(
        "Serial Number,Name,Operating System,Primary User(s)\n007,old,Win\n", "utf-8"
    )
    return folder


def test_commands_run_end_to_end_from_flat_folder_to_export(run, flat_folder, tmp_path):
    warehouse = tmp_path / "warehouse"
    assert "Dictionary:" in run("profile", flat_folder, tmp_path / "profile")
    assert "Co-Managed" in run("match", flat_folder, tmp_path / "match")
    assert "{'intune': 2, 'sccm': 1}" in run("load", flat_folder, warehouse)
    assert "hostname not_null" in run("reconcile", warehouse, "--strict", exit_code=1)
    assert "offered: 2, quarantined: 1" in run(
        "reconcile", warehouse, "--time", "2025-01-10 15:59"
    )
    assert "Last Sync: 2025-01-10 03:59 PM" in run("audit", warehouse)
    export_dir = Path(
        run("export", warehouse, tmp_path / "export", "--view").split()[-1]
    )
    assert "1,007,café,,,,,Win,,unassigned@example.invalid,1,1," in next(
        export_dir.glob("*.csv")
    ).read_text("utf-8")
    assert "windows-1252" in run("transcode", flat_folder, warehouse)
    run("create", warehouse, "--reset")
    assert f"{warehouse}/staging/sccm/data/" in run("unused", warehouse, "--keep", 1)
    assert "Last Sync: Unknown" in run("audit", warehouse)
    assert "06:00 AM" in run("nightly", flat_folder, warehouse)


def test_missing_folder_reports_error(run, tmp_path):
    assert "does not exist" in run(
        "nightly", tmp_path / "absent", tmp_path / "warehouse", exit_code=1
    )


def test_replay_history_and_rollback(run, warehouse, awkward_dir):
    run("create", warehouse.root, "--dimension", f"{awkward_dir}/device_dim.parquet")
    run("replay", awkward_dir, warehouse.root, "--last", "2025-09-28")
    run("history", warehouse.root)
    assert warehouse.ledger.read().select("run_date").distinct().count() == 2
    assert "Devices: 35" in run("rollback", warehouse.root, "2025-01-01")


def test_strict_audit_fails_on_invalid_dimension(run, warehouse, awkward_dir):
    run("create", warehouse.root, "--dimension", f"{awkward_dir}/device_dim.parquet")
    assert "dimension blank_hostnames" in run(
        "audit", warehouse.root, "--strict", exit_code=1
    )


def test_published_view_is_visible_to_other_sessions(
    spark, run, warehouse, awkward_dir
):
    run("publish", warehouse.root, "--view-name", "default.published_devices")
    run("create", warehouse.root, "--dimension", f"{awkward_dir}/device_dim.parquet")
    run("publish", warehouse.root, "--view-name", "published_devices")
    assert (
        spark.newSession()
        .sql("SELECT count(management_state) FROM published_devices")
        .first()[0]
        == 35
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (["reconcile", "--data"], "batches"),
        (["backfill"], "reports/last_seen"),
        (["facts"], "activity_facts"),
        (["summarize", "--first", "2025-10-01"], "nightly_summaries"),
        (["watch", "golden-records"], "golden_records"),
        (["watch", "load-monitor"], "reports/load_monitor"),
        (["watch", "log-activity"], "reports/hourly_activity"),
        (["watch", "compliance-alerts"], "compliance_alerts"),
        (["score-risk"], "reports/noncompliance_risk"),
    ],
    ids=str,
)
def test_jobs_populate_warehouse_from_input_tables(
    run, warehouse, awkward_dir, job, table
):
    run("create", warehouse.root, "--dimension", f"{awkward_dir}/device_dim.parquet")
    run(*job, awkward_dir, warehouse.root)
    assert not warehouse.table(table).read().isEmpty()


def test_query_command_and_unify_with_custom_mapping(spark, run, awkward_dir, tmp_path):
    assert "total_endpoints" in run("query", "executive_kpis", awkward_dir)
    source = {"key": "serial_number", "order": [{"column": "log_id"}]}
    mapping_path = tmp_path / "mapping.json"
    mapping_path.write_text(
        json.dumps(
            {
                "key": "serial",
                "sources": {"logs": source},
                "fields": {"last": ["logs.log_id"]},
            }
        )
    )
    run(
        "unify",
        mapping_path,
        tmp_path / "out",
        f"logs={awkward_dir}/device_logs.parquet",
    )
    assert ("STRAY", 1) in to_sorted_tuples(
        spark.read.parquet(str(tmp_path / "out")), "serial", "in_logs"
    )

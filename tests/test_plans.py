"""Check physical plans for column pruning, filter pushdown, shuffle counts and JVM-only execution."""

import re
import time

import pytest

from fleetmuster.queries import QUERIES
from tests.support import settings

# Maximum number of shuffles, of any size, allowed for each lazily evaluated query.
MAX_SHUFFLES = {
    "reporting_view": 0,
    "compliance_exceptions": 0,
    "stale_devices": 0,
    "sanitize_text": 0,
    "executive_kpis": 1,
    "integrity_gaps": 1,
    "golden_record": 1,
    "reconcile_three_feeds": 1,
    "constraint_violations": 1,
    "latest_per_serial": 1,
    "kpi_by_slice": 2,
    "attribute_changes": 2,
    "raw_match": 3,
}


@pytest.fixture
def plan_of(spark, samples, capsys):
    def explain_query(name):
        with settings(spark, autoBroadcastJoinThreshold="-1", adaptive_enabled="false"):
            QUERIES[name](spark, str(samples / "sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain_query


@pytest.mark.parametrize("name", MAX_SHUFFLES)
def test_core_queries_stay_in_jvm_and_within_shuffle_limit(plan_of, name):
    plan = plan_of(name)
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) <= MAX_SHUFFLES[name]
    )
    assert not re.search("Python|InArrow|InPandas", plan)


@pytest.mark.parametrize(
    "name",
    [
        "raw_match",
        "near_serial_matches",
        "department_daily_activity",
        "recency_rank",
        "approx_feed_overlap",
    ],
)
def test_queries_use_only_equi_joins(plan_of, name):
    assert not re.search("CartesianProduct|NestedLoopJoin", plan_of(name))


def test_deduplication_uses_partial_aggregation_before_shuffle(plan_of):
    plan = plan_of("golden_record")
    assert "partial_max" in plan and "Window" not in plan


def test_constraint_violations_filters_out_valid_serials_before_shuffle(plan_of):
    pre_shuffle_plan = (
        plan_of("constraint_violations").partition("\n\n")[0].partition("- Exchange")[2]
    )
    assert pre_shuffle_plan.count("BroadcastHashJoin LeftSemi") == 2


def test_duplicate_keys_uses_partial_window_group_limit(plan_of):
    assert re.search(
        r"WindowGroupLimit\n.*\nArguments: .*Partial", plan_of("duplicate_keys")
    )


def test_slice_lookup_uses_whole_stage_codegen(plan_of):
    projections = re.findall(
        r"^\(\d+\) Project(.*)\nOutput.*_cuts", plan_of("recency_rank"), re.MULTILINE
    )
    assert projections and all("codegen id" in projection for projection in projections)


@pytest.mark.parametrize("name", ["recency_rank", "department_daily_activity"])
def test_slice_planning_is_fast_with_many_shuffle_partitions(spark, plan_of, name):
    start_time = time.monotonic()
    with settings(spark, shuffle_partitions="8000"):
        plan_of(name)
    assert time.monotonic() - start_time < 60


def test_age_filter_is_pushed_down_to_scan(plan_of):
    assert re.search(
        r"PushedFilters: .*LessThan\(modified_date", plan_of("stale_devices")
    )


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("fleet_distribution", "serial_number"),
        ("golden_record", "client_activity"),
        ("field_lineage", "manufacturer"),
        ("unmanaged_devices", "log_text"),
    ],
)
def test_unused_columns_are_pruned(plan_of, name, unread):
    scans = re.findall("ReadSchema: .*", plan_of(name))
    assert scans and not any(unread in scan for scan in scans)

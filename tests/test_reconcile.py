"""Test reconciliation and its guarantees on a small example dataset. All users and devices are fictional."""

from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import strategies as st
from pyspark.sql.functions import col

from fleetmuster.functions.ratios import percentage
from fleetmuster.mappings import build_device_mapping
from fleetmuster.model import BATCH_FIELDS
from fleetmuster.operators.constraints import list_violations
from fleetmuster.operators.unify import MappingError, SourceMapping, unify
from fleetmuster.reports import matching
from fleetmuster.reports.golden import (
    golden_record,
    mapping_coverage,
    filter_suspect_rows,
)
from tests.support import exports, to_sorted_tuples

FIRST_RUN = datetime(2025, 1, 10, 23, 59)
SECOND_RUN = datetime(2025, 1, 18, 0, 1)


def make_intune_row(
    serial,
    device_name,
    os_name=None,
    primary_user=None,
    compliance=None,
    seen=None,
    **extra_fields,
):
    row = {
        "serial_number": serial,
        "device_name": device_name,
        "os": os_name,
        "primary_user_email_address": primary_user,
    }
    return {**row, "compliance": compliance, "last_check_in": seen, **extra_fields}


def make_sccm_row(
    serial, device_name, os_name=None, primary_user=None, resource_id=None, seen=None
):
    row = {
        "serial_number": serial,
        "device_name": device_name,
        "operating_system": os_name,
        "primary_users": primary_user,
    }
    return {**row, "resource_id": resource_id, "last_online_time": seen}


INTUNE_ROWS = [
    make_intune_row(
        "A1",
        "a1-old",
        "Windows",
        "old@example.org",
        "Noncompliant",
        "2025-01-01 08:00:00",
    ),
    make_intune_row(
        " a1 ", "a1-new", None, "ann@example.org", "Compliant", "2025-01-05 08:00:00"
    ),
    make_intune_row("A1", "a1-nodate", "Windows"),
    make_intune_row("B2", "b2", "macOS", None, "compliant", "2025-01-02 08:00:00"),
    make_intune_row("D4", "d4-sep", "Windows", " ", "Noncompliant", "9/1/2024"),
    make_intune_row(
        "D4", "d4-oct", "Windows", "dee@example.org", "Compliant", "10/1/2024"
    ),
    make_intune_row(None, "i-nokey", "iOS"),
    make_intune_row(" ", "i-blank", "iOS"),
]
SCCM_ROWS = [
    make_sccm_row("a1", "A1-S", "Win10", "corp-ann", 101, "2025-01-09 08:00:00"),
    make_sccm_row("C3", "c3-first", "Win10", None, 102),
    make_sccm_row("C3", "c3-second", "Win11", "unassigned@example.invalid", 103),
    make_sccm_row("D4", "D4-S", "Win10", "corp-dee", 104, "2025-01-03 08:00:00"),
    make_sccm_row(None, "s-nokey1", "Win10", None, 105),
    make_sccm_row(None, "s-nokey2", "Win10", None, 106),
    make_sccm_row("E5", "e5", "Win10", "corp-eve", 107, "2025-01-03 08:00:00"),
    make_sccm_row("F 6", " ", "Win10", None, 108),
]
COMPARED_COLUMNS = (
    "serial_number",
    "hostname",
    "sccm_resource_id",
    "os_family",
    "primary_user_email",
    "in_sccm",
    "in_intune",
)


@pytest.fixture
def staged(spark):
    return exports(spark, INTUNE_ROWS, SCCM_ROWS)


def test_timestamp_ordering_selects_latest_record(staged):
    golden_df = golden_record(staged, build_device_mapping(compare_as="time"))
    assert (
        dict(to_sorted_tuples(golden_df, "serial_number", "hostname"))["D4"] == "d4-oct"
    )


@pytest.mark.parametrize(
    ("missing_keys", "expected"), [("separate", [5, 3, 6]), ("match", [7, 2, 4])]
)
def test_raw_match_preserves_duplicates_and_rows_with_missing_keys(
    staged, missing_keys, expected
):
    expected = list(
        zip(["Co-Managed", "Intune-Only", "SCCM-Only"], expected, strict=True)
    )
    assert (
        to_sorted_tuples(
            matching.raw_match(staged, missing_keys).groupBy("match_status").count()
        )
        == expected
    )
    counts_df = matching.match_status_counts(staged).filter(
        col("missing_keys") == missing_keys
    )
    assert to_sorted_tuples(counts_df, "match_status", "row_count") == expected


@pytest.mark.parametrize("most_suspects", [0, 100])
def test_filter_suspect_rows_neither_drops_nor_adds_violations(spark, most_suspects):
    intune_rows = [
        make_intune_row("sound", " ", "o" * 100 + "  "),
        *[make_intune_row("twice", None, ingest_seq=0)] * 2,
        make_intune_row("mended", None, seen="1"),
        make_intune_row(" Mended ", "n", seen="2"),
        make_intune_row("filled", None),
        make_intune_row("overridden", "n", "Windows"),
        make_intune_row("tied", "a", manufacturer="m" * 101, ingest_seq=0),
        make_intune_row("tied", "b", model="😀" * 256, ingest_seq=0),
        make_intune_row("ß" * 128, "n"),
        make_intune_row(None, None),
        make_intune_row(" ", None),
    ]
    sccm_rows = [
        make_sccm_row("FILLED", "n"),
        make_sccm_row("overridden", "n", "o" * 101),
        make_sccm_row("wide", "n", "o" * 101),
    ]
    golden_df = golden_record(
        filter_suspect_rows(exports(spark, intune_rows, sccm_rows), most_suspects)
    )
    assert to_sorted_tuples(
        list_violations(golden_df, "serial_number", BATCH_FIELDS)
    ) == [
        ("S" * 256, "serial_number", "too_long", 256, 255),
        ("TIED", "hardware_model", "too_long", 256, 255),
        ("TWICE", "hostname", "not_null", None, None),
        ("WIDE", "os_family", "too_long", 101, 100),
    ]
    assert (("SOUND",) in to_sorted_tuples(golden_df, "serial_number")) == (
        most_suspects == 0
    )


SERIAL_LISTS = st.lists(st.none() | st.text("aB \t", max_size=3), max_size=12)


def test_percentage_rounds_exact_quotient_half_up(spark):
    counts_df = spark.createDataFrame(
        [(201, 20_000), (0, 0), (2 * 10**13, 3 * 10**13)], "part long, whole long"
    )
    percentages_df = counts_df.select(percentage(col("part"), col("whole")))
    assert to_sorted_tuples(percentages_df) == [
        (None,),
        (Decimal("1.01"),),
        (Decimal("66.67"),),
    ]


def build_people_mapping(
    key="badge", order="at", compare_as="value", origin="crm.phone"
):
    source_config = {"key": key, "order": [{"column": order, "compare_as": compare_as}]}
    fields = {"name": ["hr.name", "crm.name"], "phone": [origin, "hr.phone"]}
    return SourceMapping.from_dict(
        {
            "key": "person",
            "sources": {"hr": source_config, "crm": source_config},
            "fields": fields,
        }
    )


@pytest.fixture
def people(spark):
    schema = "badge string, at int, name string, phone string"
    return {
        "hr": spark.createDataFrame(
            [("p1", 1, "Old", "1"), ("P1 ", 2, "New", "2")], schema
        ),
        "crm": spark.createDataFrame(
            [("p1", 9, "Crm", "3"), ("p2", None, "Two", None)], schema
        ),
    }


def test_mapping_supports_arbitrary_sources(people):
    assert to_sorted_tuples(unify(build_people_mapping(), people)) == [
        ("P1", "New", "3", 1, 1),
        ("P2", "Two", None, 0, 1),
    ]


def test_mapping_coverage_distinguishes_columns_from_same_source(people):
    coverage_df = mapping_coverage(
        people, build_people_mapping(origin="hr.name")
    ).filter("target_field = 'phone'")
    assert to_sorted_tuples(
        coverage_df, "priority", "offered", "supplied", "overruled"
    ) == [(1, 1, 1, 0), (2, 1, 0, 1)]


def test_incomplete_mapping_is_rejected():
    with pytest.raises(MappingError, match="order"):
        SourceMapping.from_dict(
            {"key": "person", "sources": {"hr": {"key": "badge"}}, "fields": {}}
        )


@pytest.mark.parametrize(
    "mistake",
    [
        {"key": "nope"},
        {"order": "nope"},
        {"compare_as": "nope"},
        {"origin": "crm.nope"},
        {"origin": "nope.phone"},
    ],
)
def test_mapping_with_unknown_reference_is_rejected(people, mistake):
    with pytest.raises(MappingError, match="nope"):
        unify(build_people_mapping(**mistake), people)

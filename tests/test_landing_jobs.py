"""Tests for jobs that read landing folders on disk. All device data and malformed files are synthetic."""

from datetime import date

import pytest

from fleetmuster.plans.files import (
    check_stocktakes,
    export_match_extract,
    profile_landing,
)
from fleetmuster.reports.landing import inventory
from fleetmuster.sources.csv_export import CsvExport
from fleetmuster.sources.landing import (
    NothingLandedError,
    has_extension,
    list_landed_files,
    with_content,
)
from tests import by_hand
from tests.support import (
    build_landing_rows,
    read_stored_rows,
    to_sorted_tuples,
    write_landing,
)
from tests.test_workbooks import text, build_workbook

INTUNE_HEADER = "Serial number,Device name,OS,Primary user email address\n"
SCCM_HEADER = "Name,Serial Number,Operating System,Primary User(s)\n"
TWO_NIGHT_EXPORTS = {
    "1/2025-01-10/Intune.csv": INTUNE_HEADER + "a,a-cloud\nb,b-cloud\nnameless,\n",
    "1/2025-01-10/SCCM.csv": SCCM_HEADER + "a-legacy,A\n",
    "2/2025-01-10/Intune.csv": INTUNE_HEADER + "c,c-cloud\n",
    "1/2025-01-11/Intune.csv": INTUNE_HEADER + "d,d-cloud\n",
    "2/2025-01-11/Intune.csv": INTUNE_HEADER + 'c,"cut off',
    "2/2025-01-11/SCCM.csv": SCCM_HEADER + "c-legacy,c\n",
}


def create_landing_folder(tmp_path, contents, name="landing"):
    return write_landing(tmp_path / name, build_landing_rows(contents))


def test_reading_landing_folder_matches_landing_table(spark, tmp_path, samples):
    files = [
        file
        for file in read_stored_rows(samples / "sf0.01", "raw_files")
        if file["file_bytes"] is not None
    ]
    columns = ("site_id", "drop_date", "file_name", "landed_at", "file_bytes")
    actual_df = with_content(
        list_landed_files(spark, write_landing(tmp_path, files)).filter(
            has_extension("csv")
        )
    )
    assert to_sorted_tuples(actual_df, *columns) == to_sorted_tuples(
        by_hand.filter_csv_files(files), *columns
    )


def test_flat_folder_inventory_includes_empty_and_hidden_files_but_not_subfolders(
    spark, tmp_path
):
    (tmp_path / "old").mkdir()
    for name in (
        "Intune.csv",
        "_copy.csv",
        ".hidden.csv",
        "~$a b%20[1].xlsx",
        "SCCM.CSV",
        "notes.txt",
        "old/SCCM.csv",
    ):
        (tmp_path / name).write_text("x")
    (tmp_path / "empty.csv").touch()
    assert to_sorted_tuples(
        inventory(spark, tmp_path.as_uri()),
        "file_name",
        "size_bytes",
        "feed",
        "site_id",
    ) == [
        (".hidden.csv", 1, None, 0),
        ("Intune.csv", 1, "intune", 0),
        ("_copy.csv", 1, None, 0),
        ("empty.csv", 0, None, 0),
        ("~$a b%20[1].xlsx", 1, None, 0),
    ]


def test_profiling_raises_on_missing_or_empty_folder(spark, tmp_path):
    with pytest.raises(NothingLandedError, match="does not exist"):
        profile_landing(spark, tmp_path / "absent", f"{tmp_path}/out")
    with pytest.raises(NothingLandedError, match="holds no"):
        profile_landing(spark, tmp_path, f"{tmp_path}/out")
    assert not list(tmp_path.iterdir())


def test_profiling_exports_column_dictionary_and_errors(spark, tmp_path):
    profile_landing(
        spark,
        create_landing_folder(
            tmp_path, {"a.csv": "n,ok\n007,true\n", "b.xlsx": "junk"}
        ),
        f"{tmp_path}/out",
    )
    dictionary_df = CsvExport(spark, f"{tmp_path}/out/column_dictionary").read()
    assert to_sorted_tuples(
        dictionary_df, "source_column", "data_type", "sample_value"
    ) == [
        ("n", "int64", "007"),
        ("ok", "bool", "true"),
    ]
    errors_df = CsvExport(spark, f"{tmp_path}/out/unreadable_files").read()
    assert to_sorted_tuples(errors_df, "file_name", "reason") == [
        ("b.xlsx", "bad_workbook")
    ]


def test_match_extract_reports_skipped_folders(spark, tmp_path):
    contents = {
        **TWO_NIGHT_EXPORTS,
        "3/2025-01-10/SCCM.csv": "Name,Serial Number\nx,y\n",
    }
    extract = export_match_extract(
        spark, create_landing_folder(tmp_path, contents), f"{tmp_path}/out"
    )
    assert [
        tuple(row)
        for row in extract.rows.select(
            "serial_number", "hostname", "match_status"
        ).collect()
    ] == [
        ("A", "a-cloud", "Co-Managed"),
        ("B", "b-cloud", "Intune-Only"),
        ("NAMELESS", None, "Intune-Only"),
    ]
    assert to_sorted_tuples(extract.skipped_folders, "site_id", "feed", "problem") == [
        (1, "sccm", "missing"),
        (2, "intune", "unreadable"),
        (2, "sccm", "missing"),
        (3, "intune", "missing"),
        (3, "sccm", "bad_header"),
    ]
    counts = dict(to_sorted_tuples(extract.statistics))
    assert counts == {
        "Co-Managed": 1,
        "Intune-Only": 2,
        "intune records": 3,
        "sccm records": 1,
    }


def test_stocktake_check_reads_all_rows_from_csv_and_xlsx(warehouse, tmp_path):
    sheet_xml = "".join(
        f"<row>{text(value)}</row>" for value in ["Serial", *["N/A"] * 8, "c"]
    )
    stocktake_files = {
        "1/2025-01-10/count.csv": "Room,S/N,Serial\n1, d ,x\n2,DEFAULT SERIAL\n3,stray\n".encode(
            "utf-16"
        ),
        "1/2025-01-11/count.xlsx": build_workbook(sheet_xml),
        "1/2025-01-11/broken.xlsx": "junk",
    }
    result = check_stocktakes(
        warehouse, create_landing_folder(tmp_path, TWO_NIGHT_EXPORTS | stocktake_files)
    )
    assert to_sorted_tuples(result.gaps) == [
        (1, "A", "not_counted", None, None),
        (1, "C", "other_site", date(2025, 1, 11), 2),
        (1, "D", "confirmed", date(2025, 1, 10), None),
        (1, "STRAY", "unmanaged", date(2025, 1, 10), None),
    ]
    assert to_sorted_tuples(result.errors, "file_name", "reason") == [
        ("Intune.csv", "bad_csv"),
        ("broken.xlsx", "bad_workbook"),
    ]

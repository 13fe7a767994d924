"""Test workbook sampling. The workbooks are built from raw XML parts, and the corrupt ones are synthetic."""

import io
import tracemalloc
from zipfile import ZipFile

import pytest
from fleetmuster.reports import profiling
from fleetmuster.sources import workbooks
from fleetmuster.sources.landing import list_landed_files
from fleetmuster.sources.scratch import ScratchSpace
from tests.support import create_input_df, build_landing_rows, to_sorted_tuples

MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
STYLES_XML = """<numFmts><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd"/>
<numFmt numFmtId="165" formatCode="[Red]0.0 &quot;days&quot;\\h"/></numFmts>
<cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>
<cellXfs><xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>"""
SHARED_STRINGS_XML = "<si><t>shared</t></si><si><r><t>ri</t></r><r><t>ch</t></r><rPh><t>hint</t></rPh></si><si><t>N/A</t></si>"


def build_relationships_xml(*targets):
    elements = (
        f'<Relationship Id="r{n}" Type="{RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
        for n, (rel_type, target) in enumerate(targets)
    )
    return f"<Relationships>{''.join(elements)}</Relationships>"


def build_workbook(rows_xml, properties="", strings=SHARED_STRINGS_XML):
    """Return the bytes of an XLSX workbook whose first sheet, stored as sheet2.xml, contains `rows_xml`."""
    parts = {
        "_rels/.rels": build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook {MAIN_XMLNS} xmlns:r="{RELATIONSHIPS_NAMESPACE}">{properties}'
        '<sheets><sheet sheetId="2" r:id="r1"/><sheet sheetId="1" r:id="r0"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("styles", "styles.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/styles.xml": f"<styleSheet {MAIN_XMLNS}>{STYLES_XML}</styleSheet>",
        "xl/sharedStrings.xml": f"<sst {MAIN_XMLNS}>{strings}</sst>",
        "xl/worksheets/sheet1.xml": f"<worksheet {MAIN_XMLNS}><sheetData><row>{text('decoy')}</row></sheetData></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {MAIN_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>",
    }
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for name, part in parts.items():
            archive.writestr(name, part)
    return buffer.getvalue()


def text(value, cell_ref=""):
    return f'<c {cell_ref and f"r={cell_ref!r}"} t="inlineStr"><is><t xml:space="preserve">{value}</t></is></c>'


def sample_workbook_contents(spark, *contents):
    files = {f"w{i}.xlsx": content for i, content in enumerate(contents)}
    return profiling.workbook_samples(
        spark, create_input_df(spark, "raw_files", build_landing_rows(files))
    )


def test_parses_all_cell_types(spark):
    expected = {
        text(" a &amp; b "): ("text", " a & b "),
        '<c t="s"><v>1</v></c>': ("text", "rich"),
        '<c t="s"><v>0</v></c>': ("text", "shared"),
        '<c t="s"><v>2</v></c>': (None, None),
        '<c t="str"><f>A1</f><v>007</v></c>': ("text", "007"),
        '<c t="e"><v>#N/A</v></c>': (None, None),
        '<c t="b"><v>0</v></c>': ("boolean", "False"),
        "<c><v>1200.0</v></c>": ("number", "1200"),
        "<c><v>0.10000000000000001</v></c>": ("number", "0.1"),
        "<c><v>-1.5E-7</v></c>": ("number", "-0.00000015"),
        "<c><v>1E+21</v></c>": ("number", "1000000000000000000000"),
        "<c><v>-0</v></c>": ("number", "0"),
        '<c s="1"><v>44264.75</v></c>': ("date", "2021-03-09 18:00:00"),
        '<c s="2"><v>1</v></c>': ("date", "1900-01-01 00:00:00"),
        '<c s="2"><v>1e12</v></c>': ("number", "1000000000000"),
        '<c s="3"><v>3</v></c>': ("number", "3"),
        '<c t="d"><v>2021-03-09T01:02:03Z</v></c>': ("date", "2021-03-09 01:02:03"),
        '<c s="1"/>': (None, None),
    }
    content = build_workbook(
        f"<row>{text('h') * len(expected)}</row><row>{''.join(expected)}</row>"
    )
    cells = to_sorted_tuples(
        profiling.sampled_cells(sample_workbook_contents(spark, content)),
        "column_position",
        "cell_kind",
        "cell_value",
    )
    assert [cell[1:] for cell in cells] == list(expected.values())


def test_supports_1904_date_system(spark):
    content = build_workbook(
        f'<row>{text("h")}</row><row><c s="1"><v>1</v></c></row>',
        '<workbookPr date1904="1"/>',
    )
    dictionary_df = profiling.column_dictionary(
        sample_workbook_contents(spark, content)
    )
    assert to_sorted_tuples(dictionary_df, "data_type", "sample_value") == [
        ("datetime64[ns]", "1904-01-02 00:00:00")
    ]


@pytest.mark.parametrize(("last_row", "records"), [(3, 2), (6, 5), (900, 5)])
def test_missing_cells_are_null_within_sheet_and_header_bounds(
    spark, last_row, records
):
    header_xml = f'<row r="1">{text("a", "A1")}{text("ab", "AB1")}<c r="AC1"/></row>'
    rows_xml = f'<row r="2">{text("x", "AB2")}{text("beyond", "AD2")}</row><row r="{last_row}">{text("NA")}</row>'
    cells_df = profiling.sampled_cells(
        sample_workbook_contents(
            spark, build_workbook(f'{header_xml}{rows_xml}<row r="999"><c/></row>')
        )
    )
    assert cells_df.count() == 28 * records
    assert to_sorted_tuples(
        cells_df.dropna(), "record_no", "column_position", "header_name", "cell_value"
    ) == [(1, 28, "ab", "x")]


def test_corrupt_workbooks_are_reported_without_blocking_valid_ones(spark):
    valid_workbook = build_workbook(f"<row>{text('only a header')}</row>")
    corrupt_workbooks = [
        valid_workbook[:300],
        b"lock file",
        build_workbook("<row><c>"),
        build_workbook('<row><c t="s"><v>9</v></c></row>'),
    ]
    samples_df = sample_workbook_contents(
        spark, valid_workbook, build_workbook(""), None, b"", *corrupt_workbooks
    )
    assert (
        to_sorted_tuples(profiling.unreadable_files(samples_df), "reason")
        == [("bad_workbook",)] * 4 + [("no_content",)] * 2
    )
    assert to_sorted_tuples(
        profiling.column_dictionary(samples_df), "data_type", "sample_value"
    ) == [("object", "NULL")]


def build_large_workbook(num_rows, trailing_xml=""):
    rows_xml = "".join(
        f'<row><c t="s"><v>{num_rows - 1 - n}</v></c><c><v>{n}</v></c></row>'
        for n in range(num_rows)
    )
    return build_workbook(
        rows_xml + trailing_xml,
        strings="".join(f"<si><t>entry {n}</t></si>" for n in range(num_rows)),
    )


def test_sheet_and_shared_strings_are_read_with_bounded_memory():
    stream = io.BytesIO(build_large_workbook(30_000))
    tracemalloc.start()
    try:
        batch_sizes = [
            len(batch.get("items", ())) for batch in workbooks.sheet_batches(stream)
        ]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        sum(batch_sizes) == 90_000
        and max(batch_sizes) <= 2048
        and peak_bytes < 2_000_000
    )


def test_read_sheet_records_matches_sampling_all_records(spark):
    sparse_xml = f'<row>{text("a")}{text("NA", "C1")}</row><row r="3">{text("x", "B3")}{text("y", "B3")}{text("z", "E3")}'
    mixed_types_xml = '</row><row><c t="s"><v>2</v></c><c t="s"><v>1</v></c><c s="1"><v>44264.75</v></c></row><row><c/></row>'
    valid_workbooks = [
        build_large_workbook(3000),
        build_workbook(sparse_xml + mixed_types_xml),
        build_workbook(""),
        build_workbook(f'<row r="3">{text("low")}</row>'),
    ]
    corrupt_workbooks = [
        None,
        b"lock file",
        build_large_workbook(3000, "<row><c>"),
        build_workbook('<row><c t="s"><v>9</v></c></row>'),
    ]
    files = {
        f"w{i}.xlsx": content
        for i, content in enumerate(valid_workbooks + corrupt_workbooks)
    }
    landed_files = list_landed_files(
        spark, create_input_df(spark, "raw_files", build_landing_rows(files))
    )
    expected = []
    for sample in (
        workbooks.sample_workbooks(landed_files, workbooks.ALL_RECORDS)
        .orderBy("file_id")
        .collect()
    ):
        rows = [
            sample.header,
            *[
                [cell and cell.value for cell in record]
                for record in sample.records or []
            ],
        ]
        expected += [
            (sample.file_id, record_no, sample.header, fields, sample.reason)
            for record_no, fields in enumerate(rows)
        ]
    with ScratchSpace(spark, "sheets") as scratch:
        actual_df = workbooks.read_sheet_records(landed_files, scratch).select(
            "file_id", "record_no", "header", "fields", "reason"
        )
        assert sorted(map(tuple, actual_df.collect())) == expected

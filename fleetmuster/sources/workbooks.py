"""Read the first sheet of Excel workbooks, for which Spark has no built-in reader.

A workbook is a zip archive of XML parts. When sampling, each task streams only the leading rows and the shared strings
they reference. For a full read, each task emits cells and shared strings in small batches without retaining them in
memory, and Spark joins them into records.
"""

from __future__ import annotations

import io
import posixpath
import re
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from functools import reduce
from typing import BinaryIO
from xml.etree import ElementTree
from zipfile import ZipFile

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_repeat,
    coalesce,
    col,
    collect_list,
    flatten,
    get,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from fleetmuster.functions.text import null_if
from fleetmuster.model import NULL_TOKENS
from fleetmuster.operators.joins import lookup_join
from fleetmuster.sources.landing import FILE_COLUMNS, flat_map_files
from fleetmuster.sources.scratch import ScratchSpace

_CELL_TYPE = pa.struct({"kind": pa.string(), "value": pa.string()})
_SAMPLE_RESULT_FIELDS = {
    "header": pa.list_(pa.string()),
    "reason": pa.string(),
    "message": pa.string(),
    "records": pa.list_(pa.list_(_CELL_TYPE)),
}
# Excel's row limit. A sample of this size covers the whole sheet.
ALL_RECORDS = 1 << 20

# Either a cell, with its `value` or `shared` string index, or a shared string entry, which has a null `row_no`.
_ITEM_TYPE = pa.struct(
    {
        **dict.fromkeys(("row_no", "column", "cell_no", "shared"), pa.int64()),
        "value": pa.string(),
    }
)
_BATCH_FIELDS = {
    "items": pa.list_(_ITEM_TYPE),
    "reason": pa.string(),
    "message": pa.string(),
}
# A batch of items is flushed once its estimated size reaches this threshold.
BATCH_BYTES = 1 << 16
_ITEM_BYTES = 32
_NO_CONTENT_ERROR = {
    "reason": "no_content",
    "message": "The file is empty or could not be fetched.",
}

# IDs of the built-in date and time number formats (ECMA-376, part 1, 18.8.30).
_BUILT_IN_DATE_FORMATS = {
    *range(14, 23),
    *range(27, 37),
    *range(45, 48),
    *range(50, 59),
}
# Matches literal text and colour or locale directives in a custom number format.
_FORMAT_LITERALS = re.compile(r'"[^"]*"|[\\_*].|\[[^\]]*\]')


def sample_workbooks(files: DataFrame, max_records: int) -> DataFrame:
    """Return each landed file's `header` and first `max_records` records, or a `reason` and `message` if unreadable.

    Each record is an array of (kind, value) cells, where kind is text, number, boolean or date.
    """
    return flat_map_files(
        files, lambda stream: [_try_sample(stream, max_records)], _SAMPLE_RESULT_FIELDS
    ).select(*FILE_COLUMNS, *_SAMPLE_RESULT_FIELDS)


def read_sheet_records(files: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return every row of each landed file's first sheet, with its `record_no`, `fields` and the sheet's `header`.

    Record 0 is the header. An unreadable file yields only that record, with a `reason`, a `message` and null fields.
    """
    batches = scratch.keep(
        flat_map_files(files, sheet_batches, _BATCH_FIELDS).select(
            *FILE_COLUMNS, *_BATCH_FIELDS
        )
    )
    items = batches.select("file_id", inline("items"))
    shared_strings = items.filter("row_no IS NULL").selectExpr(
        "file_id", "shared", "value AS text"
    )
    rows = scratch.keep(
        lookup_join(items.filter("row_no > 0"), shared_strings, ["file_id", "shared"])
        .withColumn("value", coalesce("text", "value"))
        .filter("value <> ''")
        .groupBy("file_id", (col("row_no") - 1).alias("record_no"))
        .agg(
            sort_array(collect_list(struct("column", -col("cell_no"), "value"))).alias(
                "cells"
            )
        )
    ).select("file_id", "record_no", _to_dense_values(col("cells")).alias("fields"))
    is_header = col("record_no") == 0
    is_readable = col("reason").isNull()
    sheet_summaries = rows.groupBy("file_id").agg(
        F.max("record_no").alias("last"),
        F.max(when(is_header, col("fields"))).alias("header"),
    )
    header_names = transform(
        coalesce("header", array()), lambda name: coalesce(name, lit(""))
    )
    last_record_no = coalesce(when(is_readable, col("last")), lit(0))
    sheets = scratch.keep(
        batches.filter("items IS NULL")
        .join(sheet_summaries, "file_id", "left")
        .select(
            *FILE_COLUMNS,
            when(is_readable, header_names).alias("header"),
            "reason",
            "message",
            last_record_no.alias("last"),
        )
    )
    record_numbers = sheets.selectExpr(
        "file_id", "explode(sequence(0, last)) AS record_no"
    )
    records = record_numbers.join(rows, ["file_id", "record_no"], "left")
    values = transform(
        "header", lambda _, index: null_if(get("fields", index), *NULL_TOKENS)
    )
    fields = when(is_header, col("header")).otherwise(values)
    return lookup_join(
        records,
        sheets,
        "file_id",
        counts=sheets.selectExpr("file_id", "last + 1 AS count"),
    ).select(
        *FILE_COLUMNS,
        "header",
        "reason",
        "message",
        fields.alias("fields"),
        "record_no",
    )


def _to_dense_values(cells: Column) -> Column:
    """Convert a row's sorted `cells` to a dense array of the first value per column, with nulls for missing columns."""

    def pad_to_cell(cell: Column, index: Column) -> Column:
        gap = (
            cell["column"] - coalesce(get(cells, index - 1)["column"], lit(0)) - 1
        ).cast("int")
        nulls = array_repeat(lit(None).cast("string"), gap)
        return when(gap >= 0, array_append(nulls, cell["value"])).otherwise(array())

    return flatten(transform(cells, pad_to_cell))


def sheet_batches(stream: BinaryIO | None) -> Iterator[dict]:
    """Yield a workbook's cells and shared strings in batches of `items`, then a final status row with no `items`."""
    if not (stream and stream.seek(0, io.SEEK_END)):
        yield _NO_CONTENT_ERROR
        return
    items, batch_bytes = [], 0
    try:
        with ZipFile(stream) as archive:
            for item in _FirstSheetReader(archive).items():
                items.append(item)
                if (
                    batch_bytes := batch_bytes + _ITEM_BYTES + len(item[-1] or "")
                ) >= BATCH_BYTES:
                    yield {"items": items}
                    items, batch_bytes = [], 0
    except Exception as error:
        yield _bad_workbook_error(error)
    else:
        yield from ({"items": items}, {})


def _try_sample(stream: BinaryIO | None, max_records: int) -> dict:
    if not (stream and stream.seek(0, io.SEEK_END)):
        return _NO_CONTENT_ERROR
    try:
        with ZipFile(stream) as archive:
            return _FirstSheetReader(archive).sample(max_records)
    except Exception as error:
        return _bad_workbook_error(error)


def _bad_workbook_error(error: Exception) -> dict:
    # A corrupt archive can fail in the zip, compression or XML layer, each of which raises different exceptions.
    return {
        "reason": "bad_workbook",
        "message": f"The file does not open as a workbook: {error!r}",
    }


class _FirstSheetReader:
    """Reader for a workbook's first sheet in tab order, which may differ from the order in the archive."""

    def __init__(self, archive: ZipFile):
        self._archive = archive
        workbook_part = self._linked("")["officeDocument"]
        workbook = self._parse(workbook_part)
        parts = self._linked(workbook_part)
        first_sheet = workbook.find("{*}sheets/{*}sheet")
        self._part = parts[
            next(
                value
                for name, value in first_sheet.attrib.items()
                if name.endswith("}id")
            )
        ]
        self._from_1904 = any(
            setting.get("date1904") in ("1", "true")
            for setting in workbook.findall("{*}workbookPr")
        )
        self._date_styles = (
            self._find_date_styles(parts["styles"]) if "styles" in parts else set()
        )
        self._unread_strings = map(
            _extract_rich_text, self._stream(parts.get("sharedStrings"), "si")
        )
        self._strings = []

    def sample(self, max_records: int) -> dict:
        cells, last_row = {}, 0
        for row_no, row in self._rows():
            for column, element in _iter_indexed_cells(row):
                kind, value = self._read(element)
                if value:
                    cells[row_no, column], last_row = (kind, value), row_no
            if last_row > max_records:
                break
        columns = range(
            1, max((column for row, column in cells if row == 1), default=0) + 1
        )
        values = {
            position: cell
            for position, cell in cells.items()
            if cell[1] not in NULL_TOKENS
        }
        return {
            "header": [cells.get((1, column), ("text", ""))[1] for column in columns],
            "records": [
                [values.get((row, c)) for c in columns]
                for row in range(2, min(last_row, max_records + 1) + 1)
            ],
        }

    def items(self) -> Iterator[tuple]:
        """Yield non-empty cells, then shared strings up to the highest referenced index, as `_ITEM_TYPE` tuples."""
        shared_string_count = 0
        cells = (
            (row_no, *cell)
            for row_no, row in self._rows()
            for cell in _iter_indexed_cells(row)
        )
        for cell_no, (row_no, column, element) in enumerate(cells):
            if not (0 <= row_no <= ALL_RECORDS + 1 and 0 < column <= ALL_RECORDS):
                raise ValueError(f"No sheet has a row {row_no} with a column {column}.")
            if element.get("t") == "s" and (string_index := element.findtext("{*}v")):
                if not 0 <= int(string_index) < 1 << 32:
                    raise ValueError(f"No workbook has a shared string {string_index}.")
                shared_string_count = max(shared_string_count, int(string_index) + 1)
                yield row_no, column, cell_no, int(string_index), None
            elif value := self._read(element)[1]:
                yield row_no, column, cell_no, None, value
        for string_index in range(shared_string_count):
            if (text := next(self._unread_strings, None)) is None:
                raise ValueError(f"The shared string {string_index} is missing.")
            yield None, None, None, string_index, text

    def _rows(self) -> Iterator[tuple[int, ElementTree.Element]]:
        row_no = 0
        for row in self._stream(self._part, "row"):
            yield (row_no := int(row.get("r", row_no + 1))), row

    def _read(self, cell: ElementTree.Element) -> tuple[str, str]:
        cell_type = cell.get("t", "n")
        value = cell.findtext("{*}v", "")
        if cell_type == "inlineStr":
            return "text", "".join(map(_extract_rich_text, cell.findall("{*}is")))
        if not value or cell_type in ("str", "e"):
            return "text", value
        if cell_type == "s":
            while len(self._strings) <= int(value):
                self._strings.append(next(self._unread_strings))
            return "text", self._strings[int(value)]
        if cell_type == "b":
            return "boolean", str(value in ("1", "true"))
        if cell_type == "d":
            return "date", datetime.fromisoformat(value).replace(tzinfo=None).isoformat(
                " ", "seconds"
            )
        if int(cell.get("s", 0)) in self._date_styles and (
            timestamp := self._moment(float(value))
        ):
            return "date", timestamp.isoformat(" ", "seconds")
        return "number", format(Decimal(repr(float(value) + 0)).normalize(), "f")

    def _moment(self, days: float) -> datetime | None:
        # Excel's 1900 date system treats 1900 as a leap year, so its first 59 days are off by one.
        epoch = (
            datetime(1904, 1, 1)
            if self._from_1904
            else datetime(1899, 12, 31 if 0 < days < 60 else 30)
        )
        try:
            return epoch + timedelta(seconds=round(days * 86_400))
        except OverflowError:
            return None

    def _find_date_styles(self, part: str) -> set[int]:
        styles = self._parse(part)
        is_date_format = dict.fromkeys(_BUILT_IN_DATE_FORMATS, True)
        for custom_format in styles.findall("{*}numFmts/{*}numFmt"):
            format_code = _FORMAT_LITERALS.sub("", custom_format.get("formatCode", ""))
            is_date_format[int(custom_format.get("numFmtId"))] = bool(
                re.search("[dmyhs]", format_code, re.IGNORECASE)
            )
        format_ids = [
            int(style.get("numFmtId", 0))
            for style in styles.findall("{*}cellXfs/{*}xf")
        ]
        return {
            style
            for style, format_id in enumerate(format_ids)
            if is_date_format.get(format_id)
        }

    def _linked(self, part: str) -> dict[str, str]:
        """Return the target paths of `part`'s relationships, keyed by both relationship ID and type."""
        folder, name = posixpath.split(part)
        return {
            key: posixpath.normpath(
                posixpath.join(folder, relationship.get("Target"))
            ).lstrip("/")
            for relationship in self._parse(
                posixpath.join(folder, "_rels", f"{name}.rels")
            )
            for key in (
                relationship.get("Id"),
                posixpath.basename(relationship.get("Type")),
            )
        }

    def _parse(self, part: str) -> ElementTree.Element:
        return ElementTree.fromstring(self._archive.read(part))

    def _stream(self, part: str, tag: str) -> Iterator[ElementTree.Element]:
        with self._archive.open(part) as stream:
            parents = []
            for event, element in ElementTree.iterparse(stream, ("start", "end")):
                if event == "start":
                    parents.append(element)
                elif parents.pop().tag.rpartition("}")[2] == tag:
                    yield element
                    parents[-1].remove(element)


def _iter_indexed_cells(
    row: ElementTree.Element,
) -> Iterator[tuple[int, ElementTree.Element]]:
    column = 0
    for element in row.findall("{*}c"):
        letters = element.get("r", "").rstrip("0123456789")
        column = (
            reduce(lambda acc, letter: acc * 26 + ord(letter) - ord("@"), letters, 0)
            or column + 1
        )
        yield column, element


def _extract_rich_text(item: ElementTree.Element) -> str:
    return "".join(
        run.text or "" for run in item.findall("{*}t") + item.findall("{*}r/{*}t")
    )

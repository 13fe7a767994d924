"""Pure-Python reference implementations of the file jobs, used to verify the Spark results."""

import codecs
import hashlib
import re
from collections import defaultdict
from datetime import datetime, time
from itertools import product

from fleetmuster.model import (
    BATCH_FIELDS,
    FEEDS,
    PLACEHOLDER_SERIALS,
    INTUNE,
    NULL_TOKENS,
    SCCM,
)

FEEDS_BY_FILE_NAME = {feed.file_name: feed for feed in FEEDS}


class Unreadable(Exception):
    """Raised when a file cannot be parsed. The message is the reason code."""


def decode(content):
    for encoding in ("utf-8-sig", "cp1252"):
        try:
            return content.decode(encoding)
        except UnicodeDecodeError:
            continue
    return None


def split_records(text):
    fields = [""]
    in_quotes = False
    at_field_start = True
    in_record = False
    pos = 0
    while pos < len(text):
        character, pair = text[pos], text[pos : pos + 2]
        pos += 1
        if in_quotes:
            if pair == '""':
                fields[-1] += '"'
                pos += 1
            elif character == '"':
                in_quotes = False
            else:
                fields[-1] += character
        elif character == "\n" or pair == "\r\n":
            if in_record:
                yield fields
            fields = [""]
            at_field_start = True
            in_record = False
        else:
            if character == ",":
                fields.append("")
            elif character == '"' and at_field_start:
                in_quotes = True
            else:
                fields[-1] += character
            at_field_start, in_record = character == ",", True
    if in_quotes:
        raise Unreadable("bad_csv")
    if in_record:
        yield fields


def read_csv(content, max_records=None):
    """Return the header and the null-padded records, or raise `Unreadable`."""
    if not content:
        raise Unreadable("no_content")
    if b"\0" in content or decode(content) is None:
        raise Unreadable("bad_encoding")
    lines = split_records(decode(content))
    header, records = next(lines, None), []
    if header is None:
        raise Unreadable("bad_csv")
    while len(records) != max_records and (fields := next(lines, None)):
        if len(fields) > len(header):
            raise Unreadable("bad_csv")
        records.append(
            [None if f in NULL_TOKENS else f for f in fields]
            + [None] * (len(header) - len(fields))
        )
    return header, records


def filter_csv_files(files):
    return [
        file
        for file in files
        if file["file_name"].endswith(".csv") and "/" not in file["file_name"]
    ]


def parse_readable_files(files, max_records=None):
    for file in filter_csv_files(files):
        try:
            yield file, *read_csv(file["file_bytes"], max_records)
        except Unreadable:
            continue


def expected_cells(files):
    return [
        {
            "file_id": file["file_id"],
            "record_no": row,
            "column_position": pos,
            "header_name": name,
            "cell_value": value,
        }
        for file, header, records in parse_readable_files(files)
        for row, record in enumerate(records, 1)
        for pos, (name, value) in enumerate(zip(header, record, strict=True), 1)
    ]


def expected_sampling_errors(files):
    for file in filter_csv_files(files):
        try:
            read_csv(file["file_bytes"], 5)
        except Unreadable as error:
            yield {
                "file_id": file["file_id"],
                "file_name": file["file_name"],
                "reason": str(error),
            }


def infer_type(values):
    non_null = [value.strip(" ") for value in values if value is not None]
    is_complete = len(non_null) == len(values)
    if not values:
        return "object"
    if is_complete and all(
        re.fullmatch(r"[+-]?[0-9]{1,18}", value) for value in non_null
    ):
        return "int64"
    if all(
        re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", value)
        for value in non_null
    ):
        return "float64"
    return (
        "bool"
        if is_complete and all(value.lower() in ("true", "false") for value in non_null)
        else "object"
    )


def dictionary(files):
    for file, header, records in parse_readable_files(files, 5):
        for index, name in enumerate(header):
            values = [record[index] for record in records]
            yield {
                "file_id": file["file_id"],
                "column_position": index + 1,
                "source_file": file["file_name"],
                "source_column": name,
                "target_field": "UNMAPPED",
                "data_type": infer_type(values),
                "sample_value": (values[0] or "nan") if values else "NULL",
            }


def expected_header_drift(files):
    for file, header, _ in parse_readable_files(
        file for file in files if file["file_name"] in FEEDS_BY_FILE_NAME
    ):
        feed = FEEDS_BY_FILE_NAME[file["file_name"]]
        for name in {*header, *feed.headers}:
            expected, actual = (
                names.index(name) + 1 if name in names else None
                for names in (feed.headers, header)
            )
            if expected != actual:
                yield {
                    "file_id": file["file_id"],
                    "header_name": name,
                    "feed": feed.name,
                    "finding": (
                        "absent"
                        if not actual
                        else "unknown" if not expected else "moved"
                    ),
                    "expected_position": expected,
                    "actual_position": actual,
                }


def expected_transcoding(files):
    for file in filter_csv_files(files):
        if (content := file["file_bytes"]) is None:
            continue
        result = {
            "source_encoding": "unknown",
            "text_length": None,
            "text_sha256": None,
        }
        has_utf16_bom = content[:2] in (codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)
        for encoding in ["utf-16"] if has_utf16_bom else ["windows-1252", "utf-8"]:
            try:
                text = content.decode("utf-8-sig" if encoding == "utf-8" else encoding)
            except UnicodeDecodeError:
                continue
            digest = hashlib.sha256(text.encode()).hexdigest()
            result = {
                "source_encoding": encoding,
                "text_length": len(text),
                "text_sha256": digest,
            }
        yield {"file_id": file["file_id"], **result}


def is_valid_value(value, field):
    if value is None:
        return not field.required
    return field.width is None or len(value.rstrip(" ")) <= field.width


def validate_feed_file(file):
    """Return (staging rows, None) for a valid feed file, or ([], rejection reason) for an invalid one."""
    feed = FEEDS_BY_FILE_NAME[file["file_name"]]
    try:
        header, records = read_csv(file["file_bytes"])
    except Unreadable:
        return [], "unreadable"
    if len(set(header)) < len(header) or set(header) - set(feed.headers):
        return [], "bad_header"
    rows = []
    for record_no, record in enumerate(records, 1):
        row = {field.name: None for known_feed in FEEDS for field in known_feed.fields}
        row |= {
            field.name: record[header.index(field.header)]
            for field in feed.fields
            if field.header in header
        }
        raw_id = row["resource_id"]
        if raw_id and not (
            re.fullmatch(" *[+-]?[0-9]+ *", raw_id) and -(2**31) <= int(raw_id) < 2**31
        ):
            return [], "bad_value"
        if not all(is_valid_value(row[field.name], field) for field in feed.fields):
            return [], "bad_value"
        lineage = {
            "file_id": file["file_id"],
            "site_id": file["site_id"],
            "ingested_at": file["landed_at"],
        }
        row["resource_id"] = raw_id and int(raw_id)
        rows.append({**row, **lineage, "feed": feed.name, "record_no": record_no})
    return rows, None


def folders(files):
    files_by_folder = defaultdict(dict)
    for file in files:
        files_by_folder[file["drop_date"], file["site_id"]][file["file_name"]] = file
    return sorted(files_by_folder.items())


def load(files):
    """Return the staged rows and the load report."""
    staged, report = {}, []
    for ((drop_date, site), files_by_name), feed in product(folders(files), FEEDS):
        file = files_by_name.get(feed.file_name)
        rows, reason = validate_feed_file(file) if file else ([], None)
        status = "missing" if not file else "rejected" if reason else "loaded"
        if status == "loaded":
            staged[site, feed] = drop_date, rows
        staged_from, staged_rows = staged.get((site, feed), (None, []))
        report.append(
            {
                "site_id": site,
                "drop_date": drop_date,
                "feed": feed.name,
                "load_status": status,
                "reason": reason,
            }
            | {
                "rows_loaded": len(rows),
                "staged_from": staged_from,
                "rows_staged": len(staged_rows),
            }
        )
    return [row for _, rows in staged.values() for row in rows], report


def first(*values):
    return next((value for value in values if value is not None), None)


def expected_golden_records(rows):
    def recency_key(row):
        activity = first(row["last_check_in"], row["last_online_time"])
        return (
            activity is not None,
            (activity or "").rstrip(" "),
            row["ingested_at"],
            row["file_id"],
            row["record_no"],
        )

    latest_by_serial = defaultdict(dict)
    for row in sorted(rows, key=recency_key):
        if serial := (row["serial_number"] or "").strip(" ").upper():
            latest_by_serial[serial][row["feed"]] = row
    for serial, by_feed in latest_by_serial.items():
        get_intune = by_feed.get("intune", {}).get
        get_sccm = by_feed.get("sccm", {}).get
        yield {
            "serial_number": serial,
            "hostname": first(get_intune("device_name"), get_sccm("device_name")),
            "azure_ad_device_id": get_intune("azure_ad_device_id"),
            "sccm_resource_id": get_sccm("resource_id"),
            "hardware_manufacturer": get_intune("manufacturer"),
            "hardware_model": get_intune("model"),
            "os_family": first(get_intune("os"), get_sccm("operating_system")),
            "os_build_version": first(
                get_intune("os_version"), get_sccm("operating_system_build")
            ),
            "primary_user_email": first(
                get_intune("primary_user_email_address"), get_sccm("primary_users")
            ),
            "in_sccm": int("sccm" in by_feed),
            "in_intune": int("intune" in by_feed),
            "compliance_status": get_intune("compliance"),
        }


def expected_dimension(runs):
    """Upsert each (timestamp, staged rows) run and return the dimension, with insert dates but no surrogate keys."""
    devices = {}
    for run_time, rows in runs:
        for record in expected_golden_records(rows):
            if all(is_valid_value(record[field.name], field) for field in BATCH_FIELDS):
                defaults = {
                    "device_key": None,
                    "last_seen_date": None,
                    "inserted_on": run_time.date(),
                }
                audit = {"modified_date": run_time}
                devices[record["serial_number"]] = (
                    devices.get(record["serial_number"], defaults) | record | audit
                )
    return list(devices.values())


def dimension(files):
    return expected_dimension(
        (
            datetime.combine(drop_date, time(6)),
            load([file for file in files if file["drop_date"] <= drop_date])[0],
        )
        for drop_date in sorted({file["drop_date"] for file in files})
    )


def expected_dimension_by_arrival(files):
    staged, runs = {}, {}
    for file in sorted(files, key=lambda file: (file["landed_at"], file["file_id"])):
        rows, reason = (
            validate_feed_file(file)
            if file["file_name"] in FEEDS_BY_FILE_NAME
            else ([], "no feed")
        )
        if not reason:
            staged[file["site_id"], file["file_name"]] = rows
            runs[file["landed_at"].date()] = file["landed_at"], [
                row for batch in staged.values() for row in batch
            ]
    return expected_dimension(runs.values())


def reporting_view(files):
    states = {
        (1, 1): "Co-Managed (Both)",
        (1, 0): "SCCM-Only (Legacy)",
        (0, 1): "Intune-Only (Cloud)",
    }
    for row in dimension(files):
        owner = row["primary_user_email"]
        status = row.pop("compliance_status")
        modified_at = row.pop("modified_date")
        del row["last_seen_date"]
        yield row | {
            "primary_user_email": first(owner, "unassigned@example.invalid"),
            "management_state": states[row["in_sccm"], row["in_intune"]],
            "identity_assignment_status": (
                "Assigned to User" if (owner or "").strip(" ") else "Unassigned Device"
            ),
            "clean_compliance_status": first(status, "Unknown/Not Enrolled"),
            "last_sync_timestamp": modified_at,
        }


def transcode_utf16_files(files):
    for file in files:
        content = file["file_bytes"] or b""
        try:
            has_utf16_bom = content[:2] in (codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)
            yield {
                **file,
                "file_bytes": (
                    content.decode("utf-16").encode() if has_utf16_bom else content
                ),
            }
        except UnicodeDecodeError:
            continue


def expected_stocktake_gaps(files, workbooks):
    def normalize_serial(serial):
        return {(serial or "").strip(" ").upper()} - {"", *PLACEHOLDER_SERIALS}

    count_dates = defaultdict(list)
    for file, header, records in [
        *parse_readable_files(transcode_utf16_files(files)),
        *workbooks,
    ]:
        serial_indices = [
            index
            for index, name in enumerate(header)
            if name in ("S/N", "Serial", "Seriennr.")
        ]
        for index, record in product(serial_indices[:1], records):
            for serial in normalize_serial(record[index]):
                count_dates[file["site_id"], serial].append(file["drop_date"])
    staged = {
        (row["site_id"], serial)
        for row in load(files)[0]
        for serial in normalize_serial(row["serial_number"])
    }
    stocktake_sites = {site for site, _ in count_dates}
    for site, serial in {
        key for key in (*count_dates, *staged) if key[0] in stocktake_sites
    }:
        last_date = max(count_dates[site, serial], default=None)
        if (site, serial) in staged:
            other_id = None
            finding = "confirmed" if last_date else "not_counted"
        else:
            other_id = min(
                (
                    site_id
                    for site_id, staged_serial in staged
                    if staged_serial == serial
                ),
                default=None,
            )
            finding = "unmanaged" if other_id is None else "other_site"
        yield dict(
            site_id=site,
            serial_number=serial,
            finding=finding,
            last_counted=last_date,
            other_site_id=other_id,
        )


def expected_flat_extract(files):
    for (drop_date, site), folder in folders(files):
        rows_by_feed = {}
        for file, header, records in parse_readable_files(
            folder[name] for name in FEEDS_BY_FILE_NAME if name in folder
        ):
            feed = FEEDS_BY_FILE_NAME[file["file_name"]]
            names = [
                feed.header_of(column)
                for column in ("serial_number", "device_name", feed.os_name, feed.owner)
            ]
            if all(header.count(name) == 1 for name in names):
                projected = (
                    [record[header.index(name)] for name in names] for record in records
                )
                rows_by_feed[feed] = [
                    [(serial or "").strip().upper() or None, *rest]
                    for serial, *rest in projected
                ]
        if len(rows_by_feed) < 2:
            continue
        pairs = [
            (i, s)
            for i, s in product(rows_by_feed[INTUNE], rows_by_feed[SCCM])
            if i[0] and i[0] == s[0]
        ]
        matched_serials = {i[0] for i, _ in pairs}
        pairs += [
            (i, None) for i in rows_by_feed[INTUNE] if i[0] not in matched_serials
        ]
        pairs += [(None, s) for s in rows_by_feed[SCCM] if s[0] not in matched_serials]
        for i, s in pairs:
            values = map(first, i or [None] * 4, s or [None] * 4)
            yield dict(
                zip(
                    ("serial_number", "hostname", "os_name", "primary_user"),
                    values,
                    strict=True,
                )
            ) | {
                "site_id": site,
                "drop_date": drop_date,
                "in_sccm": int(bool(s)),
                "in_intune": int(bool(i)),
                "match_status": (
                    "Co-Managed" if i and s else "Intune-Only" if i else "SCCM-Only"
                ),
            }

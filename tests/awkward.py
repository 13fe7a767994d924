"""Generate small input tables of edge cases. All names, addresses and corrupt files are synthetic test data."""

import codecs
import csv
import io
from datetime import date, datetime, time, timedelta
from random import Random

from fleetmuster.model import FEEDS

SERIALS = [
    *[
        None,
        "",
        " ",
        "\t",
        "\xa0",
        "nan",
        "NAN",
        "DEFAULT SERIAL",
        " default serial ",
        "0000000000",
        "007",
        "7",
    ],
    *[
        "A1",
        " a1 ",
        "\tA1",
        "A1\xa0",
        "A1\n",
        "A 1",
        "É5",
        "é5",
        "😀",
        "\uff21",
        "L" * 256,
        "M" * 255 + "  ",
    ],
    *[f"SN{number}" for number in range(40)],
]
SINGLE_SOURCE_SERIALS = {
    "intune": ["AAB", "Q", "KLMN", "X😀Z", "RRRR", "TUVW"],
    "sccm": ["AB", "AAAB", "R", "KLMO", "XYZ", "XZ", "RRR", "UTVW"],
}
HOSTNAMES = [
    *[
        None,
        "",
        " ",
        ".corp",
        "pc-1",
        "PC-1.corp.example",
        " pc-1 .x",
        "pc-2",
        "PC-3",
        "NULL",
        "#hash",
        "\ufeffmark",
    ],
    *[
        'say "hi", \\ ok',
        "two\nlines",
        "cr\r\nlf\r",
        "bell\x07 \x00\t\xa0tab\x85",
        "Büro 😀",
        '"',
        "\\",
    ],
]
OWNERS = [
    *[
        None,
        "",
        " ",
        "unassigned@example.invalid",
        "Unassigned@Example.Invalid ",
        "@x",
        "CORP\\",
        ",,",
    ],
    *[
        "ann@example.org",
        " ANN@example.org",
        "CORP\\ann",
        "CORP\\bo, corp\\ann,bo@example.org",
        "a\\b\\cy@x@y",
        "bo",
    ],
]
ACTIVITY_TIMES = [
    *[
        None,
        "",
        " ",
        "Never",
        "\t9/1/2025",
        "9/1/2025\n",
        "2025-03-01",
        "2025-3-1 1:02:03",
        "3/1/25",
        "3/1/2025 14:05",
    ],
    *[
        "2/30/2025",
        "2/29/2024",
        "13/1/2025",
        "2025-02-29 10:00:00",
        "2025-03-01 24:00:00",
        "2025-03-01 23:59:60",
    ],
    *[
        "3/9/2025 2:30 AM",
        "2025-03-09 02:30:00",
        "09/01/2025 12:00 AM",
        "9/1/2025 12:59 PM",
        "9/1/2025 0:30 AM",
    ],
    *[
        "9/1/2025 13:00 PM",
        "9/30/2025",
        "10/1/2025",
        " 10/1/2025 ",
        "9/30/2025  ",
        "2025-09-28 23:59:59",
    ],
    *["1970-01-01 00:00:00", "1/1/1500", "2031-01-01 00:00:00"],
]
COMPLIANCE_STATUSES = [
    None,
    " ",
    "Compliant",
    "compliant ",
    " Compliant",
    "Noncompliant",
    "NONCOMPLIANT ",
    "Unknown/Not Enrolled",
]
OS_NAMES = [None, "", " ", "Paneos", "paneos", "Paneos Workstation"]
OS_BUILDS = [
    None,
    " ",
    "0",
    "0.0",
    "0.1",
    "14.9",
    "14.09",
    " 14.9.0 ",
    "14.10",
    "14.9.0.1",
    "1234567890",
    "14.",
    "14.9\n",
]
MANUFACTURERS = [None, "Quillex", "Norvanth, Ltd.", "😀" * 100, "m" * 100 + "   "]
TIMESTAMPS = [
    None,
    datetime(1969, 12, 31, 23, 59, 59, 999_999),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 9, 23, 23, 59),
    datetime(2025, 9, 24),
    datetime(2025, 9, 24, 12, 0, 0, 1),
    datetime(2025, 10, 6, 6),
]
EXPORT_DATES = {
    "intune": [
        date(2025, 9, 20),
        date(2025, 9, 28),
        date(2025, 9, 29),
        date(2025, 10, 1),
        date(2025, 10, 4),
    ],
    "sccm": [
        date(2025, 9, 28),
        date(2025, 10, 1),
        date(2025, 10, 2),
        date(2025, 10, 3),
    ],
}
# Covers a root, a self-reference, a cycle, a missing parent and a deep hierarchy.
PARENT_IDS = {
    1: None,
    2: 2,
    3: 4,
    4: 5,
    5: 3,
    6: 3,
    7: 99,
    8: 1,
    **{n: n - 1 for n in range(9, 20)},
}


def tables(seed):
    """Generate all input tables as lists of dicts, keyed by table name."""
    rng = Random(seed)
    return {
        **{f"{feed.name}_exports": _exports(rng, feed) for feed in FEEDS},
        "device_dim": _generate_dimension(rng),
        "raw_files": _generate_files(rng),
        "device_logs": _generate_logs(rng),
        "departments": [
            {
                "department_id": department_id,
                "department_name": rng.choice([None, "Lab"]),
                "parent_department_id": parent_id,
            }
            for department_id, parent_id in PARENT_IDS.items()
        ],
        "department_assignments": [
            {
                "device_key": rng.choice([None, *range(-5, 80, 3)]),
                "department_id": rng.choice([None, *range(22)]),
                "assigned_at": rng.choice(TIMESTAMPS),
            }
            for _ in range(90)
        ],
        "match_reviews": [
            {
                "review_id": review_id,
                "intune_seq": rng.randrange(-120, 320),
                "sccm_seq": rng.randrange(-120, 320),
                "queued_at": datetime(2025, 10, rng.randint(10, 14)),
                "same_device": rng.choice([None, True, False]),
            }
            for review_id in range(60)
        ],
    }


def _choose_with_rare_value(rng, rare_value, common_values):
    return rare_value if rng.random() < 0.01 else rng.choice(common_values)


def _generate_record(rng, feed):
    ids = [None, " ", *[f"id-{rng.randrange(2000)}", f" ID-{rng.randrange(2000)}"]]
    common_fields = {
        "serial_number": rng.choice(
            SERIALS[:22]
            + SERIALS[23:]
            + SINGLE_SOURCE_SERIALS[feed.name]
            + ["DEFAULT SERIAL"] * 15
        ),
        "device_name": rng.choice(HOSTNAMES),
        feed.activity: rng.choice(ACTIVITY_TIMES),
        feed.owner: rng.choice(OWNERS),
        feed.os_name: _choose_with_rare_value(rng, "s" * 101, OS_NAMES),
        feed.os_build: rng.choice(OS_BUILDS),
    }
    if feed.name == "sccm":
        resource_id = rng.choice([None, rng.randrange(-5, 2000)])
        return {
            **common_fields,
            "resource_id": resource_id,
            "currently_logged_on_user": rng.choice(OWNERS),
        }
    return {
        **common_fields,
        "device_id": rng.choice(ids),
        "azure_ad_device_id": rng.choice(
            [*ids, "00000000-0000-0000-0000-000000000000"]
        ),
        "compliance": rng.choice(COMPLIANCE_STATUSES),
        "manufacturer": _choose_with_rare_value(rng, "m" * 101, MANUFACTURERS),
        "model": rng.choice([None, "😀" * 255]),
    }


def _exports(rng, feed):
    rows = []
    for ingest_seq in rng.sample(range(-100, 300), 300):
        export_date = rng.choice(EXPORT_DATES[feed.name])
        ingested_at = datetime.combine(export_date, time(2, 0, 0, 5)) + timedelta(
            days=rng.choice([-1, 0, 0, 0, 2])
        )
        record = {
            **_generate_record(rng, feed),
            "export_date": export_date,
            "ingested_at": ingested_at,
        }
        rows.append(
            {
                **(rows[-1] if rows and rng.random() < 0.1 else record),
                "ingest_seq": ingest_seq,
            }
        )
    rows[0] = {**rows[0], "serial_number": SERIALS[22]}
    null_serial_row = {
        "ingest_seq": 2**40,
        "export_date": date(2025, 9, 30),
        "ingested_at": datetime(2025, 9, 30),
    }
    return rows + [null_serial_row]


def _generate_dimension(rng):
    serials = rng.sample(SERIALS[1:], 35)
    return [
        {
            "device_key": 3 * index - 5,
            "serial_number": serial,
            "hostname": rng.choice(HOSTNAMES[1:]),
            "sccm_resource_id": rng.choice([None, 2**40]),
            "hardware_manufacturer": rng.choice(MANUFACTURERS),
            "os_family": rng.choice(OS_NAMES[:4]),
            "os_build_version": rng.choice(OS_BUILDS),
            "primary_user_email": rng.choice(OWNERS),
            "in_sccm": rng.choice([0, 1, 1, 2]),
            "in_intune": rng.choice([0, 1, 1, -1]),
            "compliance_status": rng.choice(COMPLIANCE_STATUSES),
            "last_seen_date": rng.choice(TIMESTAMPS),
            "modified_date": rng.choice(TIMESTAMPS),
        }
        for index, serial in enumerate(serials)
    ]


def _generate_logs(rng):
    events = [
        {
            "log_id": log_id,
            "serial_number": rng.choice([*SERIALS, "STRAY", " stray", *["A1"] * 30]),
            "logged_at": rng.choice(TIMESTAMPS),
            "received_at": datetime(2025, 10, 1),
            "event_type": rng.choice(
                [None, "logon", "logon", "Logon", "compliance_scan", "compliance_scan"]
            ),
            "user_email": rng.choice(OWNERS),
            "outcome": rng.choice(
                [None, "success", "success", "failure", "failure", "FAILURE"]
            ),
        }
        for log_id in rng.sample(range(-50, 1000), 600)
    ]
    return events + rng.choices(events, k=150)


def _generate_feed_file(rng, feed):
    fields = rng.sample(feed.fields, len(feed.fields) - (rng.random() < 0.15))
    if rng.random() < 0.6:
        fields.sort(key=feed.fields.index)
    records = [_generate_record(rng, feed) for _ in range(rng.choice([0, 1, 3, 7, 12]))]
    for record in records:
        record["device_name"] = (record["device_name"] or "N/A").replace("\0", "")
        record["resource_id"] = _choose_with_rare_value(
            rng, rng.choice(["1.0", "2147483648", " "]), [None, "+7", "-007", "NaN"]
        )
    header = [field.header for field in fields] + rng.choice(
        [[]] * 12 + [["Encrypted"], [fields[0].header]]
    )
    buffer = io.StringIO()
    writer = csv.writer(buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
    writer.writerows(
        [header, *[[record.get(field.name) for field in fields] for record in records]]
    )
    content = buffer.getvalue()
    edge_case_payloads = [
        None,
        b"",
        content.encode("utf-16"),
        content.encode("cp1252", "replace"),
        content.encode() + b"\x81",
        content.encode() + b'"cut off',
        content.encode() + b"," * 20,
        b"\r\n\n" + content.encode() + b"short\n\n",
        codecs.BOM_UTF8 + content.encode(),
    ]
    return rng.choice(edge_case_payloads + [content.encode()] * 14)


def _generate_files(rng):
    files, previous_contents = [], {}
    for site_id in range(1, 13):
        for drop_date in rng.sample(
            [date(2025, 9, 26), date(2025, 9, 30), date(2025, 10, 5)], rng.randint(2, 3)
        ):
            contents = {
                feed.file_name: _generate_feed_file(rng, feed)
                for feed in FEEDS
                if rng.random() < 0.9
            }
            contents[
                rng.choice(
                    ["notes.txt", "SCCM.CSV", "old/Intune.csv", "_copy.csv", "bad.xlsx"]
                )
            ] = b"a,b\n1,"
            for name, content in contents.items():
                if rng.random() < 0.2:
                    content = previous_contents.get((site_id, name), content)
                previous_contents[site_id, name] = content
                landed_at = datetime.combine(drop_date, time(rng.randint(1, 2)))
                files.append(
                    {
                        "site_id": site_id,
                        "drop_date": drop_date,
                        "file_name": name,
                        "landed_at": landed_at,
                        "file_bytes": content,
                    }
                )
    file_ids = rng.sample(range(-20, 500), len(files))
    return [
        {**file, "file_id": file_id}
        for file, file_id in zip(files, file_ids, strict=True)
    ]

"""Schemas and constraints for the two inventory feeds and the device dimension."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Shown in place of a missing owner.
OWNER_PLACEHOLDER = "unassigned@example.invalid"

# Placeholders reported by firmware and directory services when no real id exists. Each is shared by many devices.
PLACEHOLDER_SERIALS = ("DEFAULT SERIAL", "0000000000")
PLACEHOLDER_DIRECTORY_ID = "00000000-0000-0000-0000-000000000000"

# Strings that spreadsheets and export tools use to represent null.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# A device is overdue if it was last seen more than this many calendar days ago.
OVERDUE_DAYS = 7

TEXT = StringType()


@dataclass(frozen=True)
class Field:
    """A column definition with its constraints and, if it is loaded from files, its CSV header."""

    name: str
    header: str | None = None
    width: int | None = None
    type: DataType = TEXT
    required: bool = False


def build_schema(fields: Iterable[Field]) -> StructType:
    """Build the Spark schema for `fields`. Parquet does not enforce length or not-null constraints, so the jobs do."""
    return StructType([StructField(field.name, field.type) for field in fields])


@dataclass(frozen=True)
class Feed:
    """A device management system's export, with its columns mapped to the roles common to all feeds."""

    name: str
    file_name: str
    fields: tuple[Field, ...]
    enrolment: str
    activity: str
    owner: str
    os_name: str
    os_build: str

    @property
    def headers(self) -> list[str]:
        """The expected CSV headers, in order."""
        return [field.header for field in self.fields]

    def header_of(self, column: str) -> str | None:
        """Return the CSV header for a staging `column`, or None if this feed has no such column."""
        return next(
            (field.header for field in self.fields if field.name == column), None
        )


# The columns of each export: staging name, CSV header and maximum length in characters.
INTUNE = Feed(
    name="intune",
    file_name="Intune.csv",
    fields=(
        Field("device_id", "Device ID", 255),
        Field("device_name", "Device name", 255),
        Field("compliance", "Compliance", 100),
        Field("os", "OS", 100),
        Field("os_version", "OS version", 100),
        Field("primary_user_email_address", "Primary user email address", 255),
        Field("last_check_in", "Last check-in", 100),
        Field("model", "Model", 255),
        Field("manufacturer", "Manufacturer", 255),
        Field("serial_number", "Serial number", 255),
        Field("azure_ad_device_id", "Azure AD Device ID", 255),
    ),
    enrolment="device_id",
    activity="last_check_in",
    owner="primary_user_email_address",
    os_name="os",
    os_build="os_version",
)
SCCM = Feed(
    name="sccm",
    file_name="SCCM.csv",
    fields=(
        Field("device_name", "Name", 255),
        Field("primary_users", "Primary User(s)", 255),
        Field("currently_logged_on_user", "Currently Logged on User", 255),
        Field("client_activity", "Client Activity", 100),
        Field("last_online_time", "Last Online Time", 100),
        Field("operating_system", "Operating System", 255),
        Field("operating_system_build", "Operating System Build", 100),
        Field("resource_id", "Resource ID", type=LongType()),
        Field("serial_number", "Serial Number", 255),
    ),
    enrolment="resource_id",
    activity="last_online_time",
    owner="primary_users",
    os_name="operating_system",
    os_build="operating_system_build",
)
FEEDS = (INTUNE, SCCM)

SERIAL = Field("serial_number", width=255, required=True)

# Attributes that an upsert overwrites on a matched device.
ATTRIBUTE_FIELDS = (
    Field("hostname", width=255, required=True),
    Field("azure_ad_device_id", width=255),
    Field("sccm_resource_id", type=LongType()),
    Field("hardware_manufacturer", width=100),
    Field("hardware_model", width=255),
    Field("os_family", width=100),
    Field("os_build_version", width=100),
    Field("primary_user_email", width=255),
    Field("in_sccm", type=IntegerType(), required=True),
    Field("in_intune", type=IntegerType(), required=True),
    Field("compliance_status", width=100),
)
ATTRIBUTES = tuple(field.name for field in ATTRIBUTE_FIELDS)
BATCH_FIELDS = (SERIAL, *ATTRIBUTE_FIELDS)

DIMENSION_FIELDS = (
    Field("device_key", type=LongType(), required=True),
    *BATCH_FIELDS,
    Field("last_seen_date", type=TimestampNTZType()),
    Field("modified_date", type=TimestampNTZType()),
)
DIMENSION_SCHEMA = build_schema(DIMENSION_FIELDS)

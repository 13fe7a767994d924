"""Source-to-target mappings for the device pipeline, and the layout of the target dimension."""

from __future__ import annotations

from collections.abc import Sequence

from fleetmuster.model import ATTRIBUTES, FEEDS
from fleetmuster.operators.unify import RecencyKey, Source, SourceMapping
from fleetmuster.operators.upsert import DimensionLayout

DEVICE_LAYOUT = DimensionLayout(
    "device_key", "serial_number", ATTRIBUTES, "modified_date"
)


def merge_order(
    activity_col: str,
    compare_as: str = "text",
    tiebreakers: Sequence[str] = ("ingest_seq",),
) -> tuple[RecencyKey, ...]:
    """Return the sort keys that pick the latest row per serial: activity, ingestion time, then position in the load.

    With `text` comparison, 9/30/2025 sorts after 10/1/2025. This is the default because existing dimensions were built
    that way; pass `time` to compare parsed timestamps instead.
    """
    return (
        RecencyKey(activity_col, compare_as),
        RecencyKey("ingested_at"),
        *[RecencyKey(column) for column in tiebreakers],
    )


def build_device_mapping(
    compare_as: str = "text", tiebreakers: Sequence[str] = ("ingest_seq",)
) -> SourceMapping:
    """Map both feeds to the dimension's attributes. Intune takes precedence when both provide a field."""
    return SourceMapping(
        key="serial_number",
        sources={
            feed.name: Source(
                "serial_number", merge_order(feed.activity, compare_as, tiebreakers)
            )
            for feed in FEEDS
        },
        fields={
            "hostname": ["intune.device_name", "sccm.device_name"],
            "azure_ad_device_id": ["intune.azure_ad_device_id"],
            "sccm_resource_id": ["sccm.resource_id"],
            "hardware_manufacturer": ["intune.manufacturer"],
            "hardware_model": ["intune.model"],
            "os_family": ["intune.os", "sccm.operating_system"],
            "os_build_version": ["intune.os_version", "sccm.operating_system_build"],
            "primary_user_email": [
                "intune.primary_user_email_address",
                "sccm.primary_users",
            ],
            "compliance_status": ["intune.compliance"],
        },
    )


DEVICE_MAPPING = build_device_mapping()

# Adds agent logons as a third source, and prioritises the most reliable source for each field.
LOGON_MAPPING = SourceMapping(
    key="serial_number",
    sources={
        **DEVICE_MAPPING.sources,
        "logs": Source(
            "serial_number", (RecencyKey("logged_at"), RecencyKey("log_id"))
        ),
    },
    fields={
        "hostname": ["sccm.device_name", "intune.device_name"],
        "os_build_version": ["intune.os_version", "sccm.operating_system_build"],
        "primary_user_email": [
            "intune.primary_user_email_address",
            "logs.user_email",
            "sccm.primary_users",
        ],
    },
)

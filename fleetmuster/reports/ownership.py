"""Device ownership reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, size, struct

from fleetmuster.functions.labels import COMPLIANT
from fleetmuster.functions.text import (
    extract_account_names,
    is_blank,
    equals_ignore_case,
    normalize_user_key,
)
from fleetmuster.reports.activity import deduplicate_events


def devices_per_user(dimension: DataFrame) -> DataFrame:
    """Count devices per account. An email address and a domain account with the same name count as one user."""
    return (
        dimension.select(
            extract_account_names("primary_user_email").alias("accounts"),
            equals_ignore_case("compliance_status", COMPLIANT).alias("compliant"),
        )
        .select(
            explode("accounts").alias("account"),
            (size("accounts") > 1).alias("shared"),
            "compliant",
        )
        .groupBy("account")
        .agg(
            count("*").alias("device_count"),
            count_if("shared").alias("shared_devices"),
            count_if("compliant").alias("compliant_devices"),
        )
    )


def ghost_device_owners(dimension: DataFrame, logs: DataFrame) -> DataFrame:
    """For each device without an owner, suggest the user with the most successful logons to it."""
    logons = logs.filter(
        (col("event_type") == "logon")
        & (col("outcome") == "success")
        & ~is_blank("user_email")
        & ~is_blank("serial_number")
    )
    logon_stats = (
        deduplicate_events(logons, normalize_user_key("user_email").alias("account"))
        .groupBy("serial_number", "account")
        .count()
        .groupBy("serial_number")
        .agg(
            F.min(struct(-col("count"), "account"))["account"].alias("suggested_owner"),
            F.max("count").alias("owner_logons"),
            F.sum("count").alias("total_logons"),
        )
    )
    return (
        dimension.filter(is_blank("primary_user_email"))
        .join(logon_stats, "serial_number", "left")
        .select(
            "device_key",
            "serial_number",
            "suggested_owner",
            "owner_logons",
            "total_logons",
        )
        .fillna(0, ["owner_logons", "total_logons"])
    )

"""Post-run data quality audits of the device dimension."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    lit,
    struct,
    when,
)

from fleetmuster.functions.labels import AUDIT_STATE, PRIMARY_SOURCE
from fleetmuster.functions.ratios import percentage
from fleetmuster.functions.text import (
    is_blank,
    normalize_merge_key,
    equals_ignore_case,
    normalize_hostname,
    parse_version,
)
from fleetmuster.functions.times import calendar_days_between, timestamp_ntz_literal
from fleetmuster.model import BATCH_FIELDS, OVERDUE_DAYS, OWNER_PLACEHOLDER
from fleetmuster.operators.constraints import has_violations, count_key_violations
from fleetmuster.operators.joins import lookup_join
from fleetmuster.operators.running import running_totals
from fleetmuster.operators.unify import union_all
from fleetmuster.sources.scratch import ScratchSpace


def _percentage_of_total(count_col: str) -> Column:
    # The unpartitioned window is safe: there is one row per management state, four at most.
    return percentage(col(count_col), F.sum(count_col).over(Window.partitionBy()))


def fleet_distribution(dimension: DataFrame) -> DataFrame:
    """Return the device count and percentage of the fleet for each management state present."""
    return (
        dimension.groupBy(AUDIT_STATE.of().alias("management_state"))
        .agg(count("*").alias("device_count"))
        .withColumn("percentage_of_fleet", _percentage_of_total("device_count"))
    )


def baseline_drift(baseline: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Compute the change in management state distribution from `baseline` to `snapshot`."""
    state = AUDIT_STATE.of().alias("management_state")
    is_new = col("is_new")
    zero = lit(0).cast("decimal(5,2)")
    return (
        baseline.select(state, lit(False).alias("is_new"))
        .union(snapshot.select(state, lit(True)))
        .groupBy("management_state")
        .agg(count_if(~is_new).alias("old_count"), count_if(is_new).alias("new_count"))
        .withColumns(
            {
                "count_change": col("new_count") - col("old_count"),
                "old_percentage": coalesce(_percentage_of_total("old_count"), zero),
                "new_percentage": coalesce(_percentage_of_total("new_count"), zero),
            }
        )
        .withColumn(
            "percentage_change",
            (col("new_percentage") - col("old_percentage")).cast("decimal(5,2)"),
        )
    )


def integrity_gaps(
    dimension: DataFrame, placeholder: str = OWNER_PLACEHOLDER
) -> DataFrame:
    """Count missing serials, hostnames and owners, and compute the percentage of devices with a non-placeholder owner.

    Only a null owner counts as unassigned here. An empty dimension returns a total of 0 and null metrics, so it
    cannot be mistaken for one with no issues.
    """

    def count_where(condition: Column) -> Column:
        return F.sum(condition.cast("long"))

    owner = col("primary_user_email")
    owned_count = count_where(
        owner.isNotNull() & ~equals_ignore_case(owner, placeholder)
    )
    return dimension.agg(
        count("*").alias("total_reconciled_assets"),
        count_where(is_blank("serial_number")).alias("missing_serial_numbers"),
        count_where(is_blank("hostname")).alias("missing_hostnames"),
        count_where(owner.isNull()).alias("unassigned_devices_count"),
        percentage(owned_count, count("*")).alias("user_association_completeness_rate"),
    )


def dimension_health(dimension: DataFrame) -> DataFrame:
    """Run data quality checks on the dimension, returning one row per check with its violation count in `findings`.

    An unnormalized serial never matches the merge key, so a run would insert its device a second time.
    """
    violations = {
        "blank_serials": is_blank("serial_number"),
        "uncleaned_serials": normalize_merge_key("serial_number")
        != col("serial_number"),
        "blank_hostnames": is_blank("hostname"),
        "orphaned_devices": AUDIT_STATE.of() == AUDIT_STATE.otherwise,
        "broken_rules": has_violations(BATCH_FIELDS),
    }
    counts = (
        count_key_violations(dimension, "device_key", "serial_number").toDF(
            "repeated_device_keys", "repeated_serials"
        ),
        dimension.agg(
            *[count_if(condition).alias(name) for name, condition in violations.items()]
        ),
    )
    checks = union_all(
        df.unpivot([], df.columns, "check_name", "findings") for df in counts
    )
    return checks.withColumn("passed", col("findings") == 0)


def retained_devices(dimension: DataFrame, batch: DataFrame) -> DataFrame:
    """Find stored devices that would go stale because merging the golden records in `batch` would not update them.

    `reason` is "absent" if no feed exports the device, or "quarantined" if its golden record violates a constraint.
    """
    incoming = batch.select(
        "serial_number", has_violations(BATCH_FIELDS).alias("quarantined")
    )
    reason = when(col("quarantined").isNull(), "absent").when(
        col("quarantined"), "quarantined"
    )
    return (
        dimension.join(incoming, "serial_number", "left")
        .select(
            "device_key",
            "serial_number",
            "hostname",
            "modified_date",
            reason.alias("reason"),
        )
        .filter(col("reason").isNotNull())
    )


def stale_devices(
    dimension: DataFrame, audit_time: datetime, days: int = OVERDUE_DAYS
) -> DataFrame:
    """Find devices not reconciled for more than `days` calendar days, which are likely lost or retired."""
    return dimension.select(
        "hostname",
        "serial_number",
        "primary_user_email",
        PRIMARY_SOURCE.of().alias("primary_source"),
        col("modified_date").alias("last_reconciled_timestamp"),
        calendar_days_between(
            col("modified_date"), timestamp_ntz_literal(audit_time)
        ).alias("days_since_sync"),
    ).filter(
        col("last_reconciled_timestamp")
        < date_sub(timestamp_ntz_literal(audit_time), days).cast("timestamp_ntz")
    )


def hostname_collisions(dimension: DataFrame) -> DataFrame:
    """Find devices that share a short hostname and flag the most recently reconciled one in each group."""
    devices = dimension.withColumn("short_name", normalize_hostname("hostname")).filter(
        col("short_name").isNotNull()
    )
    collisions = (
        devices.groupBy("short_name")
        .agg(
            count("*").alias("count"),
            F.max(struct("modified_date", "device_key")).alias("newest"),
        )
        .filter(col("count") > 1)
    )
    output_cols = ["device_key", "serial_number", "hostname", "short_name"]
    return lookup_join(
        devices.select(*output_cols),
        collisions,
        "short_name",
        "inner",
        counts=collisions,
    ).select(
        *output_cols,
        col("count").alias("devices_sharing"),
        (col("device_key") == col("newest.device_key")).alias("is_newest"),
    )


def with_build_lag(
    devices: DataFrame,
    family_col: str,
    version_col: str,
    how: str,
    scratch: ScratchSpace,
) -> DataFrame:
    """Add counts of newer builds in the same OS family (`builds_behind`) and devices running them (`devices_ahead`).

    Devices without an OS family or a dotted version are dropped if `how` is "inner" and get nulls if it is "left".
    Versions are parsed and ranked once per distinct version string.
    """
    versions = scratch.keep(
        devices.groupBy(family_col, version_col)
        .count()
        .withColumn("number", parse_version(version_col))
    )
    builds = (
        versions.dropna()
        .groupBy(family_col, "number")
        .agg(F.sum("count").alias("devices"))
    )
    increments = {"builds_so_far": lit(1), "devices_so_far": col("devices")}
    build_lag = (
        running_totals(builds, [family_col], col("number"), increments, descending=True)
        .join(versions, [family_col, "number"])
        .select(
            family_col,
            version_col,
            (col("builds_so_far") - 1).alias("builds_behind"),
            (col("devices_so_far") - col("devices")).alias("devices_ahead"),
        )
    )
    return lookup_join(
        devices, build_lag, [family_col, version_col], how, counts=versions
    )


def os_build_lag(dimension: DataFrame) -> DataFrame:
    """Report patch compliance: how far each device with a dotted build number lags its OS family's latest build."""
    devices = dimension.select("device_key", "os_family", "os_build_version")
    with_lag = with_build_lag(
        devices,
        "os_family",
        "os_build_version",
        "inner",
        ScratchSpace(devices.sparkSession, "builds"),
    )
    return with_lag.select(*devices.columns, "builds_behind", "devices_ahead")

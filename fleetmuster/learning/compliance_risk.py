"""Predict which compliant devices are likely to become noncompliant in upcoming exports.

The model estimates the probability of noncompliance in the next export. Every earlier export in which a device was
compliant is a training example, so a few days of history already provide several examples per device.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lead, least, lit, struct

from fleetmuster.functions.labels import COMPLIANT, NONCOMPLIANT
from fleetmuster.functions.text import is_blank, equals_ignore_case
from fleetmuster.functions.times import activity_time, calendar_days_between
from fleetmuster.learning.logistic import LogisticModel, log2_bucket, evaluate_auc
from fleetmuster.model import INTUNE
from fleetmuster.plans.warehouse import Warehouse
from fleetmuster.reports.audits import with_build_lag
from fleetmuster.session import run_concurrently
from fleetmuster.sources.scratch import ScratchSpace

MODEL_NAME = "noncompliance_risk"
FEATURES = (
    "failed_before",
    "earlier_failures",
    "builds_behind",
    "build_unknown",
    "idle",
    "ownerless",
)


def build_compliance_history(intune_df: DataFrame) -> DataFrame:
    """Return one row per device ID and export date with its state, cumulative failures and next-export label."""
    idle_days = calendar_days_between(
        activity_time(INTUNE.activity), col("export_date")
    )
    snapshots_df = (
        intune_df.filter(col("device_id").isNotNull())
        .groupBy("device_id", "export_date")
        .agg(
            F.max(equals_ignore_case("compliance", COMPLIANT)).alias("compliant"),
            F.max(equals_ignore_case("compliance", NONCOMPLIANT)).alias("fails"),
            F.max(struct(INTUNE.os_name, INTUNE.os_build)).alias("build"),
            F.min(idle_days).alias("idle_days"),
            F.min(is_blank(INTUNE.owner)).alias("ownerless"),
        )
    )
    window = Window.partitionBy("device_id").orderBy("export_date")
    window_columns = {
        "failures": count_if("fails").over(window),
        "fails_next": lead("fails").over(window),
    }
    return snapshots_df.select("*", "build.*").drop("build").withColumns(window_columns)


def with_features(history_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Compute model features for the compliant rows returned by `build_compliance_history`."""
    build_lag_df = with_build_lag(
        history_df, INTUNE.os_name, INTUNE.os_build, "left", scratch
    )
    return build_lag_df.filter("compliant").select(
        "device_id",
        "export_date",
        "fails_next",
        (col("failures") > 0).alias("failed_before"),
        log2_bucket(col("failures"), most=4).alias("earlier_failures"),
        least(coalesce("builds_behind", lit(0)), lit(6)).alias("builds_behind"),
        col("builds_behind").isNull().alias("build_unknown"),
        log2_bucket(col("idle_days"), most=4).alias("idle"),
        "ownerless",
    )


def score_devices(
    warehouse: Warehouse, intune_df: DataFrame, as_of: date, exports_ahead: int = 3
) -> DataFrame:
    """Score the noncompliance risk of each device that is compliant in the latest export on or before `as_of`.

    The prediction horizon is `exports_ahead` exports. Data after the cutoff does not affect the scores. Saves the
    scores, the model and its evaluation metrics on any later exports.
    """
    pre_cutoff_df = intune_df.filter(col("export_date") <= as_of)
    future_failures_df = (
        intune_df.filter(
            (col("export_date") > as_of)
            & equals_ignore_case("compliance", NONCOMPLIANT)
        )
        .select("device_id", lit(True).alias("failed"))
        .distinct()
    )
    with ScratchSpace(warehouse.spark, "risk") as scratch:
        features_df = scratch.keep(
            with_features(
                scratch.keep(build_compliance_history(pre_cutoff_df)), scratch
            )
        )
        model = LogisticModel.fit(
            features_df.filter(col("fails_next").isNotNull()), FEATURES, "fails_next"
        )
        latest_df = features_df.filter(
            col("export_date") == pre_cutoff_df.agg(F.max("export_date")).scalar()
        )
        risk = 1 - F.pow(1 - model.probability(), exports_ahead)
        scores_df = warehouse.report(MODEL_NAME).replace(
            latest_df.select(
                "device_id",
                col("export_date").alias("cut_date"),
                risk.alias("risk_score"),
            )
        )
    metrics_df = evaluate_auc(
        scores_df.join(future_failures_df, "device_id", "left").fillna(
            {"failed": False}
        ),
        "risk_score",
        "failed",
    )
    run_concurrently(
        warehouse.spark,
        lambda: model.save(warehouse.model(MODEL_NAME)),
        lambda: warehouse.report(f"{MODEL_NAME}_quality").replace(metrics_df),
    )
    return scores_df

"""Queries that train a model on the input tables and apply it."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from fleetmuster.learning import compliance_risk, field_mapping, record_match, unkeyed
from fleetmuster.queries.trial import (
    RISK_AS_OF,
    RUN_TIME,
    TRAINING_CUTOFF,
    create_empty_warehouse,
    create_seeded_warehouse,
)
from fleetmuster.sources.dataset import Dataset


def learned_record_match(
    spark: SparkSession, data_dir: str, learn_before: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability that each recently queued record pair refers to the same device."""
    dataset = Dataset(spark, data_dir)
    return record_match.score_queue(
        create_empty_warehouse(spark),
        dataset.exports(),
        dataset.table("match_reviews"),
        learn_before,
    )


def learned_noncompliance_risk(
    spark: SparkSession, data_dir: str, as_of: date = RISK_AS_OF
) -> DataFrame:
    """Predict each compliant device's risk of becoming noncompliant in upcoming nightly exports."""
    intune = Dataset(spark, data_dir).table("intune_exports")
    return compliance_risk.score_devices(create_empty_warehouse(spark), intune, as_of)


def suggest_field_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a target dimension field for each column of each landed file."""
    dataset = Dataset(spark, data_dir)
    return field_mapping.suggest_field_mapping(
        create_seeded_warehouse(dataset), dataset.table("raw_files")
    )


def resolve_unkeyed_devices(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Resolve each record with a blank, placeholder or mistyped serial to a device in the dimension."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_seeded_warehouse(dataset)
    exports = dataset.exports()
    model = record_match.train(warehouse, exports, dataset.table("match_reviews"))
    return unkeyed.resolve_unkeyed(warehouse, exports, model, run_time)

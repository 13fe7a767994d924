"""Train a record linkage model on technician-labelled pairs to predict whether two records are the same device.

Serial numbers are not used as features, because the model is intended for records without a usable serial.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    least,
    lit,
    lower,
    regexp_extract_all,
    size,
    struct,
    substring_index,
    to_json,
    xxhash64,
)

from fleetmuster.functions.text import (
    extract_account_names,
    sanitize,
    normalize_user_key,
)
from fleetmuster.functions.times import (
    activity_time,
    calendar_days_between,
    timestamp_ntz_literal,
)
from fleetmuster.learning.logistic import LogisticModel, log2_bucket, evaluate_auc
from fleetmuster.model import FEEDS, SCCM, Feed
from fleetmuster.operators.joins import lookup_join
from fleetmuster.plans.warehouse import Warehouse
from fleetmuster.session import run_concurrently
from fleetmuster.sources.exports import Exports
from fleetmuster.sources.scratch import ScratchSpace

MODEL_NAME = "record_match"


def build_device_description(feed: Feed) -> Column:
    """Build a struct of device attributes from a staged row of `feed`, using a schema common to all feeds."""
    user_cols = (
        [feed.owner, "currently_logged_on_user"] if feed is SCCM else [feed.owner]
    )
    return struct(
        col("device_name").alias("name"),
        concat_ws(",", *user_cols).alias("users"),
        col(feed.os_name).alias("system"),
        col(feed.os_build).alias("build"),
        col(feed.activity).alias("activity"),
        "export_date",
    )


def normalize_attributes(description: Column) -> Column:
    """Normalize a device description for matching. Names are tokenized to tolerate a prefix, suffix or domain."""
    tokens = regexp_extract_all(
        lower(sanitize(description["name"])), lit(r"[\p{L}\p{N}]+"), 0
    )
    return struct(
        coalesce(array_distinct(tokens), array()).alias("words"),
        coalesce(extract_account_names(description["users"]), array()).alias(
            "accounts"
        ),
        substring_index(normalize_user_key(description["system"]), " ", 1).alias(
            "system"
        ),
        normalize_user_key(description["build"]).alias("build"),
        calendar_days_between(
            activity_time(description["activity"]), description["export_date"]
        ).alias("idle_days"),
    )


def hash_match_attributes(attributes: Column) -> Column:
    """Hash everything `build_comparison_features` uses from a record, except which tokens and users it shares."""
    presence_flags = [size(attributes[field]) > 0 for field in ("words", "accounts")]
    scalar_fields = [attributes[field] for field in ("system", "build", "idle_days")]
    return xxhash64(
        to_json(
            struct(
                *presence_flags,
                _is_named_after_user(attributes, attributes),
                *scalar_fields,
            )
        )
    )


def _is_named_after_user(name_record: Column, user_record: Column) -> Column:
    user_tokens = regexp_extract_all(
        array_join(user_record["accounts"], " "), lit(r"[\p{L}\p{N}]{4,}"), 0
    )
    return arrays_overlap(name_record["words"], user_tokens)


def build_comparison_features(left: Column, right: Column) -> dict[str, Column]:
    """Build features from two records' normalized attributes. Missing values count as neither match nor mismatch."""

    def both_non_empty(field: str) -> Column:
        return (size(left[field]) > 0) & (size(right[field]) > 0)

    shared_token_count = size(array_intersect(left["words"], right["words"]))
    is_name_subset = shared_token_count == least(
        size(left["words"]), size(right["words"])
    )
    has_shared_user = arrays_overlap(left["accounts"], right["accounts"])
    named_after_other_user = _is_named_after_user(left, right) | _is_named_after_user(
        right, left
    )
    named_after_any_user = (
        named_after_other_user
        | _is_named_after_user(left, left)
        | _is_named_after_user(right, right)
    )
    flags = {
        "same_name": both_non_empty("words") & is_name_subset,
        "other_name": both_non_empty("words") & ~is_name_subset & ~named_after_any_user,
        "related_name": (shared_token_count > 0) & ~is_name_subset,
        "named_after_user": named_after_other_user,
        "same_user": has_shared_user,
        "other_user": both_non_empty("accounts") & ~has_shared_user,
        "other_system": left["system"] != right["system"],
        "same_build": left["build"] == right["build"],
        "other_build": left["build"] != right["build"],
    }
    return {
        **{name: flag.eqNullSafe(True) for name, flag in flags.items()},
        "idle_gap": log2_bucket(F.abs(left["idle_days"] - right["idle_days"]), most=6),
    }


def with_comparison_features(
    pairs_df: DataFrame, left_col: str, right_col: str
) -> tuple[DataFrame, list[str]]:
    """Replace the two attribute columns with comparison features, and return the DataFrame and the feature names."""
    features = build_comparison_features(col(left_col), col(right_col))
    return pairs_df.withColumns(features).drop(left_col, right_col), list(features)


def get_queued_pairs(exports: Exports, reviews_df: DataFrame) -> DataFrame:
    """Join each queued pair to its records' attributes, one column per feed. Missing records get empty attributes."""
    pairs_df = reviews_df
    for feed in FEEDS:
        join_key = f"{feed.name}_seq"
        descriptions_df = exports[feed.name].select(
            col("ingest_seq").alias(join_key),
            build_device_description(feed).alias(feed.name),
        )
        pairs_df = lookup_join(
            pairs_df,
            descriptions_df,
            join_key,
            counts=reviews_df.groupBy(join_key).count(),
        )
    return pairs_df.withColumns(
        {feed.name: normalize_attributes(col(feed.name)) for feed in FEEDS}
    )


def train(
    warehouse: Warehouse, exports: Exports, reviews_df: DataFrame
) -> LogisticModel:
    """Train the model on all labelled pairs in `reviews_df` and save it."""
    labelled_df = get_queued_pairs(
        exports, reviews_df.filter(col("same_device").isNotNull())
    )
    model = LogisticModel.fit(
        *with_comparison_features(labelled_df, *[feed.name for feed in FEEDS]),
        "same_device",
    )
    model.save(warehouse.model(MODEL_NAME))
    return model


def score_queue(
    warehouse: Warehouse,
    exports: Exports,
    reviews_df: DataFrame,
    training_cutoff: datetime,
) -> DataFrame:
    """Train on labelled pairs queued before `training_cutoff`, and score all pairs queued at or after it.

    Saves the scores, the model and its evaluation metrics on the later, held-out labels.
    """
    pairs_df, feature_cols = with_comparison_features(
        get_queued_pairs(exports, reviews_df), *[feed.name for feed in FEEDS]
    )
    is_before_cutoff = col("queued_at") < timestamp_ntz_literal(training_cutoff)
    with ScratchSpace(warehouse.spark, "pairs") as scratch:
        pairs_df = scratch.keep(pairs_df)
        model = LogisticModel.fit(
            pairs_df.filter(is_before_cutoff & col("same_device").isNotNull()),
            feature_cols,
            "same_device",
        )
        holdout_df = pairs_df.filter(~is_before_cutoff).withColumn(
            "match_score", model.probability()
        )
        scores_df = holdout_df.select(
            "review_id", "intune_seq", "sccm_seq", "match_score"
        )
        report_df, _, _ = run_concurrently(
            warehouse.spark,
            lambda: warehouse.report(MODEL_NAME).replace(scores_df),
            lambda: model.save(warehouse.model(MODEL_NAME)),
            lambda: warehouse.report(f"{MODEL_NAME}_quality").replace(
                evaluate_auc(holdout_df, "match_score", "same_device")
            ),
        )
    return report_df

"""Schema matching: suggest a dimension field for each unrecognized source column in the landing zone.

The model is trained on the dimension's columns and on source columns whose headers the device mapping recognizes.
Each value or header is represented by a few hashed features, such as its pattern of letters, digits and punctuation.
Each feature has a weight per field that reflects how typical it is of that field. Unseen features have no weight, so
a column that resembles no field stays unmapped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    explode_outer,
    left,
    length,
    lit,
    lower,
    map_from_arrays,
    mask,
    pmod,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    transform,
    trim,
    try_element_at,
    upper,
    when,
    zip_with,
)

from fleetmuster.functions.ratios import safe_ratio
from fleetmuster.functions.text import is_blank
from fleetmuster.mappings import DEVICE_MAPPING
from fleetmuster.model import FEEDS
from fleetmuster.operators.joins import lookup_join
from fleetmuster.plans.warehouse import Warehouse
from fleetmuster.reports.profiling import (
    UNMAPPED,
    all_values,
    file_samples,
    sampled_columns,
)
from fleetmuster.sources.landing import Landing, list_landed_files
from fleetmuster.sources.scratch import ScratchSpace

MODEL_NAME = "field_mapping"
# Value features and header features are each hashed into this many buckets, which bounds the broadcast model's size.
NUM_HASH_BUCKETS = 1 << 15
# Smoothing term: a feature this rare within a field is as likely to be noise as signal.
CHANCE = 0.005
MIN_CONFIDENCE = 0.5

# Weights are fixed-point integers with this scale, so their sums do not depend on aggregation order.
_VOTE_SCALE = 10_000
_COLUMN_KEY = ("file_id", "column_position", "file_name", "header_name")
_TARGET_FIELDS = (DEVICE_MAPPING.key, *DEVICE_MAPPING.fields)


def suggest_field_mapping(warehouse: Warehouse, landing: Landing) -> DataFrame:
    """Train on the dimension and the known columns in `landing`, then save the model and its suggestions.

    Every column that can be profiled gets a suggestion. All values from all readable files are used.
    """
    with ScratchSpace(warehouse.spark, "columns") as scratch:
        files = list_landed_files(warehouse.spark, landing, scratch)
        profiled_df = sampled_columns(file_samples(warehouse.spark, files)).drop(
            "cells"
        )
        values_df = all_values(warehouse.spark, files, scratch).unionByName(
            profiled_df, allowMissingColumns=True
        )
        pattern_counts_df = values_df.groupBy(
            *_COLUMN_KEY, _extract_value_pattern("value").alias("pattern")
        ).count()
        columns_df = scratch.keep(
            pattern_counts_df.withColumn(
                "known_field", lookup_target_field(col("header_name"))
            )
        )
        model_df = warehouse.model(MODEL_NAME).replace(
            train(columns_df, warehouse.dimension.read())
        )
        return warehouse.report("suggested_fields").replace(
            predict_target_fields(columns_df, model_df)
        )


def lookup_target_field(header: Column) -> Column:
    """Return the device mapping's target field for `header`: UNMAPPED if it is unused, null if no feed has it."""
    feeds_by_name = {feed.name: feed for feed in FEEDS}
    header_to_field = {name: UNMAPPED for feed in FEEDS for name in feed.headers}
    for name, source in DEVICE_MAPPING.sources.items():
        header_to_field[feeds_by_name[name].header_of(source.key)] = DEVICE_MAPPING.key
    for target in DEVICE_MAPPING.fields:
        header_to_field.update(
            {
                feeds_by_name[name].header_of(column): target
                for name, column in DEVICE_MAPPING.origins(target)
            }
        )
    return try_element_at(
        map_from_arrays(
            lit(list(header_to_field)), lit(list(header_to_field.values()))
        ),
        header,
    )


def train(columns_df: DataFrame, dimension_df: DataFrame) -> DataFrame:
    """Train the model, returning one row per feature hash bucket (`slot`) with a weight column per target field.

    For each source column, `columns_df` has one row per value `pattern` with its `count`, plus a null-pattern row.
    """
    labelled_df = columns_df.filter(col("known_field").isNotNull())
    # Pre-aggregate so features are computed once per distinct pattern and header, not once per value and file.
    pattern_counts_df = (
        dimension_df.select(*[col(name).cast("string") for name in _TARGET_FIELDS])
        .unpivot([], list(_TARGET_FIELDS), "known_field", "value")
        .select(
            "known_field",
            _extract_value_pattern("value").alias("pattern"),
            lit(1).alias("count"),
        )
        .union(labelled_df.select("known_field", "pattern", "count"))
        .groupBy("known_field", "pattern")
        .agg(F.sum("count").alias("count"))
    )
    header_counts_df = (
        labelled_df.filter(col("pattern").isNull())
        .groupBy("known_field", "header_name")
        .count()
    )
    features_df = pattern_counts_df.select(
        "known_field", "count", explode(_hash_value_features()).alias("slot")
    ).union(
        header_counts_df.select(
            "known_field", "count", explode(_hash_header_features())
        )
    )
    frequency = col("count") / F.sum("count").over(
        Window.partitionBy("known_field", col("slot") < NUM_HASH_BUCKETS)
    )

    def compute_weight(field: str) -> Column:
        field_frequency = F.sum(
            when(col("known_field") == field, col("frequency")).otherwise(0)
        )
        return (
            F.round(_VOTE_SCALE * field_frequency / (F.sum("frequency") + CHANCE))
            .cast("int")
            .alias(field)
        )

    return (
        features_df.groupBy("known_field", "slot")
        .agg(F.sum("count").alias("count"))
        .withColumn("frequency", frequency)
        .groupBy("slot")
        .agg(*map(compute_weight, _TARGET_FIELDS))
    )


def predict_target_fields(
    columns_df: DataFrame, model_df: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Predict each source column's `target_field`, with a `confidence` from 0 to 1 and the match method in `basis`.

    A column with no values, as in an empty template, is scored using values under the same header in other files.
    """
    unlabelled_df = columns_df.filter(col("known_field").isNull())

    def join_feature_weights(df: DataFrame, buckets: Column) -> DataFrame:
        return df.withColumn("slot", explode_outer(buckets)).join(
            broadcast(model_df), "slot", "left"
        )

    def compute_mean_scores(row_weight: Column) -> Column:
        total_weight = F.sum(when(col("slot").isNotNull(), row_weight * _VOTE_SCALE))
        return array(
            *[
                safe_ratio(F.sum(row_weight * col(field)), total_weight)
                for field in _TARGET_FIELDS
            ]
        )

    value_weights_df = join_feature_weights(unlabelled_df, _hash_value_features())
    value_scores = compute_mean_scores(col("count"))
    column_scores_df = value_weights_df.groupBy(*_COLUMN_KEY).agg(
        when(count("slot") > 0, value_scores).alias("own_votes")
    )
    pooled_df = value_weights_df.groupBy("header_name").agg(
        value_scores.alias("pooled_votes")
    )
    header_scores = compute_mean_scores(lit(1)).alias("header_votes")
    header_scores_df = (
        join_feature_weights(pooled_df, _hash_header_features())
        .groupBy(*pooled_df.columns)
        .agg(header_scores)
    )

    # Combine value and header scores with a noisy-OR: either can suffice alone, and agreement raises confidence.
    confidences = zip_with(
        coalesce("own_votes", "pooled_votes"),
        "header_votes",
        lambda a, b: a + b - a * b,
    )
    best_match = array_max(
        arrays_zip(
            confidences.alias("confidence"), lit(list(_TARGET_FIELDS)).alias("field")
        )
    )
    meets_threshold = col("best.confidence") >= min_confidence
    predictions_df = (
        lookup_join(
            column_scores_df,
            header_scores_df,
            "header_name",
            counts=unlabelled_df.groupBy("header_name").count(),
        )
        .withColumn("best", best_match)
        .select(
            *_COLUMN_KEY,
            when(meets_threshold, col("best.field"))
            .otherwise(UNMAPPED)
            .alias("target_field"),
            F.round("best.confidence", 4).alias("confidence"),
            when(meets_threshold, "learned").otherwise("no_resemblance").alias("basis"),
        )
    )
    labelled_df = columns_df.filter(
        col("known_field").isNotNull() & col("pattern").isNull()
    )
    return predictions_df.union(
        labelled_df.select(*_COLUMN_KEY, "known_field", lit(1.0), lit("known_header"))
    ).withColumnsRenamed({"file_name": "source_file", "header_name": "source_column"})


def _extract_value_pattern(column_name: str) -> Column:
    """Return a value's mask (letters as A, digits as 9) and uppercased two-character prefix, or null if blank."""
    text = trim(column_name)
    shape = mask(text, lit("A"), lit("A"), lit("9"))
    return when(
        ~is_blank(column_name),
        struct(shape.alias("shape"), upper(left(text, lit(2))).alias("opening")),
    )


def _hash_value_features() -> Column:
    """Hash three features of `pattern`: its layout, its sequence of words and digits, and its prefix and length."""
    shape = col("pattern.shape")
    feature_hashes = [
        F.hash(lit("layout"), replace(shape, lit("9"), lit("A"))),
        F.hash(lit("sequence"), regexp_replace(shape, "(?<!9)9*+A[A9]*+", "A")),
        F.hash(lit("opening"), "pattern.opening", length(shape)),
    ]
    return when(
        shape.isNotNull(),
        array(
            *[pmod(feature_hash, NUM_HASH_BUCKETS) for feature_hash in feature_hashes]
        ),
    )


def _hash_header_features() -> Column:
    """Hash the character trigrams of `header_name`, so that "Seriennr." and "Serial number" share features."""
    padded_header = concat(
        lit(" "), regexp_replace(lower("header_name"), r"\P{L}+", " "), lit(" ")
    )
    trigrams = regexp_extract_all(padded_header, lit(r"(?=(.\S.))"), 1)
    return transform(
        trigrams,
        lambda trigram: pmod(F.hash(trigram), NUM_HASH_BUCKETS) + NUM_HASH_BUCKETS,
    )

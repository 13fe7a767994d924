"""Logistic regression on low-cardinality features, with ROC AUC evaluation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    exp,
    floor,
    greatest,
    least,
    lit,
    log2,
    try_divide,
)

from fleetmuster.session import create_local_dataframe
from fleetmuster.sources.scratch import ScratchSpace
from fleetmuster.sources.table import Table

_INTERCEPT = "(intercept)"
_REGULARIZATION = 0.002


@dataclass(frozen=True)
class LogisticModel:
    """A binary logistic regression model with one weight per feature column."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls, training_df: DataFrame, feature_cols: Sequence[str], label_col: str
    ) -> LogisticModel:
        """Fit a model to the boolean `label_col`. Features must be non-null booleans or small integers.

        Identical examples are aggregated into one row weighted by their count. The data is therefore scanned once,
        feature cardinality bounds the size of the solver's input, and the weights do not depend on partitioning.
        """
        values = array(*[col(name).cast("double") for name in feature_cols])
        counts_df = training_df.groupBy(*feature_cols, label_col).count()
        counts_df = counts_df.select(
            values.alias("values"),
            col(label_col).cast("double").alias("label"),
            "count",
        )
        # Add one all-zero example per class so the fit is defined even if a class is missing or the input is empty.
        prior_rows = [([0.0] * len(feature_cols), label, 1) for label in (0.0, 1.0)]
        prior_df = create_local_dataframe(
            training_df.sparkSession,
            "values array<double>, label double, count long",
            prior_rows,
        )
        weighted_df = (
            counts_df.union(prior_df)
            .repartition(1)
            .sortWithinPartitions("values", "label", "count")
        )
        estimator = LogisticRegression(
            weightCol="count", regParam=_REGULARIZATION, tol=1e-5
        )
        # Materialize the input: the estimator plans it more than once and would rerun the upstream shuffles each time.
        with ScratchSpace(training_df.sparkSession, "patterns") as scratch:
            fitted = estimator.fit(
                scratch.keep(weighted_df).withColumn(
                    "features", array_to_vector("values")
                )
            )
        return cls(
            fitted.intercept,
            dict(
                zip(
                    feature_cols, map(float, fitted.coefficients.toArray()), strict=True
                )
            ),
        )

    def probability(self) -> Column:
        """Return the predicted probability as a native Spark expression over the feature columns."""
        log_odds = sum(
            (
                col(name).cast("double") * weight
                for name, weight in self.weights.items()
            ),
            self.intercept,
        )
        return F.round(1 / (1 + exp(-log_odds)), 9)

    def save(self, table: Table) -> None:
        """Overwrite `table` with one row per feature weight, plus one for the intercept."""
        weights = {_INTERCEPT: self.intercept, **self.weights}
        table.replace(
            create_local_dataframe(
                table.spark, "feature string, weight double", weights.items()
            ).coalesce(1)
        )

    @classmethod
    def load(cls, table: Table) -> LogisticModel:
        """Load a model written by `save`."""
        weights = dict(table.read().collect())
        return cls(weights.pop(_INTERCEPT), weights)


def log2_bucket(count: Column, most: int) -> Column:
    """Bucket a count on a log2 scale: 0 maps to 0, 1-2 to 1, 3-6 to 2, and so on, capped at bucket `most`."""
    return least(floor(log2(greatest(count, lit(0)) + 1)), lit(most)).cast("int")


def evaluate_auc(scored_df: DataFrame, score_col: str, label_col: str) -> DataFrame:
    """Return one row with the positive count, negative count and ROC AUC, ignoring rows with a null label.

    Only distinct scores are ranked. A `LogisticModel` produces one per combination of its low-cardinality features,
    so their number does not grow with the data.
    """
    label = col(label_col)
    positives = col("positives")
    negatives = col("negatives")
    score_counts_df = scored_df.groupBy(col(score_col).alias("level")).agg(
        count_if(label).alias("positives"), count_if(~label).alias("negatives")
    )
    concordant_pairs = positives * (
        F.sum(negatives).over(Window.orderBy("level")) - negatives / 2
    )
    return score_counts_df.withColumn("outranked", concordant_pairs).agg(
        coalesce(F.sum(positives), lit(0)).alias("positives"),
        coalesce(F.sum(negatives), lit(0)).alias("negatives"),
        try_divide(
            F.sum("outranked"), F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("area_under_roc"),
    )

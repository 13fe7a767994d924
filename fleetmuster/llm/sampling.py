"""Size-limited stratified sampling of labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from fleetmuster.llm.tasks import doc_id, text

_DRAWS = 1 << 53


def get_valid_labels(labels: DataFrame) -> DataFrame:
    """Return one `label` per `doc_id`, dropping null ids and labels other than 0 or 1. Conflicts resolve to 1."""
    return (
        labels.select(doc_id(), col("label").cast("int"))
        .filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return the `text` and `label` of at most `max_rows` ids with valid labels, up to half from each class.

    Sampling is hash-based, so it does not depend on partitioning; `draw` is uniform on [0, 1) within each class.
    `weight` is the inverse sampling rate: the number of labelled ids that each sampled id represents.
    """
    valid_labels = get_valid_labels(labels)
    class_counts = dict(valid_labels.groupBy("label").count().collect())
    max_per_class = max_rows // 2

    def sample_class(label: int) -> DataFrame:
        weight = max(class_counts.get(label, 0) / max_per_class, 1.0)
        draw = pmod(xxhash64("doc_id"), lit(_DRAWS)) / _DRAWS * weight
        sampled = valid_labels.filter((col("label") == label) & (draw < 1))
        return (
            sampled.withColumns({"draw": draw, "weight": lit(weight)})
            .orderBy("draw")
            .limit(max_per_class)
        )

    return docs.select(doc_id(), text()).join(
        broadcast(sample_class(0).union(sample_class(1))), "doc_id"
    )

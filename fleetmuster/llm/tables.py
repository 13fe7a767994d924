"""Corpus table readers and settings shared by the predefined queries and the pipeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from fleetmuster.session import fits_one_task

LABEL_FOLDS = 5
# Spark's default batch sizes suit narrow rows. Batches of full documents take tens of MB and are copied several times.
_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def use_small_batches(spark: SparkSession) -> None:
    """Apply any `_BATCH_SETTINGS` not already set on the session. They affect memory usage, not results."""
    for key, value in _BATCH_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark` or `conversations` table using small batches."""
    use_small_batches(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_repartitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `documents` for operators whose per-document compute cost far exceeds the cost of a shuffle.

    Each Parquet row group is read by one task, and a small file rarely has two, so a single small file is repartitioned
    by id across all cores. Any other table keeps its partitioning, so the shuffle never exceeds one task's input.
    """
    docs = table(spark, data_dir, "documents")
    if fits_one_task(docs) and len(docs.inputFiles()) == 1:
        return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return docs


def held_out(n_folds: int) -> Column:
    """Flag documents in the one fold out of `n_folds` that is excluded from training. Null ids are held out."""
    return coalesce(
        crc32(col("doc_id").cast("string")) % n_folds == 0, lit(True)
    ).alias("held_out")


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Read `doc_id` and `label_col` (as `label`) from the labels table, excluding the held-out fold."""
    return (
        table(spark, data_dir, "labels")
        .filter(~held_out(LABEL_FOLDS))
        .select("doc_id", col(label_col).alias("label"))
    )

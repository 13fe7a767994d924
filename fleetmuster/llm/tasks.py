"""Shared helpers for passing texts and models to Arrow tasks."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, xxhash64

from fleetmuster.llm.arrays import find_run_offsets
from fleetmuster.llm.texts import TextBatch
from fleetmuster.operators.running import running_totals


def doc_id() -> Column:
    """Return the `doc_id` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def text_key() -> Column:
    """Return a hash of the text, used to distinguish rows with a duplicate or null `doc_id`."""
    return xxhash64(text()).alias("text_key")


class _PickleByValue:
    def __init__(self, value: Any):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_by_value(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object together with its code, so that executors do not need this library installed.

    Each Python worker deserializes it once and caches it across tasks.
    """
    return spark.sparkContext.broadcast(_PickleByValue(value))


def iter_text_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, TextBatch]]:
    """Split `batches` into size-limited chunks and yield each with a `TextBatch` of its `text` column."""
    for batch in batches:
        for row_slice, texts in TextBatch.in_portions(batch["text"]):
            yield batch[row_slice], texts


def apply_text_scorer(scorer: Callable[[TextBatch], np.ndarray]) -> Column:
    """Return a column that applies `scorer` to each document's text. Only the text is sent from the JVM to Python."""

    @arrow_udf("double")
    def score_texts(column: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    np.zeros(0),
                    *(scorer(texts) for _, texts in TextBatch.in_portions(column)),
                ]
            )
        )

    return score_texts(text())


def with_start_offset(df: DataFrame, sort_key: Column, size: Column) -> DataFrame:
    """Add `start`, the exclusive prefix sum of `size` by the unique `sort_key`, without a single-partition window."""
    # Put all rows in one group. A literal key would be constant-folded, which would also remove the join on that key.
    grouped = df.withColumn("_all", coalesce(size, lit(0)) >= 0)
    end_offsets = running_totals(grouped, ["_all"], sort_key, {"_end": size})
    return end_offsets.withColumn("start", col("_end") - size).drop("_all", "_end")


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key_fn: Callable[[pa.RecordBatch], np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `key_fn` so that no group spans two batches. Group sizes must be bounded."""
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = key_fn(batch)
        last_group_start = find_run_offsets(keys)[-2]
        if last_group_start or buffer and key_fn(buffer[-1][:1])[0] != keys[0]:
            yield pa.concat_batches([*buffer, batch[:last_group_start]])
            buffer = []
        buffer.append(batch[last_group_start:])
    if buffer:
        yield pa.concat_batches(buffer)

"""Storage for a corpus as one token stream in `doc_id` order, split into grammar-compressed shards with random access.

The store is a directory with two Parquet tables, so Spark's writers can commit it on any file system:

- `shards`: one row per shard, with its `doc_ids`, their `doc_lengths` and its serialized `Grammar`.
- `index`: each shard's `start` offset in the stream, its `n_tokens` and its `doc_id` range. It is written last, so
  its presence marks the store as complete.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
)

from fleetmuster.llm.arrays import lengths_to_offsets
from fleetmuster.llm.grammar import Grammar
from fleetmuster.llm.tasks import (
    doc_id,
    text,
    text_key,
    with_start_offset,
    iter_text_batches,
)
from fleetmuster.llm.texts import split_at_offsets
from fleetmuster.llm.tokenizing import broadcast_encoder
from fleetmuster.session import get_shuffle_parallelism

SHARD_TOKENS = 1 << 19

_SHARD_SCHEMA = (
    "n_tokens long, doc_ids array<long>, doc_lengths array<long>, grammar binary"
)
_INDEX_SCHEMA = (
    "shard long, start long, n_tokens long, first_doc_id long, last_doc_id long"
)


def write_token_shards(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize `docs`, append `end_id` to each, and write the shards to a new directory at `path`.

    A shard is flushed once it reaches `shard_tokens` tokens; documents are never split, however long. Empty or null
    text is stored as just `end_id`. Null ids sort first, and rows with duplicate ids are all kept, ordered by text
    hash. Other columns are ignored. Empty input produces an empty store.
    """
    spark = docs.sparkSession
    sort_cols = ["doc_id", "text_key"]
    (
        docs.select(doc_id(), text_key(), text())
        .repartitionByRange(get_shuffle_parallelism(spark), *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(
            partial(
                _compress_shards,
                broadcast_encoder(spark, tokenizer_file, end_id),
                shard_tokens,
            ),
            _SHARD_SCHEMA,
        )
        .withColumn("shard", monotonically_increasing_id())
        .write.parquet(f"{path}/shards")
    )
    shard_stats = _read_shards(spark, path).select(
        "shard",
        "n_tokens",
        array_min("doc_ids").alias("first_doc_id"),
        array_max("doc_ids").alias("last_doc_id"),
    )
    with_start_offset(shard_stats, col("shard"), col("n_tokens")).write.parquet(
        f"{path}/index"
    )


def read_documents(
    spark: SparkSession, path: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Read documents (`doc_id`, `start`, `n_tokens`, `ids`), optionally filtered to the inclusive id range `between`.

    `start` is the document's offset in the token stream, and `ids` holds little-endian uint32 token ids. Only the
    part of a shard that contains the requested documents is decompressed.
    """
    shard_filter = lit(True)
    if between:
        shard_filter = (col("last_doc_id") >= between[0]) & (
            col("first_doc_id") <= between[1]
        )
    return _read_indexed_shards(spark, path, shard_filter).mapInArrow(
        partial(_expand_documents, between),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def read_span(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Read the token range [`start`, `stop`), returning one row (`start`, `ids`) per overlapping shard."""

    def decompress_span(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_rows(batches):
            local_start = max(start - shard["start"], 0)
            token_ids = Grammar.from_bytes(shard["grammar"]).expand(
                local_start, stop - shard["start"]
            )
            yield pa.record_batch(
                {"start": [shard["start"] + local_start], "ids": [token_ids.tobytes()]}
            )

    overlaps_span = greatest("start", lit(start)) < least(
        col("start") + col("n_tokens"), lit(stop)
    )
    return _read_indexed_shards(spark, path, overlaps_span).mapInArrow(
        decompress_span, "start long, ids binary"
    )


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{_SHARD_SCHEMA}, shard long").parquet(f"{path}/shards")


def _read_indexed_shards(
    spark: SparkSession, path: str, shard_filter: Column
) -> DataFrame:
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")
    return _read_shards(spark, path).join(
        index.filter(shard_filter).select("shard", "start"), "shard"
    )


def _compress_shards(
    encoder: Broadcast, shard_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    doc_ids = pa.array([], pa.int64())
    lengths = np.zeros(0, np.int64)
    token_ids = np.zeros(0, "<u4")
    for batch, texts in iter_text_batches(batches):
        batch_token_ids, offsets = encoder.value.encode(texts)
        doc_ids = pa.concat_arrays([doc_ids, batch["doc_id"]])
        lengths = np.append(lengths, np.diff(offsets))
        token_ids = np.append(token_ids, batch_token_ids)
        while len(token_ids) >= shard_tokens:
            offsets = lengths_to_offsets(lengths)
            n_docs = int(np.searchsorted(offsets, shard_tokens))
            yield _build_shard(
                doc_ids[:n_docs], lengths[:n_docs], token_ids[: offsets[n_docs]]
            )
            doc_ids = doc_ids[n_docs:]
            lengths = lengths[n_docs:]
            token_ids = token_ids[offsets[n_docs] :]
    if len(token_ids):
        yield _build_shard(doc_ids, lengths, token_ids)


def _build_shard(
    doc_ids: pa.Array, lengths: np.ndarray, token_ids: np.ndarray
) -> pa.RecordBatch:
    list_arrays = [
        pa.ListArray.from_arrays([0, len(lengths)], values)
        for values in (doc_ids, lengths)
    ]
    grammar = Grammar.of(token_ids).to_bytes()
    return pa.record_batch(
        [[len(token_ids)], *list_arrays, [grammar]],
        ["n_tokens", "doc_ids", "doc_lengths", "grammar"],
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def _expand_documents(
    between: tuple[int, int] | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in _iter_rows(batches):
        doc_ids, start_idx, stop_idx = shard["doc_ids"], 0, len(shard["doc_ids"])
        if between:
            start_idx = sum(value is None or value < between[0] for value in doc_ids)
            stop_idx = max(
                start_idx,
                sum(value is None or value <= between[1] for value in doc_ids),
            )
        offsets = lengths_to_offsets(shard["doc_lengths"])[start_idx : stop_idx + 1]
        token_ids = Grammar.from_bytes(shard["grammar"]).expand(offsets[0], offsets[-1])
        yield pa.record_batch(
            {
                "doc_id": pa.array(doc_ids[start_idx:stop_idx], pa.int64()),
                "start": shard["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": split_at_offsets(
                    token_ids.tobytes(), 4 * (offsets - offsets[0])
                ).cast(pa.binary()),
            }
        )

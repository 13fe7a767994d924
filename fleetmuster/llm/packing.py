"""Pack documents into fixed-length training sequences, splitting only those that exceed the sequence length.

`tokenize_into_pieces` tokenizes and splits documents, `pack_pieces` assigns the pieces to sequences, and
`assemble_sequences` concatenates their token IDs. Only the histogram of piece lengths is collected to the driver,
where `configurations` uses it to build the packing plan.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from fleetmuster.llm.arrays import lengths_to_offsets, concat_ranges
from fleetmuster.llm.configurations import Configuration, plan_sequences
from fleetmuster.llm.tasks import doc_id, text, iter_text_batches
from fleetmuster.llm.texts import split_at_offsets
from fleetmuster.llm.tokenizing import broadcast_encoder
from fleetmuster.operators.running import running_totals
from fleetmuster.session import create_local_dataframe
from fleetmuster.sources.scratch import ScratchSpace

_PLACEMENT_COLUMNS = ("sequence_id", "offset")


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each document, append `end_id`, and return rows of `doc_id`, `piece`, `start`, `length` and `ids`.

    A document longer than `capacity` is split into full-length pieces, with the remainder first. `ids` holds
    little-endian unsigned 32-bit integers. An empty or null text produces one piece containing only `end_id`. Each
    row is processed independently, even if its ID is null or duplicated. Other columns are ignored, and empty input
    gives empty output.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_file, end_id)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in iter_text_batches(batches):
            ids, offsets = encoder.value.encode(texts)
            n_tokens = np.diff(offsets)
            n_pieces = -(-n_tokens // capacity)
            row_idx = np.repeat(np.arange(len(rows)), n_pieces)
            piece_idx = concat_ranges(np.zeros_like(n_pieces), n_pieces)
            ends = n_tokens[row_idx] - capacity * (n_pieces[row_idx] - 1 - piece_idx)
            lengths = np.minimum(ends, capacity)
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": split_at_offsets(
                        ids.tobytes(), 4 * lengths_to_offsets(lengths)
                    ).cast(pa.binary()),
                }
            )

    return docs.select(doc_id(), text()).mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(pieces: DataFrame, capacity: int, scratch: ScratchSpace) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` in that sequence, replacing any columns with those names.

    Sequences are numbered from 0 and filled contiguously from offset 0. Every row gets its own slot, including
    duplicates. Raises `ValueError` if a `length` is null or not between 1 and `capacity`. The pieces are materialized
    in `scratch` and shuffled once, so drop unneeded columns first.
    """
    passthrough_cols = [
        name for name in pieces.columns if name not in _PLACEMENT_COLUMNS
    ]
    staged = scratch.keep(
        pieces.select(
            "doc_id", "piece", "length", struct(*passthrough_cols).alias("row")
        )
    )
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in (
        staged.groupBy(when(col("length").between(1, capacity), col("length")))
        .count()
        .collect()
    ):
        if length is None:
            raise ValueError(f"{count} pieces have no length between 1 and {capacity}.")
        histogram[length] = count

    # The plan has at most a few dozen configurations per length, regardless of the number of pieces.
    slots = create_local_dataframe(
        pieces.sparkSession,
        "length long, first_rank long, last_rank long, first_sequence long, copies long, first_offset long",
        _iter_slots(plan_sequences(histogram)),
    )
    ranked = running_totals(
        staged, ["length"], xxhash64("doc_id", "piece"), {"rank": lit(1)}
    )
    assigned = ranked.join(broadcast(slots), "length").filter(
        col("rank").between(slots.first_rank, slots.last_rank)
    )
    return assigned.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) div copies AS sequence_id",
        "first_offset + (rank - first_rank) % copies * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate `ids` per `sequence_id`, and list the pieces' `doc_ids` and `offsets` for attention masking."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _iter_slots(plan: Counter[Configuration]) -> Iterator[tuple[int, ...]]:
    """For each length in each configuration, yield the 1-based rank range of its pieces and their placement."""
    assigned_counts, first_sequence = Counter(), 0
    for configuration, count in plan.items():
        offset = 0
        for length, copies in Counter(configuration).items():
            yield length, assigned_counts[length] + 1, assigned_counts[
                length
            ] + count * copies, first_sequence, copies, offset
            assigned_counts[length] += count * copies
            offset += length * copies
        first_sequence += count

"""Build preference pairs for training by splitting two conversations into a shared prompt and two completions.

`format_preferences` uses DataFrame functions only, and shuffles each turn's text once. `tokenize_preferences` adds
token IDs and loss masks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    array_position,
    array_prepend,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    flatten,
    greatest,
    least,
    length,
    lit,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from fleetmuster.llm.arrays import lengths_to_offsets, concat_ranges
from fleetmuster.llm.texts import TextBatch
from fleetmuster.llm.tokenizing import broadcast_encoder

# Limits the size of each row and its aggregation group. Longer conversations are split across multiple rows.
TURNS_PER_ROW = 1024
UNKNOWN_ROLE = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as `opening`, role, `separator`, text, `closing` and `gap`.

    The loss applies to the text and `closing` of turns whose role is `trained_role`.
    """

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>"
    gap: str = "\n"
    trained_role: str = "assistant"

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""
        markers = [
            lit(part)
            for part in (self.opening, self.separator, self.closing + self.gap)
        ]
        return array_join(
            transform(
                turns,
                lambda t: concat(markers[0], t.role, markers[1], t.text, markers[2]),
            ),
            "",
        )

    def mask(self, turns: Column) -> Column:
        """Return the loss mask for `render(turns)` as (`start`, `end`) spans, measured in code points."""

        def add_turn(acc: Column, turn: Column) -> Column:
            start = (
                acc.rendered + len(self.opening + self.separator) + length(turn.role)
            )
            end = start + length(turn.text) + len(self.closing)
            extended_spans = array_append(
                acc.spans, struct(start.alias("start"), end.alias("end"))
            )
            spans = when(turn.role == self.trained_role, extended_spans).otherwise(
                acc.spans
            )
            return struct((end + len(self.gap)).alias("rendered"), spans.alias("spans"))

        initial_state = expr(
            "struct(0L AS rendered, CAST(array() AS array<struct<start: long, end: long>>) AS spans)"
        )
        return aggregate(turns, initial_state, add_turn, lambda acc: acc.spans)


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = TURNS_PER_ROW,
) -> DataFrame:
    """Pair conversations from two tables of turns (`conv_id`, `turn`, `role`, `text`) by ID and format each pair.

    Returns `conv_id`, `part`, the `prompt_turns` count, the `prompt`, the `chosen` and `rejected` completions, their
    loss masks, and `usable` (whether both completions contain a turn to train on). Concatenating `prompt` with either
    completion gives that full conversation. Turns numbered `turns_per_row` or higher continue all three strings in
    additional parts. `usable` is computed across all parts of a pair, so filtering on it keeps or drops whole pairs.

    Turns are sorted by number, nulls first, with ties broken by role and text, and are compared by role and text. Null
    text becomes empty and a null role becomes `UNKNOWN_ROLE`. Rows are deduplicated, and turns with a null `conv_id`
    are dropped. A side that is missing or ends with the shared prefix has an empty completion. Other columns are
    ignored.
    """
    turn = struct(
        col("turn").cast("long").alias("turn"),
        coalesce(col("role").cast("string"), lit(UNKNOWN_ROLE)).alias("role"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    )
    part = expr(f"greatest(CAST(turn AS long), 0) div {int(turns_per_row)}").alias(
        "part"
    )
    sides = {"chosen": chosen, "rejected": rejected}
    chosen_turns, rejected_turns = (
        df.select("conv_id", part, turn.alias(name)) for name, df in sides.items()
    )
    pairs = (
        chosen_turns.unionByName(rejected_turns, allowMissingColumns=True)
        .filter(col("conv_id").isNotNull())
        .groupBy("conv_id", "part")
        .agg(*[sort_array(collect_set(name)).alias(name) for name in sides])
    )
    turn_matches = zip_with(
        *sides,
        lambda left, right: left.role.eqNullSafe(right.role)
        & left.text.eqNullSafe(right.text),
    )
    pairs = pairs.withColumn(
        "common",
        array_position(array_append(turn_matches, False), False).cast("int") - 1,
    )

    preceding_window = (
        Window.partitionBy("conv_id")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    differs = col("common") < greatest(*map(size, sides))
    has_diverged = F.max("differs").over(preceding_window)
    split_points = pairs.select(
        "conv_id",
        "part",
        "common",
        differs.alias("differs"),
        *[
            _last_turn_position(template.trained_role, name).alias(name)
            for name in sides
        ],
    ).withColumn("prompt_turns", when(has_diverged, 0).otherwise(col("common")))
    prompt_turns = col("prompt_turns")
    conv_window = Window.partitionBy("conv_id")
    usable = least(
        *[F.max(col(name) > prompt_turns).over(conv_window) for name in sides]
    )
    split_pairs = pairs.join(
        split_points.select("conv_id", "part", prompt_turns, usable.alias("usable")),
        ["conv_id", "part"],
    ).select(
        "conv_id",
        "part",
        "prompt_turns",
        "usable",
        F.slice("chosen", 1, prompt_turns).alias("prompt"),
        *[F.slice(name, prompt_turns + 1, size(name)).alias(name) for name in sides],
    )
    return split_pairs.select(
        "conv_id",
        "part",
        "prompt_turns",
        *[template.render(col(name)).alias(name) for name in ("prompt", *sides)],
        *[template.mask(col(name)).alias(f"{name}_mask") for name in sides],
        "usable",
    )


def _last_turn_position(role: str, turns_col: str) -> Column:
    """Return the 1-based position of the last turn in `turns_col` with the given `role`, or 0 if there is none."""
    positions = transform(
        turns_col, lambda turn, index: when(turn.role == role, index + 1)
    )
    return coalesce(array_max(positions), lit(0))


def tokenize_preferences(pairs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add `prompt_ids`, plus `chosen_tokens` and `rejected_tokens` structs of `ids` and `loss`, to formatted `pairs`.

    Segments inside and outside the loss mask are tokenized separately, so no token crosses a mask boundary and both
    completions follow identical prompt IDs. An empty string produces no tokens.
    """
    encoder = broadcast_encoder(pairs.sparkSession, tokenizer_file, end_id=0)

    @arrow_udf("struct<ids: array<int>, loss: array<boolean>>")
    def encode(segments: pa.Array) -> pa.Array:
        ids = [np.zeros(0, np.int32)]
        sizes = [np.zeros(0, np.int64)]
        for _, texts in TextBatch.in_portions(segments.flatten()):
            ids_with_eos, offsets = encoder.value.encode(texts)
            ids.append(np.delete(ids_with_eos, offsets[1:] - 1).astype(np.int32))
            sizes.append(np.diff(offsets) - 1)
        counts = segments.value_lengths().to_numpy()
        sizes = np.concatenate(sizes)
        tokens = np.concatenate(ids), np.repeat(
            concat_ranges(np.zeros_like(counts), counts) % 2 == 1, sizes
        )
        offsets = lengths_to_offsets(sizes)[lengths_to_offsets(counts)]
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(offsets, values) for values in tokens],
            ["ids", "loss"],
        )

    completions = {
        f"{side}_tokens": encode(_split_by_mask(side, f"{side}_mask"))
        for side in ("chosen", "rejected")
    }
    return pairs.withColumns(
        {"prompt_ids": encode(array("prompt"))["ids"], **completions}
    )


def _split_by_mask(text_col: str, mask_col: str) -> Column:
    """Split `text_col` at the span boundaries in `mask_col`, so the loss applies to the odd-indexed segments."""
    boundaries = flatten(
        transform(mask_col, lambda span: array(span.start, span.end))
    ).cast("array<int>")
    starts = array_prepend(boundaries, 0)
    ends = array_append(boundaries, length(text_col))
    return zip_with(
        starts, ends, lambda start, end: substr(text_col, start + 1, end - start)
    )

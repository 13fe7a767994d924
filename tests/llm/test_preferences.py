"""Tests for preference pair formatting. All chat turns are synthetic."""

import pytest
from tokenizers import Tokenizer

from fleetmuster.llm.preferences import (
    ChatTemplate,
    format_preferences,
    tokenize_preferences,
)
from fleetmuster.llm.tokenizing import tokenizer_path

TEMPLATE = ChatTemplate(opening="<", separator=">", closing="$", gap="|")
HELLO = [("system", "Be kind 😀"), ("user", "Hi")]
LONG = "word " * 300_000
PAIRS = {
    1: (HELLO, [("assistant", "Hello 😀")], [("assistant", "Go away")]),
    2: (
        HELLO,
        [("assistant", "A"), ("user", "Same"), ("assistant", "Same")],
        [("assistant", "B"), ("user", "Same")],
    ),
    3: ([*HELLO, ("assistant", "Equal")], [], []),
    4: (HELLO, [("assistant", "Only one side goes on")], []),
    5: ([], [("user", "Same text"), ("assistant", LONG)], [("assistant", "Same text")]),
    6: ([], [], HELLO),
}


def create_turns_df(spark, rows):
    schema = (
        "conv_id long, turn long, role string, text string, part string, chosen string"
    )
    return spark.createDataFrame([(*row, "extra", "extra") for row in rows], schema)


def rendered(turns):
    return "".join(f"<{role}>{text}$|" for role, text in turns)


@pytest.fixture
def sides(spark):
    return [
        create_turns_df(
            spark,
            [
                (i, n, *turn)
                for i, pair in PAIRS.items()
                for n, turn in enumerate(pair[0] + pair[side])
            ],
        )
        for side in (1, 2)
    ]


@pytest.mark.parametrize("turns_per_row", [1024, 3, 1])
def test_prompt_is_common_prefix_and_loss_mask_covers_only_assistant_turns(
    sides, turns_per_row
):
    rows = format_preferences(*sides, TEMPLATE, turns_per_row).orderBy("part").collect()
    for conv_id, (prompt, *completions) in PAIRS.items():
        parts = [row for row in rows if row.conv_id == conv_id]
        assert "".join(row.prompt for row in parts) == rendered(prompt)
        assert sum(row.prompt_turns for row in parts) == len(prompt)
        for side, turns in zip(("chosen", "rejected"), completions, strict=True):
            assert "".join(row[side] for row in parts) == rendered(turns)
            target_texts = [
                row[side][start:end]
                for row in parts
                for start, end in row[f"{side}_mask"]
            ]
            assert target_texts == [
                f"{text}$" for role, text in turns if role == "assistant"
            ]
    assert {row.conv_id for row in rows if row.usable} == {1, 2, 5}
    assert {row.conv_id for row in rows if not row.usable} == {3, 4, 6}


def test_token_loss_mask_matches_character_spans(sides):
    path = tokenizer_path("byte_bpe_50k.json")
    decode = Tokenizer.from_file(path).decode
    rows = tokenize_preferences(format_preferences(*sides), path).collect()
    assert len(rows) == len(PAIRS)
    for row in rows:
        assert decode(row.prompt_ids) == row.prompt
        for side in ("chosen", "rejected"):
            ids, loss_mask = row[f"{side}_tokens"]
            target_ids = [
                token
                for token, is_target in zip(ids, loss_mask, strict=True)
                if is_target
            ]
            assert decode(ids) == row[side]
            assert decode(target_ids) == "".join(
                row[side][start:end] for start, end in row[f"{side}_mask"]
            )


def test_handles_nulls_ties_and_duplicate_turns(spark):
    shared_turns = [
        (1, None, None, None),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (None, 0, "user", "lost"),
    ]
    chosen_df = create_turns_df(
        spark, [*shared_turns, *shared_turns, (1, 1, "assistant", None)]
    )
    (row,) = format_preferences(
        chosen_df,
        create_turns_df(spark, [*shared_turns, (1, 7, "assistant", "no")]),
        TEMPLATE,
    ).collect()
    assert row.prompt == "<unknown>$|<user>a$|<user>b$|"
    assert (row.chosen, row.rejected) == ("<assistant>$|", "<assistant>no$|")


def test_empty_input_returns_no_rows(spark):
    assert (
        format_preferences(
            create_turns_df(spark, []), create_turns_df(spark, [])
        ).collect()
        == []
    )

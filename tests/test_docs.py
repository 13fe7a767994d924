"""Tests that the documentation stays in sync with the code."""

import json
import re
from pathlib import Path

from fleetmuster.commands import COMMANDS
from fleetmuster.operators.unify import SourceMapping
from fleetmuster.queries import QUERIES

ROOT = Path(__file__).parents[1]
README = (ROOT / "README.md").read_text("utf-8")


def test_readme_lists_every_command():
    assert not [
        command
        for command in COMMANDS
        if f"| `{command.__name__.replace('_', '-')} " not in README
    ]


def test_docs_list_every_query():
    query_docs = (ROOT / "docs" / "queries.md").read_text("utf-8")
    assert not [name for name in QUERIES if f"| `{name}` |" not in query_docs]


def test_readme_example_mapping_is_valid():
    example = re.search("```json(.*?)```", README, re.DOTALL)[1]
    assert SourceMapping.from_dict(json.loads(example)).supplied_by("scanner") == [
        "model",
        "room",
    ]

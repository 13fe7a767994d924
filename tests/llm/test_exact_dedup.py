"""Tests for exact deduplication and its Bloom filters."""

import hashlib
import re

import pytest
from pyspark.sql.functions import col

from fleetmuster.llm import bloom
from fleetmuster.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    generate_prose,
)

ROWS = [
    *[
        (doc_id, generate_prose(doc_id % 200 if doc_id % 3 else "hot", 12))
        for doc_id in range(400)
    ],
    *[
        (500, "a b"),
        (501, "a \t\r\nb"),
        (502, "a\nb"),
        (503, " a b"),
        (504, "A b"),
        (505, "a\u00a0b"),
    ],
    *EDGE_CASE_ROWS,
]


def digest(text):
    return hashlib.sha256(
        re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()
    ).hexdigest()


def expected_dedup_rows(rows):
    ids_by_digest = {}
    for doc_id, text in rows:
        ids_by_digest.setdefault(digest(text), []).append(doc_id)
    for key, ids in ids_by_digest.items():
        canonical_id = min(ids, key=lambda doc_id: (doc_id is None, doc_id))
        yield from (
            (doc_id, canonical_id, len(ids), doc_id == canonical_id, key)
            for doc_id in ids
        )


@pytest.mark.parametrize("filter_bytes", [bloom.MAX_FILTER_BYTES, 8])
def test_duplicate_groups_are_exact_regardless_of_filter_saturation(
    spark, scratch, filter_bytes
):
    actual = find_exact_duplicates(
        create_documents_df(spark, ROWS), scratch, filter_bytes
    ).collect()
    assert sort_rows(map(tuple, actual)) == sort_rows(expected_dedup_rows(ROWS))


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    docs = create_documents_df(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs)
    rows = deduped_df.collect()
    assert deduped_df.dtypes == docs.dtypes and {
        (row.digest, row.row) for row in rows
    } == {("digest", "row")}
    assert sort_rows((row.doc_id, digest(row.text)) for row in rows) == sort_rows(
        {(r[1], r[4]) for r in expected_dedup_rows(ROWS)}
    )


def test_empty_input_returns_no_rows(spark, scratch):
    assert find_exact_duplicates(create_documents_df(spark, []), scratch).count() == 0
    assert drop_exact_duplicates(create_documents_df(spark, [])).count() == 0


def test_bloom_filter_finds_duplicates_across_partitions_and_segments_with_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(bloom, "SEGMENT_WORDS", 1024)
    keys = spark.range(0, 30_000, numPartitions=4)
    maybe_duplicate = bloom.build_duplicate_filter(
        keys.union(spark.range(0, 30_000, 100)), 30_300, max_bytes=32_768
    )
    candidate_ids = {
        row.id for row in keys.filter(maybe_duplicate(col("id"))).collect()
    }
    assert candidate_ids >= set(range(0, 30_000, 100)) and len(candidate_ids) < 900

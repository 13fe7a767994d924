"""Tests that the prefix-filtered join matches a brute-force sliding-window search."""

import random
import re

import pytest

from fleetmuster.llm.decontamination import (
    BLOCK_BYTES,
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    collect_ids_and_texts,
    sort_rows,
    generate_prose,
)


def create_benchmark_df(spark, items):
    return spark.createDataFrame(
        [(*item, 0) for item in items], "item_id long, text string, block int"
    )


def tokenize_words(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def shingles(words, size):
    return {
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    }


def expected_contamination(text, items, overlap):
    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in (
        (item_id, tokenize_words(item))
        for item_id, item in items
        if tokenize_words(item)
    ):
        length = min(len(item), overlap.window_words or len(item))
        size = min(length, overlap.shingle_words)
        for passage in shingles(item, length):
            item_shingles = shingles(passage, size)
            for start in range(max(len(words) - length + 1, 1)):
                window = tuple(words[start : start + length])
                is_contained = len(
                    item_shingles & shingles(window, size)
                ) >= overlap.containment * len(item_shingles)
                if window == passage if overlap.verbatim else is_contained:
                    hit_positions.update(range(start, start + len(window)))
                    matched_ids.add("" if item_id is None else str(item_id))
    return len(words), len(hit_positions), sorted(matched_ids)


@pytest.mark.parametrize(
    ("overlap", "block_bytes"),
    [
        (OverlapConfig(), BLOCK_BYTES),
        (OverlapConfig(window_words=6, shingle_words=2), 150),
        (
            OverlapConfig(window_words=None, containment=0.75, verbatim=False),
            BLOCK_BYTES,
        ),
    ],
)
def test_hits_match_sliding_window_reference(spark, overlap, block_bytes):
    rng = random.Random(1)

    def make_text(num_words):
        return "".join(
            rng.choice("aBbéÉ") + rng.choice([" ", ", ", "_", "\n"])
            for _ in range(num_words)
        )

    items = [
        (n, make_text(length))
        for n, length in enumerate([4, 5, 9, 10, 11, 14, 18, 20, 25, 12, 7])
    ]
    items += [
        (20, "rare"),
        (21, "rare pair"),
        (22, None),
        (23, "..."),
        (None, make_text(10)),
        (3, "a " * 15),
        items[4],
    ]
    rows = [
        (
            n,
            make_text(rng.randrange(25))
            + (rng.choice(items)[1] or "")[n % 5 :]
            + make_text(n % 4),
        )
        for n in range(90)
    ]
    rows += [
        (100, "a " * 40),
        (101, "a " * 9),
        (102, "pair rare"),
        (103, "pair"),
        (104, None),
        (None, "rare"),
        rows[0],
    ]
    actual = find_contamination(
        create_documents_df(spark, rows),
        create_benchmark_df(spark, items),
        overlap,
        block_bytes,
    ).collect()
    expected = [
        (doc_id, *expected_contamination(text, items, overlap))
        for doc_id, text in set(rows)
    ]
    assert 20 < sum(row[2] > 0 for row in expected) < 90
    assert sort_rows(
        (row.doc_id, row.n_words, row.n_hit, row.item_ids) for row in actual
    ) == sort_rows(expected)


def test_only_contaminated_rows_are_dropped(spark, scratch):
    item = generate_prose("item", 30)
    leaked_rows = [
        (1, f"{LONG_TEXT} {item}"),
        (None, item.replace(" ", " - ")),
        (9007, " ".join(item.split()[5:15])),
    ]
    clean_rows = [(2, " ".join(item.split()[5:14])), *EDGE_CASE_ROWS]
    docs = create_documents_df(spark, leaked_rows + clean_rows)
    filtered_df = drop_contaminated(
        docs, create_benchmark_df(spark, [(1, item)]), scratch
    )
    assert filtered_df.dtypes == docs.dtypes and collect_ids_and_texts(
        filtered_df
    ) == sort_rows(clean_rows)


def test_empty_tables(spark):
    assert (
        find_contamination(
            create_documents_df(spark, []), create_benchmark_df(spark, [(1, "a b")])
        ).collect()
        == []
    )
    (row,) = find_contamination(
        create_documents_df(spark, [(1, "a b")]), create_benchmark_df(spark, [])
    ).collect()
    assert (row.n_words, row.n_hit, row.hits) == (2, 0, [])

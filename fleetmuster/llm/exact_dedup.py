"""Two-pass exact deduplication that shuffles only candidate duplicates.

The first pass builds a Bloom filter of text hashes that may occur more than once. In the second, rows that do not
match the filter are known to be unique and skip the shuffle; the rest are grouped by SHA-256.

Texts are compared after collapsing each run of ASCII whitespace to one space. Null text is treated as empty, and all
empty texts are duplicates of each other. The smallest `doc_id` in each group is kept, with nulls ordered last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    lit,
    regexp_replace,
    row_number,
    sha2,
    struct,
    xxhash64,
)

from fleetmuster.llm.bloom import MAX_FILTER_BYTES, build_duplicate_filter
from fleetmuster.llm.tasks import doc_id, text
from fleetmuster.operators.joins import lookup_join
from fleetmuster.sources.scratch import ScratchSpace

# Matches any whitespace run except a single space, which is by far the most common and needs no replacement.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def text_sha256() -> Column:
    """Return the SHA-256 hex digest of a document's text after collapsing whitespace."""
    return sha2(regexp_replace(text(), _IRREGULAR_WHITESPACE_PATTERN, " "), 256)


def find_exact_duplicates(
    docs: DataFrame, scratch: ScratchSpace, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return each row's `doc_id`, its duplicate group's `keep_id` and `group_size`, `kept`, and `text_sha256`.

    Texts of any length are hashed once, and the hashes are materialized in `scratch`. Identical rows are each counted
    and returned with the same result. Other columns are ignored, and empty input produces empty output.
    """
    hashed_df, count = scratch.keep_counting(
        docs.select(doc_id(), text_sha256().alias("text_sha256")), lit(True)
    )
    key = xxhash64("text_sha256")
    is_candidate = build_duplicate_filter(
        hashed_df.select(key), count, max_filter_bytes
    )(key)
    candidates_df = hashed_df.filter(is_candidate)
    groups_df = candidates_df.groupBy("text_sha256").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("count")
    )
    groups_df = scratch.keep(groups_df)
    unique_df = hashed_df.filter(~is_candidate).withColumns(
        {"keep_id": col("doc_id"), "count": lit(1).cast("long")}
    )
    return unique_df.unionByName(
        lookup_join(candidates_df, groups_df, "text_sha256", "inner", counts=groups_df)
    ).select(
        "doc_id",
        "keep_id",
        col("count").alias("group_size"),
        col("doc_id").eqNullSafe(col("keep_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Deduplicate `docs` to exactly one row per text, even when rows are identical, preserving all columns.

    Spark ranks within each task before the shuffle, so a text with millions of duplicates shuffles one row per task.
    """
    key = xxhash64(text_sha256())
    is_candidate = build_duplicate_filter(
        docs.select(key), docs.count(), max_filter_bytes
    )(key)
    deduplicated_df = (
        docs.filter(is_candidate)
        .select(struct("*").alias("row"), text_sha256().alias("digest"), doc_id())
        .withColumn(
            "copy",
            row_number().over(
                Window.partitionBy("digest").orderBy(asc_nulls_last("doc_id"))
            ),
        )
        .filter(col("copy") == 1)
    )
    return docs.filter(~is_candidate).union(deduplicated_df.select("row.*"))

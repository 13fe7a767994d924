"""Fuzzy-join strings at edit distance 1 without an all-pairs comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    length,
    levenshtein,
    lit,
    overlay,
    sequence,
    substr,
    when,
    xxhash64,
)

from fleetmuster.operators.joins import force_shuffle_join


def find_one_edit_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return all pairs of `left` and `right` strings that differ by one substituted, inserted or deleted code point.

    Each input must have one column of distinct, non-empty strings, and the column names must differ. `edit_kind` is
    the edit that turns the left string into the right one.

    Each string is expanded into one deletion variant per position. Two different strings share a variant only if they
    are one edit apart, so this is an equi-join that generates no unnecessary candidate pairs.
    """
    a = col(left.columns[0])
    b = col(right.columns[0])
    edit_kind = when(length(a) == length(b), "substituted").when(
        length(a) < length(b), "inserted"
    )
    return (
        _hash_deletion_variants(left, shortened=-1, whole=-2)
        .join(
            force_shuffle_join(_hash_deletion_variants(right, shortened=-2, whole=-1)),
            "_form",
        )
        .filter(levenshtein(a, b, 1) == 1)
        .select(a, b, edit_kind.otherwise("deleted").alias("edit_kind"))
    )


def _hash_deletion_variants(df: DataFrame, shortened: int, whole: int) -> DataFrame:
    """Return each string with the hashes of its variants.

    The `shortened` and `whole` tags make one side's deletion variants match the other side's original strings.
    """
    text, pos = col(df.columns[0]), col("_at")
    variant = overlay(text, lit(""), pos, lit(1))
    # Deleting any character of a repeated run gives the same string, so use only the first to avoid duplicate pairs.
    is_run_start = (pos == 1) | (
        substr(text, pos, lit(1)) != substr(text, pos - 1, lit(1))
    )
    variant_hashes = array(
        xxhash64(pos, variant),
        when(is_run_start, xxhash64(lit(shortened), variant)),
        when(pos == 1, xxhash64(lit(whole), text)),
    )
    return (
        df.select(text, explode(sequence(lit(1), length(text))).alias("_at"))
        .select(text, explode(variant_hashes).alias("_form"))
        .filter(col("_form").isNotNull())
    )

"""Validation of not-null, length and uniqueness constraints, which Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    expr,
    inline,
    posexplode,
)

from fleetmuster.model import Field


class ConstraintError(ValueError):
    """Raised when rows violate a table's constraints. `broken` maps (column, rule) to the violation count."""

    def __init__(self, violations: Mapping[tuple[str, str], int]):
        self.broken = dict(violations)
        summary = ", ".join(
            f"{column} {rule} ({count})"
            for (column, rule), count in sorted(violations.items())
        )
        super().__init__(f"Broken rules: {summary}")


@dataclass(frozen=True)
class _Rule:
    """A column constraint as SQL: the violation predicate and, for length rules, the actual and maximum lengths."""

    column: str
    name: str
    broken: str
    value_length: str = "CAST(NULL AS INT)"
    max_length: str = "CAST(NULL AS INT)"


def _build_rules(fields: Iterable[Field]) -> list[_Rule]:
    rules = []
    for field in fields:
        quoted_name = f"`{field.name}`"
        if field.required:
            rules.append(_Rule(field.name, "not_null", f"{quoted_name} IS NULL"))
        if field.width is not None:
            # Ignore trailing spaces, as databases do. The cheap byte-length check skips most character counting.
            length = f"length(rtrim({quoted_name}))"
            too_long = f"(octet_length({quoted_name}) > {field.width} AND {length} > {field.width})"
            rules.append(
                _Rule(field.name, "too_long", too_long, length, str(field.width))
            )
    return rules


def has_violations(fields: Iterable[Field]) -> Column:
    """Return whether a row violates any not-null or length constraint of `fields`. The result is never null."""
    any_violation = " OR ".join(rule.broken for rule in _build_rules(fields)) or "FALSE"
    return expr(f"({any_violation}) IS TRUE")


def violations_array(fields: Iterable[Field]) -> Column:
    """Return a row's violations as an array of (column_name, rule_name, value_length, max_length) structs."""
    violation_structs = [
        expr(
            f"CASE WHEN {rule.broken} THEN struct('{rule.column}' AS column_name, '{rule.name}' AS rule_name, "
            f"{rule.value_length} AS value_length, {rule.max_length} AS max_length) END"
        )
        for rule in _build_rules(fields)
    ]
    return array_compact(array(*violation_structs))


def list_violations(df: DataFrame, key: str, fields: Iterable[Field]) -> DataFrame:
    """Return one row per `key` and violated constraint."""
    fields = tuple(fields)
    return df.filter(has_violations(fields)).select(
        key, inline(violations_array(fields))
    )


def validate_constraints(df: DataFrame, fields: Iterable[Field]) -> None:
    """Raise `ConstraintError` if any row violates a not-null or length constraint of `fields`."""
    rules = _build_rules(fields)
    counts = df.agg(*[count_if(expr(rule.broken)) for rule in rules]).first()
    if any(counts):
        raise ConstraintError(
            {
                (rule.column, rule.name): n
                for rule, n in zip(rules, counts, strict=True)
                if n
            }
        )


def count_key_violations(
    df: DataFrame, *keys: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return a single row with one column per key, counting that key's null or duplicated values."""
    exploded_keys = posexplode(array(*[col(key).cast("string") for key in keys])).alias(
        "key_no", "value"
    )
    value_counts = (
        df.select(*within, exploded_keys).groupBy(*within, "value", "key_no").count()
    )
    violations = value_counts.filter("count > 1 OR value IS NULL")
    return violations.agg(
        *[
            count_if(col("key_no") == key_no).alias(key)
            for key_no, key in enumerate(keys)
        ]
    )


def validate_unique_keys(df: DataFrame, *keys: str, within: Sequence[str] = ()) -> None:
    """Raise `ConstraintError` unless each of `keys` is individually non-null and unique per `within` group."""
    counts = count_key_violations(df, *keys, within=within).first()
    if any(counts):
        raise ConstraintError(
            {(key, "unique"): n for key, n in counts.asDict().items() if n}
        )

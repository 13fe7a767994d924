"""Merge any number of sources into one record per key, according to a source-to-target mapping.

Each source is deduplicated to its latest row, whose nulls are never filled from an older duplicate. Across sources,
each field has its own source priority and takes the first non-null value.

All sources go through one aggregation instead of per-source ranking and a chain of outer joins. This needs a single
shuffle, and partial aggregation first reduces each task's rows to one per key, so hot keys cause no skew.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, rtrim, struct, when

from fleetmuster.functions.text import is_blank, normalize_merge_key
from fleetmuster.functions.times import activity_time

_COMPARISONS = {"value": col, "text": rtrim, "time": activity_time}


class MappingError(ValueError):
    """A mapping names a source, column or comparison that does not exist."""


@dataclass(frozen=True)
class RecencyKey:
    """A sort key for recency: the greatest `column` value is the latest, and nulls rank lowest.

    `compare_as` is `value` for the raw column, `text` to ignore trailing spaces, or `time` to parse an activity time.
    """

    column: str
    compare_as: str = "value"

    def __post_init__(self):
        if self.compare_as not in _COMPARISONS:
            raise MappingError(
                f"Cannot compare {self.column} as {self.compare_as}; use one of {list(_COMPARISONS)}."
            )

    @property
    def label(self) -> str:
        """The alias of the sort expression. It equals the column name only when the raw value is compared."""
        return (
            self.column
            if self.compare_as == "value"
            else f"{self.column}_as_{self.compare_as}"
        )

    def comparable(self) -> Column:
        """Return the sort expression."""
        return _COMPARISONS[self.compare_as](self.column)


def recency_struct(sort_keys: Sequence[RecencyKey]) -> Column:
    """Build a struct that sorts highest for the latest row. Its fields are named after the columns."""
    return struct(
        *[sort_key.comparable().alias(sort_key.column) for sort_key in sort_keys]
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


@dataclass(frozen=True)
class Source:
    """A source's raw key column and recency order. Ties are broken by the values of the mapped columns."""

    key: str
    order: tuple[RecencyKey, ...]


@dataclass(frozen=True)
class SourceMapping:
    """The target key name, the sources by name, and each target field's `source.column` origins in priority order."""

    key: str
    sources: Mapping[str, Source]
    fields: Mapping[str, Sequence[str]]

    def __post_init__(self):
        for target in self.fields:
            source_names = [source for source, _ in self.origins(target)]
            if not source_names or not set(source_names) <= set(self.sources):
                raise MappingError(
                    f"{target} must come from some of {list(self.sources)}, not from {source_names}."
                )

    @classmethod
    def from_dict(cls, spec: Mapping[str, Any]) -> SourceMapping:
        """Build a mapping from parsed JSON with the same structure as these classes."""
        try:
            sources = {
                name: Source(
                    source["key"],
                    tuple(RecencyKey(**sort_key) for sort_key in source["order"]),
                )
                for name, source in spec["sources"].items()
            }
            return cls(spec["key"], sources, spec["fields"])
        except (KeyError, TypeError) as error:
            raise MappingError(
                f"The mapping has a missing or unknown entry: {error}"
            ) from error

    def origins(self, target: str) -> list[tuple[str, str]]:
        """Return the (source, column) pairs mapped to `target`, in priority order."""
        return [origin.partition(".")[::2] for origin in self.fields[target]]

    def only(self, *targets: str) -> SourceMapping:
        """Return a copy restricted to `targets`, so that unused columns are not read or shuffled."""
        return replace(self, fields={target: self.fields[target] for target in targets})

    def supplied_by(self, source_name: str) -> list[str]:
        """Return the columns of `source_name` that are mapped to a target field."""
        origins = [origin for target in self.fields for origin in self.origins(target)]
        return list(
            dict.fromkeys(column for source, column in origins if source == source_name)
        )

    def offers(self, target: str) -> list[Column]:
        """Return the candidate values for `target`, one per origin, over the output of `select_latest_per_source`."""
        return [col(source)[column] for source, column in self.origins(target)]

    def value(self, target: str) -> Column:
        """Return the first non-null candidate value for `target`."""
        return coalesce(*self.offers(target))

    def supplier(self, target: str) -> Column:
        """Return the name of the source that `value` comes from, or null if there is no value."""
        return coalesce(
            *[
                when(col(source)[column].isNotNull(), source)
                for source, column in self.origins(target)
            ]
        )

    def resolved(self) -> dict[str, Column]:
        """Return all target fields and 0/1 `in_<source>` flags, over the output of `select_latest_per_source`."""
        flags = {
            f"in_{name}": col(name).isNotNull().cast("int") for name in self.sources
        }
        return {**{target: self.value(target) for target in self.fields}, **flags}


def select_latest_per_source(
    mapping: SourceMapping,
    source_dfs: Mapping[str, DataFrame],
    within: Sequence[str] = (),
) -> DataFrame:
    """Return one row per normalized key, with each source's latest row as a struct named after the source.

    Rows with a blank key are dropped. `within` lists additional columns to group by.
    Streaming DataFrames are supported.
    """
    candidates = union_all(
        _build_candidates(mapping, name, source_dfs, within) for name in mapping.sources
    )
    return candidates.groupBy(mapping.key, *within).agg(
        *[F.max(name).alias(name) for name in mapping.sources]
    )


def unify(
    mapping: SourceMapping,
    source_dfs: Mapping[str, DataFrame],
    within: Sequence[str] = (),
) -> DataFrame:
    """Return one row per normalized key, with the mapping's target fields and a presence flag per source."""
    return (
        select_latest_per_source(mapping, source_dfs, within)
        .withColumns(mapping.resolved())
        .drop(*mapping.sources)
    )


def _build_candidates(
    mapping: SourceMapping,
    source_name: str,
    source_dfs: Mapping[str, DataFrame],
    within: Sequence[str],
) -> DataFrame:
    """Pack a source's rows into structs that start with the recency keys, so that the maximum is the latest row."""
    if source_name not in source_dfs:
        raise MappingError(f"No rows were given for the source {source_name}.")
    df = source_dfs[source_name]
    source = mapping.sources[source_name]
    mapped_cols = mapping.supplied_by(source_name)
    missing_cols = sorted(
        {
            source.key,
            *[sort_key.column for sort_key in source.order],
            *mapped_cols,
            *within,
        }
        - set(df.columns)
    )
    if missing_cols:
        raise MappingError(
            f"The source {source_name} has no column {', '.join(missing_cols)}."
        )
    sort_cols = {
        sort_key.label: sort_key.comparable().alias(sort_key.label)
        for sort_key in source.order
    }
    candidate = struct(
        *sort_cols.values(),
        *[column for column in mapped_cols if column not in sort_cols],
    )
    keyed_df = df.filter(~is_blank(source.key))
    return keyed_df.select(
        normalize_merge_key(source.key).alias(mapping.key),
        *within,
        candidate.alias(source_name),
    )

"""Golden records (one consolidated row per serial) and their lineage, coverage and conflict reports."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from fleetmuster.functions.text import (
    extract_account_names,
    is_blank,
    normalize_merge_key,
    normalize_user_key,
)
from fleetmuster.mappings import DEVICE_MAPPING, LOGON_MAPPING
from fleetmuster.model import ATTRIBUTES, BATCH_FIELDS
from fleetmuster.operators.constraints import has_violations
from fleetmuster.operators.unify import (
    SourceMapping,
    unify,
    union_all,
    select_latest_per_source,
)
from fleetmuster.sources.exports import Exports
from fleetmuster.sources.scratch import ScratchSpace

# Maximum number of suspect serials to broadcast. Above this limit, the pre-filter is skipped.
MAX_SUSPECT_SERIALS = 500_000

# Maps each field supplied by both feeds to the lineage column that records its source.
_LINEAGE_COLUMNS = {
    "hostname": "hostname_from",
    "os_family": "os_family_from",
    "os_build_version": "os_build_from",
    "primary_user_email": "owner_from",
}


def golden_record(
    staged: Exports,
    mapping: SourceMapping = DEVICE_MAPPING,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Build the dimension attributes for each serial from its latest row in each feed."""
    return unify(mapping, staged, group_by).select(
        *group_by, "serial_number", *ATTRIBUTES
    )


def filter_valid_records(batch: DataFrame) -> DataFrame:
    """Return the golden records that satisfy the dimension's not-null and length constraints."""
    return batch.filter(~has_violations(BATCH_FIELDS))


def filter_suspect_rows(
    staged: Exports, max_suspects: int = MAX_SUSPECT_SERIALS
) -> Exports:
    """Pre-filter the feeds to serials whose golden record may violate a not-null or length constraint.

    A golden record takes its values from its source rows, so it can only violate a constraint if one of them does.
    All rows of a suspect serial are kept in every feed, so deduplication selects the same ones. Serials are broadcast
    as fixed-size hashes; a collision only causes a valid serial to be kept as well.
    """
    mapped = union_all(_as_golden_records(feed, df) for feed, df in staged.items())
    invalid = mapped.filter(
        has_violations(field for field in BATCH_FIELDS if field.name in mapped.columns)
    )
    hashes = invalid.select(xxhash64("serial_number").alias("suspect")).distinct()
    suspects, suspect_count = ScratchSpace(
        hashes.sparkSession, "suspects"
    ).keep_counting(hashes, lit(True))
    if suspect_count > max_suspects:
        return staged
    is_suspect = xxhash64(normalize_merge_key("serial_number")) == col("suspect")
    return {
        feed: df.join(broadcast(suspects), is_suspect, "semi")
        for feed, df in staged.items()
    }


def _as_golden_records(feed: str, df: DataFrame) -> DataFrame:
    """Map each keyed row of a feed to the golden record fields, as if it were the only row for its serial."""
    values = [
        coalesce(
            *[
                column
                for source, column in DEVICE_MAPPING.origins(field)
                if source == feed
            ],
            lit(None),
        )
        for field in DEVICE_MAPPING.fields
    ]
    keyed = df.filter(~is_blank("serial_number"))
    return keyed.select(normalize_merge_key("serial_number"), *values).toDF(
        "serial_number", *DEVICE_MAPPING.fields
    )


def source_seq_columns() -> list[Column]:
    """Return `<feed>_seq` columns that read each feed's `ingest_seq` from the output of `select_latest_per_source`."""
    return [
        col(name)["ingest_seq"].alias(f"{name}_seq") for name in DEVICE_MAPPING.sources
    ]


def field_lineage(staged: Exports) -> DataFrame:
    """Return each golden record's source rows and the feed that supplied each shared field.

    `masked_fields` counts the fields where a blank string from the preferred feed overrides a non-blank value.
    """
    candidates = map(DEVICE_MAPPING.offers, _LINEAGE_COLUMNS)
    masked = [
        preferred.isNotNull() & is_blank(preferred) & ~is_blank(fallback)
        for preferred, fallback in candidates
    ]
    return select_latest_per_source(
        DEVICE_MAPPING.only(*_LINEAGE_COLUMNS), staged
    ).select(
        "serial_number",
        *source_seq_columns(),
        *[
            DEVICE_MAPPING.supplier(field).alias(name)
            for field, name in _LINEAGE_COLUMNS.items()
        ],
        sum(flag.cast("int") for flag in masked).alias("masked_fields"),
    )


def mapping_coverage(
    staged: Exports, mapping: SourceMapping = DEVICE_MAPPING
) -> DataFrame:
    """Report how often each rule in `mapping` is used, with one row per target field and source column.

    `offered` counts the golden records where the source column is non-null, `supplied` those where its value was
    used, and `overruled` those where a different, higher-priority value was used.
    """

    def build_rule_stats(
        target: str, priority: int, source: str, column: str
    ) -> Column:
        candidate = col(source)[column]
        higher_priority = coalesce(lit(None), *mapping.offers(target)[: priority - 1])
        return struct(
            lit(target).alias("target_field"),
            lit(priority).alias("priority"),
            lit(source).alias("source_name"),
            lit(column).alias("source_column"),
            count(candidate).alias("offered"),
            count_if(candidate.isNotNull() & higher_priority.isNull()).alias(
                "supplied"
            ),
            count_if(candidate != higher_priority).alias("overruled"),
        )

    rule_stats = [
        build_rule_stats(target, priority, *origin)
        for target in mapping.fields
        for priority, origin in enumerate(mapping.origins(target), 1)
    ]
    return (
        select_latest_per_source(mapping, staged)
        .agg(array(*rule_stats).alias("rules"))
        .select(inline("rules"))
    )


def source_conflicts(staged: Exports) -> DataFrame:
    """Find hostname, OS build and owner conflicts between the two feeds' latest rows for each serial.

    Case, surrounding spaces and missing values are ignored. Owners conflict only if they have no account in common.
    """

    def strings_differ(left: Column, right: Column) -> Column:
        return normalize_user_key(left) != normalize_user_key(right)

    def owners_differ(left: Column, right: Column) -> Column:
        left_names = extract_account_names(left)
        right_names = extract_account_names(right)
        return (
            ~arrays_overlap(left_names, right_names)
            & (size(left_names) > 0)
            & (size(right_names) > 0)
        )

    def detect_conflict(
        field: str, comparator: Callable[[Column, Column], Column]
    ) -> Column:
        intune, sccm = DEVICE_MAPPING.offers(field)
        values = struct(
            lit(field).alias("field_name"),
            intune.alias("intune_value"),
            sccm.alias("sccm_value"),
        )
        return when(comparator(intune, sccm), values)

    comparators = {
        "hostname": strings_differ,
        "os_build_version": strings_differ,
        "primary_user_email": owners_differ,
    }
    conflicts = array(
        *[
            detect_conflict(field, comparator)
            for field, comparator in comparators.items()
        ]
    )
    return (
        select_latest_per_source(DEVICE_MAPPING.only(*comparators), staged)
        .dropna(subset=list(DEVICE_MAPPING.sources))
        .select("serial_number", inline(array_compact(conflicts)))
    )


def with_logons(
    staged: Exports, logs: DataFrame, mapping: SourceMapping = LOGON_MAPPING
) -> DataFrame:
    """Merge both feeds and each device's latest logon into one record per serial, noting the source of its owner."""
    sources = {**staged, "logs": logs.filter(col("event_type") == "logon")}
    return (
        select_latest_per_source(mapping, sources)
        .withColumns(
            {**mapping.resolved(), "owner_from": mapping.supplier("primary_user_email")}
        )
        .select(
            mapping.key,
            *mapping.fields,
            "owner_from",
            *[f"in_{name}" for name in mapping.sources],
        )
    )

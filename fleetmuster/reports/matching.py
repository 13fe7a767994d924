"""Record-level matching of two exports. Unlike reconciliation, it keeps duplicates and rows without a key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    inline,
    least,
    lit,
    row_number,
    struct,
    upper,
    when,
)

from fleetmuster.functions.labels import MATCH_STATUS
from fleetmuster.functions.text import match_key, strip_whitespace
from fleetmuster.model import FEEDS, INTUNE, SCCM, Feed
from fleetmuster.operators.joins import salted_outer_join
from fleetmuster.sources.exports import ExportCalendar, Exports, records

# The value of a missing serial after a dataframe library casts it to a string and upper-cases it.
MISSING_AS_TEXT = "NAN"


def _lenient_key(serial: Column | str) -> Column:
    return coalesce(upper(strip_whitespace(serial)), lit(MISSING_AS_TEXT))


# With `separate`, rows without a serial never match. With `match`, they join to each other as in a spreadsheet-style
# merge, which produces spurious co-managed devices; that mode exists to explain figures computed that way.
MISSING_KEYS = {"separate": match_key, "match": _lenient_key}


def extract_columns(feed: Feed) -> dict[str, str]:
    """Map each field of the extract to its source column in `feed`."""
    return {
        "hostname": "device_name",
        "os_name": feed.os_name,
        "primary_user": feed.owner,
    }


def match_records(
    staged: Exports, extra_keys: Sequence[str], missing_keys: str = "separate"
) -> DataFrame:
    """Outer join the feeds on serial and `extra_keys`, returning each side's row as a struct named after its feed."""
    join_key = MISSING_KEYS[missing_keys]("serial_number")
    intune, sccm = (
        staged[feed.name].withColumn("serial_number", join_key) for feed in FEEDS
    )
    return salted_outer_join(
        intune, sccm, ["serial_number", *extra_keys], (INTUNE.name, SCCM.name)
    )


def extract_fields() -> list[Column]:
    """Return the columns that flatten the output of `match_records` into the extract."""
    in_sccm, in_intune = (
        col(feed.name).isNotNull().cast("int") for feed in (SCCM, INTUNE)
    )
    merged = [
        coalesce(
            *[col(feed.name)[extract_columns(feed)[field]] for feed in FEEDS]
        ).alias(field)
        for field in extract_columns(INTUNE)
    ]
    return [
        col("serial_number"),
        *merged,
        in_sccm.alias("in_sccm"),
        in_intune.alias("in_intune"),
        MATCH_STATUS.of(in_sccm, in_intune).alias("match_status"),
    ]


def raw_match(exports: Exports, missing_keys: str = "separate") -> DataFrame:
    """Build the flat extract for every date on which both feeds exported, with each source row's `ingest_seq`."""
    both_exported = col("export_date").isin(ExportCalendar.of(exports).complete_nights)
    staged = {
        feed.name: exports[feed.name]
        .filter(both_exported)
        .select(
            "export_date",
            "ingest_seq",
            "serial_number",
            *extract_columns(feed).values(),
        )
        for feed in FEEDS
    }
    seq_cols = [
        col(feed.name)["ingest_seq"].alias(f"{feed.name}_seq") for feed in FEEDS
    ]
    return match_records(staged, ["export_date"], missing_keys).select(
        "export_date", *seq_cols, *extract_fields()
    )


def match_status_counts(exports: Exports) -> DataFrame:
    """Count `raw_match` rows per status for both `missing_keys` modes, ranked by descending count.

    The totals are derived from per-serial row counts, so the join is never executed.
    """
    is_intune = col("feed") == INTUNE.name
    has_serial = strip_whitespace("raw_serial") != ""
    serial_counts = (
        records(exports)
        .groupBy("export_date", _lenient_key("raw_serial"))
        .agg(
            count_if(is_intune).alias("intune"),
            count_if(~is_intune).alias("sccm"),
            count_if(is_intune & has_serial).alias("keyed_intune"),
            count_if(~is_intune & has_serial).alias("keyed_sccm"),
        )
    )

    def count_by_status(
        mode: str, intune_joinable: Column, sccm_joinable: Column
    ) -> list[Column]:
        """Aggregate row counts per status, given each serial's number of joinable rows in each feed."""
        row_counts = {
            MATCH_STATUS.both: intune_joinable * sccm_joinable,
            MATCH_STATUS.intune_only: col("intune")
            - when(sccm_joinable > 0, intune_joinable).otherwise(0),
            MATCH_STATUS.sccm_only: col("sccm")
            - when(intune_joinable > 0, sccm_joinable).otherwise(0),
        }
        return [
            struct(
                lit(mode).alias("missing_keys"),
                lit(status).alias("match_status"),
                F.sum(n).alias("rows"),
            )
            for status, n in row_counts.items()
        ]

    status_counts = [
        *count_by_status("separate", col("keyed_intune"), col("keyed_sccm")),
        *count_by_status("match", col("intune"), col("sccm")),
    ]
    rank_window = Window.partitionBy("missing_keys").orderBy(
        desc("row_count"), "match_status"
    )
    return (
        serial_counts.groupBy("export_date")
        .agg(
            array(*status_counts).alias("counts"),
            least(F.sum("intune"), F.sum("sccm")).alias("smaller_export"),
        )
        .filter(col("smaller_export") > 0)
        .select(inline("counts"))
        .groupBy("missing_keys", "match_status")
        .agg(F.sum("rows").alias("row_count"))
        .filter(col("row_count") > 0)
        .withColumn("frequency_rank", row_number().over(rank_window))
    )

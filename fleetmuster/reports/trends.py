"""Nightly trend reports for the device fleet.

The presence reports first aggregate each serial into the dates on which each feed exported it. Most serials share
their presence pattern with many others, so only the distinct patterns and their counts are exploded by run date.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    col,
    collect_set,
    count,
    get,
    inline,
    lag,
    lit,
    max_by,
    posexplode,
    sort_array,
    struct,
    when,
)

from fleetmuster.functions.labels import MATCH_STATUS, NONCOMPLIANT
from fleetmuster.functions.ratios import safe_ratio
from fleetmuster.functions.text import is_blank, normalize_merge_key, equals_ignore_case
from fleetmuster.functions.times import date_array_literal
from fleetmuster.mappings import merge_order
from fleetmuster.model import INTUNE
from fleetmuster.operators.unify import recency_struct
from fleetmuster.sources.exports import ExportCalendar, Exports, records

# An export with less than this percentage of the previous export's serial count was probably truncated.
TRUNCATION_THRESHOLD_PERCENT = 80


def _build_presence_patterns(exports: Exports) -> DataFrame:
    """Return one row per presence pattern: an array of export dates per feed, and the serial count in `serials`.

    Rows without a serial form a pattern but are not counted, so a date with only such rows still appears in reports.
    """
    date_columns = [
        sort_array(collect_set(when(col("feed") == name, col("export_date")))).alias(
            name
        )
        for name in exports
    ]
    serial_dates_df = records(exports).groupBy("serial_number").agg(*date_columns)
    return serial_dates_df.groupBy(*exports).agg(
        count("serial_number").alias("serials")
    )


def _count_serials_where(condition: Column) -> Column:
    return F.sum(when(condition, col("serials")).otherwise(0))


def _contains_date(dates: Column | str, target_date: Column) -> Column:
    return array_contains(dates, target_date).eqNullSafe(True)


def _nightly_states(exports: Exports) -> DataFrame:
    """Return one row per presence pattern and run date, with its previous and current management state."""
    calendar = ExportCalendar.of(exports)
    run_dates = calendar.nights

    def get_state(run_index: Column) -> Column:
        def is_in_feed(feed: str) -> Column:
            staged_dates = date_array_literal(
                calendar.staged_on(feed, run_date) for run_date in run_dates
            )
            return _contains_date(feed, get(staged_dates, run_index)).cast("int")

        return MATCH_STATUS.of(is_in_feed("sccm"), is_in_feed("intune"))

    return (
        _build_presence_patterns(exports)
        .select(
            "*", posexplode(date_array_literal(run_dates)).alias("night_no", "run_date")
        )
        .withColumns(
            {
                "from_state": get_state(col("night_no") - 1),
                "to_state": get_state(col("night_no")),
            }
        )
    )


def migration_trend(exports: Exports) -> DataFrame:
    """Return device counts by management state and the share managed by Intune for each run date."""
    state = col("to_state")
    modern_count = col("co_managed") + col("intune_only")
    nightly_counts_df = (
        _nightly_states(exports)
        .groupBy("run_date")
        .agg(
            _count_serials_where(state == MATCH_STATUS.both).alias("co_managed"),
            _count_serials_where(state == MATCH_STATUS.intune_only).alias(
                "intune_only"
            ),
            _count_serials_where(state == MATCH_STATUS.sccm_only).alias("sccm_only"),
        )
    )
    return nightly_counts_df.withColumns(
        {
            "modern_management_rate": safe_ratio(
                modern_count, modern_count + col("sccm_only")
            ),
            "modern_change": modern_count
            - lag(modern_count).over(Window.orderBy("run_date")),
        }
    )


def management_transitions(exports: Exports) -> DataFrame:
    """Count management state transitions between consecutive run dates, including added and removed devices."""
    absent_state = MATCH_STATUS.otherwise
    return (
        _nightly_states(exports)
        .filter((col("night_no") > 0) & (col("serials") > 0))
        .groupBy("run_date", "from_state", "to_state")
        .agg(F.sum("serials").alias("device_count"))
        .filter((col("from_state") != absent_state) | (col("to_state") != absent_state))
    )


def export_churn(
    exports: Exports, threshold_percent: int = TRUNCATION_THRESHOLD_PERCENT
) -> DataFrame:
    """Count new, returned and dropped serials between each feed's consecutive exports, and flag likely truncation."""
    calendar = ExportCalendar.of(exports)

    def build_feed_struct(feed: str, dates: list[date]) -> Column:
        return struct(
            lit(feed).alias("feed"),
            col(feed).alias("held_on"),
            date_array_literal(dates).alias("exported_on"),
        )

    in_current = _contains_date("held_on", col("export_date"))
    in_previous = _contains_date("held_on", col("previous_date"))
    is_new = get("held_on", 0) == col("export_date")
    return (
        _build_presence_patterns(exports)
        .select(
            "serials",
            inline(
                array(
                    *[
                        build_feed_struct(feed, dates)
                        for feed, dates in calendar.dates.items()
                    ]
                )
            ),
        )
        .select("*", posexplode("exported_on").alias("export_no", "export_date"))
        .withColumn("previous_date", get("exported_on", col("export_no") - 1))
        .groupBy("feed", "export_date", "previous_date")
        .agg(
            _count_serials_where(in_current).alias("serial_count"),
            _count_serials_where(is_new).alias("new_serials"),
            _count_serials_where(in_current & ~in_previous & ~is_new).alias(
                "returned_serials"
            ),
            _count_serials_where(in_previous & ~in_current).alias("dropped_serials"),
            (
                _count_serials_where(in_current) * 100
                < _count_serials_where(in_previous) * threshold_percent
            ).alias("cut_short"),
        )
    )


def noncompliance_spells(intune_df: DataFrame) -> DataFrame:
    """Return each streak of consecutive exports in which a serial's latest record is noncompliant.

    A streak ends when the serial is missing from an export or has any other status. Days with no export are ignored.
    """
    calendar = ExportCalendar.of({INTUNE.name: intune_df})
    noncompliant_df = (
        intune_df.filter(~is_blank("serial_number"))
        .groupBy(
            normalize_merge_key("serial_number").alias("serial_number"), "export_date"
        )
        .agg(
            max_by(
                equals_ignore_case("compliance", NONCOMPLIANT),
                recency_struct(merge_order(INTUNE.activity)),
            ).alias("fails")
        )
        .filter("fails")
    )
    # Gaps and islands: with one row per serial and export, export index minus row number is constant within a streak.
    row_number = F.row_number().over(
        Window.partitionBy("serial_number").orderBy("export_date")
    )
    return (
        noncompliant_df.withColumn(
            "spell",
            array_position(date_array_literal(calendar.nights), col("export_date"))
            - row_number,
        )
        .groupBy("serial_number", "spell")
        .agg(
            F.min("export_date").alias("first_date"),
            F.max("export_date").alias("last_date"),
            count("*").cast("int").alias("export_count"),
            (F.max("export_date") == lit(calendar.staged_on(INTUNE.name))).alias(
                "still_open"
            ),
        )
        .drop("spell")
    )

"""A unified view of all feeds' staged exports, and a calendar of their export dates."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from fleetmuster.functions.text import is_blank, normalize_merge_key
from fleetmuster.model import FEEDS
from fleetmuster.operators.unify import union_all

Exports = Mapping[str, DataFrame]


def records(exports: Exports) -> DataFrame:
    """Union the given feeds into a common schema. `serial_number` is normalized, and null if blank."""
    return union_all(
        exports[feed.name].selectExpr(
            f"'{feed.name}' AS feed",
            "ingest_seq",
            "export_date",
            "ingested_at",
            "serial_number AS raw_serial",
            f"CAST({feed.enrolment} AS STRING) AS enrolment_id",
            "device_name",
            f"{feed.activity} AS activity_text",
            f"{feed.owner} AS owner_text",
            f"{feed.os_build} AS os_build",
        )
        for feed in FEEDS
        if feed.name in exports
    ).withColumn("serial_number", normalize_merge_key("raw_serial"))


def keyed_records(exports: Exports) -> DataFrame:
    """Return the `records` with a non-blank serial. Only these are used in reconciliation."""
    return records(exports).filter(~is_blank("raw_serial"))


@dataclass(frozen=True)
class ExportCalendar:
    """Export dates by feed. Holds one entry per feed and date, regardless of fleet size."""

    dates: Mapping[str, list[date]]

    @classmethod
    def of(cls, exports: Exports) -> ExportCalendar:
        """Build the calendar from the feeds' `export_date` columns."""
        feed_dates_df = union_all(
            df.select(lit(name).alias("feed"), "export_date")
            for name, df in exports.items()
        )
        feed_dates = feed_dates_df.distinct().collect()
        return cls(
            {
                name: sorted(
                    export_date for feed, export_date in feed_dates if feed == name
                )
                for name in exports
            }
        )

    @property
    def nights(self) -> list[date]:
        """The sorted dates on which at least one feed exported."""
        return sorted(set().union(*self.dates.values()))

    @property
    def complete_nights(self) -> list[date]:
        """The sorted dates on which every feed exported."""
        return sorted(set(self.nights).intersection(*self.dates.values()))

    def staged_on(self, feed: str, run_date: date = date.max) -> date | None:
        """Return the latest export date of `feed` as of `run_date`, if any. Exports carry forward over missed days."""
        index = bisect_right(self.dates[feed], run_date)
        return self.dates[feed][index - 1] if index else None

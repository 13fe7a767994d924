"""Data quality reports on the staged exports: key normalization, control totals, column profiles and text cleanup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    length,
    lit,
    struct,
    trim,
    when,
)

from fleetmuster.functions.text import (
    is_blank,
    match_key,
    normalize_merge_key,
    sanitize,
)
from fleetmuster.operators.unify import union_all
from fleetmuster.sources.exports import Exports, records


def normalize_keys(exports: Exports) -> DataFrame:
    """Return each raw serial with its merge key and match key, flagging serials whose two keys differ."""
    return (
        records(exports)
        .filter(col("raw_serial").isNotNull())
        .groupBy("feed", "raw_serial")
        .agg(count("*").alias("row_count"))
        .withColumns(
            {
                "merge_key": normalize_merge_key("raw_serial"),
                "match_key": match_key("raw_serial"),
            }
        )
        .withColumn("keys_differ", ~col("merge_key").eqNullSafe(col("match_key")))
        .select(
            "feed", "raw_serial", "merge_key", "match_key", "keys_differ", "row_count"
        )
    )


def control_totals(exports: Exports) -> DataFrame:
    """Count each export's blank-serial, duplicate and surviving rows. The three counts sum to `staged_rows`."""
    total = count("*")
    keyless = count_if(isnull("serial_number"))
    surviving = count_distinct("serial_number")
    return (
        records(exports)
        .groupBy("feed", "export_date")
        .agg(
            total.alias("staged_rows"),
            keyless.alias("blank_serial_rows"),
            (total - keyless - surviving).alias("duplicate_rows"),
            surviving.alias("surviving_rows"),
        )
    )


def keyless_rows(exports: Exports) -> DataFrame:
    """Return the rows that reconciliation skips because their serial is blank, with a `feed` column added."""
    return union_all(
        df.filter(is_blank("serial_number")).select(lit(name).alias("feed"), "*")
        for name, df in exports.items()
    )


def column_profile(exports: Exports) -> DataFrame:
    """Profile each export's string columns: null, blank and exact distinct counts, maximum length and mode.

    All metrics derive from one table of value counts, so the exports are read and shuffled once.
    """

    def unpivot_string_columns(feed: str, df: DataFrame) -> DataFrame:
        columns = [column for column, dtype in df.dtypes if dtype == "string"]
        return df.unpivot("export_date", columns, "column_name", "value").withColumn(
            "feed", lit(feed)
        )

    unpivoted = union_all(
        unpivot_string_columns(feed, df) for feed, df in exports.items()
    )
    value, frequency = col("value"), col("count")
    most_frequent = F.min(
        when(value.isNotNull(), struct((-frequency).alias("rarity"), value))
    )
    return (
        unpivoted.groupBy("feed", "export_date", "column_name", "value")
        .count()
        .groupBy("feed", "export_date", "column_name")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(when(value.isNull(), frequency).otherwise(0)).alias("null_count"),
            F.sum(when(trim(value) == "", frequency).otherwise(0)).alias("blank_count"),
            count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            coalesce(-most_frequent["rarity"], lit(0)).alias("top_count"),
        )
    )


def sanitized_records(exports: Exports) -> DataFrame:
    """Remove control characters and extra whitespace from each row's serial, name and owner, and flag changed rows."""
    text_cols = ("serial_number", "device_name", "owner_text")
    return (
        records(exports)
        .withColumn("serial_number", col("raw_serial"))
        .select(
            "feed",
            "ingest_seq",
            array(*text_cols).alias("raw"),
            *[sanitize(c).alias(c) for c in text_cols],
        )
        .withColumn("changed", array(*text_cols) != col("raw"))
        .drop("raw")
    )

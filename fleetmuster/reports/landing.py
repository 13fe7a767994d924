"""Pre-ingestion reports on the landing zone: file inventory, header drift, resent files and encodings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_position,
    array_union,
    col,
    datediff,
    explode,
    lag,
    last,
    length,
    nullifzero,
    sha2,
    struct,
    substring_index,
    when,
)

from fleetmuster.functions.encodings import decode_text, detect_encoding
from fleetmuster.sources.feed_files import expected_header, feed_headers
from fleetmuster.sources.landing import (
    FILE_COLUMNS,
    Landing,
    NothingLandedError,
    feed_of_file,
    has_extension,
    is_feed_file,
    list_landed_files,
    with_digest,
)
from fleetmuster.sources.scratch import ScratchSpace
from fleetmuster.sources.transcoding import copy_as_utf8


def inventory(spark: SparkSession, landing: Landing) -> DataFrame:
    """List the CSV files and workbooks to profile, readable or not. Raise `NothingLandedError` if there are none."""
    files = list_landed_files(spark, landing).filter(
        has_extension("csv") | has_extension("xlsx")
    )
    if files.isEmpty():
        raise NothingLandedError("The landing zone holds no .csv or .xlsx file.")
    return files.select(
        "file_id",
        "site_id",
        "drop_date",
        "file_name",
        substring_index("file_name", ".", -1).alias("file_kind"),
        "size_bytes",
        feed_of_file().alias("feed"),
    )


def header_drift(spark: SparkSession, landing: Landing) -> DataFrame:
    """Report the absent, unknown and moved columns of each readable feed file, with 1-based positions."""

    def get_position(names: Column | str) -> Column:
        return nullifzero(array_position(names, col("header_name"))).cast("int")

    expected = col("expected_position")
    actual = col("actual_position")
    finding = (
        when(actual.isNull(), "absent")
        .when(expected.isNull(), "unknown")
        .otherwise("moved")
    )
    return (
        feed_headers(list_landed_files(spark, landing))
        .withColumn("header_name", explode(array_union(expected_header(), "header")))
        .withColumns(
            {
                "expected_position": get_position(expected_header()),
                "actual_position": get_position("header"),
            }
        )
        .filter(~expected.eqNullSafe(actual))
        .select(
            "file_id", "header_name", "feed", finding.alias("finding"), expected, actual
        )
    )


def resent_exports(spark: SparkSession, landing: Landing) -> DataFrame:
    """Find feed files that are byte-identical to the site's previous one, which makes stale data look fresh.

    Only digests are shuffled, and each site has one file per feed and drop date.
    """
    files = with_digest(list_landed_files(spark, landing).filter(is_feed_file()))
    digests = files.filter(col("digest").isNotNull()).withColumn("feed", feed_of_file())
    date_window = Window.partitionBy("site_id", "feed").orderBy("drop_date")
    original = last(
        when(~col("resent"), struct("file_id", "drop_date")), ignorenulls=True
    )
    return (
        digests.withColumn(
            "resent", col("digest").eqNullSafe(lag("digest").over(date_window))
        )
        .withColumn("original", original.over(date_window))
        .filter("resent")
        .select(
            "file_id",
            "site_id",
            "feed",
            "drop_date",
            col("original.file_id").alias("first_file_id"),
            datediff("drop_date", "original.drop_date").alias("days_unchanged"),
        )
    )


def utf8_copies(
    spark: SparkSession, landing: Landing, output_dir: str | None = None
) -> DataFrame:
    """Transcode each fetched CSV file to UTF-8 without a BOM, and report its source encoding, length and digest.

    The result is itself a landing table, so UTF-16 exports can be loaded from it. Files that cannot be decoded have
    no content in it. Files from a landing directory may be arbitrarily large, so their copies are written to the new
    `output_dir` (a scratch directory by default) each time the result is evaluated.
    """
    files = list_landed_files(spark, landing).filter(has_extension("csv"))
    if "location" in files.columns:
        return copy_as_utf8(
            files, output_dir or ScratchSpace(spark, "utf8-copies").folder
        )
    content, text = col("file_bytes"), col("text")
    return (
        files.filter(content.isNotNull())
        .withColumn("text", decode_text(content))
        .select(
            *FILE_COLUMNS,
            text.cast("binary").alias("file_bytes"),
            when(text.isNull(), "unknown")
            .otherwise(detect_encoding(content))
            .alias("source_encoding"),
            length(text).cast("long").alias("text_length"),
            sha2(text, 256).alias("text_sha256"),
        )
    )

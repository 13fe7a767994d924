"""Physical inventory reconciliation: compare manually counted serials with those in the system exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, least, lit, nullifzero, when

from fleetmuster.functions.text import normalize_serial
from fleetmuster.operators.joins import lookup_join
from fleetmuster.operators.unify import union_all
from fleetmuster.reports.landing import utf8_copies
from fleetmuster.reports.profiling import all_records
from fleetmuster.sources.csv_files import cell
from fleetmuster.sources.csv_text import FAULTS
from fleetmuster.sources.landing import FILE_COLUMNS, has_extension, list_landed_files
from fleetmuster.sources.scratch import ScratchSpace

# Accepted header names for the serial column in stocktake files.
SERIAL_HEADERS = ("S/N", "Serial", "Seriennr.")


def read_stocktake_entries(files: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Read valid serials from the CSV files (including UTF-16) and workbooks in a `list_landed_files` result.

    Serials come from each file's leftmost serial column. An unreadable file yields one row with `reason` and `message`.
    """
    spark = files.sparkSession
    copies = scratch.keep(utf8_copies(spark, files, f"{scratch.folder}/copies"))
    reason, message = map(lit, FAULTS["undecodable"])
    undecodable = copies.filter("source_encoding = 'unknown'").withColumns(
        {"reason": reason, "message": message}
    )
    decoded = list_landed_files(spark, copies.filter("source_encoding <> 'unknown'"))
    serial_position = least(
        *[nullifzero(array_position("header", name)) for name in SERIAL_HEADERS]
    )
    serial = when(
        col("record_no") > 0, cell("fields", (serial_position - 1).cast("int"))
    )
    return (
        all_records(decoded, files.filter(has_extension("xlsx")), scratch)
        .withColumn("serial_number", serial)
        .withColumn("serial_number", normalize_serial("serial_number"))
        .filter("serial_number IS NOT NULL OR reason IS NOT NULL")
        .drop("header", "fields")
        .unionByName(
            undecodable.select(*FILE_COLUMNS, "reason", "message"),
            allowMissingColumns=True,
        )
    )


def stocktake_gaps(entries: DataFrame, staged: DataFrame) -> DataFrame:
    """Classify every counted or `staged` serial at each site that has at least one counted serial.

    If the site staged the serial, `finding` is confirmed or not_counted. Otherwise it is other_site if another site
    staged it (`other_site_id` is the lowest such ID), or unmanaged if none did. `last_counted` is the date of the
    site's latest stocktake containing the serial.
    """
    key_cols = ["site_id", "serial_number"]
    exported = staged.select(
        "site_id", normalize_serial("serial_number").alias("serial_number")
    ).dropna()
    counted = entries.select(*key_cols, "drop_date").dropna()
    site_serials = (
        union_all([counted, exported.withColumn("staged", lit(True))])
        .groupBy(*key_cols)
        .agg(
            F.max("drop_date").alias("last_counted"),
            F.max("staged").isNotNull().alias("staged"),
        )
    )
    site_lookup = exported.groupBy("serial_number").agg(F.min("site_id").alias("home"))
    other_site_id = when(~col("staged"), col("home"))
    finding = (
        when(col("last_counted").isNull(), "not_counted")
        .when(col("staged"), "confirmed")
        .when(other_site_id.isNotNull(), "other_site")
        .otherwise("unmanaged")
    )
    in_scope_serials = lookup_join(
        site_serials, counted.select("site_id").distinct(), "site_id", "inner"
    )
    return lookup_join(in_scope_serials, site_lookup, "serial_number").select(
        *key_cols,
        finding.alias("finding"),
        "last_counted",
        other_site_id.alias("other_site_id"),
    )

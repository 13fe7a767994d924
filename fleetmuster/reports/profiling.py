"""Source file profiling: column names, inferred types and sample values from the first records of each file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    forall,
    get,
    inline,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from fleetmuster.functions.text import null_if
from fleetmuster.model import NULL_TOKENS
from fleetmuster.sources.csv_files import cell, csv_records, read_csv_files
from fleetmuster.sources.landing import Landing, has_extension, list_landed_files
from fleetmuster.sources.scratch import ScratchSpace
from fleetmuster.sources.workbooks import sample_workbooks, read_sheet_records

SAMPLE_RECORDS = 5
UNMAPPED = "UNMAPPED"

_INTEGER = r"[+-]?[0-9]{1,18}"
_DECIMAL = r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_BOOLEAN = r"(?i:true|false)"


def workbook_samples(
    spark: SparkSession, landing: Landing, sample_size: int = SAMPLE_RECORDS
) -> DataFrame:
    """Return one row per workbook with its header and first `sample_size` records, or the reason it is unreadable."""
    return sample_workbooks(
        list_landed_files(spark, landing).where(has_extension("xlsx")), sample_size
    )


def file_samples(
    spark: SparkSession, landing: Landing, sample_size: int = SAMPLE_RECORDS
) -> DataFrame:
    """Sample both CSV files and workbooks, using the same schema as `workbook_samples`."""

    def to_cell(field: Column) -> Column:
        value = null_if(field, *NULL_TOKENS)
        return struct(
            when(value.isNotNull(), "text").alias("kind"), value.alias("value")
        )

    files = list_landed_files(spark, landing)
    data_records = transform(
        F.slice("records", 2, sample_size), lambda record: transform(record, to_cell)
    )
    csv = read_csv_files(
        files.where(has_extension("csv")), sample=sample_size
    ).withColumn("records", data_records)
    return csv.drop("first_record_no").unionByName(
        workbook_samples(spark, files, sample_size)
    )


def all_records(
    csv_files: DataFrame, workbooks: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Union all CSV records with the rows of each workbook's first sheet. Both inputs come from `list_landed_files`."""
    return csv_records(read_csv_files(csv_files)).unionByName(
        read_sheet_records(workbooks, scratch)
    )


def all_values(
    spark: SparkSession, landing: Landing, scratch: ScratchSpace
) -> DataFrame:
    """Return one row per cell of every readable CSV file and workbook, with its file, column and `value`."""
    files = list_landed_files(spark, landing)
    return (
        all_records(
            files.where(has_extension("csv")),
            files.where(has_extension("xlsx")),
            scratch,
        )
        .where(col("record_no") > 0)
        .select(
            "file_id",
            "file_name",
            "fields",
            posexplode("header").alias("index", "header_name"),
        )
        .withColumns(
            {"column_position": col("index") + 1, "value": cell("fields", "index")}
        )
        .drop("fields", "index")
    )


def sampled_columns(samples: DataFrame) -> DataFrame:
    """Return one row per column of each readable file, with its sampled `cells`."""

    def build_column_sample(name: Column, index: Column) -> Column:
        cells = transform("records", lambda record: get(record, index))
        return struct(
            (index + 1).alias("column_position"),
            name.alias("header_name"),
            cells.alias("cells"),
        )

    return samples.select(
        "file_id", "file_name", inline(transform("header", build_column_sample))
    )


def sampled_cells(samples: DataFrame) -> DataFrame:
    """Return one row per sampled cell."""
    return (
        sampled_columns(samples)
        .select("*", posexplode("cells").alias("index", "cell"))
        .select(
            "file_id",
            (col("index") + 1).cast("long").alias("record_no"),
            "column_position",
            "header_name",
            col("cell.kind").alias("cell_kind"),
            col("cell.value").alias("cell_value"),
        )
    )


def column_dictionary(samples: DataFrame) -> DataFrame:
    """Build a source-to-target mapping template that lists every column of every readable file as unmapped.

    Types use the pandas dtypes familiar to analysts, so an integer column containing nulls is float64.
    """

    def all_match(pattern: str, allow_nulls: bool) -> Column:
        anchored_pattern = rf"\A *+(?:{pattern}) *+\z"
        return forall(
            "cells",
            lambda cell: coalesce(
                cell["value"].rlike(anchored_pattern), lit(allow_nulls)
            ),
        )

    is_empty = size("cells") == 0
    data_type = (
        when(is_empty, "object")
        .when(all_match(_INTEGER, allow_nulls=False), "int64")
        .when(all_match(_DECIMAL, allow_nulls=True), "float64")
        .when(all_match(_BOOLEAN, allow_nulls=False), "bool")
        .when(
            forall(
                "cells", lambda cell: cell["kind"].isNull() | (cell["kind"] == "date")
            ),
            "datetime64[ns]",
        )
        .otherwise("object")
    )
    sample_value = when(is_empty, "NULL").otherwise(
        coalesce(get("cells", 0)["value"], lit("nan"))
    )
    return sampled_columns(samples).select(
        "file_id",
        "column_position",
        col("file_name").alias("source_file"),
        col("header_name").alias("source_column"),
        lit(UNMAPPED).alias("target_field"),
        data_type.alias("data_type"),
        sample_value.alias("sample_value"),
    )


def unreadable_files(samples: DataFrame) -> DataFrame:
    """Return the unreadable files excluded from `column_dictionary`, each with its failure reason."""
    return samples.where(col("reason").isNotNull()).select(
        "file_id", "file_name", "reason", "message"
    )

"""Tests for reading and writing CSV. All malformed and random inputs are synthetic."""

import codecs
import csv
import io
from itertools import product
from random import Random

import pytest
from pyspark.sql.functions import col, concat, lit, md5

from fleetmuster.reports import landing, profiling
from fleetmuster.sources.csv_export import CsvExport
from fleetmuster.sources.landing import list_landed_files, with_digest
from tests import by_hand
from tests.support import (
    assert_same_rows,
    create_input_df,
    build_landing_rows,
    settings,
    to_sorted_tuples,
    write_landing,
)


def build_csv_landing_rows(contents):
    return build_landing_rows(
        {f"f{i}.csv": content for i, content in enumerate(contents)}
    )


def test_landed_files_are_hashed_in_blocks(spark, tmp_path):
    files_df = list_landed_files(
        spark,
        write_landing(
            tmp_path,
            build_csv_landing_rows(["abcdefgh", "abcdefgh", "defabcgh", "", ""]),
        ),
    )
    digests = [
        digest
        for _, digest in to_sorted_tuples(
            with_digest(files_df, block_bytes=3), "file_name", "digest"
        )
    ]
    assert all(digests) and [digests.index(digest) for digest in digests] == [
        0,
        0,
        2,
        3,
        3,
    ]


def test_sampling_ignores_parse_errors_after_fifth_record(spark):
    rng = Random(0)
    fragments = [
        "1",
        "-2",
        "2.5",
        "1e3",
        ".",
        "true",
        " False ",
        "NA",
        "x",
        '"',
        ",",
        ",",
        "\n",
        "\n",
        "\n",
        "\r\n",
    ]
    files = build_csv_landing_rows(
        "a,b\n" + "".join(rng.choices(fragments, k=rng.randrange(40)))
        for _ in range(3000)
    )
    samples_df = profiling.file_samples(
        spark, create_input_df(spark, "raw_files", files)
    )
    assert_same_rows(profiling.column_dictionary(samples_df), by_hand.dictionary(files))
    assert_same_rows(
        profiling.unreadable_files(samples_df).drop("message"),
        by_hand.expected_sampling_errors(files),
    )


def test_transcoding_arbitrary_bytes_matches_reference(spark):
    boms = [b"", codecs.BOM_UTF8, codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE]
    edge_case_bytes = b"\x00\n\x81\xa0\xc3\xd8\xdc\xed\xfe\xff"
    bodies = [
        bytes(body)
        for size in range(5)
        for body in product(edge_case_bytes, repeat=size)
    ]
    files = build_csv_landing_rows(
        bom + body
        for bom in boms
        for body in [*bodies, *boms, *(bytes([n]) for n in range(256))]
    )
    transcoded_df = landing.utf8_copies(
        spark, create_input_df(spark, "raw_files", files)
    )
    metadata_df = transcoded_df.select(
        "file_id", "source_encoding", "text_length", "text_sha256"
    )
    assert_same_rows(metadata_df, by_hand.expected_transcoding(files))


def test_export_round_trips_special_characters(spark, tmp_path):
    fragments = [
        "a",
        " ",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\t",
        "\0",
        "#",
        "\ufeff",
        "\uffff",
        "😀",
        "NULL",
    ]
    texts = [
        "".join(text) for size in (1, 2, 3) for text in product(fragments, repeat=size)
    ]
    rows = [(text, i, text) for i, text in enumerate([None, *texts])]
    df = spark.createDataFrame(rows, "a string, n int, z string")
    assert_same_rows(CsvExport(spark, tmp_path).export(df, ["a"]), df)


def test_export_writes_standard_csv_sorted_across_part_files(spark, tmp_path):
    df = spark.range(500).select(
        concat(md5(col("id").cast("string")), lit(' "x", y ')).alias("serial")
    )
    export = CsvExport(spark, tmp_path / "new" / "folder")
    with settings(spark, adaptive_enabled="false"):
        export.export(df, ["serial"])
    parts = [
        list(csv.reader(part.read_text().splitlines()))
        for part in sorted(tmp_path.glob("new/folder/*.csv"))
    ]
    assert len(parts) > 1 and all(part[0] == ["serial"] for part in parts)
    assert [tuple(line) for part in parts for line in part[1:]] == to_sorted_tuples(df)


def test_export_is_idempotent_and_new_data_overwrites_output(spark, tmp_path):
    export = CsvExport(spark, tmp_path)
    with settings(spark, adaptive_enabled="false"):
        export.export(spark.range(50), ["id"])
        written_paths = sorted(tmp_path.rglob("*"))
        assert export.export(spark.range(50), ["id"]).count() == 50
    assert sorted(tmp_path.rglob("*")) == written_paths
    export.export(spark.range(2).toDF("n"), ["n"])
    assert to_sorted_tuples(spark.read.csv(str(tmp_path), header=True), "n") == [
        ("0",),
        ("1",),
    ]
    assert export.export(spark.range(0)).isEmpty()


def test_export_preserves_unrelated_files_and_keeps_previous_output_on_failure(
    spark, tmp_path
):
    (tmp_path / "mine.csv").write_text("id\n77\n")
    export = CsvExport(spark, tmp_path)
    export.export(spark.range(2))
    with pytest.raises(Exception, match="broken"):
        export.export(
            spark.range(9).selectExpr("IF(id < 8, id, raise_error('broken')) AS id")
        )
    assert to_sorted_tuples(export.read()) == [("0",), ("1",)]
    assert (tmp_path / "mine.csv").read_text() == "id\n77\n"

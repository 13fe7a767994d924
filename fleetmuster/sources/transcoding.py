"""Transcode files in a folder to UTF-8 copies. Each file is streamed by one task, so it can be of any size."""

from __future__ import annotations

import codecs
import hashlib
import posixpath
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, zeroifnull

from fleetmuster.sources.landing import (
    BLOCK_BYTES,
    file_system,
    folder_uri,
    flat_map_files,
)

_COPY_RESULT_FIELDS = {
    "source_encoding": pa.string(),
    "text_length": pa.int64(),
    "text_sha256": pa.string(),
    "written": pa.int64(),
}


def copy_as_utf8(
    files_df: DataFrame, target_folder: str, chunk_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Transcode files to the same relative paths in `target_folder`, and list them with source encoding and digest.

    Encoding detection follows the rules in `functions.encodings`. Writes are idempotent across task retries.
    """
    target_root = folder_uri(target_folder)

    def transcode_file(stream: BinaryIO | None, location: dict) -> Iterator[dict]:
        if stream is None:
            return
        encoding = next(
            filter(
                partial(_is_decodable, stream, chunk_bytes),
                _detect_candidate_encodings(stream),
            ),
            None,
        )
        if encoding is None:
            yield {"source_encoding": "unknown"}
            return
        target_fs = file_system(target_root)
        digest = hashlib.sha256()
        text_length = 0
        bytes_written = 0
        target_fs.base_fs.create_dir(
            posixpath.dirname(posixpath.join(target_fs.base_path, location["path"]))
        )
        with target_fs.open_output_stream(
            location["path"], compression=None
        ) as output_stream:
            for text in _iter_decoded_chunks(stream, chunk_bytes, encoding):
                utf8_bytes = text.encode()
                digest.update(utf8_bytes)
                text_length, bytes_written = text_length + len(
                    text
                ), bytes_written + output_stream.write(utf8_bytes)
        yield dict(
            zip(
                _COPY_RESULT_FIELDS,
                (encoding, text_length, digest.hexdigest(), bytes_written),
                strict=True,
            )
        )

    updated_columns = {
        "location": col("location").withField("root", lit(target_root)),
        "size_bytes": zeroifnull("written"),
    }
    return (
        flat_map_files(files_df, transcode_file, _COPY_RESULT_FIELDS, "location")
        .withColumns(updated_columns)
        .drop("written")
    )


def _detect_candidate_encodings(stream: BinaryIO) -> list[str]:
    return (
        ["utf-16"]
        if stream.read(2) in (codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)
        else ["utf-8", "windows-1252"]
    )


def _iter_decoded_chunks(
    stream: BinaryIO, chunk_bytes: int, encoding: str
) -> Iterator[str]:
    stream.seek(0)
    if encoding != "utf-8" or stream.read(len(codecs.BOM_UTF8)) != codecs.BOM_UTF8:
        stream.seek(0)
    return codecs.iterdecode(iter(partial(stream.read, chunk_bytes), b""), encoding)


def _is_decodable(stream: BinaryIO, chunk_bytes: int, encoding: str) -> bool:
    try:
        return all(_iter_decoded_chunks(stream, chunk_bytes, encoding))
    except UnicodeDecodeError:
        return False

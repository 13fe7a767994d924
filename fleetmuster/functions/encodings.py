"""Strict file decoding. Invalid bytes yield null for the whole file, whereas Spark's readers substitute U+FFFD."""

from __future__ import annotations

import codecs

from pyspark.sql import Column
from pyspark.sql.functions import (
    decode,
    is_valid_utf8,
    lit,
    substr,
    substring,
    translate,
    when,
)

# Windows-1252 matches Latin-1 except in the range 0x80 to 0x9F, which includes five undefined bytes.
_CP1252_CHARACTERS = {
    chr(code): bytes([code]).decode("cp1252", "ignore") for code in range(0x80, 0xA0)
}
_CP1252_DEFINED_BYTES = "".join(
    byte for byte, character in _CP1252_CHARACTERS.items() if character
)
_CP1252_UNDEFINED_BYTES = "".join(
    byte for byte, character in _CP1252_CHARACTERS.items() if not character
)

# Matches valid UTF-16 in bytes decoded as Latin-1: an LE or BE BOM, complete code units and no unpaired surrogates.
_UTF16_PATTERN = (
    r"(?s)\A(?:\xFF\xFE(?:.[^\xD8-\xDF]|.[\xD8-\xDB].[\xDC-\xDF])*+"
    r"|\xFE\xFF(?:[^\xD8-\xDF].|[\xD8-\xDB].[\xDC-\xDF].)*+)\z"
)


def _starts_with(content: Column, prefix: bytes) -> Column:
    return substring(content, 1, len(prefix)) == lit(prefix)


def _is_utf8(content: Column) -> Column:
    return is_valid_utf8(content.cast("string"))


def _has_utf16_bom(content: Column) -> Column:
    return _starts_with(content, codecs.BOM_UTF16_LE) | _starts_with(
        content, codecs.BOM_UTF16_BE
    )


def _decode_utf8_or_cp1252(content: Column) -> Column:
    """Decode `content` as UTF-8, stripping any BOM. If any byte is invalid, decode all of it as Windows-1252."""
    without_bom = substr(content, lit(len(codecs.BOM_UTF8) + 1))
    utf8_text = (
        when(_starts_with(content, codecs.BOM_UTF8), without_bom)
        .otherwise(content)
        .cast("string")
    )
    latin1_text = decode(content, "ISO-8859-1")
    cp1252_text = translate(
        latin1_text, _CP1252_DEFINED_BYTES, "".join(_CP1252_CHARACTERS.values())
    )
    return when(_is_utf8(content), utf8_text).when(
        ~latin1_text.rlike(f"[{_CP1252_UNDEFINED_BYTES}]"), cp1252_text
    )


def decode_text(content: Column) -> Column:
    """Decode `content` as UTF-16 if it has a UTF-16 BOM, otherwise as UTF-8 with a Windows-1252 fallback."""
    utf16_text = when(
        decode(content, "ISO-8859-1").rlike(_UTF16_PATTERN), decode(content, "UTF-16")
    )
    return when(_has_utf16_bom(content), utf16_text).otherwise(
        _decode_utf8_or_cp1252(content)
    )


def detect_encoding(content: Column) -> Column:
    """Return the encoding that `decode_text` attempts for `content`."""
    return (
        when(_has_utf16_bom(content), "utf-16")
        .when(_is_utf8(content), "utf-8")
        .otherwise("windows-1252")
    )

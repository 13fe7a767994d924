"""Secret detection and redaction for text.

Three patterns are reported without validation: `assign`, a value assigned to a name such as "password"; `access`, an
AWS access key id; and `hex`, a long hexadecimal string. Beyond those, base64 and hex strings are only candidates.
They are decoded and reported if `key_formats` validates them as a private key or a signed token.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from fleetmuster.llm.key_formats import (
    decode_base64,
    is_encrypted_key,
    is_signed_token,
    detect_private_key_kind,
)
from fleetmuster.llm.tasks import doc_id, text

PATTERN_KINDS = ("assign", "access", "hex")

_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.I | re.A,
)
_MIN_ASSIGNED_LENGTH = 8
_AWS_ACCESS_KEY_PATTERN = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX_PATTERN = re.compile(r"[0-9a-f]{32,}")

_JWT_PATTERN = re.compile(
    r"(?<![\w-])(?=([\w-]{16,}+)\.([\w-]++)\.([\w-]{40,}+))", re.A
)
# ASCII armour (PEM, PGP) may start with headers and end with a checksum. Line breaks may be escaped, as in JSON.
_ARMOUR_PATTERN = re.compile(
    r"""-----BEGIN\ (?P<label>[A-Z0-9 ]++)-----
    (?P<headers>(?:(?:\s|\\[rn])++[A-Za-z][\w-]*+:\ [^\r\n\\]*+){0,16}+)
    (?P<digits>(?:[A-Za-z0-9+/\s]|\\[rn])++)(?:=(?:[A-Za-z0-9+/]{4})?|\s|\\[rn])*+
    -----END\ (?P=label)-----""",
    re.A | re.X,
)
_IV_PATTERN = re.compile(r"DEK-Info: [\w-]++,((?:[0-9A-Fa-f]{2})++)", re.A)
_LINE_BREAK_PATTERN = re.compile(r"\s+|\\[rn]")
# A base64 string, which may span multiple lines if all but the last reach a typical encoder's wrap width.
_BASE64_PATTERN = re.compile(
    r"(?<![\w+/-])(?:(?:[\w+/-]{60,}+\r?\n)+[\w+/-]*+|[\w+/-]{40,}+)={0,2}", re.A
)
_HEX_BYTES_PATTERN = re.compile(r"[0-9A-Fa-f]{64,}")
# Maximum depth of nested encodings to decode, e.g. a key file that is itself base64-encoded.
_MAX_ENCODING_LAYERS = 2
# Any text with a finding matches this prefilter, which Arrow evaluates in linear time.
_PREFILTER_PATTERN = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=]|AKIA|-----BEGIN |[A-Za-z0-9+/_-]{32}"""

_FINDINGS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)

Finding = tuple[str, int, int]


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and `findings` for each row. A finding has a `kind`, and `start` and `end` in code points.

    Findings are sorted by start, with `PATTERN_KINDS` first on ties, and different kinds may overlap. Empty or null
    text has no findings. Each row is scanned independently and in full, regardless of id; other columns are ignored.
    """

    @arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def scan_texts(column: pa.Array) -> pa.Array:
        return pa.array(
            [
                find_secrets(value) if value else []
                for value in _prefilter_texts(column)
            ],
            _FINDINGS_TYPE,
        )

    return docs.select(doc_id(), scan_texts(make_valid_utf8(text())).alias("findings"))


def redact_secrets(docs: DataFrame, mask: str = "[REDACTED]") -> DataFrame:
    """Replace each detected secret in `text` with `mask`, merging overlapping spans. Nulls are preserved."""

    @arrow_udf("string")
    def redact_texts(column: pa.Array) -> pa.Array:
        redacted = pa.array(
            [value and _redact(value, mask) for value in _prefilter_texts(column)],
            column.type,
        )
        return pc.coalesce(redacted, column)

    return docs.withColumn(
        "text", redact_texts(make_valid_utf8(col("text").cast("string")))
    )


def find_secrets(content: str) -> list[Finding]:
    """Return all findings in `content`, sorted by start offset."""
    findings = [
        ("assign", *match.span())
        for match in _ASSIGNMENT_PATTERN.finditer(content)
        if len(match[2]) >= _MIN_ASSIGNED_LENGTH
    ]
    findings += [
        ("access", *match.span()) for match in _AWS_ACCESS_KEY_PATTERN.finditer(content)
    ]
    findings += [("hex", *match.span()) for match in _HEX_PATTERN.finditer(content)]
    max_end = 0
    for kind, start, end in sorted(
        _find_validated_secrets(content, _MAX_ENCODING_LAYERS),
        key=lambda finding: (finding[1], -finding[2]),
    ):
        if end > max_end:
            findings.append((kind, start, end))
            max_end = end
    return sorted(findings, key=lambda finding: finding[1])


def _prefilter_texts(column: pa.Array) -> Iterator[str | None]:
    """Yield each text if it may contain a secret, or None otherwise."""
    matches = pc.match_substring_regex(column, _PREFILTER_PATTERN).to_pylist()
    return (
        column[i].as_py() if is_match else None for i, is_match in enumerate(matches)
    )


def _find_validated_secrets(content: str, max_depth: int) -> Iterator[Finding]:
    for match in _JWT_PATTERN.finditer(content):
        if is_signed_token(*match.groups()):
            yield "signed_token", match.start(), match.end(3)
    for match in _ARMOUR_PATTERN.finditer(content):
        if kind := _detect_armoured_kind(match, max_depth):
            yield kind, *match.span()
    for decodings in _decode_candidates(content):
        validated = (
            (kind, start, end)
            for start, end, data in decodings
            if (kind := _detect_secret_kind(data, max_depth))
        )
        yield from islice(validated, 1)


def _detect_armoured_kind(match: re.Match, max_depth: int) -> str | None:
    data = decode_base64(_LINE_BREAK_PATTERN.sub("", match["digits"]))
    iv_match = _IV_PATTERN.search(match["headers"])
    if (
        iv_match
        and match["label"].endswith("PRIVATE KEY")
        and is_encrypted_key(bytes.fromhex(iv_match[1]), data)
    ):
        return "encrypted_private_key"
    return _detect_secret_kind(data, max_depth)


def _detect_secret_kind(data: bytes, max_depth: int) -> str | None:
    nested = (
        _find_validated_secrets(data.decode(), max_depth - 1)
        if max_depth > 1 and data.isascii()
        else ()
    )
    return detect_private_key_kind(data) or next((kind for kind, _, _ in nested), None)


def _decode_candidates(content: str) -> Iterator[list[tuple[int, int, bytes]]]:
    """Yield the possible decodings of each base64 or hex string as (start, end, bytes) tuples, shortest first."""
    for match in _BASE64_PATTERN.finditer(content):
        # The last line may be the first word of the following text, so try with and without it.
        candidates = match[0].rpartition("\n")[0].rstrip(), match[0].rstrip()
        yield [
            (
                match.start(),
                match.start() + len(encoded),
                decode_base64(_LINE_BREAK_PATTERN.sub("", encoded)),
            )
            for encoded in candidates
        ]
    for match in _HEX_BYTES_PATTERN.finditer(content):
        if len(match[0]) % 2 == 0:
            yield [(*match.span(), bytes.fromhex(match[0]))]


def _redact(content: str, mask: str) -> str:
    parts, cursor = [], 0
    for _, start, end in find_secrets(content):
        if start >= cursor:
            parts += [content[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, content[cursor:]])

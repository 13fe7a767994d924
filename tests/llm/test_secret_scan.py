"""Tests for secret scanning. All keys, tokens and passwords are synthetic; none is a real credential."""

import base64
import json
import re
import textwrap

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetmuster.llm.key_formats import detect_private_key_kind
from fleetmuster.llm.secret_scan import (
    PATTERN_KINDS,
    find_secrets,
    redact_secrets,
    scan_secrets,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    collect_ids_and_texts,
    sort_rows,
)


def encode_der(tag, *parts):
    content = b"".join(parts)
    length = (
        bytes([len(content)])
        if len(content) < 128
        else b"\x82" + len(content).to_bytes(2)
    )
    return bytes([tag]) + length + content


def encode_der_integers(*values):
    return b"".join(
        encode_der(2, value.to_bytes(value.bit_length() // 8 + 1)) for value in values
    )


def encode_length_prefixed(*strings):
    return b"".join(len(string).to_bytes(4) + string for string in strings)


def b64(data):
    return base64.b64encode(data).decode()


def wrapped(data, line_end="\n"):
    return line_end.join(textwrap.wrap(b64(data), 64))


def armoured(data, line_end="\n"):
    return line_end.join(
        [
            "-----BEGIN MADE UP KEY-----",
            wrapped(data, line_end),
            "-----END MADE UP KEY-----",
        ]
    )


def armour_with_headers(label, headers, data, *checksum):
    return "\n".join(
        [
            f"-----BEGIN {label}-----",
            *headers,
            "",
            wrapped(data),
            *checksum,
            f"-----END {label}-----",
        ]
    )


def build_key_store(bag):
    def encode_content_info(entry):
        return encode_der(
            0x30,
            encode_der(6, bytes.fromhex("2a864886f70d010701")),
            encode_der(0xA0, encode_der(4, encode_der(0x30, entry))),
        )

    return encode_der(
        0x30,
        encode_der_integers(3),
        encode_content_info(
            encode_content_info(
                encode_der(
                    0x30, encode_der(6, bytes.fromhex(f"2a864886f70d010c0a01{bag:02x}"))
                )
            )
        ),
    )


def build_jwt(header, signature_length):
    parts = json.dumps(header).encode(), b'{"sub":"nobody"}', bytes(signature_length)
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


P = 2**127 - 1
Q = 2**521 - 1
FILLER = bytes(range(32))
ED25519_ALGORITHM_ID = encode_der(0x30, encode_der(6, bytes.fromhex("2b6570")))
OPENSSH_HEADER = (
    b"openssh-key-v1\0"
    + encode_length_prefixed(b"none", b"none", b"")
    + (1).to_bytes(4)
)
OPENPGP_KEY = b"\4time\x16" + FILLER * 7
OPENPGP_USER = b"\xcd\6nobody"
CIPHER_HEADERS = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC," + "0A" * 16]
KEYS = {
    "rsa_private_key": encode_der(
        0x30, encode_der_integers(0, P * Q, 65537, 5, P, Q, 1, 1, 1)
    ),
    "dsa_private_key": encode_der(0x30, encode_der_integers(0, 2 * Q + 1, Q, 4, 5, 6)),
    "ec_private_key": encode_der(0x30, encode_der_integers(1), encode_der(4, FILLER)),
    "pkcs8_private_key": encode_der(
        0x30,
        encode_der_integers(0),
        ED25519_ALGORITHM_ID,
        encode_der(4, encode_der(4, FILLER)),
    ),
    "encrypted_private_key": encode_der(
        0x30,
        encode_der(0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d"))),
        encode_der(4, FILLER),
    ),
    "openssh_private_key": OPENSSH_HEADER + encode_length_prefixed(FILLER, b"same" * 8),
    "openpgp_private_key": b"\xc5\xc0\x26" + OPENPGP_KEY + OPENPGP_USER,
    "pkcs12_private_key": build_key_store(bag=2),
}
FRAGMENTS = [
    *"=: '\"\né",
    "ToKen",
    "api_key",
    "ſecret",
    "AKIA",
    "ABC123",
    "0123456789abcdef",
    "x",
]
NON_SECRETS = [
    armoured(encode_der(0x30, ED25519_ALGORITHM_ID, encode_der(3, b"\0" + FILLER))),
    armoured(
        encode_der(0x30, encode_der_integers(0, P * Q + 2, 65537, 5, P, Q, 1, 1, 1))
    ),
    *[armoured(key[:-1]) for key in KEYS.values()],
    b64(bytes(range(256))),
    b64(build_key_store(bag=3)),
    armoured(b"\xc6\xc0\x26" + OPENPGP_KEY + OPENPGP_USER),
    armour_with_headers("MADE UP PRIVATE KEY", CIPHER_HEADERS, FILLER * 3 + b"odd"),
    armour_with_headers("MADE UP MESSAGE", CIPHER_HEADERS, FILLER * 3),
    build_jwt({"alg": "HS256"}, 40),
    build_jwt({"typ": "nothing"}, 32),
    build_jwt(["alg", "HS256"], 32),
]
SECRETS = [
    *[
        (kind, encode(key))
        for kind, key in KEYS.items()
        for encode in (
            armoured,
            b64,
            wrapped,
            lambda k: armoured(k, "\\n"),
            lambda k: k.hex().upper(),
        )
    ],
    ("rsa_private_key", b64(armoured(KEYS["rsa_private_key"]).encode())),
    (
        "encrypted_private_key",
        armour_with_headers("MADE UP PRIVATE KEY", CIPHER_HEADERS, FILLER * 3),
    ),
    (
        "encrypted_private_key",
        armour_with_headers("MADE UP PRIVATE KEY", CIPHER_HEADERS, FILLER * 3).replace(
            "\n", "\\r\\n"
        ),
    ),
    *[
        (
            "openpgp_private_key",
            armour_with_headers(
                "MADE UP BLOCK", ["Comment: made up"], header + OPENPGP_KEY, "=AbC1"
            ),
        )
        for header in (b"\x94\xe6", b"\x95\0\xe6", b"\xc5\xff\0\0\0\xe6")
    ],
    ("signed_token", build_jwt({"alg": "HS256", "typ": "JWT"}, 32)),
    ("signed_token", build_jwt({"alg": "RS256"}, 256)),
]


def find_confirmed_secrets(text):
    return [
        finding for finding in find_secrets(text) if finding[0] not in PATTERN_KINDS
    ]


@pytest.mark.parametrize(("kind", "secret"), SECRETS, ids=range(len(SECRETS)))
def test_well_formed_secret_is_reported_once(kind, secret):
    assert find_confirmed_secrets(f"😀 see: {secret}\nand so on.") == [
        (kind, 7, 7 + len(secret))
    ]


@pytest.mark.parametrize("lookalike", NON_SECRETS, ids=range(len(NON_SECRETS)))
def test_public_keys_and_malformed_secrets_are_not_confirmed(lookalike):
    assert find_confirmed_secrets(f"see {lookalike} here") == []


@settings(deadline=None, max_examples=300)
@given(
    st.sampled_from(list(KEYS.values())),
    st.integers(0, 80),
    st.integers(0, 4),
    st.binary(max_size=4),
)
def test_corrupted_keys_do_not_raise(key, offset, num_removed, inserted_bytes):
    assert detect_private_key_kind(
        key[:offset] + inserted_bytes + key[offset + num_removed :]
    ) in (None, *KEYS)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_pattern_matches_are_leftmost_and_meet_min_length(fragments):
    text = "".join(fragments)
    assign_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assign_pattern, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    expected = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    assert find_secrets(text) == sorted(expected, key=lambda finding: finding[1])


def test_scans_and_redacts_full_text_of_every_row(spark):
    secret_rows = [(n, f"é {secret} end") for n, (_, secret) in enumerate(SECRETS)]
    secret_rows += [
        (700, f"é token = '{'0a' * 20} end"),
        (701, "é AKIA0000MADEUP00 end"),
        (702, "é PASSWD:madeup00 end"),
    ]
    trailing_secret_row = (703, LONG_TEXT + " secret=madeup00")
    rows = [*secret_rows, trailing_secret_row, *EDGE_CASE_ROWS]
    docs_df = create_documents_df(spark, rows)
    findings = [
        (row.doc_id, list(map(tuple, row.findings)))
        for row in scan_secrets(docs_df).collect()
    ]
    assert sort_rows(findings) == sort_rows(
        (doc_id, find_secrets(text or "")) for doc_id, text in rows
    )
    redacted_rows = [(doc_id, "é # end") for doc_id, _ in secret_rows]
    assert collect_ids_and_texts(redact_secrets(docs_df, "#")) == sort_rows(
        [*redacted_rows, (703, LONG_TEXT + " #"), *EDGE_CASE_ROWS]
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(create_documents_df(spark, [])).collect() == []

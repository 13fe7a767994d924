"""Detect private keys and signed tokens by validating their structure, which rules out random or lookalike bytes."""

from __future__ import annotations

import base64
import binascii
import json

# DER tags (X.690).
_INTEGER = 0x02
_OCTETS = 0x04
_IDENTIFIER = 0x06
_SEQUENCE = 0x30
_CONSTRUCTED = 0x20
_MAX_NESTING = 12
# Encoded key algorithm OIDs: RSA, RSA-PSS, DSA, elliptic curves, X25519, X448, Ed25519 and Ed448.
_KEY_ALGORITHMS = (
    "2a864886f70d010101",
    "2a864886f70d01010a",
    "2a8648ce380401",
    "2a8648ce3d0201",
    "2b656e",
    "2b656f",
    "2b6570",
    "2b6571",
)
# OID prefixes of the password-based encryption schemes in PKCS #5 and PKCS #12.
_PASSWORD_SCHEMES = ("2a864886f70d0105", "2a864886f70d010c01")
# OIDs of unencrypted PKCS #7 content and of the PKCS #12 bags for unencrypted and encrypted keys.
_PLAIN_CONTENT = "2a864886f70d010701"
_KEY_BAGS = ("2a864886f70d010c0a0101", "2a864886f70d010c0a0102")
_OPENSSH_MAGIC = b"openssh-key-v1\0"
# From RFC 9580: the secret-key packet tag, its versions, and the public-key algorithm IDs.
_OPENPGP_SECRET_KEY = 5
_OPENPGP_VERSIONS = (4, 6)
_OPENPGP_ALGORITHMS = (1, 2, 3, 16, 17, 18, 19, 22, 25, 26, 27, 28)
# Valid signature lengths in bytes, keyed by the algorithm names in RFC 7518, 8037 and 8812.
_SIGNATURE_BYTES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
    **{
        f"{scheme}{bits}": (128, 256, 384, 512, 1024)
        for scheme in ("RS", "PS")
        for bits in (256, 384, 512)
    },
}

# A DER element as (tag, value), where the value is raw bytes or a list of child elements.
Element = tuple[int, "bytes | list[Element]"]


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, with or without padding. Return empty bytes if decoding fails."""
    try:
        return base64.b64decode(text.rstrip("=") + "==", altchars=b"-_")
    except binascii.Error:
        return b""


def detect_private_key_kind(data: bytes) -> str | None:
    """Return the kind of private key in `data`, or None for anything else, including public keys or trailing bytes."""
    try:
        if data.startswith(_OPENSSH_MAGIC):
            return _detect_openssh_kind(data[len(_OPENSSH_MAGIC) :])
        if data[:1] == bytes([_SEQUENCE]):
            ((_, fields),) = _parse_der_elements(data, _MAX_NESTING)
            return _detect_der_kind(fields)
        return _detect_openpgp_kind(data)
    except ValueError:
        return None


def is_encrypted_key(iv: bytes, data: bytes) -> bool:
    """Return whether `data` could be an encrypted key, using the length of the PEM header's `iv` as the block size."""
    return len(iv) in (8, 16) and len(data) >= 48 and len(data) % len(iv) == 0


def is_signed_token(header: str, payload: str, signature: str) -> bool:
    """Return whether the parts form a JSON Web Signature whose signature length matches the header's algorithm."""
    try:
        fields = json.loads(decode_base64(header))
    except (ValueError, RecursionError):
        return False
    algorithm = fields.get("alg") if isinstance(fields, dict) else None
    return bool(decode_base64(payload)) and len(
        decode_base64(signature)
    ) in _SIGNATURE_BYTES.get(str(algorithm), ())


def _parse_der_elements(data: bytes, max_depth: int) -> list[Element]:
    """Parse DER elements recursively. Raise `ValueError` on inconsistent lengths or nesting beyond `max_depth`."""
    elements, offset = [], 0
    while offset < len(data):
        tag, length = data[offset : offset + 2]
        offset += 2
        if length >= 0x80:
            n_length_bytes = length - 0x80
            offset, length = offset + n_length_bytes, int.from_bytes(
                data[offset : offset + n_length_bytes]
            )
        if offset + length > len(data) or not max_depth:
            raise ValueError(
                "An element is longer than what holds it, or nested too deeply."
            )
        content = data[offset : offset + length]
        offset = offset + length
        elements.append(
            (
                tag,
                (
                    _parse_der_elements(content, max_depth - 1)
                    if tag & _CONSTRUCTED
                    else content
                ),
            )
        )
    return elements


def _detect_der_kind(fields: list[Element]) -> str | None:
    tags = [tag for tag, _ in fields]
    values = [value for _, value in fields]
    if tags[:9] == [_INTEGER] * 9:
        version, modulus, _, _, first_prime, second_prime = map(
            int.from_bytes, values[:6]
        )
        product = first_prime * second_prime
        return (
            "rsa_private_key"
            if version <= 1 and 1 < product <= modulus and modulus % product == 0
            else None
        )
    if tags == [_INTEGER] * 6:
        version, prime, order = map(int.from_bytes, values[:3])
        return (
            "dsa_private_key"
            if version == 0 and order > 1 and prime % order == 1
            else None
        )
    if (
        tags[:2] == [_INTEGER, _OCTETS]
        and values[0] == b"\1"
        and 20 <= len(values[1]) <= 66
    ):
        return "ec_private_key"
    if (
        tags[:3] == [_INTEGER, _SEQUENCE, _OCTETS]
        and _get_algorithm_oid(values[1]) in _KEY_ALGORITHMS
    ):
        return (
            "pkcs8_private_key"
            if _parse_der_elements(values[2], _MAX_NESTING)
            else None
        )
    if tags == [_SEQUENCE, _OCTETS] and _get_algorithm_oid(values[0]).startswith(
        _PASSWORD_SCHEMES
    ):
        return "encrypted_private_key"
    if tags[:2] == [_INTEGER, _SEQUENCE] and values[0] == b"\3":
        bags = [
            bag
            for part in _parse_pkcs7_content(values[1])
            for bag in _parse_pkcs7_content(part)
        ]
        return (
            "pkcs12_private_key"
            if any(_get_algorithm_oid(bag) in _KEY_BAGS for bag in bags)
            else None
        )
    return None


def _parse_pkcs7_content(fields: list[Element]) -> list[list[Element]]:
    """Return the fields of each entry in PKCS #7 content, or an empty list if the content is encrypted."""
    match fields:
        case [_, (_, [(_, bytes(content))])] if (
            _get_algorithm_oid(fields) == _PLAIN_CONTENT
        ):
            ((tag, entries),) = _parse_der_elements(content, _MAX_NESTING)
            return (
                [entry for entry_tag, entry in entries if entry_tag == _SEQUENCE]
                if tag == _SEQUENCE
                else []
            )
    return []


def _get_algorithm_oid(fields: list[Element]) -> str:
    return fields[0][1].hex() if fields and fields[0][0] == _IDENTIFIER else ""


def _detect_openssh_kind(data: bytes) -> str | None:
    (cipher, _, _), data = _read_length_prefixed(data, 3)
    (*public_keys, private), trailing_bytes = _read_length_prefixed(
        data[4:], int.from_bytes(data[:4]) + 1
    )
    # An unencrypted private section starts with two identical check integers.
    is_valid = (
        len(private) >= 8
        and len(private) % 8 == 0
        and (cipher != b"none" or private[:4] == private[4:8])
    )
    # Authenticated ciphers append a 16-byte tag.
    return (
        "openssh_private_key"
        if public_keys and is_valid and len(trailing_bytes) in (0, 16)
        else None
    )


def _detect_openpgp_kind(data: bytes) -> str | None:
    (tag, key), *_ = _parse_openpgp_packets(data)
    # The version, a 4-byte creation time and the algorithm ID precede the public and secret key material.
    is_key = (
        len(key) > 64 and key[0] in _OPENPGP_VERSIONS and key[5] in _OPENPGP_ALGORITHMS
    )
    return "openpgp_private_key" if tag == _OPENPGP_SECRET_KEY and is_key else None


def _parse_openpgp_packets(data: bytes) -> list[tuple[int, bytes]]:
    """Parse current or legacy format packets into (tag, body) pairs. Raise `ValueError` on inconsistent lengths."""
    packets, offset = [], 0
    while offset < len(data):
        header, length_byte = data[offset : offset + 2]
        if header < 0xC0:
            start = offset + 1 + (1 << (header & 3))
            length = int.from_bytes(data[offset + 1 : start])
        elif length_byte < 192:
            start, length = offset + 2, length_byte
        elif length_byte < 224:
            start = offset + 3
            length = int.from_bytes(data[offset + 1 : offset + 3]) - (192 << 8) + 192
        else:
            start = offset + 6
            length = int.from_bytes(data[offset + 2 : offset + 6])
        offset = start + length
        if header < 0x80 or offset > len(data):
            raise ValueError("A packet has no header, or is longer than what holds it.")
        packets.append(
            (header & 0x3F if header >= 0xC0 else header >> 2 & 0xF, data[start:offset])
        )
    return packets


def _read_length_prefixed(data: bytes, count: int) -> tuple[list[bytes], bytes]:
    strings, offset = [], 0
    for _ in range(count):
        start = offset + 4
        offset = offset + 4 + int.from_bytes(data[offset : offset + 4])
        if offset > len(data):
            raise ValueError("A string is longer than what holds it.")
        strings.append(data[start:offset])
    return strings, data[offset:]

"""String normalization and comparison. *Space* means U+0020 only; *whitespace* means any character in `WHITESPACE`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    coalesce,
    lit,
    lower,
    regexp_like,
    regexp_replace,
    rtrim,
    split,
    substring_index,
    transform,
    trim,
    upper,
    when,
)

from fleetmuster.model import PLACEHOLDER_SERIALS, OWNER_PLACEHOLDER

# Unicode's White_Space property plus the four separators U+001C to U+001F, in code point order.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Matches words of printable ASCII characters separated by single spaces.
_PLAIN_TEXT_PATTERN = r"\A[!-~]++(?: [!-~]++)*+\z"


def null_if(value: Column, *null_values: str) -> Column:
    """Return null if `value` is in `null_values`, otherwise `value`."""
    return when(~value.isin(*null_values), value)


def is_blank(text: Column | str) -> Column:
    """Check whether `text` is null, empty or only spaces. Never returns null."""
    return coalesce(trim(text) == "", lit(True))


def equals_ignore_case(text: Column | str, expected: str) -> Column:
    """Compare `text` to `expected`, ignoring case and trailing spaces as databases usually do. Never returns null."""
    return lower(rtrim(text)).eqNullSafe(expected.lower())


def normalize_merge_key(text: Column | str) -> Column:
    """Trim spaces and uppercase `text` to build the reconciliation merge key. Blank values become null."""
    return upper(null_if(trim(text), ""))


def strip_whitespace(text: Column | str) -> Column:
    """Strip all leading and trailing whitespace from `text`."""
    return btrim(text, lit(WHITESPACE))


def match_key(text: Column | str) -> Column:
    """Build the record matching join key. Unlike `normalize_merge_key`, it also strips tabs and no-break spaces."""
    return upper(null_if(strip_whitespace(text), ""))


def normalize_serial(text: Column | str) -> Column:
    """Apply `normalize_merge_key` to a serial number. Blank and placeholder serials become null."""
    return null_if(normalize_merge_key(text), *PLACEHOLDER_SERIALS)


def normalize_user_key(text: Column | str) -> Column:
    """Trim spaces and lowercase a user's address for comparison. Blank values become null."""
    return lower(null_if(trim(text), ""))


def normalize_hostname(hostname: Column | str) -> Column:
    """Strip the domain from `hostname` and apply `normalize_merge_key`."""
    return normalize_merge_key(substring_index(hostname, ".", 1))


def sanitize(text: Column | str) -> Column:
    """Remove control characters, collapse whitespace to single spaces and trim. Empty results become null."""
    printable = regexp_replace(text, rf"[\p{{Cc}}&&[^{WHITESPACE}]]+", "")
    cleaned = null_if(trim(regexp_replace(printable, f"[{WHITESPACE}]+", " ")), "")
    # Fast path: most values are already clean, and one regex match is much cheaper than two replacements.
    return when(~regexp_like(text, lit(_PLAIN_TEXT_PATTERN)), cleaned).otherwise(
        trim(text)
    )


def extract_account_names(
    owners: Column | str, placeholder: str = OWNER_PLACEHOLDER
) -> Column:
    r"""Extract distinct account names from a comma-separated list of `name@domain` and `DOMAIN\name` entries."""

    def parse_account_name(entry: Column) -> Column:
        qualified_name = null_if(trim(entry), placeholder.lower())
        return substring_index(substring_index(qualified_name, "\\", -1), "@", 1)

    names = transform(split(lower(owners), ","), parse_account_name)
    return array_distinct(F.filter(names, lambda name: name != ""))


def parse_version(text: Column | str) -> Column:
    """Parse a dotted version into a sortable integer array, or null if invalid. 14.09.0 and 14.9 compare equal."""
    version = trim(text)
    without_trailing_zeros = regexp_replace(version, r"(?:\.0++)++\z", "")
    is_valid = version.rlike(r"\A[0-9]{1,9}(?:\.[0-9]{1,9})*+\z")
    return when(is_valid, split(without_trailing_zeros, r"\.").try_cast("array<int>"))


def parse_int32(text: Column) -> Column:
    """Parse `text` as a base-10 32-bit integer, ignoring surrounding spaces. Invalid values become null."""
    return when(text.rlike(r"\A *+[+-]?[0-9]++ *+\z"), text.try_cast("int"))

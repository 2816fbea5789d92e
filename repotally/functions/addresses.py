"""Column expressions for extracting a repository's owner from its URL."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    nullif,
    regexp_extract,
    substr,
    translate,
)


def _ipv6_pattern() -> str:
    """Build a regex for the RFC 3986 IPv6address rule, followed by an optional zone ID."""
    hextet = "[0-9A-Fa-f]{1,4}"
    octet = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
    low_32_bits = rf"(?:{hextet}:{hextet}|{octet}(?:\.{octet}){{3}})"

    def build_prefix(max_hextets: int) -> str:
        return (
            f"(?:(?:{hextet}:){{0,{max_hextets - 1}}}{hextet})?" if max_hextets else ""
        )

    def build_suffix(count: int) -> str:
        return (
            f"(?:{hextet}:){{{count - 2}}}{low_32_bits}"
            if count > 1
            else hextet * count
        )

    alternatives = [
        build_suffix(8),
        *(f"{build_prefix(7 - count)}::{build_suffix(count)}" for count in range(8)),
    ]
    return rf"(?:{'|'.join(alternatives)})(?:%[^%/?#@\[\]]+)?"


_UNSAFE_URL_CHARS = "\t\r\n"
_LEADING_CONTROL_OR_SPACE = r"[\x00-\x20]*+"
_SCHEME = r"[A-Za-z][A-Za-z0-9+.\-]*:"
_HOST_TEXT = r"[^/?#\[\]]*"
_HOST = rf"(?:{_HOST_TEXT}+|(?:{_HOST_TEXT}@)?\[{_ipv6_pattern()}\](?::{_HOST_TEXT})?)(?![^/?#])"

# Matches everything before the path. Misplaced brackets in the host fail the whole match.
_BEFORE_PATH = rf"^{_LEADING_CONTROL_OR_SPACE}(?:{_SCHEME})?+(?://{_HOST}|(?!//))"

# Fast path that covers nearly all URLs. Tried first, as it is much cheaper than the full pattern.
_SIMPLE_URL = r"^https?://[\w.-]++/([\w.-]++)/"


def _extract_or_null(text: Column, pattern: str) -> Column:
    return nullif(regexp_extract(text, pattern, 1), lit(""))


def _extract_from_path(address: Column, pattern: str) -> Column:
    return _extract_or_null(
        translate(address, _UNSAFE_URL_CHARS, ""), _BEFORE_PATH + pattern
    )


def strict_owner(address: Column) -> Column:
    """Return the first path segment if it is non-empty and enclosed in slashes, otherwise null.

    This is the owner stored in the repository table.
    """
    return coalesce(
        _extract_or_null(address, _SIMPLE_URL),
        _extract_from_path(address, r"/([^/?#]+)/"),
    )


def lenient_owner(address: Column) -> Column:
    """Return the segment after the path's first slash, even if empty, or null if it has no slash.

    Parameters (``;...``) are stripped if this is the last segment. Record exports and labels use
    this owner; it matches :func:`strict_owner` whenever that is non-null.
    """
    segment_with_slash = _extract_from_path(
        address, r"[^/?#]*+(/(?:[^/?#]*+(?=/)|[^/?#;]*))"
    )
    return coalesce(
        _extract_or_null(address, _SIMPLE_URL), substr(segment_with_slash, lit(2))
    )

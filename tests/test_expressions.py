"""Test owner, text and time expressions, against the standard library where it has an equivalent."""

import ipaddress
import random
import sys
from datetime import UTC, date, datetime
from urllib.parse import urlsplit

from pyspark.sql.functions import col

from repotally.functions import text, times
from repotally.functions.addresses import lenient_owner, strict_owner
from tests.support import make_df, collect_sorted_rows

# Maps each URL to its expected (strict owner, lenient owner).
EXPECTED_OWNERS_BY_URL = {
    "https://h/a/b": ("a", "a"),
    "https://h/a/": ("a", "a"),
    "https://h/a": (None, "a"),
    "https://h/": (None, ""),
    "https://h": (None, None),
    "https://h//a/b": (None, ""),
    "h/a/b": (None, "a"),
    "/a/": ("a", "a"),
    "//h/a/b": ("a", "a"),
    "http:///a/b": ("a", "a"),
    "http:/a/b": ("a", "a"),
    "https://h/a?x=/b/": (None, "a"),
    "https://h/a#/b/": (None, "a"),
    "https://h?q=/a/b": (None, None),
    "https://h/a;p/b": ("a;p", "a;p"),
    "https://h/a;p": (None, "a"),
    "https://h/É b%20/c": ("É b%20", "É b%20"),
    "HTTP://guest@h:80/o/r?x#y": ("o", "o"),
    " \x01ht\ntps://h/\ta/b\r\n": ("a", "a"),
    "https://[::1]:8443/a/b": ("a", "a"),
    "https://h/[a]/b": ("[a]", "[a]"),
    "http://[bad/a/b": (None, None),
    "http://[1.2.3.4]/a/b": (None, None),
    "https://h/a/" + "b" * 100_000: ("a", "a"),
    "": (None, None),
    None: (None, None),
}


def evaluate_expressions(spark, values, *functions, kind="string"):
    """Apply the column functions and return a dict mapping each value to its tuple of results."""
    df = make_df(spark, [(value,) for value in values], f"value {kind}")
    expressions = [function(col("value")) for function in functions]
    return {
        value: tuple(results)
        for value, *results in collect_sorted_rows(df, "value", *expressions)
    }


def test_strict_and_lenient_owner_extraction(spark):
    assert (
        evaluate_expressions(spark, EXPECTED_OWNERS_BY_URL, strict_owner, lenient_owner)
        == EXPECTED_OWNERS_BY_URL
    )


def test_strict_owner_matches_urlsplit(spark):
    def get_first_path_segment(url):
        try:
            segments = urlsplit(url).path.split("/")
        except ValueError:
            return None
        return (
            segments[1]
            if len(segments) > 2 and not segments[0] and segments[1]
            else None
        )

    rng = random.Random(0)
    parts = ["https://h", "http:", "x+1:", "//", *"///aÉ1:;?# \t["]
    urls = {"".join(rng.choices(parts, k=rng.randint(1, 9))) for _ in range(20_000)}
    expected = {url: (get_first_path_segment(url),) for url in urls}
    assert evaluate_expressions(spark, urls, strict_owner) == expected


def test_bracketed_host_must_be_valid_ipv6(spark):
    def is_ipv6(host):
        try:
            return bool(ipaddress.IPv6Address(host).exploded)
        except ValueError:
            return False

    rng = random.Random(0)
    groups = [
        *["0", "1f", "ABCD"] * 4,
        "",
        "",
        "",
        "12345",
        "g",
        "1.2.3.4",
        "1.2.3.256",
    ]
    hosts = {":".join(rng.choices(groups, k=rng.randint(1, 10))) for _ in range(20_000)}
    expected = {f"//[{host}]/a/b": ("a" if is_ipv6(host) else None,) for host in hosts}
    assert sum(owner == ("a",) for owner in expected.values()) > 500
    assert evaluate_expressions(spark, expected, strict_owner) == expected


def test_strips_unicode_whitespace(spark):
    separators = set("\x1c\x1d\x1e\x1f")
    whitespace = {
        chr(code_point)
        for code_point in range(sys.maxunicode)
        if chr(code_point).isspace()
    } - separators
    assert set(text.WHITE_SPACE) == whitespace
    padded = f"{text.WHITE_SPACE}a b{text.WHITE_SPACE}"
    assert evaluate_expressions(spark, [padded], text.strip_white_space) == {
        padded: ("a b",)
    }


def test_lowercasing_and_tokenization_are_ascii_only(spark):
    name = "Api-İK\N{KELVIN SIGN}é2_x"
    assert evaluate_expressions(spark, [name], text.ascii_lower, text.ascii_words) == {
        name: ("api-İk\N{KELVIN SIGN}é2_x", ["api", "k", "2", "x"])
    }


def test_parse_timestamp_requires_exact_format_and_valid_datetime(spark):
    valid = {
        "2020-02-29T23:59:59Z": (datetime(2020, 2, 29, 23, 59, 59, tzinfo=UTC),),
        "0001-01-01T00:00:00Z": (datetime(1, 1, 1, tzinfo=UTC),),
        "9999-12-31T23:59:59Z": (datetime(9999, 12, 31, 23, 59, 59, tzinfo=UTC),),
    }
    invalid = [
        "2021-02-29T00:00:00Z",
        "2020-13-01T00:00:00Z",
        "2020-01-01T24:00:00Z",
        "2020-01-01T00:00:00.0Z",
        "2020-01-01T00:00:00Z\n",
        " 2020-01-01T00:00:00Z",
        "2020-01-01 00:00:00Z",
        "0000-01-01T00:00:00Z",
        "",
    ]
    expected = {**valid, **dict.fromkeys(invalid, (None,))}
    assert (
        evaluate_expressions(spark, expected, lambda _: times.parse_timestamp("value"))
        == expected
    )


def test_date_truncation_uses_utc(spark):
    expected = {
        datetime(2024, 4, 1, tzinfo=UTC): (date(2024, 4, 1),) * 3,
        datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC): (
            date(1969, 12, 31),
            date(1969, 12, 29),
            date(1969, 12, 1),
        ),
    }
    trunc_functions = (times.utc_date, times.utc_week, times.utc_month)
    assert (
        evaluate_expressions(spark, expected, *trunc_functions, kind="timestamp")
        == expected
    )

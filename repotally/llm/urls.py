"""Column expressions for parsing URLs and extracting a page's canonical and redirect targets."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    concat,
    greatest,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    size,
    split,
    substr,
    transform,
    translate,
    when,
)

from repotally.llm.columns import bind

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_TRACKING_PARAMETER = r"(?<=[?&])(?:utm_\w+|fbclid|gclid)=[^&]*&?"

# Also match comments and scripts, so that any tags inside them are skipped.
_LINK_OR_META_TAG = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+))"
)
_IS_CANONICAL = r"""(?is)^link.*\srel\s*=\s*["']?canonical\b"""
_IS_REFRESH = r"""(?is)^meta.*\shttp-equiv\s*=\s*["']?refresh\b"""


def ascii_lower(text: Column) -> Column:
    """Lowercase only the ASCII letters in ``text``."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_host(url: Column) -> Column:
    """Return the lowercased host, from the first ``://`` to ``/``, ``?`` or ``#``, or ``""``."""
    return ascii_lower(regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1))


def extract_path(url: Column) -> Column:
    """Return the path, from the end of the host to ``?`` or ``#``, or ``""`` if there is none."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


def normalize_url(url: Column) -> Column:
    """Normalize the URL parts that commonly vary across redirects; return null if it has no host.

    Sets the scheme to ``https`` and strips ``www.``, default ports, a trailing slash, tracking
    parameters and the fragment.
    """
    host = regexp_replace(extract_host(url), r"^www\.|:(?:80|443)\z", "")
    path = regexp_replace(extract_path(url), r"/\z", "")
    query = regexp_replace(
        regexp_extract(url, r"^[^?#]*(\?[^#]*)", 1), _TRACKING_PARAMETER, ""
    )
    normalized = concat(
        lit("https://"), host, path, regexp_replace(query, r"[?&]\z", "")
    )
    return when(host != "", normalized)


def extract_alias_targets(html: Column) -> Column:
    """Extract the unresolved URLs of a page's canonical links and meta refresh redirects."""

    def extract_target(tag: Column) -> Column:
        def extract_attribute(name: str) -> Column:
            value = regexp_extract(
                tag, rf"""(?i)\b{name}\s*=\s*["']?\s*([^\s"']*)""", 1
            )
            return replace(value, lit("&amp;"), lit("&"))

        canonical = when(tag.rlike(_IS_CANONICAL), extract_attribute("href"))
        return canonical.when(tag.rlike(_IS_REFRESH), extract_attribute("url"))

    tags = regexp_extract_all(html, lit(_LINK_OR_META_TAG), 1)
    return F.filter(transform(tags, extract_target), lambda url: url != "")


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        child = array_append(acc, segment)
        return when(segment == "..", parent).when(segment == ".", acc).otherwise(child)

    segments = aggregate(split(path, "/"), array().cast("array<string>"), apply_segment)
    return when(path.contains("/."), array_join(segments, "/")).otherwise(path)


def resolve_url(base: Column, target: Column) -> Column:
    """Resolve ``target`` against ``base`` to get an absolute URL."""

    def resolve_relative(path: Column) -> Column:
        base_dir = coalesce(
            regexp_substr(extract_path(base), lit("(?s)^.*/")), lit("/")
        )
        absolute_path = (
            when(path.startswith("/"), path)
            .when(path == "", extract_path(base))
            .otherwise(concat(base_dir, path))
        )
        return concat(
            regexp_extract(base, r"^[^/?#]*://[^/?#]*", 0),
            bind(absolute_path, _remove_dot_segments),
            substr(target, length(path) + 1),
        )

    return (
        when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(target.startswith("//"), concat(lit("https:"), target))
        .otherwise(bind(regexp_extract(target, r"^[^?#]*", 0), resolve_relative))
    )

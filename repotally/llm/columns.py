"""Shared column expressions for text processing."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    concat,
    decode,
    encode,
    explode,
    lit,
    replace,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    xxhash64,
    zip_with,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_ROW_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"
ROW_KEY_DDL = f"row_key {_ROW_KEY_TYPE}"

_UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def text_or_empty(col_name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(col_name), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text`` to avoid column name collisions."""
    return docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))


def row_key() -> Column:
    """Build the composite ``row_key``, which distinguishes texts with null or duplicate IDs."""
    doc_id = col("doc_id").cast("bigint")
    text_hash = xxhash64(text_or_empty())
    return struct(doc_id, text_hash).cast(_ROW_KEY_TYPE).alias("row_key")


def split_words(text: Column) -> Column:
    """Split text into :data:`WORD_PATTERN` matches, several times faster than using the regex."""
    for whitespace in "\t\n\v\f\r":
        text = replace(text, lit(whitespace), lit(" "))
    return array_remove(split(text, " "), "")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is read per array element."""
    return transform(array(value), lambda x: func(x))[0]


def prevent_inlining(value: Column) -> Column:
    """Wrap a costly ``select`` expression so the optimiser cannot inline it into later filters."""
    return explode(array(value))


def extract_spans(text: Column, spans: Column) -> Column:
    """Extract substrings of ``text`` for an array of ``(start, end)`` code point offsets.

    Slices a fixed-width encoding, because slicing the string itself would have to count
    characters from the beginning for every span.
    """

    def extract_span(encoded: Column, span: Column) -> Column:
        span_bytes = substring(
            encoded, span["start"] * 4 + 1, (span["end"] - span["start"]) * 4
        )
        return decode(concat(lit(_UTF32_BYTE_ORDER_MARK), span_bytes), "UTF-32")

    return bind(
        encode(text, "UTF-32"),
        lambda encoded: transform(spans, lambda s: extract_span(encoded, s)),
    )


def gaps_between(spans: Column, length: Column) -> Column:
    """Return the ``(start, end)`` ranges of ``0..length`` that no span covers.

    Spans may overlap or touch. The leading and trailing gaps are included even when empty.
    """
    starts = concat(array(lit(0)), sort_array(spans["end"]))
    ends = concat(sort_array(spans["start"]), array(length))
    gaps = zip_with(starts, ends, lambda a, b: struct(a.alias("start"), b.alias("end")))
    return F.filter(
        gaps,
        lambda gap, index: (gap["start"] < gap["end"]) | index.isin(0, size(spans)),
    )

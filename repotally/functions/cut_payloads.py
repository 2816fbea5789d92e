"""Column expressions for detecting truncated payloads and recovering their complete elements."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    exists,
    left,
    length,
    lit,
    make_valid_utf8,
    regexp_extract,
    regexp_extract_all,
    right,
    struct,
    substr,
    transform,
    translate,
    when,
)

from repotally.functions.payloads import JSON_STRING, is_well_formed

_UP_TO_BRACKET = rf'\G(?:[^"\[\]{{}}]++|{JSON_STRING})*+[\[\]{{}}]'
_OUTSIDE_STRING = rf'^(?:[^"]++|{JSON_STRING})*+\z'

# Candidate suffixes to insert between the last complete token and the closing brackets.
_COMPLETION_SUFFIXES = ["", "null", ":null", '"":null']


def _scan_brackets(text: Column) -> Column:
    """Scan the bracket nesting of a JSON string and return the final state as a struct.

    ``closers`` holds the missing closing brackets, and ``done`` is the end offset of the last
    complete top-level object.
    """

    def build_state(closers: Column, offset: Column, last_object_end: Column) -> Column:
        return struct(
            closers.alias("closers"),
            offset.alias("read"),
            last_object_end.alias("done"),
        )

    def update_state(acc: Column, chunk: Column) -> Column:
        bracket = right(chunk, lit(1))
        offset = acc["read"] + length(chunk)
        closers = when(
            bracket.isin("[", "{"),
            concat(translate(bracket, "[{", "]}"), acc["closers"]),
        ).otherwise(substr(acc["closers"], lit(2)))
        return build_state(
            closers, offset, when(closers == "]", offset).otherwise(acc["done"])
        )

    chunks = regexp_extract_all(text, lit(_UP_TO_BRACKET), 0)
    return aggregate(chunks, build_state(lit(""), lit(0), lit(0)), update_state)


def _complete_last_token(text: Column) -> Column:
    """Return the suffix that completes a truncated string, literal or number ending ``text``."""
    tail = right(text, lit(5))
    # "b" is both a hex digit and a valid escape letter, so it completes any escape sequence.
    suffix = when(~text.rlike(_OUTSIDE_STRING), 'bbbb"')
    suffix = suffix.when(tail.rlike(r"(\d[eE]|[-+.])\z"), "0")
    for literal in ("true", "false", "null"):
        for prefix_length in range(1, len(literal)):
            suffix = suffix.when(
                tail.endswith(literal[:prefix_length]), literal[prefix_length:]
            )
    return suffix.otherwise("")


def recover_complete_elements(payload: Column) -> Column:
    """Return the complete elements of a truncated payload, verbatim, as a well-formed JSON array.

    A payload is truncated if it opens an array and appending text could make it well-formed. This
    is checked by appending a minimal completion and parsing the result. Any other payload returns
    null.
    """
    text = make_valid_utf8(payload.cast("string"))

    def close_array(scan_state: Column) -> Column:
        def is_valid_completion(suffix: Column) -> Column:
            return is_well_formed(
                concat(text, _complete_last_token(text), suffix, scan_state["closers"])
            )

        is_truncated = (scan_state["closers"] != "") & exists(
            lit(_COMPLETION_SUFFIXES), is_valid_completion
        )
        trailing_nulls = regexp_extract(
            substr(text, scan_state["done"] + 1), r"^(?:[\s,]*+null)*+", 0
        )
        return when(
            is_truncated,
            concat(left(text, scan_state["done"]), trailing_nulls, lit("]")),
        )

    may_be_truncated = text.rlike(r"^\s*\[") & ~is_well_formed(text)
    return when(
        may_be_truncated, transform(array(_scan_brackets(text)), close_array)[0]
    )

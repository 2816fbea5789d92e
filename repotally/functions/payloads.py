"""Column expressions for parsing the feed's JSON payloads.

A payload is an array of objects and nulls, or a single object. Anything else, including truncated
JSON or JSON with trailing text, has no records and parses to null.

Spark's JSON parser cannot distinguish ``12`` from ``"12"`` in a string column. Where that matters,
values are parsed in *tagged* form: a JSON string becomes its content prefixed with one space, and
every other value becomes its JSON text, which never starts with a space.
"""

import secrets
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    concat,
    concat_ws,
    from_json,
    get,
    lit,
    ltrim,
    regexp_replace,
    replace,
    struct,
    substr,
    substring,
    transform,
    when,
)

from repotally.schemas import NUMBER_FIELDS, RECORD_FIELDS, RECORD_SCHEMA

JSON_STRING = r'"(?:[^"\\]++|\\(?s:.))*+"'

_JSON_WHITE_SPACE = " \t\r\n"
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flaw",
}

# Unpredictable to producers, so a payload cannot spoof the envelope it is wrapped in.
_SENTINEL = str(2**30 + secrets.randbelow(2**30))
_NUMBER_MARKER = f"{_SENTINEL}#"

# The parser rejects very long keys and numbers, and reformats decimals. Each pattern captures the
# safe text as its first group and ends with the next unsafe token.
_UP_TO_LONG_KEY = (
    rf'\G((?:[^"]++|"(?:[^"\\]|\\.){{0,9000}}+"|{JSON_STRING}(?!\s*+:))*+)'
    r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
)
_UP_TO_UNSAFE_NUMBER = (
    rf'\G((?:[^"\d-]++|{JSON_STRING}|-?\d{{1,30}}+(?![\d.eE]))*+)'
    r"(-?(?>0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?!\s*+:)"
)
_MAY_BE_REWRITTEN = r'\n(?:-?\d++\.\d|"-?Infinity"|[\[{][^\n]*?(?:\d\.\d|Infinity))'


def _parse_elements(payload: Column, element_type: str, key: str) -> Column:
    """Parse the payload's elements; null unless it is exactly one JSON value matching the schema.

    ``key`` must be a field or map key of ``element_type`` that can hold the numeric sentinel.
    """
    # from_json stops after the first value. Wrapping the payload in an array that must end with a
    # sentinel element rejects both trailing text and text that closes the array early.
    is_object = ltrim(payload, lit(_JSON_WHITE_SPACE)).startswith("{")
    objects_key = f"objects_{_SENTINEL}"
    arrays_key = f"arrays_{_SENTINEL}"
    sentinel_json = f'{{"{key}":{_SENTINEL}}}'
    envelope = from_json(
        concat(
            when(is_object, f'{{"{objects_key}":[').otherwise(f'{{"{arrays_key}":['),
            payload,
            when(is_object, f",{sentinel_json}]}}").otherwise(f",[{sentinel_json}]]}}"),
        ),
        f"{objects_key} array<{element_type}>, {arrays_key} array<array<{element_type}>>, flaw string",
        _STRICT_JSON,
    )

    def unwrap_envelope(parsed: Column) -> Column:
        values = coalesce(
            parsed[arrays_key], transform(parsed[objects_key], lambda obj: array(obj))
        )
        has_sentinel = get(get(values, 1), 0)[key].cast("string") == _SENTINEL
        return when(has_sentinel & parsed["flaw"].isNull(), get(values, 0))

    return _bind(envelope, unwrap_envelope)


def _bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Bind ``value`` to a lambda variable so it is evaluated once, even if ``func`` reuses it."""
    return transform(array(value), func)[0]


def _tag_strings(payload: Column) -> Column:
    # A quote after a colon either opens a value or closes a string, where the space is harmless.
    return regexp_replace(payload.cast("string"), r':\s*"', "$0 ")


def _tag_and_sanitize(payload: Column) -> Column:
    """Tag strings and replace tokens that the parser would reject or reformat. This is slow."""
    text = regexp_replace(_tag_strings(payload), _UP_TO_LONG_KEY, '$1"(overlong key)"')
    return regexp_replace(text, _UP_TO_UNSAFE_NUMBER, f'$1"{_NUMBER_MARKER}$2"')


def _null_if_rewritten(records: Column, fields: Sequence[str]) -> Column:
    """Return the records, or null if the parser may have reformatted a number in a string field."""
    string_fields = [name for name in fields if name not in NUMBER_FIELDS]

    def validate(parsed: Column) -> Column:
        lines = concat_ws("\n", lit(""), *[parsed[name] for name in string_fields])
        return when(~lines.rlike(_MAY_BE_REWRITTEN), parsed)

    return _bind(records, validate) if string_fields else records


def _json_text(tagged: Column) -> Column:
    """Restore the JSON text of a tagged non-string value."""
    untagged = replace(tagged, lit(':" '), lit(':"'))
    return regexp_replace(untagged, f'"?{_NUMBER_MARKER}([^"]*+)"?', "$1")


def _parse_typed_records(payload: Column, fields: Sequence[str]) -> Column:
    """Parse each element into a struct; null if any of ``fields`` may have a type mismatch."""
    fields_ddl = ", ".join(RECORD_SCHEMA[name].simpleString() for name in fields)
    records = _parse_elements(
        payload.cast("string"), f"struct<{fields_ddl}>", fields[0]
    )
    return _null_if_rewritten(records, fields)


def _parse_tagged_records(payload: Column, fields: Sequence[str]) -> Column:
    """Parse each element into a struct holding the tagged values of ``fields``."""
    record_type = f"struct<{', '.join(f'{name}: string' for name in fields)}>"
    return coalesce(
        _null_if_rewritten(
            _parse_elements(_tag_strings(payload), record_type, fields[0]), fields
        ),
        _parse_elements(_tag_and_sanitize(payload), record_type, fields[0]),
    )


def parse_tagged_objects(payload: Column) -> Column:
    """Parse each element into a map of top-level keys to tagged values, keeping duplicate keys."""
    candidates = _tag_strings(payload), _tag_and_sanitize(payload)
    return coalesce(
        *[_parse_elements(text, "map<string, string>", "id") for text in candidates]
    )


def _is_json_string(tagged: Column) -> Column:
    """Check whether a tagged value was originally a JSON string."""
    return tagged.startswith(" ")


def json_type(tagged: Column) -> Column:
    """Return the original JSON type of a tagged value."""
    first_char = substring(tagged, 1, 1)
    return (
        when(tagged.isNull(), "null")
        .when(first_char == " ", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def _string_value(tagged: Column) -> Column:
    return when(_is_json_string(tagged), substr(tagged, lit(2)))


def _cast_to_declared_type(tagged: Column, field: str) -> Column:
    if field in NUMBER_FIELDS:
        return when(
            ~_is_json_string(tagged), tagged.try_cast(RECORD_SCHEMA[field].dataType)
        )
    return _string_value(tagged).otherwise(_json_text(tagged))


def parse_payload_records(
    payload: Column, fields: Sequence[str] = RECORD_FIELDS
) -> Column:
    """Parse a string or UTF-8 binary payload into structs with ``fields`` in their declared types.

    A numeric field is null unless it holds an in-range integer literal. A string field holding
    another JSON type gets that value's JSON text. For duplicate keys, the last value is used.
    Payloads that match the schema are parsed once; only the others fall back to tagged parsing.
    """

    def cast_record(record: Column) -> Column:
        return struct(
            *[_cast_to_declared_type(record[name], name).alias(name) for name in fields]
        )

    return coalesce(
        _parse_typed_records(payload, fields),
        transform(_parse_tagged_records(payload, fields), cast_record),
    )


def parse_payload_details(payload: Column) -> Column:
    """Parse each element into a struct of its ``id`` and the repository table's detail columns.

    Values of an unexpected JSON type become null, and non-string ``topics`` entries are dropped.
    """

    def extract_details(record: Column) -> Column:
        fork = record["fork"]
        licence = record["license"]
        topics = record["topics"]
        licence = from_json(when(licence.startswith("{"), licence), "name string")[
            "name"
        ]
        # Strings in an array do not follow a colon, so they still need to be tagged.
        entries = regexp_replace(_json_text(topics), f'"({JSON_STRING[1:]})', '" $1')
        entries = from_json(when(topics.startswith("["), entries), "array<string>")
        return struct(
            _cast_to_declared_type(record["id"], "id").alias("id"),
            _string_value(record["description"]).alias("description"),
            when(json_type(fork) == "boolean", fork == "true").alias("isFork"),
            _string_value(licence).alias("licenseName"),
            array_compact(transform(entries, _string_value)).alias("topics"),
        )

    fields = ["id", "description", "fork", "license", "topics"]
    return transform(_parse_tagged_records(payload, fields), extract_details)


def _parse_lenient_integer(tagged: Column, field: str) -> Column:
    is_integer = tagged.rlike(r"^ *[+-]?[0-9]+ *\z")
    return when(is_integer, tagged.try_cast(RECORD_SCHEMA[field].dataType))


def parse_payload_numbers(payload: Column) -> Column:
    """Parse each element's numeric fields into a ``numbers`` struct, accepting quoted integers.

    Non-integer and out-of-range values become null. ``rescued`` counts the fields that were
    coerced from strings.
    """

    def wrap_typed_record(record: Column) -> Column:
        return struct(record.alias("numbers"), lit(0).alias("rescued"))

    def coerce_tagged_record(record: Column) -> Column:
        numbers = {
            name: _parse_lenient_integer(record[name], name) for name in NUMBER_FIELDS
        }
        coerced_count = sum(
            (_is_json_string(record[name]) & number.isNotNull()).cast("int")
            for name, number in numbers.items()
        )
        number_columns = [number.alias(name) for name, number in numbers.items()]
        return struct(
            struct(*number_columns).alias("numbers"), coerced_count.alias("rescued")
        )

    return coalesce(
        transform(_parse_typed_records(payload, NUMBER_FIELDS), wrap_typed_record),
        transform(_parse_tagged_records(payload, NUMBER_FIELDS), coerce_tagged_record),
    )


def _parse_records_with_fallback(payload: Column) -> Column:
    # A string field accepts any JSON value, so only the payload's structure can make this null.
    untagged_records = _parse_elements(
        payload.cast("string"), "struct<id: string>", "id"
    )
    return coalesce(untagged_records, _parse_tagged_records(payload, ["id"]))


def is_well_formed(payload: Column) -> Column:
    """Check whether a payload is well-formed, even if it has no records; never null."""
    return _parse_records_with_fallback(payload).isNotNull()


def record_count(payload: Column) -> Column:
    """Count the records in a payload, including all-null records; 0 if it is malformed."""
    return coalesce(array_size(_parse_records_with_fallback(payload)), lit(0))

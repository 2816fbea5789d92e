"""Tests for payload parsing. The malformed payloads are synthetic."""

import pytest
from pyspark.sql.functions import col

from repotally.analytics.feed_quality import schema_drift
from repotally.functions.payloads import parse_payload_records, record_count
from repotally.jobs.quarantine import rejected_messages
from repotally.operators.records import normalise_numbers, parse_messages
from repotally.schemas import MESSAGE_SCHEMA, RECORD_FIELDS
from tests.support import make_df, make_message, make_record, collect_sorted_rows

NULL_ROW = (None, None, None)

# Maps each payload to its expected records as (id, name, size).
CASES = {
    '[{"id":1,"name":"a","size":1},{"id":2,"name":"b","size":2}]': [
        (1, "a", 1),
        (2, "b", 2),
    ],
    ' \n{"id": 1, "name" : "a"}\n': [(1, "a", None)],
    '{"message":"Not Found"}': [NULL_ROW],
    '[null,{"id":1}]': [NULL_ROW, (1, None, None)],
    '[null,{"id":1,"size":"x"}]': [NULL_ROW, (1, None, None)],
    '[{"ID":1,"Name":"a"}]': [NULL_ROW],
    '[{"id":1,"owner":{"id":2,"name":"o","id":3},"topics":["a"]}]': [(1, None, None)],
    '[{"id":"1","name":" a","size":"7"}]': [(None, " a", None)],
    '[{"id":9223372036854775807,"size":2147483648}]': [(2**63 - 1, None, None)],
    '[{"id":9223372036854775808,"size":-2147483648}]': [(None, None, -(2**31))],
    '[{"id":1.0,"size":1e2}]': [NULL_ROW],
    '[{"id":{"id":1},"size":[2],"name":"a"}]': [(None, "a", None)],
    '[{"id":1,"id":9}]': [(9, None, None)],
    '[{"id":1,"id":"x","size":"x","size":3}]': [(None, None, 3)],
    '[{"name":"a","name":null}]': [NULL_ROW],
    '[{"name":5},{"name":true}]': [(None, "5", None), (None, "true", None)],
    '[{"name":{"x":"y"}}]': [(None, '{"x":"y"}', None)],
    '[{"name":{"x":" y","z":[":"]},"size":""}]': [(None, '{"x":" y","z":[":"]}', None)],
    r'[{"name":"a:\" b:","size":false}]': [(None, 'a:" b:', None)],
    r'[{"name":"\t\\\n🧩"}]': [(None, "\t\\\n🧩", None)],
    '[{"name":1.50},{"name":1e999}]': [(None, "1.50", None), (None, "1e999", None)],
    '{"name":12345678901234567890.5}': [(None, "12345678901234567890.5", None)],
    '{"name":{"x":[-1.50,"2.50"]}}': [(None, '{"x":[-1.50,"2.50"]}', None)],
    '{"id":1,"name":"1.50"}': [(1, "1.50", None)],
    f'[{{"id":1,"{"k" * 60_000}":2,"name":"{"n" * 60_000}"}}]': [
        (1, "n" * 60_000, None)
    ],
    f'[{{"id":1,"size":{"9" * 1100}}},{{"id":2}}]': [(1, None, None), (2, None, None)],
    f'[{{"id":1,"{"k" * 60_000}\n":2}}]': [],
    '[{"id":1}]],"x":[': [],
    '[{"id":1}]],"x":[0': [],
    '[{"id":1}]],"closed":true} junk': [],
    '[{"id":1}],[{"id":1}]]} junk': [],
    "[{1.5:1}]": [],
    '[{"id":1},1.5]': [],
    '[{"id":1,"size":01.5}]': [],
    "[]": [],
    "": [],
    None: [],
    "null": [],
    "42": [],
    "not json": [],
    '[{"id":1},{"id":2': [],
    '[{"id":1}': [],
    '[{"id":1},]': [],
    '[{"id":1},7]': [],
    '[{"id":1},""]': [],
    '[[{"id":1}]]': [],
    '[{"id":1}]]': [],
    '[{"id":1}]]}': [],
    '[{"id":1}] and more': [],
    '[{"id":1}],[{"id":2}]': [],
    '{"id":1},{"id":2}': [],
    '{"id":1}\n{"id":2}': [],
    "[{'id':1}]": [],
    '[{"id":1,"size":NaN}]': [],
    '[{"id":01}]': [],
    '[{"id":1,"note":"raw\nbreak"}]': [],
}


def create_messages_df(spark, *payloads):
    return make_df(
        spark, [make_message(*pair) for pair in enumerate(payloads)], MESSAGE_SCHEMA
    )


@pytest.fixture(scope="module")
def parsed(spark):
    messages_df = create_messages_df(spark, *CASES)
    records = collect_sorted_rows(
        parse_messages(messages_df), "msg_seq", "position", "id", "name", "size"
    )
    counts = dict(
        collect_sorted_rows(messages_df, "msg_seq", record_count(col("msg_value")))
    )
    return {
        payload: ([row[1:] for row in records if row[0] == seq], counts[seq])
        for seq, payload in enumerate(CASES)
    }


@pytest.mark.parametrize("payload", CASES, ids=lambda payload: str(payload)[:60])
def test_parses_payload_into_expected_records(parsed, payload):
    expected = [(position, *values) for position, values in enumerate(CASES[payload])]
    assert parsed[payload] == (expected, len(expected))


def test_parsing_preserves_all_record_fields(spark):
    record = make_record(2**40, name="ゼルボ")
    assert collect_sorted_rows(
        parse_messages(create_messages_df(spark, [record])), *RECORD_FIELDS
    ) == [tuple(record.values())]


@pytest.mark.parametrize("size", [b"1", b'"bad"'])
def test_invalid_bytes_become_replacement_characters(spark, size):
    df = make_df(
        spark, [(b'[{"name":"a\xffb","size":' + size + b"}]",)], "value binary"
    )
    name_col = parse_payload_records(col("value"))[0]["name"]
    assert collect_sorted_rows(df, name_col) == [("a\N{REPLACEMENT CHARACTER}b",)]


def test_normalise_numbers_coerces_only_valid_integer_strings(spark):
    messages_df = create_messages_df(
        spark,
        '{"id":"3000000000","size":" +7 ","forks":"-007","watchers":4}',
        '{"id":"1.2k","size":"3000000000","forks":"\\t1","watchers":"1.0","open_issues":2.0}',
    )
    columns = ["msg_seq", "id", "size", "forks", "watchers", "open_issues", "rescued"]
    assert collect_sorted_rows(normalise_numbers(messages_df), *columns) == [
        (0, 3_000_000_000, 7, -7, 4, None, 3),
        (1, None, None, None, None, None, 0),
    ]


def test_schema_drift_counts_last_value_of_each_top_level_key(spark):
    messages_df = create_messages_df(
        spark,
        '[{"id":1,"id":"1","x":{"y":1,"y":2}},null,{"id":"true","x":null,"ID":[false]}]',
    )
    assert collect_sorted_rows(
        schema_drift(messages_df), "field", "json_type", "declared", "records"
    ) == [
        ("ID", "array", False, 1),
        ("id", "string", True, 2),
        ("x", "null", False, 1),
        ("x", "object", False, 1),
    ]


def test_rejected_messages_preserve_raw_value(spark):
    messages_df = create_messages_df(
        spark, None, "", "[ ]", " ", "[null]", '[null,{"id":1}]'
    )
    assert collect_sorted_rows(
        rejected_messages(messages_df), "msg_seq", "msg_value", "reason"
    ) == [
        (0, None, "no_value"),
        (1, b"", "no_value"),
        (2, b"[ ]", "empty_list"),
        (3, b" ", "malformed"),
        (4, b"[null]", "no_id"),
    ]

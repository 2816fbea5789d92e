"""Tests for recovering records from truncated payloads. The malformed inputs are synthetic."""

import json

from pyspark.sql.functions import col

from repotally.functions.cut_payloads import recover_complete_elements
from repotally.jobs.salvage import recover_truncated_messages
from repotally.plans.loading import salvage_cut_payloads
from repotally.schemas import MESSAGE_SCHEMA
from repotally.sources.messages import LandingFolder
from repotally.streaming.ingest import IngestJob
from tests.support import (
    make_df,
    make_message,
    make_record,
    collect_sorted_rows,
    sql_rows,
)

ELEMENTS = [
    "null",
    r'{"id": 1, "name": "a}],\"\\éé", "deep": {"x": [1, [], {"y": -2.5e+3}], "z": false}}',
    "null",
    "{}",
    '{"id":2,"fork":true,"topics":["[",null]}',
]


def extract_complete_parts(spark, payloads):
    payloads_df = make_df(
        spark, list(enumerate(payloads)), "number int, payload string"
    )
    return [
        part
        for _, part in collect_sorted_rows(
            payloads_df, "number", recover_complete_elements(col("payload"))
        )
    ]


def test_recovers_exactly_the_complete_elements_at_every_truncation_point(spark):
    prefixes = [
        " [" + " ,\n".join(ELEMENTS[:count]) for count in range(len(ELEMENTS) + 1)
    ]
    truncated_payloads = [
        f"{prefixes[-1]} "[:end] for end in range(2, len(prefixes[-1]) + 2)
    ]
    expected = [
        max(filter(payload.startswith, prefixes), key=len) + "]"
        for payload in truncated_payloads
    ]
    assert extract_complete_parts(spark, truncated_payloads) == expected


def test_returns_null_unless_payload_is_truncated_record_array(spark):
    payloads = [
        None,
        "",
        "[]",
        "[{}]",
        '{"id":1',
        "[{}] [",
        "[{}]]",
        "[{},,",
        "[{} {",
        "[{},7",
    ]
    payloads += [
        '[{},"a',
        "[{},[",
        "[{},tr",
        '[{"a":01',
        '[{"a":1]',
        '[{"a" 1',
        r'[{"a":"\x',
        "<[",
    ]
    assert extract_complete_parts(spark, payloads) == [None] * len(payloads)


def test_ingest_job_reads_recovered_messages(spark, workspace):
    truncated = json.dumps([make_record(1), None, make_record(2), make_record(3)])[:-9]
    messages = [
        make_message(1, truncated),
        make_message(2, [make_record(2)]),
        make_message(3, '[{"id":'),
        make_message(4, truncated),
    ]
    folder = LandingFolder(workspace.path("mended"))
    table = workspace.table("repositories")

    recovered_df = recover_truncated_messages(
        make_df(spark, messages, MESSAGE_SCHEMA), folder
    )
    assert collect_sorted_rows(
        recovered_df, "msg_seq", "position", "id", "only_in_cut"
    ) == [
        (seq, *row)
        for seq in (1, 4)
        for row in [(0, 1, True), (1, None, False), (2, 2, False)]
    ]
    assert folder.read(spark).count() == 2
    IngestJob(spark, table).start(folder.stream(spark)).awaitTermination()
    assert collect_sorted_rows(spark.table(table), "id") == [(1,), (2,)]


def test_salvage_query_matches_incremental_json_decoding(spark, sample_dir, empty_dir):
    expected = []
    malformed_arrays_sql = """
        SELECT msg_seq, decode(msg_value, 'replace') AS text FROM topic_messages
        WHERE ltrim(text) LIKE '[%' AND NOT json_valid(text)
    """
    for seq, text in sql_rows(sample_dir, malformed_arrays_sql):
        remaining = text.lstrip()[1:]
        decoded_positions = []
        while remaining := remaining.lstrip(", \t\r\n"):
            try:
                remaining = remaining[json.JSONDecoder().raw_decode(remaining)[1] :]
            except json.JSONDecodeError:
                break
            decoded_positions.append((seq, len(decoded_positions)))
        expected += [] if remaining.startswith("]") else decoded_positions
    assert expected
    assert (
        collect_sorted_rows(
            salvage_cut_payloads(spark, sample_dir), "msg_seq", "position"
        )
        == expected
    )
    assert salvage_cut_payloads(spark, empty_dir).isEmpty()

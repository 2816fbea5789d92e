"""Tests for organisation list parsing, the producer job and the message channels."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException

from repotally import folders
from repotally.jobs.publish import PublishSummary, publish_payloads
from repotally.jobs.refetch import pending_fetches
from repotally.schemas import ORG_LINE_SCHEMA, RESPONSE_SCHEMA
from repotally.session import session_setting
from repotally.sources.messages import KafkaTopic, LandingFolder, to_kafka_columns
from repotally.sources.org_list import parse_org_list, read_org_lines
from tests.support import at, make_df, make_response, collect_sorted_rows

RESPONSES = [
    make_response(1, "acme", at(hours=1), body="[\n é ]"),
    make_response(2, "acme", at(hours=0), body="older, though it landed later"),
    make_response(3, "bolt", at(hours=0)),
    make_response(4, "bolt", at(hours=1), status_code=500),
    make_response(5, "cold", body=""),
    make_response(6, "unlisted"),
]


def publish(spark, workspace, list_file, numbered=False):
    landing_folder = LandingFolder(workspace.path("messages"))
    responses_df = make_df(spark, RESPONSES, RESPONSE_SCHEMA)
    skipped_table = workspace.table("skipped")
    return publish_payloads(
        spark, str(list_file), responses_df, landing_folder, skipped_table, numbered
    )


def test_org_list_is_trimmed_and_preserves_case_duplicates_and_line_numbers(
    spark, tmp_path
):
    list_file = tmp_path / "orgs.txt"
    list_file.write_bytes("acme\r\n\n \t\n\xa0Acme \n# x\nacme".encode())
    assert collect_sorted_rows(
        parse_org_list(read_org_lines(spark, str(list_file)))
    ) == [
        (1, "acme"),
        (4, "Acme"),
        (5, "# x"),
        (6, "acme"),
    ]


def test_lines_are_numbered_across_splits_and_files(spark, tmp_path):
    (tmp_path / "a.txt").write_text("".join(f"{n}\n" for n in range(1, 101)))
    (tmp_path / "b.txt").write_text("".join(f"{n}\n" for n in range(101, 1001)))
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", 300):
        lines = collect_sorted_rows(read_org_lines(spark, str(tmp_path)))
    assert lines == [(n, str(n)) for n in range(1, 1001)]


def test_publishes_latest_responses_and_records_skipped_orgs(
    spark, workspace, tmp_path
):
    (tmp_path / "orgs.txt").write_text("acme\nbolt\ncold\nACME\n\nacme\n")
    summary = publish(spark, workspace, tmp_path / "orgs.txt")

    assert summary == PublishSummary(found=5, published=2, skipped=3)
    published_df = spark.read.parquet(workspace.path("messages"))
    assert collect_sorted_rows(
        published_df, "line_no", "org", "msg_key", "msg_value"
    ) == [
        (1, "acme", None, "[\n é ]".encode()),
        (6, "acme", None, "[\n é ]".encode()),
    ]
    assert collect_sorted_rows(
        spark.table(workspace.table("skipped")), "line_no", "org", "reason"
    ) == [
        (2, "bolt", "failed"),
        (3, "cold", "empty"),
        (4, "ACME", "missing"),
    ]


def test_second_run_continues_message_sequence(spark, workspace, tmp_path):
    (tmp_path / "orgs.txt").write_text("acme\nacme\n")
    for _ in range(2):
        publish(spark, workspace, tmp_path / "orgs.txt")
    published_df = spark.read.parquet(workspace.path("messages"))
    assert collect_sorted_rows(published_df, "msg_seq", "line_no") == [
        (1, 1),
        (2, 2),
        (3, 1),
        (4, 2),
    ]


def test_missing_org_list_fails_without_publishing(spark, workspace, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        publish(spark, workspace, tmp_path / "absent.txt")
    assert not folders.exists(spark, workspace.path("messages"))


def test_malformed_numbered_list_fails_without_publishing(spark, workspace, tmp_path):
    (tmp_path / "orgs.txt").write_text("1\tacme\nbolt\n")
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="without a number: bolt"
    ):
        publish(spark, workspace, tmp_path / "orgs.txt", numbered=True)
    assert not folders.exists(spark, workspace.path("messages"))


def test_retry_backoff_grows_with_attempts_since_last_valid_payload(spark):
    lines_df = make_df(
        spark,
        list(enumerate(["acme", "bolt", "bolt ", "gone", "new"])),
        ORG_LINE_SCHEMA,
    )
    responses = [
        make_response(1, "acme", at(hours=0), status_code=500),
        make_response(2, "acme", at(hours=1)),
        make_response(3, "bolt", at(hours=0), status_code=None),
        make_response(4, "bolt", at(hours=1)),
        make_response(5, "bolt", at(hours=2), status_code=429),
        make_response(6, "bolt", at(hours=3), body="["),
        *(
            make_response(fetch_id, "gone", status_code=404)
            for fetch_id in range(10, 2010)
        ),
    ]
    pending_df = pending_fetches(lines_df, make_df(spark, responses, RESPONSE_SCHEMA))
    assert collect_sorted_rows(pending_df.drop("request_path")) == [
        ("bolt", "malformed", 2, at(hours=1), at(hours=3, minutes=2)),
        ("gone", "not_found", 2000, None, at(days=7)),
        ("new", "missing", 0, None, None),
    ]


def test_kafka_records_have_null_key_with_line_number_and_org_headers(spark):
    payloads_df = make_df(
        spark, [(7, "acme", "[é]")], "line_no long, org string, payload string"
    )
    headers = [{"key": "line_no", "value": b"7"}, {"key": "org", "value": b"acme"}]
    assert collect_sorted_rows(to_kafka_columns(payloads_df)) == [
        (None, "[é]".encode(), headers)
    ]


def test_kafka_streams_start_at_earliest_offset(spark):
    assert KafkaTopic("broker.example:9092", "repos", 500).source_options(spark) == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "repos",
        "startingOffsets": "earliest",
        "minPartitions": str(spark.sparkContext.defaultParallelism),
        "maxOffsetsPerTrigger": "500",
    }

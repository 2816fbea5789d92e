"""Tests for the streaming ingest job across micro-batches, restarts and failures."""

import json
import logging
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit, monotonically_increasing_id, now

from repotally.schemas import REPOSITORY_COLUMNS, REPOSITORY_SCHEMA
from repotally.sinks.tables import append_by_name
from repotally.sources import datasets
from repotally.sources.messages import from_kafka_columns, to_kafka_columns
from repotally.streaming import ingest
from repotally.streaming.first_seen import BatchStats
from repotally.streaming.ingest import IngestJob, get_candidate_keys
from tests.streams import StreamHarness
from tests.support import (
    at,
    make_df,
    make_message,
    make_record,
    collect_sorted_rows,
    make_stored_row,
)


@pytest.fixture
def feed(workspace, tmp_path):
    return StreamHarness(workspace, tmp_path)


def test_deduplicates_by_first_occurrence_of_id(feed):
    feed.send(
        make_message(2, [make_record(1, stargazers_count=20)]),
        make_message(
            1,
            [
                make_record(2, size=-5),
                make_record(1, stargazers_count=30),
                make_record(1),
                make_record(2),
            ],
        ),
        make_message(3, "not json"),
    )
    assert feed.run(IngestJob).rows("id", "stargazersCount") == [(1, 30)]

    feed.send(
        make_message(
            4, [make_record(1, "other"), make_record(2, size=7), make_record(4)]
        )
    )
    assert feed.run(IngestJob).rows("id", "owner") == [(1, "acme"), (4, "acme")]


def test_without_checkpoint_deduplicates_only_against_target_table(
    spark, feed, tmp_path
):
    feed.send(
        make_message(1, [make_record(1), make_record(2, size=None), make_record(3)])
    )
    feed.run(IngestJob)

    replay_feed = StreamHarness(feed.workspace, tmp_path / "retained")
    replay_feed.send(
        make_message(
            2,
            [
                make_record(1, "Acme"),
                make_record(2),
                make_record(3, stargazers_count=99),
            ],
        )
    )
    for _ in range(2):
        IngestJob(spark, feed.table).start(replay_feed.stream()).awaitTermination()
        assert feed.rows("id", "owner", "stargazersCount") == [
            (1, "Acme", 10),
            (1, "acme", 10),
            (2, "acme", 10),
            (3, "acme", 10),
        ]


def test_batch_replayed_after_write_does_not_duplicate_rows_or_metrics(spark, feed):
    metrics_table = feed.workspace.table("metrics")
    feed.send(
        make_message(1, [make_record(1), make_record(None)]), make_message(2, None)
    )
    feed.run(IngestJob, metrics_table=metrics_table)
    feed.send(make_message(3, [make_record(1), make_record(2)], sent=at(days=1)))
    feed.crash(IngestJob, metrics_table=metrics_table)
    assert feed.rows("id") == [(1,), (2,)]

    feed.send(make_message(4, [make_record(2, "moved")], sent=at(days=2)))
    assert feed.run(IngestJob, metrics_table=metrics_table).rows("id") == [(1,), (2,)]
    assert sorted(
        map(tuple, spark.table(metrics_table).drop("checkpoint").collect())
    ) == [
        (0, date(2024, 7, 1), 2, 2, 1, 1, 1),
        (1, date(2024, 7, 2), 1, 2, 1, 1, 2),
        (2, date(2024, 7, 3), 1, 1, 0, 0, 2),
    ]


def test_batch_tolerates_cache_eviction(spark, feed, monkeypatch):
    def clear_cache_and_append(df, table):
        spark.catalog.clearCache()
        append_by_name(df, table)

    monkeypatch.setattr(ingest, "append_by_name", clear_cache_and_append)
    feed.send(make_message(1, [make_record(1), make_record(2, size=-1)]))
    feed.run(IngestJob)
    feed.send(
        make_message(2, [make_record(1, "moved"), make_record(2), make_record(3)])
    )
    assert feed.run(IngestJob).rows("id", "owner") == [(1, "acme"), (3, "acme")]


def test_skips_write_without_new_rows(spark, feed):
    feed.send(make_message(1, []), make_message(2, [make_record(1, size=-1)]))
    feed.run(IngestJob)
    assert not spark.catalog.tableExists(feed.table)

    append_by_name(make_df(spark, [make_stored_row(2)], REPOSITORY_SCHEMA), feed.table)
    files_before = set(feed.result().inputFiles())
    feed.send(make_message(3, [make_record(2)]))
    assert set(feed.run(IngestJob).result().inputFiles()) == files_before


def test_detects_external_writes_between_batches(spark, feed):
    feed.send(make_message(1, [make_record(1)]))
    query = IngestJob(spark, feed.table).start(feed.stream(), follow=True)
    try:
        query.processAllAvailable()
        feed.send(make_message(2, [make_record(1)]))
        query.processAllAvailable()
        append_by_name(
            make_df(spark, [make_stored_row(2, forks=77)], REPOSITORY_SCHEMA),
            feed.table,
        )
        feed.send(make_message(3, [make_record(2), make_record(3)]))
        query.processAllAvailable()
    finally:
        query.stop()
    assert feed.rows("id", "forks") == [(1, 2), (2, 77), (3, 2)]


def test_appends_by_name_when_column_order_and_case_differ(spark, feed):
    reversed_columns = [name.lower() for name in reversed(REPOSITORY_COLUMNS)]
    make_df(spark, [make_stored_row(1)], REPOSITORY_SCHEMA).select(
        *reversed_columns
    ).write.saveAsTable(feed.table)
    feed.send(make_message(1, [make_record(1), make_record(2)]))
    assert feed.run(IngestJob).rows(*REPOSITORY_COLUMNS) == [
        tuple(make_stored_row(1).values()),
        tuple(make_stored_row(2).values()),
    ]


def test_fails_on_target_schema_mismatch(spark, feed):
    make_df(spark, [make_stored_row(1)], REPOSITORY_SCHEMA).drop(
        "forks"
    ).write.saveAsTable(feed.table)
    feed.send(make_message(1, [make_record(2)]))
    with pytest.raises(StreamingQueryException, match="do not fit"):
        feed.run(IngestJob)
    assert feed.rows("id") == [(1,)]


def test_logs_counts_and_previews_five_untruncated_rows(feed, capsys, caplog):
    long_name = "n" * 80
    feed.send(
        make_message(1, [make_record(repo_id, name=long_name) for repo_id in range(9)])
    )
    with caplog.at_level(logging.INFO, "repotally"):
        feed.run(IngestJob, preview=True)
    stdout = capsys.readouterr().out
    assert "stargazersCount: integer" in stdout
    assert stdout.count(long_name) == 5
    assert "new_entries=9, inserted=9" in caplog.text


def test_known_ids_use_state_store_without_reading_target_table(feed, monkeypatch):
    feed.send(make_message(1, [make_record(repo_id) for repo_id in range(100)]))
    feed.run(IngestJob)

    monkeypatch.delattr(ingest, "read_table")
    feed.send(make_message(2, [make_record(1, "moved"), make_record(100, size=-1)]))
    (state,) = feed.run(IngestJob).query.lastProgress.stateOperators
    assert any(name.startswith("rocksdb") for name in state.customMetrics)
    assert state.numRowsUpdated == 3 and len(feed.rows()) == 100


def test_batch_checked_against_target_table_updates_state_once(spark, feed):
    append_by_name(make_df(spark, [make_stored_row(1)], REPOSITORY_SCHEMA), feed.table)
    feed.send(make_message(1, [make_record(repo_id) for repo_id in range(10)]))
    (state,) = feed.run(IngestJob).query.lastProgress.stateOperators
    assert state.numRowsUpdated == 11 and len(feed.rows()) == 10


def test_batch_id_range_is_pushed_down_to_table_scan(spark, sample_dir, capsys):
    batch_stats = BatchStats(1, 3, None, new_entries=3, least_id=7, greatest_id=9)
    keys_df = get_candidate_keys(
        datasets.stored_repos(spark, sample_dir), spark.range(7, 10), batch_stats
    )
    keys_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(id,7), LessThanOrEqual(id,9)" in plan
    assert "ReadSchema: struct<id:bigint,owner:string>" in plan


def test_ledger_has_one_outcome_per_id_after_batch_replay(spark, feed):
    ledger_table = feed.workspace.table("ledger")
    append_by_name(make_df(spark, [make_stored_row(1)], REPOSITORY_SCHEMA), feed.table)
    feed.send(
        make_message(4, [make_record(1), make_record(2), make_record(3, size=None)])
    )
    feed.crash(IngestJob, ledger_table=ledger_table)
    feed.send(make_message(5, [make_record(3), make_record(4, size=-1)]))
    assert feed.run(IngestJob, ledger_table=ledger_table).rows("id") == [(1,), (2,)]
    assert collect_sorted_rows(
        spark.table(ledger_table), "id", "msg_offset", "position", "outcome"
    ) == [
        (1, 4, 0, "already_stored"),
        (2, 4, 1, "inserted"),
        (3, 4, 2, "bad_size"),
        (4, 5, 1, "bad_size"),
    ]


@pytest.mark.parametrize("in_one_batch", [True, False])
def test_kafka_partition_is_ordered_by_offset_not_timestamp(
    workspace, tmp_path, in_one_batch
):
    class KafkaStreamHarness(StreamHarness):
        def stream(self):
            kafka_columns = ("partition", "offset", "timestamp", "key", "value")
            return from_kafka_columns(
                super().stream().drop("msg_seq").toDF(*kafka_columns)
            )

    topic = KafkaStreamHarness(workspace, tmp_path)
    topic.send(make_message(1, [make_record(1, forks=1)], sent=at(seconds=9)))
    if not in_one_batch:
        topic.run(IngestJob)
    topic.send(make_message(2, [make_record(1, forks=2)], sent=at(seconds=5)))
    assert topic.run(IngestJob).rows("id", "forks") == [(1, 1)]


def test_restores_org_list_order_from_kafka_headers(spark, feed):
    messages = [(100, 10, 1), (100, 9, 2), (200, 1, 3)]
    payloads = [
        (sent_at, line_no, json.dumps([make_record(1, forks=forks)]))
        for sent_at, line_no, forks in messages
    ]
    kafka_df = to_kafka_columns(
        make_df(spark, payloads, "sent_at long, line_no long, payload string")
    )
    kafka_df = kafka_df.withColumns(
        {
            "partition": lit(0),
            "offset": monotonically_increasing_id(),
            "timestamp": now(),
        }
    )
    kafka_df.write.parquet(feed.folder)
    stream_df = spark.readStream.schema(kafka_df.schema).parquet(feed.folder)
    IngestJob(spark, feed.table).start(
        from_kafka_columns(stream_df, "line_no")
    ).awaitTermination()
    assert feed.rows("id", "forks") == [(1, 2)]

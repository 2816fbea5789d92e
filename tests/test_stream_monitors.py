"""Monitoring stream jobs: late data, restarts, replayed batches and micro-batch boundaries."""

from collections import defaultdict
from datetime import date, timedelta
from itertools import pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import ntile

from repotally.plans import ingestion, monitoring
from repotally.schemas import RESPONSE_SCHEMA, SNAPSHOT_SCHEMA
from repotally.session import session_setting
from repotally.sources import datasets
from repotally.sources.messages import LandingFolder
from repotally.sources.replay import Replay
from repotally.streaming.deliveries import DeliveryCheck, build_payload_events
from repotally.streaming.ingest import IngestJob
from repotally.streaming.live_report import LiveLanguageReport
from repotally.streaming.monitors import FetchErrorRate, HourlyVolume
from repotally.streaming.sessions import FetchSessions
from repotally.streaming.sightings import (
    SURGE_BUCKETS,
    BoundedDedup,
    LatestSightings,
    StarSurges,
)
from tests.streams import StreamHarness
from tests.support import (
    assert_matches_sql,
    at,
    make_message,
    make_record,
    make_response,
    collect_sorted_rows,
    make_snapshot,
    sql_rows,
)

DAY = date(2024, 7, 1)


def test_language_report_does_not_double_count(workspace, tmp_path):
    harness = StreamHarness(workspace, tmp_path)
    harness.send(
        make_message(
            1, [make_record(1), make_record(2, language=None, stargazers_count=None)]
        )
    )
    assert harness.run(LiveLanguageReport).rows() == [
        ("Gorm", 1, 10),
        ("unknown", 1, None),
    ]

    harness.send(
        make_message(
            2,
            [make_record(1, stargazers_count=99), make_record(3, stargazers_count=11)],
        )
    )
    harness.crash(LiveLanguageReport)
    assert harness.run(LiveLanguageReport).rows() == [
        ("Gorm", 2, 11),
        ("unknown", 1, None),
    ]


def test_late_message_updates_its_hourly_window(workspace, tmp_path):
    harness = StreamHarness(workspace, tmp_path)
    harness.send(
        make_message(1, "[null]", at(minutes=59)), make_message(2, None, at(days=90))
    )
    assert harness.run(HourlyVolume).rows() == [
        (at(), 1, 6, 1, 0),
        (at(days=90), 1, 0, 0, 1),
    ]

    harness.send(make_message(3, "[]", at()))
    harness.crash(HourlyVolume)
    assert harness.run(HourlyVolume).rows() == [
        (at(), 2, 8, 1, 1),
        (at(days=90), 1, 0, 0, 1),
    ]


def test_fetch_is_counted_in_four_sliding_windows(spark, workspace, tmp_path):
    harness = StreamHarness(workspace, tmp_path, RESPONSE_SCHEMA)
    harness.send(
        make_response(1, status_code=429), make_response(2, fetched_at=at(minutes=45))
    )
    rates = harness.run(FetchErrorRate).rows("window_start", "failure_rate")
    assert rates == list(
        zip([at(minutes=15 * n) for n in range(-3, 4)], [1, 1, 1, 0.5, 0, 0, 0])
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_late_fetches_merge_and_extend_sessions(workspace, tmp_path):
    harness = StreamHarness(workspace, tmp_path, RESPONSE_SCHEMA)
    harness.send(
        make_response(1, status_code=None),
        make_response(2, fetched_at=at(minutes=60)),
        make_response(3, "bolt", body=""),
    )
    bolt_session = ("bolt", at(), at(), 1, 1, False, DAY)
    assert harness.run(FetchSessions).rows() == [
        ("acme", at(), at(), 1, 1, False, DAY),
        ("acme", at(minutes=60), at(minutes=60), 1, 0, True, DAY),
        bolt_session,
    ]

    harness.send(make_response(4, fetched_at=at(minutes=30)))
    harness.crash(FetchSessions)
    harness.send(make_response(5, fetched_at=at(minutes=-30)))
    assert harness.run(FetchSessions).rows() == [
        ("acme", at(minutes=-30), at(minutes=60), 4, 1, True, DAY),
        bolt_session,
    ]


def test_delivery_check_handles_late_data_from_either_stream(workspace, tmp_path):
    fetch_harness = StreamHarness(workspace, tmp_path / "fetches", RESPONSE_SCHEMA)

    class PayloadEventHarness(StreamHarness):
        def stream(self):
            return build_payload_events(fetch_harness.stream(), super().stream())

    topic_harness = PayloadEventHarness(workspace, tmp_path / "topic")
    fetch_harness.send(make_response(1, body="a"))
    topic_harness.send(
        make_message(1, "b", at(minutes=10)),
        make_message(2, "b", at(minutes=10, microseconds=1)),
    )
    assert topic_harness.run(DeliveryCheck).rows() == [
        (1, "acme", 0, None, "undelivered", DAY)
    ]

    fetch_harness.send(make_response(2, body="b"))
    topic_harness.send(make_message(3, "a", at(minutes=10)))
    topic_harness.crash(DeliveryCheck)
    topic_harness.send(make_message(4, "a", at(minutes=10)), make_message(5, "a", at()))
    assert topic_harness.run(DeliveryCheck).rows() == [
        (1, "acme", 3, at(), "repeated", DAY),
        (2, "acme", 1, at(minutes=10), "delivered", DAY),
    ]


def test_late_snapshots_do_not_overwrite_newer_snapshots(workspace, tmp_path):
    harness = StreamHarness(workspace, tmp_path, SNAPSHOT_SCHEMA)
    harness.send(
        make_snapshot(1, 1, at(days=5), forks=5), make_snapshot(2, 2, at(days=5))
    )
    harness.run(LatestSightings)
    harness.send(
        make_snapshot(3, 1, at(days=1), forks=1),
        make_snapshot(4, 2, at(days=5), forks=None),
    )
    harness.crash(LatestSightings)
    assert harness.run(LatestSightings).rows(
        "id", "forks", "seen_at", "first_seen_at"
    ) == [
        (1, 5, at(days=5), at(days=1)),
        (2, None, at(days=5), at(days=5)),
    ]


def test_surge_alerts_are_emitted_exactly_once(workspace, tmp_path):
    def make_star_snapshot(snapshot_id, day, stars):
        return make_snapshot(snapshot_id, 1, at(days=day), stargazers_count=stars)

    harness = StreamHarness(workspace, tmp_path, SNAPSHOT_SCHEMA)
    harness.send(make_star_snapshot(1, 1, 100), make_star_snapshot(2, 5, 149))
    assert harness.run(StarSurges).rows() == []

    harness.send(make_star_snapshot(3, 5, 900), make_star_snapshot(4, 3, 900))
    harness.run(StarSurges)
    harness.send(
        make_star_snapshot(5, 7, 99),
        make_star_snapshot(5, 7, 99),
        make_star_snapshot(6, 6, 900),
    )
    harness.crash(StarSurges)
    harness.send(make_star_snapshot(7, 8, 199))
    alerts = harness.run(StarSurges).rows(
        "snapshot_id", "previous_stars", "star_change"
    )
    assert alerts == [(5, 149, -50), (7, 99, 100)]


def test_surge_state_is_bucketed_and_tracks_stars_per_id(workspace, tmp_path):
    ids = range(3 * SURGE_BUCKETS)

    def make_poll_snapshots(day, stars_by_id):
        return [
            make_snapshot(
                day * len(ids) + n, 2**60 + n, at(days=day), stargazers_count=count
            )
            for n, count in stars_by_id.items()
        ]

    harness = StreamHarness(workspace, tmp_path, SNAPSHOT_SCHEMA)
    harness.send(*make_poll_snapshots(0, {n: 100 * n for n in ids}))
    assert harness.run(StarSurges).rows() == []
    assert harness.query.lastProgress.stateOperators[0].numRowsTotal <= SURGE_BUCKETS

    harness.send(*make_poll_snapshots(1, {n: 100 * n + 49 for n in ids[:200:2]}))
    assert harness.run(StarSurges).rows() == []
    harness.send(*make_poll_snapshots(2, {n: 100 * n + 50 for n in ids[:200]}))
    alerts = harness.run(StarSurges).rows("id", "previous_seen_at", "previous_stars")
    assert alerts == [(2**60 + n, at(), 100 * n) for n in ids[1:200:2]]


def test_large_reversed_batch_is_processed_in_event_time_order(workspace, tmp_path):
    def make_star_snapshot(n):
        return make_snapshot(
            n, 1, at(minutes=n // 2), stargazers_count=n // 1000 * 50 + n % 2 * 900
        )

    harness = StreamHarness(workspace, tmp_path, SNAPSHOT_SCHEMA)
    harness.send(
        *map(make_star_snapshot, [*range(34_999, 0, -2), *range(34_998, -1, -2)])
    )
    alerts = harness.run(StarSurges).rows("snapshot_id", "star_change")
    assert alerts == [(n, 50) for n in range(1000, 35_000, 1000)]


def test_dedup_state_survives_restart_and_then_expires(workspace, tmp_path):
    harness = StreamHarness(workspace, tmp_path, SNAPSHOT_SCHEMA)
    harness.send(make_snapshot(1, 1), make_snapshot(2, None))
    harness.run(BoundedDedup)
    harness.send(make_snapshot(3, 1, at(days=6)), make_snapshot(4, 2, at(days=30)))
    assert harness.run(BoundedDedup).rows("snapshot_id") == [(1,), (4,)]
    assert harness.query.lastProgress.stateOperators[0].numRowsTotal == 1

    harness.send(make_snapshot(5, 1, at(days=31)), make_snapshot(6, 2, at(days=31)))
    assert harness.run(BoundedDedup).rows("snapshot_id") == [(1,), (4,), (5,)]


@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir", "empty_dir"])
def test_bounded_dedup_keeps_on_time_ids_and_drops_duplicates_within_watermark(
    spark, request, dataset
):
    data_dir = request.getfixturevalue(dataset)
    output_rows = collect_sorted_rows(
        monitoring.stream_dedup_bounded_state(spark, data_dir)
    )
    input_rows = sql_rows(
        data_dir,
        "SELECT snapshot_id, id, org, seen_at, stargazers_count FROM repo_snapshots",
    )
    assert len(set(output_rows)) == len(output_rows) and set(output_rows) <= set(
        input_rows
    )

    times_by_id = defaultdict(list)
    for _, repo_id, _, seen_at, _ in output_rows:
        times_by_id[repo_id].append(seen_at)
    gaps = [
        later - earlier
        for times in times_by_id.values()
        for earlier, later in pairwise(sorted(times))
    ]
    assert all(gap >= timedelta(days=7) for gap in gaps)

    max_event_time = None
    for _, repo_id, _, seen_at, _ in input_rows:
        max_event_time = max(max_event_time or seen_at, seen_at)
        if max_event_time - seen_at < timedelta(days=7):
            assert (repo_id in times_by_id) == (repo_id is not None)


@pytest.mark.parametrize(
    ("job", "source", "statement"),
    [
        (IngestJob, datasets.messages, ingestion.STREAM_INGEST_NEW_TABLE_SQL),
        (FetchSessions, datasets.responses, monitoring.STREAM_FETCH_SESSIONS_SQL),
        (LatestSightings, datasets.snapshots, monitoring.STREAM_UPSERT_LATEST_SQL),
        (StarSurges, datasets.snapshots, monitoring.STREAM_STAR_SURGES_SQL),
    ],
    ids=["ingest", "sessions", "latest", "surges"],
)
def test_results_are_independent_of_batch_boundaries(
    spark, workspace, awkward_dir, job, source, statement
):
    source_df = source(spark, awkward_dir)
    table = workspace.table("result")
    batch_number = ntile(5).over(Window.orderBy(source_df.columns[0]))
    Replay(source_df, batch_number).run(job(spark, table).start)
    merge_metadata_cols = (
        ["snapshot_id", "bucket_of_16"] if job is LatestSightings else ["day"]
    )
    assert_matches_sql(
        spark.table(table).drop(*merge_metadata_cols), awkward_dir, statement
    )


def test_latest_snapshot_table_is_independent_of_checkpoint(spark, workspace, tmp_path):
    harness = StreamHarness(workspace, tmp_path, SNAPSHOT_SCHEMA)
    harness.send(*(make_snapshot(repo_id, repo_id) for repo_id in range(50)))
    files_before = set(harness.run(LatestSightings).result().inputFiles())
    assert not any("/checkpoint/" in path for path in files_before)
    assert (
        "Exchange"
        not in harness.result()._jdf.queryExecution().executedPlan().toString()
    )

    new_harness = StreamHarness(workspace, tmp_path / "later", SNAPSHOT_SCHEMA)
    new_harness.send(make_snapshot(50, 7, at(days=1), forks=9))
    LatestSightings(spark, harness.table).start(new_harness.stream()).awaitTermination()
    assert harness.rows("id", "forks") == [(n, 9 if n == 7 else 2) for n in range(50)]
    assert len(files_before - set(harness.result().inputFiles())) == 1


def test_session_extends_past_midnight_without_rewriting_older_partitions(
    workspace, tmp_path
):
    harness = StreamHarness(workspace, tmp_path, RESPONSE_SCHEMA)
    harness.send(
        make_response(1, fetched_at=at(days=-5)),
        make_response(2, fetched_at=at(minutes=-10)),
    )
    oldest_file = min(harness.run(FetchSessions).result().inputFiles())
    harness.send(make_response(3, fetched_at=at(minutes=20)))
    assert harness.run(FetchSessions).rows(
        "session_start", "session_end", "fetches"
    ) == [
        (at(days=-5), at(days=-5), 1),
        (at(minutes=-10), at(minutes=20), 2),
    ]
    assert oldest_file in harness.result().inputFiles()


def test_landing_folder_backlog_is_fully_consumed_in_bounded_ordered_batches(
    spark, workspace
):
    folder = LandingFolder(workspace.path("messages"), max_files_per_batch=3)
    payloads_df = spark.range(400).selectExpr(
        "id * 7 % 400 + 1 AS line_no", "'[]' AS payload"
    )
    with session_setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        folder.send(payloads_df, "line_no")
        folder.send(payloads_df, "line_no")

    batches = []
    writer = folder.stream(spark).writeStream.foreachBatch(
        lambda batch_df, _: batches.append(
            [seq for (seq,) in collect_sorted_rows(batch_df, "msg_seq")]
        )
    )
    checkpoint_path = workspace.path("progress")
    writer.trigger(availableNow=True).start(
        checkpointLocation=checkpoint_path
    ).awaitTermination()
    assert [seq for batch in batches for seq in batch] == list(range(1, 801))
    assert max(map(len, batches)) <= 200

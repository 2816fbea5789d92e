"""Streaming jobs that maintain a table, run to completion over a replayed dataset."""

from pyspark.sql import DataFrame, SparkSession

from repotally.plans import sql_parts as sql
from repotally.schemas import RECORD_FIELDS
from repotally.sources import datasets
from repotally.sources.replay import Replay, run_replays
from repotally.streaming.base import StreamJob
from repotally.streaming.deliveries import DeliveryCheck, build_payload_events
from repotally.streaming.live_report import LiveLanguageReport
from repotally.streaming.monitors import FetchErrorRate, HourlyVolume
from repotally.streaming.sessions import FetchSessions
from repotally.streaming.sightings import BoundedDedup, LatestSightings, StarSurges
from repotally.workspace import Workspace


def _run_replay(job_class: type[StreamJob], replay: Replay, restart: bool) -> DataFrame:
    """Run a job over a replay, optionally restarting midway, and return its output table."""
    spark = replay.spark
    table = Workspace(spark, "monitor").table("result")
    run = replay.run_with_restart if restart else replay.run
    run(job_class(spark, table).start)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def stream_live_language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the repository count and maximum stars per language directly from the topic.

    Only records that the ingest stream would store are counted, so the result matches the two
    per-language reports.
    """
    return _run_replay(
        LiveLanguageReport, datasets.replay_messages(spark, data_dir), restart=True
    )


STREAM_LIVE_LANGUAGE_REPORT_SQL = f"""
WITH {sql.TOPIC_CTES}
SELECT language, count(*) AS count, max(stargazersCount) AS "maxStars"
FROM {sql.clean_records_sql("records", "msg_seq, position")} GROUP BY language
"""


def stream_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the topic's messages, bytes and records per hour.

    Messages are grouped by event time (when they were sent), however late they arrive.
    """
    return _run_replay(
        HourlyVolume, datasets.replay_messages(spark, data_dir), restart=False
    )


STREAM_HOURLY_VOLUME_SQL = f"""
WITH {sql.TOPIC_CTES}
SELECT timezone('UTC', date_trunc('hour', {sql.to_utc_sql("msg_time")})) AS hour_start,
    count(*) AS messages, sum(coalesce(octet_length(msg_value), 0))::BIGINT AS value_bytes,
    sum(record_count)::BIGINT AS records, count(*) FILTER (record_count = 0) AS barren_messages
FROM messages GROUP BY 1
"""


def stream_fetch_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fetch failure rate over a one-hour sliding window.

    The window slides every 15 minutes. Spikes indicate outages or rate limiting.
    """
    return _run_replay(
        FetchErrorRate, datasets.replay_responses(spark, data_dir), restart=False
    )


STREAM_FETCH_ERROR_RATE_SQL = f"""
WITH windowed AS (
    SELECT status_code, {sql.PUBLISHABLE_CONDITION} AS publishable,
        time_bucket(INTERVAL 15 MINUTE, {sql.to_utc_sql("fetched_at")})
            - to_minutes(unnest([0, 15, 30, 45])) AS start
    FROM api_responses)
SELECT timezone('UTC', start) AS window_start, count(*) AS fetches,
    count(*) FILTER (NOT publishable) AS failures,
    count(*) FILTER (status_code IN (403, 429)) AS rate_limited, failures / fetches AS failure_rate
FROM windowed GROUP BY start
"""


def stream_fetch_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each organisation's fetches and retries, flagging sessions that got a payload.

    A session ends after an inactivity gap of more than 30 minutes.
    """
    replay = datasets.replay_responses(spark, data_dir)
    return _run_replay(FetchSessions, replay, restart=False).drop("day")


STREAM_FETCH_SESSIONS_SQL = f"""
WITH marked AS (
    SELECT org, fetched_at, {sql.PUBLISHABLE_CONDITION} AS publishable,
        fetched_at > lag(fetched_at) OVER (PARTITION BY org ORDER BY fetched_at)
            + INTERVAL 30 MINUTE AS opens
    FROM api_responses),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY org ORDER BY fetched_at) AS session
    FROM marked)
SELECT org, min(fetched_at) AS session_start, max(fetched_at) AS session_end, count(*) AS fetches,
    count(*) FILTER (NOT publishable) AS failures, bool_or(publishable) AS succeeded
FROM numbered GROUP BY org, session
"""


def stream_delivery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each successful fetch as undelivered, delivered once or delivered repeatedly.

    A topic message matches a fetch if it has the same bytes and was sent within ten minutes.
    """
    table = Workspace(spark, "monitor").table("deliveries")
    responses = datasets.replay_responses(spark, data_dir)
    messages = datasets.replay_messages(spark, data_dir)
    events = build_payload_events(responses.stream(), messages.stream())
    run_replays(
        DeliveryCheck(spark, table).start(events, follow=True), responses, messages
    )
    return spark.table(table).drop("day")


STREAM_DELIVERY_CHECK_SQL = f"""
SELECT fetch_id, org, count(msg_seq) AS deliveries, min(msg_time) AS first_delivery,
    CASE count(msg_seq) WHEN 0 THEN 'undelivered' WHEN 1 THEN 'delivered' ELSE 'repeated' END
        AS status
FROM api_responses LEFT JOIN topic_messages
    ON msg_value = encode(body) AND msg_time BETWEEN fetched_at AND fetched_at + INTERVAL 10 MINUTE
WHERE {sql.PUBLISHABLE_CONDITION}
GROUP BY fetch_id, org
"""


def stream_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest snapshot of each repository; late rows never overwrite newer ones.

    This is the up-to-date counterpart of the repository table, which keeps the first snapshot.
    """
    latest_df = _run_replay(
        LatestSightings, datasets.replay_snapshots(spark, data_dir), restart=True
    )
    return latest_df.select(*RECORD_FIELDS, "org", "seen_at", "first_seen_at")


STREAM_UPSERT_LATEST_SQL = f"""
SELECT id, coalesce(name, 'unknown') AS name, created_at, updated_at, size, pushed_at, html_url,
    stargazers_count, coalesce(language, 'unknown') AS language, forks, open_issues, watchers, org,
    seen_at, min(seen_at) OVER (PARTITION BY id) AS first_seen_at
FROM {sql.VALID_SNAPSHOTS_SUBQUERY}
QUALIFY row_number() OVER (PARTITION BY id {sql.NEWEST_FIRST}) = 1
"""


def stream_dedup_bounded_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate snapshots by id, retaining state for seven days.

    This bounds the state, but an id can be emitted again later and very late rows are dropped.
    """
    # State is evicted only between micro-batches, so the backlog must be split into several.
    replay = datasets.replay_snapshots(spark, data_dir, batches=6)
    return _run_replay(BoundedDedup, replay, restart=True)


def stream_star_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts when a star count rises or falls sharply between consecutive snapshots.

    Out-of-order snapshots are ignored, so alerts never need to be retracted.
    """
    return _run_replay(
        StarSurges, datasets.replay_snapshots(spark, data_dir), restart=True
    )


STREAM_STAR_SURGES_SQL = f"""
WITH {sql.SNAPSHOTS_CTE},
accepted AS (
    SELECT snapshot_id, id, org, seen_at, stargazers_count AS stars
    FROM snapshots WHERE id IS NOT NULL AND stargazers_count >= 0
    QUALIFY coalesce(seen_at > max(seen_at) OVER (
        PARTITION BY id ORDER BY snapshot_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true))
SELECT *, lag(seen_at) OVER by_arrival AS previous_seen_at,
    lag(stars) OVER by_arrival AS previous_stars, stars::BIGINT - previous_stars AS star_change
FROM accepted WINDOW by_arrival AS (PARTITION BY id ORDER BY snapshot_id)
QUALIFY abs(star_change) >= 50
"""

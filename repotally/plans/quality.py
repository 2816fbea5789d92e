"""Quarantine, profiling and audit plans for the feed, the archive and the stored table."""

from pyspark.sql import DataFrame, SparkSession

from repotally.analytics import data_quality, feed_quality
from repotally.analytics.tracing import trace_record_outcomes
from repotally.jobs.quarantine import quarantine, rejected_messages, rejected_records
from repotally.plans import sql_parts as sql
from repotally.schemas import NUMBER_FIELDS, RECORD_FIELDS, REPOSITORY_COLUMNS
from repotally.sinks.console import get_preview_rows
from repotally.sources import datasets
from repotally.sources.splits import repartition_small_scan
from repotally.workspace import Workspace


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages with no repository id and return them with the rejection reason.

    The ingest stream silently skips these messages. The quarantine table keeps their raw bytes.
    """
    table = Workspace(spark, "quarantine").table("rejected_messages")
    quarantine(
        rejected_messages(repartition_small_scan(datasets.messages(spark, data_dir))),
        table,
    )
    return spark.table(table).select(
        "msg_seq", "msg_partition", "msg_offset", "msg_time", "reason", "value_bytes"
    )


MESSAGE_QUARANTINE_SQL = f"""
WITH {sql.TOPIC_CTES}
SELECT msg_seq, msg_partition, msg_offset, msg_time,
    CASE WHEN coalesce(payload, '') = '' THEN 'no_value'
        WHEN len(items) = 0 THEN 'empty_list'
        WHEN record_count = 0 THEN 'malformed'
        ELSE 'no_id' END AS reason,
    coalesce(octet_length(msg_value), 0) AS value_bytes
FROM messages ANTI JOIN (FROM records WHERE id IS NOT NULL) USING (msg_seq)
"""


def record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine archive records dropped by cleaning and return them with the rejection reason.

    Together with the clean rows they account for every snapshot exactly once.
    """
    table = Workspace(spark, "quarantine").table("rejected_records")
    quarantine(rejected_records(datasets.snapshots(spark, data_dir)), table)
    return spark.table(table).select(
        "snapshot_id", "org", "id", "size", "reason", "first_snapshot_id"
    )


RECORD_QUARANTINE_SQL = f"""
WITH {sql.SNAPSHOTS_CTE},
judged AS (
    SELECT *, min(snapshot_id) FILTER (html_url IS NOT NULL) OVER (PARTITION BY id) AS first_copy,
        CASE WHEN id IS NULL THEN 'null_id'
            WHEN html_url IS NULL THEN 'null_url'
            WHEN first_copy < snapshot_id THEN 'repeat_id'
            WHEN size IS NULL THEN 'null_size'
            WHEN size < 0 THEN 'negative_size' END AS reason
    FROM snapshots)
SELECT snapshot_id, org, id, size, reason,
    CASE WHEN reason = 'repeat_id' THEN first_copy END AS first_snapshot_id
FROM judged WHERE reason IS NOT NULL
"""


def lost_first_copy_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repositories dropped only because their first snapshot had an invalid size."""
    return data_quality.find_ids_dropped_by_invalid_size(
        datasets.snapshots(spark, data_dir)
    )


LOST_FIRST_COPY_IDS_SQL = f"""
WITH {sql.SNAPSHOTS_CTE}
SELECT id, min(snapshot_id) AS first_snapshot_id, first(size ORDER BY snapshot_id) AS first_size,
    min(snapshot_id) FILTER (size >= 0) AS valid_snapshot_id,
    arg_min(size, snapshot_id) FILTER (size >= 0) AS valid_size,
    count(*) FILTER (size >= 0) AS valid_copies
FROM snapshots WHERE id IS NOT NULL AND html_url IS NOT NULL
GROUP BY id HAVING coalesce(first_size, -1) < 0 AND valid_copies > 0
"""


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys and JSON types observed in the feed, with first and last seen times.

    A new key, or a declared field with a new type, indicates schema drift.
    """
    return feed_quality.schema_drift(
        repartition_small_scan(datasets.messages(spark, data_dir))
    )


PAYLOAD_SCHEMA_DRIFT_SQL = f"""
WITH {sql.TOPIC_CTES}
SELECT key AS field,
    CASE WHEN type = 'VARCHAR' THEN 'string'
        WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(type) END AS json_type,
    key IN {RECORD_FIELDS} AS declared,
    count(*) AS records, min(msg_time) AS first_seen, max(msg_time) AS last_seen
FROM elements JOIN members USING (msg_seq, position)
GROUP BY ALL
"""


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the archive's twelve raw fields: null, empty and distinct counts, and value range.

    Duplicate snapshots count once. For string fields, the range is the minimum and maximum length.
    """
    return data_quality.profile_fields(datasets.snapshots(spark, data_dir))


def _profile_sql(field: str) -> str:
    value_expr = f"{field}::BIGINT" if field in NUMBER_FIELDS else f"length({field})"
    return f"""
    SELECT '{field}' AS field, count(*) AS records, count(*) - count({field}) AS nulls,
        count(*) FILTER ({field}::VARCHAR = '') AS empties,
        count(DISTINCT {field}) AS distinct_values,
        min({value_expr}) AS min_value, max({value_expr}) AS max_value
    FROM snapshots"""


FIELD_PROFILE_SQL = (
    f"WITH {sql.SNAPSHOTS_CTE} {' UNION ALL '.join(map(_profile_sql, RECORD_FIELDS))}"
)


def stored_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows that fail each of seven data quality rules affecting the reports.

    Returns one row per rule, even if it has no violations. A stored row may fail several rules.
    """
    return data_quality.audit_table(datasets.stored_repos(spark, data_dir))


STORED_TABLE_AUDIT_SQL = f"""
WITH flags AS (
    SELECT count(*) OVER (PARTITION BY id, owner) > 1 AS repeated_pair,
        count(DISTINCT owner) OVER (PARTITION BY id) > 1 AS several_owners,
        owner = 'unknown' AS unknown_owner,
        ({sql.parse_timestamp_sql("createdat")}) IS NULL AS bad_created,
        {sql.parse_timestamp_sql("pushedat")} < {sql.parse_timestamp_sql("createdat")} AS pushed_before_created,
        list_count([stargazerscount, forks, openissues, watchers]) < 4 AS null_count,
        list_min([stargazerscount, forks, openissues, watchers, size]) < 0 AS negative_count
    FROM stored_repos),
failing AS (SELECT count(nullif(COLUMNS(*), false)) FROM flags)
SELECT rule, failing_rows, (SELECT count(*) FROM stored_repos) AS total_rows
FROM (UNPIVOT failing ON COLUMNS(*) INTO NAME rule VALUE failing_rows)
"""


def split_report_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find owner and language spellings that split a report group, with their canonical form."""
    return data_quality.find_spelling_variants(datasets.stored_repos(spark, data_dir))


SPLIT_REPORT_GROUPS_SQL = f"""
WITH spellings AS (
    SELECT 'owner' AS field, owner AS spelling, count(*) AS repos FROM stored_repos GROUP BY ALL
    UNION ALL
    SELECT 'language', language, count(*) FROM stored_repos GROUP BY ALL)
SELECT *, first(spelling) OVER (kind ORDER BY repos DESC, spelling) AS canonical,
    (sum(repos) OVER kind)::BIGINT AS merged_repos
FROM spellings
WINDOW kind AS (PARTITION BY field, {sql.ascii_lower_sql(sql.strip("spelling"))})
QUALIFY repos < merged_repos
"""


def table_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored table's catalog schema with a null count for each column."""
    table = Workspace(spark, "schema").table("repositories")
    datasets.register_stored_repos(spark, data_dir, table)
    return data_quality.describe_columns(spark.table(table))


TABLE_SCHEMA_SQL = " UNION ALL ".join(
    f"""
    SELECT {ordinal} AS ordinal, '{name}' AS column_name,
        CASE typeof(any_value({name}))
            WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint'
        END AS type,
        count(*) - count({name}) AS nulls
    FROM stored_repos"""
    for ordinal, name in enumerate(map(str.lower, REPOSITORY_COLUMNS), start=1)
)


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview of the twenty stored rows with the lowest ids."""
    return get_preview_rows(datasets.stored_repos(spark, data_dir))


TABLE_PREVIEW_SQL = f"WITH {sql.STORED_CTE} FROM stored ORDER BY ALL LIMIT 20"


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges that are missing from the consumed topic.

    Each gap lies between two messages in a partition, whose timestamps bound when it occurred.
    """
    return feed_quality.offset_gaps(datasets.messages(spark, data_dir))


TOPIC_OFFSET_GAPS_SQL = """
SELECT msg_partition, lag(msg_offset) OVER by_offset + 1 AS gap_start, msg_offset - 1 AS gap_end,
    gap_end - gap_start + 1 AS missing,
    lag(msg_time) OVER by_offset AS time_before, msg_time AS time_after
FROM topic_messages
WINDOW by_offset AS (PARTITION BY msg_partition ORDER BY msg_offset)
QUALIFY missing > 0
"""


def org_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the organisation list with the stored owners.

    Listed names without rows point to failing fetches; unlisted owners are candidates for a purge.
    """
    return data_quality.org_list_coverage(
        datasets.org_lines(spark, data_dir), datasets.stored_repos(spark, data_dir)
    )


ORG_COVERAGE_SQL = f"""
WITH {sql.LISTED_ORGS_CTE}
SELECT {sql.ascii_lower_sql("name")} AS org, count(line_no) AS listed_lines, count(id) AS stored_rows,
    count(DISTINCT id) AS stored_ids,
    CASE WHEN count(id) = 0 THEN 'listed_only'
        WHEN count(line_no) = 0 THEN 'stored_only'
        ELSE 'both' END AS status
FROM (
    SELECT org AS name, line_no FROM listed
    UNION ALL BY NAME
    SELECT owner AS name, id FROM stored_repos)
GROUP BY 1
"""


def page_limit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag organisations whose responses reach the page size limit.

    The crawler does not paginate, so a full page probably means the results were truncated.
    """
    return feed_quality.detect_page_truncation(
        repartition_small_scan(datasets.responses(spark, data_dir))
    )


_PAGES = sql.parse_messages_ctes(
    "SELECT fetch_id AS msg_seq, fetched_at AS msg_time, body AS payload, org"
    " FROM api_responses WHERE status_code = 200"
)
PAGE_LIMIT_AUDIT_SQL = f"""
WITH {_PAGES}
SELECT org, count(DISTINCT msg_seq) AS pages, max(record_count) AS largest_page,
    count(DISTINCT id) AS distinct_ids, max(record_count) >= 1000 AS page_full
FROM (SELECT org, msg_seq, record_count FROM messages) LEFT JOIN records USING (msg_seq)
GROUP BY org
"""


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archive records that would be dropped as late under each of six watermark delays.

    Use this to trade off data loss against state size when choosing a watermark.
    """
    return feed_quality.lateness_profile(datasets.snapshots(spark, data_dir))


LATE_ARRIVAL_PROFILE_SQL = f"""
WITH {sql.SNAPSHOTS_CTE},
arrivals AS (
    SELECT org, epoch_us(max(seen_at) OVER (ORDER BY snapshot_id)) - epoch_us(seen_at) AS lateness
    FROM snapshots),
delays AS (SELECT unnest([0, 60, 3600, 86400, 604800, 2592000])::BIGINT AS delay_seconds)
SELECT delay_seconds, count(org) AS late_records, count(DISTINCT org) AS late_orgs,
    (SELECT count(*) FROM arrivals) AS records
FROM delays LEFT JOIN arrivals ON lateness > delay_seconds * 1000000
GROUP BY delay_seconds
"""


def stale_stored_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored star counts with the latest snapshots to measure staleness per owner.

    Stored rows are never updated, so this shows when an upsert is needed.
    """
    return data_quality.star_count_staleness(
        datasets.stored_repos(spark, data_dir), datasets.snapshots(spark, data_dir)
    )


STALE_STORED_COUNTS_SQL = f"""
WITH newest AS (
    SELECT id, stargazers_count AS stars FROM repo_snapshots WHERE stargazers_count IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id {sql.NEWEST_FIRST}) = 1)
SELECT owner, count(*) AS repos, count(stars) AS compared,
    count(*) FILTER (stars <> stargazerscount) AS stale,
    (sum(stargazerscount) FILTER (stars IS NOT NULL))::BIGINT AS stored_stars,
    sum(stars)::BIGINT AS current_stars
FROM stored_repos LEFT JOIN newest ON newest.id = stored_repos.id AND stargazerscount IS NOT NULL
GROUP BY owner
"""


def trace_fetched_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each repository returned by the API to the stored table or the step that drops it.

    It is dropped if it never reaches the topic, has a null URL, duplicates an id first seen under
    another owner, or has an invalid size.
    """
    return trace_record_outcomes(
        datasets.responses(spark, data_dir),
        datasets.messages(spark, data_dir),
        datasets.stored_repos(spark, data_dir),
    )


_IDENTIFIED = (
    f"FROM {sql.table_rows_sql('records', 'msg_seq, position')} WHERE id IS NOT NULL"
)
TRACE_FETCHED_REPOS_SQL = f"""
WITH returned AS (WITH {sql.RESPONSE_BODY_CTES} {_IDENTIFIED}), published AS (WITH {sql.TOPIC_CTES} {_IDENTIFIED}),
fetched AS (SELECT id, owner, count(DISTINCT msg_seq) AS fetches FROM returned GROUP BY ALL),
sent AS (
    SELECT id, owner, count(DISTINCT msg_seq) AS holding, count(htmlUrl) AS addressed
    FROM published GROUP BY ALL),
deciding AS (
    SELECT id, owner AS first_owner, size FROM published WHERE htmlUrl IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY msg_seq, position) = 1)
SELECT id, owner, fetches, coalesce(holding, 0) AS messages,
    CASE WHEN is_stored THEN 'already_stored' WHEN holding IS NULL THEN 'not_delivered'
        WHEN addressed = 0 THEN 'null_url' WHEN first_owner <> owner THEN 'other_owner'
        WHEN size >= 0 THEN 'inserted' ELSE 'bad_size' END AS fate
FROM fetched LEFT JOIN sent USING (id, owner) LEFT JOIN deciding USING (id)
    LEFT JOIN {sql.STORED_KEYS_SUBQUERY} USING (id, owner)
"""

"""Batch loads, maintenance and exports of the repository table."""

from pyspark.sql import DataFrame, SparkSession

from repotally.jobs import loads, upkeep
from repotally.jobs.salvage import recover_truncated_messages
from repotally.jobs.widen import add_detail_columns
from repotally.plans import sql_parts as sql
from repotally.sinks.exports import export_by_year
from repotally.sources import datasets
from repotally.sources.messages import LandingFolder
from repotally.sources.splits import repartition_small_scan
from repotally.workspace import Workspace


def _copy_stored_table(spark: SparkSession, data_dir: str) -> str:
    table = Workspace(spark, "load").table("repositories")
    return datasets.copy_stored_repos(spark, data_dir, table)


def backfill_landed_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the stored table from landed response bodies and return the new rows.

    Use this to catch up after an outage without streaming. ``fetch_id`` identifies a row's source.
    """
    backlog = LandingFolder(Workspace(spark, "backfill").path("backlog"))
    loads.land_responses(
        repartition_small_scan(datasets.responses(spark, data_dir)), backlog
    )
    appended = loads.backfill(backlog.read(spark), _copy_stored_table(spark, data_dir))
    return appended.withColumnRenamed("msg_seq", "fetch_id")


BACKFILL_LANDED_PAYLOADS_SQL = f"""
WITH {sql.RESPONSE_BODY_CTES}
FROM {sql.clean_records_sql("records", "msg_seq, position", "msg_seq AS fetch_id")}
ANTI JOIN stored_repos USING (id, owner)
"""


def salvage_cut_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish and return the complete records recovered from truncated messages.

    ``only_in_cut`` flags repositories that appear in no parseable message.
    """
    output_folder = LandingFolder(Workspace(spark, "salvage").path("messages"))
    return recover_truncated_messages(
        repartition_small_scan(datasets.messages(spark, data_dir)), output_folder
    )


def clean_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the repository table from the archive and return it.

    Applies the streaming job's rules, keeping each id's first record by arrival, not poll time.
    """
    table = Workspace(spark, "load").table("repositories")
    return loads.rebuild_from_archive(datasets.snapshots(spark, data_dir), table)


CLEAN_FIRST_SEEN_SQL = f"FROM {sql.clean_records_sql('repo_snapshots', 'snapshot_id')}"


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert archived (id, owner) keys missing from the stored table and return the new rows.

    This recovers what the streaming job skips: later owners, and ids with an invalid first record.
    """
    snapshots = datasets.snapshots(spark, data_dir)
    return loads.append_missing_from_archive(
        snapshots, _copy_stored_table(spark, data_dir)
    ).drop("seen_at")


INSERT_IF_ABSENT_SQL = f"WITH {sql.MISSING_KEYS_CTE} FROM absent"


def upsert_latest_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each id's latest snapshot and return the stored table with each row's action.

    An upserted id ends up with one row, under its current owner. Other ids keep all their rows.
    """
    return loads.upsert_latest(
        datasets.snapshots(spark, data_dir), _copy_stored_table(spark, data_dir)
    )


UPSERT_LATEST_REPOS_SQL = f"""
WITH {sql.STORED_CTE},
newest AS (FROM {sql.VALID_SNAPSHOTS_SUBQUERY} QUALIFY row_number() OVER (PARTITION BY id {sql.NEWEST_FIRST}) = 1)
SELECT *, if(id IN (SELECT id FROM stored), 'updated', 'inserted') AS action
FROM {sql.table_rows_sql("newest")}
UNION ALL
SELECT *, 'kept' FROM stored ANTI JOIN newest USING (id)
"""


def compact_stored_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored table by (id, owner) and return it with original counts per key."""
    return upkeep.compact(spark, _copy_stored_table(spark, data_dir))


COMPACT_STORED_TABLE_SQL = f"""
WITH {sql.STORED_CTE}
SELECT *, count(*) OVER (PARTITION BY id, owner) AS copies FROM stored
QUALIFY row_number() OVER (
    PARTITION BY id, owner
    ORDER BY updatedAt, name, createdAt, size, pushedAt, htmlUrl, stargazersCount, language, forks,
        openIssues, watchers) = 1
"""


def purge_unlisted_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete repositories whose owner is not in the organisation list and return the rest.

    Otherwise the reports would keep counting organisations that are no longer crawled.
    """
    table = _copy_stored_table(spark, data_dir)
    upkeep.purge_unlisted(datasets.org_lines(spark, data_dir), table)
    return spark.table(table)


PURGE_UNLISTED_OWNERS_SQL = f"""
WITH {sql.STORED_CTE}, {sql.LISTED_ORGS_CTE}
FROM stored
WHERE owner = 'unknown' OR NOT EXISTS (FROM listed)
    OR {sql.ascii_lower_sql("owner")} IN (SELECT {sql.ascii_lower_sql("org")} FROM listed)
"""


def widen_stored_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add description, fork flag, licence and topics columns to the stored table and return it.

    The feed has always included these fields. Values come from each id's latest topic record.
    """
    return add_detail_columns(
        repartition_small_scan(datasets.messages(spark, data_dir)),
        _copy_stored_table(spark, data_dir),
    )


WIDEN_STORED_TABLE_SQL = f"""
WITH {sql.TOPIC_CTES}, {sql.STORED_CTE},
newest AS (
    SELECT id, msg_seq, position FROM records QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY msg_time DESC, msg_seq DESC, position DESC) = 1),
details AS (
    SELECT id,
        max(value ->> '$') FILTER (key = 'description' AND type = 'VARCHAR') AS description,
        max((value ->> '$') = 'true') FILTER (key = 'fork' AND type = 'BOOLEAN') AS "isFork",
        max(value ->> '$.name') FILTER (key = 'license' AND json_type(value, '$.name') = 'VARCHAR')
            AS "licenseName",
        max([x ->> '$' FOR x IN json_extract(value, '$[*]') IF json_type(x) = 'VARCHAR'])
            FILTER (key = 'topics' AND type = 'ARRAY') AS topics
    FROM newest JOIN members USING (msg_seq, position) GROUP BY id)
FROM stored LEFT JOIN details USING (id)
"""


def export_typed_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored table with typed timestamps, partitioned by creation year.

    Only timestamps formatted like ``2020-01-31T23:59:59Z`` are parsed; others become null and are
    counted in ``bad_times``. Returns the export as read back from storage.
    """
    table = Workspace(spark, "export").table("typed_repositories")
    return export_by_year(datasets.stored_repos(spark, data_dir), table)


EXPORT_TYPED_REPOS_SQL = f"""
WITH {sql.STORED_CTE},
timed AS (
    SELECT *, {sql.parse_timestamp_sql("createdAt")} AS created, {sql.parse_timestamp_sql("updatedAt")} AS updated,
        {sql.parse_timestamp_sql("pushedAt")} AS pushed,
        year({sql.to_utc_sql("created")})::INTEGER AS created_year,
        (list_count([createdAt, updatedAt, pushedAt])
            - list_count([created, updated, pushed]))::INTEGER AS bad_times
    FROM stored)
SELECT * EXCLUDE (created, updated, pushed)
    REPLACE (created AS "createdAt", updated AS "updatedAt", pushed AS "pushedAt")
FROM timed
"""

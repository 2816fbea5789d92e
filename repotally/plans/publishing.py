"""Plans for publishing the listed organisations' payloads and running the pipeline end to end."""

from pyspark.sql import DataFrame, SparkSession

from repotally.jobs.end_to_end import SKIPPED_TABLE, run_all_stages
from repotally.jobs.publish import fetch_status, publish_payloads
from repotally.jobs.refetch import pending_fetches
from repotally.jobs.reports import REPO_YEARLY_SUMMARY
from repotally.plans import sql_parts as sql
from repotally.sources import datasets
from repotally.sources.messages import LandingFolder
from repotally.sources.org_list import (
    parse_org_list,
    read_org_lines,
    write_numbered_list,
)
from repotally.sources.splits import repartition_small_scan
from repotally.workspace import Workspace


def _write_org_list(workspace: Workspace, data_dir: str) -> str:
    org_list_path = workspace.path("org_list")
    write_numbered_list(datasets.org_lines(workspace.spark, data_dir), org_list_path)
    return org_list_path


def owner_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the organisation list from text, trimming whitespace and skipping blank lines."""
    org_list_path = _write_org_list(Workspace(spark, "list"), data_dir)
    return parse_org_list(read_org_lines(spark, org_list_path, numbered=True))


OWNER_LIST_SQL = f"WITH {sql.LISTED_ORGS_CTE} SELECT line_no, org FROM listed"


def org_fetch_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request path, fetch status and payload preview for each listed organisation.

    This is a dry run of publishing, with one row per list entry.
    """
    return fetch_status(
        datasets.org_lines(spark, data_dir), datasets.responses(spark, data_dir)
    )


ORG_FETCH_STATUS_SQL = f"""
WITH {sql.ORG_RESPONSES_CTES}
SELECT line_no, org, '/orgs/' || org || '/repos?per_page=1000&page=1' AS request_path,
    fetch_id, status_code,
    CASE WHEN fetch_id IS NULL THEN 'missing'
        WHEN status_code IS DISTINCT FROM 200 THEN 'failed'
        WHEN coalesce(body, '') = '' THEN 'empty'
        ELSE 'ok' END AS status,
    CASE WHEN status = 'ok' THEN substr(body, 1, 100) END AS preview
FROM answered
"""


def publish_org_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each listed organisation's payload to a landing folder and read the messages back.

    List entries are not deduplicated. Response bodies are published unparsed, even if malformed.
    """
    workspace = Workspace(spark, "publish")
    landing = LandingFolder(workspace.path("messages"))
    publish_payloads(
        spark,
        _write_org_list(workspace, data_dir),
        datasets.responses(spark, data_dir),
        landing,
        workspace.table(SKIPPED_TABLE),
        numbered_list=True,
    )
    return spark.read.parquet(landing.path).selectExpr(
        "line_no", "org", "string(msg_value) AS payload"
    )


PUBLISH_ORG_PAYLOADS_SQL = f"""
WITH {sql.ORG_RESPONSES_CTES}
SELECT line_no, org, body AS payload FROM answered WHERE {sql.PUBLISHABLE_CONDITION}
"""


def refetch_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed organisations that lack a valid payload, with their next retry times."""
    responses = repartition_small_scan(datasets.responses(spark, data_dir))
    return pending_fetches(datasets.org_lines(spark, data_dir), responses)


_BODIES = sql.parse_messages_ctes(
    "SELECT *, fetch_id AS msg_seq, fetched_at AS msg_time, body AS payload FROM api_responses"
)
REFETCH_QUEUE_SQL = f"""
WITH {sql.LISTED_ORGS_CTE}, {_BODIES},
judged AS (
    SELECT org, fetched_at,
        row_number() OVER (PARTITION BY org ORDER BY fetched_at DESC, fetch_id DESC) AS age,
        CASE WHEN status_code IN (403, 429) THEN 'rate_limited'
            WHEN status_code = 404 THEN 'not_found'
            WHEN status_code IS DISTINCT FROM 200 THEN 'failed'
            WHEN coalesce(body, '') = '' THEN 'empty'
            WHEN readable THEN 'sound'
            ELSE 'malformed' END AS verdict
    FROM messages),
streaks AS (
    SELECT org, coalesce(arg_min(verdict, age), 'missing') AS problem,
        coalesce(min(age) FILTER (verdict = 'sound') - 1, count(age)) AS attempts,
        max(fetched_at) FILTER (verdict = 'sound') AS last_sound_at, max(fetched_at) AS last_at
    FROM (SELECT DISTINCT org FROM listed) LEFT JOIN judged USING (org)
    GROUP BY org)
SELECT org, '/orgs/' || org || '/repos?per_page=1000&page=1' AS request_path, problem, attempts,
    last_sound_at,
    last_at + to_minutes(least(10080, pow(2, attempts - 1) * CASE problem
        WHEN 'rate_limited' THEN 60 WHEN 'not_found' THEN 1440 ELSE 1 END)::BIGINT) AS retry_at
FROM streaks WHERE problem <> 'sound'
"""


def list_to_reports_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the publish, ingest and report stages and return the report by year and owner.

    Messages are published in list order, so an id in several payloads is taken from the first.
    """
    workspace = Workspace(spark, "all_stages")
    reports = run_all_stages(
        spark,
        _write_org_list(workspace, data_dir),
        datasets.responses(spark, data_dir),
        LandingFolder(workspace.path("messages")),
        workspace.database,
        numbered_list=True,
    )
    return reports[REPO_YEARLY_SUMMARY.table]


_PUBLISHED = sql.parse_messages_ctes(
    "SELECT line_no AS msg_seq, fetched_at AS msg_time, body AS payload"
    f" FROM answered WHERE {sql.PUBLISHABLE_CONDITION}"
)
LIST_TO_REPORTS_END_TO_END_SQL = f"""
WITH {sql.ORG_RESPONSES_CTES}, {_PUBLISHED}
SELECT substr(createdAt, 1, 4) AS year, owner,
    sum(stargazersCount)::BIGINT AS "totalStars", sum(watchers)::BIGINT AS "totalWatchers",
    sum(forks)::BIGINT AS "totalForks", sum(openIssues)::BIGINT AS "totalOpenIssues"
FROM {sql.clean_records_sql("records", "msg_seq, position")}
GROUP BY ALL
"""

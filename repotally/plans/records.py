"""Individual parsing and cleaning steps that turn raw messages into clean rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from repotally.functions.addresses import lenient_owner, strict_owner
from repotally.operators import cleaning
from repotally.operators.records import normalise_numbers, parse_messages, with_label
from repotally.operators.sightings import deduplicate_snapshots
from repotally.plans import sql_parts as sql
from repotally.schemas import NUMBER_FIELDS, RECORD_FIELDS, FIELD_TO_COLUMN
from repotally.sinks.exports import export_records
from repotally.sources import datasets
from repotally.sources.splits import repartition_small_scan
from repotally.workspace import Workspace

_FIELDS = ", ".join(RECORD_FIELDS)


def payload_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse messages into one typed row per record, without cleaning or deduplication.

    This is the feed as every job sees it; ``position`` is the record's index in its message.
    """
    return parse_messages(
        repartition_small_scan(datasets.messages(spark, data_dir)).select(
            "msg_seq", "msg_value"
        )
    )


PAYLOAD_PARSE_SQL = (
    f"WITH {sql.TOPIC_CTES} SELECT msg_seq, position, {_FIELDS} FROM records"
)


def type_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six numeric fields of every record, casting numeric strings to integers.

    The ingest stream parses quoted numbers as null. ``rescued`` counts the affected values.
    """
    return normalise_numbers(repartition_small_scan(datasets.messages(spark, data_dir)))


_NUMBERS = ", ".join(
    f"(max(number) FILTER (key = '{name}'))::{sql.integer_type(name)} AS {name}"
    for name in NUMBER_FIELDS
)
TYPE_NORMALISE_SQL = f"""
WITH {sql.TOPIC_CTES},
numbers AS (
    SELECT *, trim(value ->> '$', ' ') AS digits,
        if(key = 'id', try_cast(digits AS BIGINT), try_cast(digits AS INTEGER)) AS number
    FROM members
    WHERE key IN {NUMBER_FIELDS} AND regexp_full_match(digits, '[+-]?[0-9]+'))
SELECT msg_seq, position, {_NUMBERS}, (count(number) FILTER (type = 'VARCHAR'))::INTEGER AS rescued
FROM elements LEFT JOIN numbers USING (msg_seq, position)
GROUP BY ALL
"""


def owner_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the owner from each snapshot's URL using the repository table's strict rule.

    The owner is null if it cannot be extracted; such rows are stored with an unknown owner.
    """
    return cleaning.with_owner(
        deduplicate_snapshots(datasets.snapshots(spark, data_dir), "html_url")
    )


OWNER_EXTRACT_SQL = f"""
SELECT DISTINCT snapshot_id, html_url, strict_owner AS owner
FROM {sql.with_owners_sql("repo_snapshots")}
"""


def owner_extract_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the owner using the lenient export rule and flag mismatches with the strict rule."""
    url = col("html_url")
    return (
        deduplicate_snapshots(datasets.snapshots(spark, data_dir), "html_url")
        .withColumn("owner", lenient_owner(url))
        .withColumn("differs", ~col("owner").eqNullSafe(strict_owner(url)))
    )


OWNER_EXTRACT_LENIENT_SQL = f"""
SELECT DISTINCT snapshot_id, html_url, lenient_owner AS owner,
    lenient_owner IS DISTINCT FROM strict_owner AS differs
FROM {sql.with_owners_sql("repo_snapshots")}
"""


def null_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's name, language and owner, filling nulls with the default value."""
    snapshots = datasets.snapshots(spark, data_dir)
    records = cleaning.with_owner(
        deduplicate_snapshots(snapshots, "name", "language", "html_url")
    )
    return cleaning.fill_defaults(records).drop("html_url")


NULL_FILL_SQL = f"""
SELECT DISTINCT snapshot_id, name, language, owner
FROM {sql.table_rows_sql("repo_snapshots", "snapshot_id")}
"""


def critical_null_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop snapshots with a null id or URL."""
    valid_df = datasets.snapshots(spark, data_dir).filter(
        cleaning.has_required_fields()
    )
    return deduplicate_snapshots(valid_df, "id", "html_url")


CRITICAL_NULL_DROP_SQL = """
SELECT DISTINCT snapshot_id, id, html_url FROM repo_snapshots
WHERE id IS NOT NULL AND html_url IS NOT NULL
"""


def dedup_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first snapshot per id that has the required fields, before size validation."""
    records = datasets.snapshots(spark, data_dir).select("snapshot_id", *RECORD_FIELDS)
    return cleaning.deduplicate_records(records, ["snapshot_id"])


DEDUP_BY_ID_SQL = f"""
SELECT snapshot_id, {_FIELDS} FROM repo_snapshots WHERE id IS NOT NULL AND html_url IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_id) = 1
"""


def nonneg_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop snapshots with a negative or null size."""
    valid_df = datasets.snapshots(spark, data_dir).filter(cleaning.has_valid_size())
    return deduplicate_snapshots(valid_df, "id", "size")


NONNEG_FILTER_SQL = (
    "SELECT DISTINCT snapshot_id, id, size FROM repo_snapshots WHERE size >= 0"
)


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename snapshot fields to the repository table's column names, leaving values unchanged."""
    records = deduplicate_snapshots(datasets.snapshots(spark, data_dir), *RECORD_FIELDS)
    return records.withColumnsRenamed(FIELD_TO_COLUMN)


RENAME_COLUMNS_SQL = """
SELECT DISTINCT snapshot_id, id, name, created_at AS "createdAt", updated_at AS "updatedAt", size,
    pushed_at AS "pushedAt", html_url AS "htmlUrl", stargazers_count AS "stargazersCount",
    language, forks, open_issues AS "openIssues", watchers
FROM repo_snapshots
"""


def row_record_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export snapshots as JSON Lines with string ids and explicit nulls, and read them back."""
    records = deduplicate_snapshots(datasets.snapshots(spark, data_dir), *RECORD_FIELDS)
    return export_records(records, Workspace(spark, "export").path("records"))


ROW_RECORD_EXPORT_SQL = f"""
WITH {sql.SNAPSHOTS_CTE}
SELECT name, coalesce(id::VARCHAR, 'None') AS id, created_at, updated_at, size, pushed_at, html_url,
    stargazers_count, language, forks, open_issues, watchers, lenient_owner AS owner
FROM {sql.with_owners_sql("snapshots")}
"""


def row_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each snapshot as a human-readable string for logs and audits."""
    records = deduplicate_snapshots(datasets.snapshots(spark, data_dir), *RECORD_FIELDS)
    return with_label(records).select("snapshot_id", "label")


ROW_LABEL_SQL = f"""
WITH {sql.SNAPSHOTS_CTE},
texts AS (
    SELECT snapshot_id, coalesce(COLUMNS({["lenient_owner", *RECORD_FIELDS]})::VARCHAR, 'None')
    FROM {sql.with_owners_sql("snapshots")})
SELECT snapshot_id, concat(
    'Repository(owner=''', lenient_owner, ''', name=''', name, ''', id=''', id,
    ''', created_at=''', created_at, ''', updated_at=''', updated_at, ''', size=', size,
    ', pushed_at=''', pushed_at, ''', html_url=''', html_url,
    ''', stargazers_count=', stargazers_count, ', language=''', language, ''', forks=', forks,
    ', open_issues=', open_issues, ', watchers=', watchers, ')') AS label
FROM texts
"""

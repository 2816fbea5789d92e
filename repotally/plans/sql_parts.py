"""Shared CTEs and SQL fragments for building the DuckDB queries."""

from repotally.functions.text import WHITE_SPACE
from repotally.schemas import NUMBER_FIELDS, RECORD_FIELDS, REPOSITORY_COLUMNS


def ascii_lower_sql(expr: str) -> str:
    """Return SQL that lowercases only the ASCII letters A-Z in ``expr``."""
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def strip(expr: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace from ``expr``."""
    whitespace_sql = " || ".join(f"chr({ord(char)})" for char in WHITE_SPACE)
    return f"trim({expr}, {whitespace_sql})"


def parse_timestamp_sql(expr: str) -> str:
    """Return SQL that parses ``expr`` in the feed's exact timestamp format (null if invalid)."""
    parsed = f"try_strptime({expr}, '%Y-%m-%dT%H:%M:%SZ')"
    return (
        f"CASE WHEN strftime({parsed}, '%Y-%m-%dT%H:%M:%SZ') = {expr} AND year({parsed}) > 0"
        f" THEN timezone('UTC', {parsed}) END"
    )


def to_utc_sql(timestamp: str) -> str:
    """Return SQL that converts ``timestamp`` to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))"


def with_owners_sql(relation: str) -> str:
    """Return a subquery adding ``strict_owner`` and ``lenient_owner``, parsed from ``html_url``."""
    return rf"""(
        SELECT *,
            regexp_replace(html_url, '^[\x00-\x20]+|[\t\r\n]', '', 'g') AS tidy,
            regexp_extract(tidy, '^[^?#]*') AS bare,
            regexp_replace(bare, '^[A-Za-z][A-Za-z0-9+.-]*:', '') AS rest,
            regexp_extract(rest, '^//[^/]*') AS host,
            CASE WHEN NOT regexp_matches(host, '[\[\]]')
                OR regexp_full_match(host, '//([^\[\]]*@)?\[[0-9A-Fa-f.]*:[0-9A-Fa-f:.]+\](:\d*)?')
                THEN substr(rest, length(host) + 1) END AS path,
            nullif(regexp_extract(path, '^/([^/]+)/', 1), '') AS strict_owner,
            string_split(regexp_replace(path, ';[^/]*$', ''), '/')[2] AS lenient_owner
        FROM {relation})"""


def table_rows_sql(relation: str, extra_columns: str = "") -> str:
    """Return a subquery projecting ``relation`` to the repository schema plus ``extra_columns``."""
    return f"""(
        SELECT id, coalesce(name, 'unknown') AS name, created_at AS "createdAt",
            updated_at AS "updatedAt", size, pushed_at AS "pushedAt", html_url AS "htmlUrl",
            stargazers_count AS "stargazersCount", coalesce(language, 'unknown') AS language, forks,
            open_issues AS "openIssues", watchers, coalesce(strict_owner, 'unknown') AS owner,
            {extra_columns}
        FROM {with_owners_sql(relation)})"""


def clean_records_sql(relation: str, order_by: str, extra_columns: str = "") -> str:
    """Return a subquery that deduplicates and validates records into repository rows.

    Among records with a non-null id and URL, the first per id by ``order_by`` is selected. It is
    then dropped if its size is null or negative.
    """
    deduplicated_sql = f"""(
        SELECT * FROM {relation} WHERE id IS NOT NULL AND html_url IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY {order_by}) = 1 AND size >= 0)"""
    return table_rows_sql(deduplicated_sql, extra_columns)


def integer_type(field: str) -> str:
    """Return the SQL type of a numeric field."""
    return "BIGINT" if field == "id" else "INTEGER"


def _extract_field_sql(field: str) -> str:
    value = "value ->> '$'"
    if field in NUMBER_FIELDS:
        value = f"CASE WHEN type LIKE '%BIGINT' THEN try_cast({value} AS {integer_type(field)}) END"
    return f"max({value}) FILTER (key = '{field}') AS {field}"


def parse_messages_ctes(messages_sql: str) -> str:
    """Build the JSON parsing CTEs ``messages``, ``elements``, ``members`` and ``records``.

    ``messages_sql`` is a query with the columns ``msg_seq``, ``msg_time`` and ``payload``.
    """
    return f"""
    messages AS (
        SELECT *, CASE WHEN json_valid(payload) THEN payload END AS document,
            CASE json_type(document)
                WHEN 'OBJECT' THEN [document::JSON]
                WHEN 'ARRAY' THEN json_extract(document, '$[*]') END AS items,
            len(list_filter(items, lambda item: json_type(item) NOT IN ('OBJECT', 'NULL'))) = 0
                AS readable,
            CASE WHEN readable THEN len(items) ELSE 0 END AS record_count
        FROM ({messages_sql})),
    elements AS (
        SELECT msg_seq, msg_time, (generate_subscripts(items, 1) - 1)::INTEGER AS position,
            unnest(items) AS item
        FROM messages WHERE readable),
    members AS (
        SELECT msg_seq, position, member.key, member.type, member.value
        FROM elements, json_each(item) AS member
        WHERE member.key IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY msg_seq, position, member.key ORDER BY member.id DESC) = 1),
    records AS (
        SELECT msg_seq, msg_time, position, {", ".join(map(_extract_field_sql, RECORD_FIELDS))}
        FROM elements LEFT JOIN members USING (msg_seq, position)
        GROUP BY ALL)"""


TOPIC_CTES = parse_messages_ctes(
    "SELECT *, decode(msg_value, 'replace') AS payload FROM topic_messages"
)

RESPONSE_BODY_CTES = parse_messages_ctes(
    "SELECT fetch_id AS msg_seq, fetched_at AS msg_time, body AS payload"
    " FROM api_responses WHERE status_code = 200"
)

STORED_CTE = "stored AS (SELECT {} FROM stored_repos)".format(
    ", ".join(f'{name.lower()} AS "{name}"' for name in REPOSITORY_COLUMNS)
)

STORED_KEYS_SUBQUERY = (
    "(SELECT DISTINCT id, owner, true AS is_stored FROM stored_repos)"
)

SNAPSHOTS_CTE = "snapshots AS (SELECT DISTINCT * FROM repo_snapshots)"

LISTED_ORGS_CTE = (
    f"listed AS (SELECT line_no, {strip('line')} AS org FROM org_lines WHERE org <> '')"
)

PUBLISHABLE_CONDITION = "coalesce(status_code = 200 AND body <> '', false)"

ORG_RESPONSES_CTES = f"""{LISTED_ORGS_CTE},
    answered AS (
        SELECT * FROM listed LEFT JOIN (
            SELECT * FROM api_responses
            QUALIFY row_number() OVER (PARTITION BY org ORDER BY fetched_at DESC, fetch_id DESC) = 1
        ) USING (org))"""

VALID_SNAPSHOTS_SUBQUERY = (
    "(FROM repo_snapshots WHERE id IS NOT NULL AND html_url IS NOT NULL AND size >= 0)"
)

NEWEST_FIRST = "ORDER BY seen_at DESC, snapshot_id DESC"

MISSING_KEYS_CTE = f"""absent AS (
    SELECT * FROM {table_rows_sql(VALID_SNAPSHOTS_SUBQUERY, "snapshot_id")} ANTI JOIN stored_repos USING (id, owner)
    QUALIFY row_number() OVER (PARTITION BY id, owner ORDER BY snapshot_id) = 1)"""


def timeline_cte(condition: str = "true") -> str:
    """Build the ``timeline`` CTE: the last snapshot matching ``condition`` per id and poll time."""
    return f"""timeline AS (
        SELECT * FROM repo_snapshots WHERE id IS NOT NULL AND {condition}
        QUALIFY row_number() OVER (PARTITION BY id, seen_at ORDER BY snapshot_id DESC) = 1)"""

"""What the archive of polls tells about change: versions, moves, trends and their graphs."""

from pyspark.sql import DataFrame, SparkSession

from repotally.analytics import history, transfers
from repotally.plans import sql_parts as sql
from repotally.sinks.tables import replace_table
from repotally.sources import datasets
from repotally.workspace import Workspace


def repo_history_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a history table of each repository's states and their periods, and return it.

    The periods of an id follow each other without gaps; ``valid_to`` is null for the present one.
    """
    table = Workspace(spark, "history").table("repository_versions")
    return replace_table(
        history.build_scd2_history(datasets.snapshots(spark, data_dir)), table
    )


_STATE = "org, name, language, size, stargazers_count, forks, open_issues"
REPO_HISTORY_VERSIONS_SQL = f"""
WITH {sql.timeline_cte()},
marked AS (
    SELECT *, ({_STATE}) IS DISTINCT FROM lag(({_STATE})) OVER (PARTITION BY id ORDER BY seen_at)
        AS changed
    FROM timeline),
numbered AS (
    SELECT *, (sum(changed::INTEGER) OVER (PARTITION BY id ORDER BY seen_at))::INTEGER AS version
    FROM marked)
SELECT id, version, {_STATE}, min(seen_at) AS valid_from,
    lead(min(seen_at)) OVER (PARTITION BY id ORDER BY version) AS valid_to, count(*) AS sightings
FROM numbered GROUP BY id, version, {_STATE}
"""


def month_end_org_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each organisation's repositories, stars, forks and open issues at every month's end.

    A repository that was not polled in a month counts with its last known state and organisation.
    """
    return history.month_end_totals(datasets.snapshots(spark, data_dir))


MONTH_END_ORG_TOTALS_SQL = f"""
WITH sightings AS (
    SELECT *, date_trunc('month', {sql.to_utc_sql("seen_at")})::DATE AS month
    FROM repo_snapshots WHERE id IS NOT NULL),
states AS (
    FROM (SELECT DISTINCT month AS month_start FROM sightings)
    JOIN sightings ON month <= month_start
    QUALIFY row_number() OVER (PARTITION BY month_start, id {sql.NEWEST_FIRST}) = 1)
SELECT month_start, org, count(*) AS repos, sum(stargazers_count)::BIGINT AS total_stars,
    sum(forks)::BIGINT AS total_forks, sum(open_issues)::BIGINT AS total_open_issues
FROM states GROUP BY ALL
"""


def org_poll_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repositories that appeared or disappeared between two polls of an organisation.

    Polls are compared in the order of their time. Falling off the fetched page counts as removal.
    """
    return history.poll_changes(datasets.snapshots(spark, data_dir))


ORG_POLL_CHANGES_SQL = """
WITH polls AS (
    SELECT org, seen_at, list_distinct(list(id)) AS ids FROM repo_snapshots GROUP BY ALL),
steps AS (
    SELECT *, lag(seen_at) OVER by_time AS previous_seen_at, lag(ids) OVER by_time AS previous_ids
    FROM polls WINDOW by_time AS (PARTITION BY org ORDER BY seen_at)
    QUALIFY previous_seen_at IS NOT NULL),
later AS (SELECT org, seen_at, unnest(ids) AS id, previous_seen_at FROM steps),
earlier AS (SELECT org, seen_at, unnest(previous_ids) AS id, previous_seen_at FROM steps)
SELECT org, seen_at, id, 'added' AS change, previous_seen_at FROM (FROM later EXCEPT FROM earlier)
UNION ALL
SELECT org, seen_at, id, 'removed', previous_seen_at FROM (FROM earlier EXCEPT FROM later)
"""


def repo_moves_and_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """When repositories moved to another organisation or changed their name.

    The repository table cannot show these: it keeps the first name, and doubles a moved id.
    """
    return history.moves_and_renames(datasets.snapshots(spark, data_dir))


REPO_MOVES_AND_RENAMES_SQL = f"""
WITH {sql.timeline_cte("name IS NOT NULL")}
SELECT id, seen_at, lag(seen_at) OVER by_time AS last_seen_before,
    lag(org) OVER by_time AS old_org, org AS new_org,
    lag(name) OVER by_time AS old_name, name AS new_name,
    CASE WHEN old_name = name THEN 'moved' WHEN old_org = org THEN 'renamed' ELSE 'both' END AS kind
FROM timeline
WINDOW by_time AS (PARTITION BY id ORDER BY seen_at)
QUALIFY old_org <> org OR old_name <> name
"""


def owner_dormancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each organisation's abandoned repositories and the open issues left in them.

    A repository is dormant if, when last seen, it had had no push for more than 365 days.
    """
    return history.dormancy(datasets.snapshots(spark, data_dir))


OWNER_DORMANCY_SQL = f"""
WITH newest AS (
    SELECT *, {sql.parse_timestamp_sql("pushed_at")} < seen_at - to_hours(365 * 24) AS is_dormant
    FROM repo_snapshots WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id {sql.NEWEST_FIRST}) = 1)
SELECT org, count(*) AS repos, count(*) FILTER (NOT is_dormant) AS active,
    count(*) FILTER (is_dormant) AS dormant, count(*) FILTER (is_dormant IS NULL) AS undated,
    coalesce(sum(open_issues) FILTER (is_dormant AND open_issues > 0), 0)::BIGINT
        AS dormant_open_issues
FROM newest GROUP BY org
"""


def weekly_trending_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each week's twenty repositories that gained stars fastest.

    Polls are irregular, so a gain is divided by the weeks since the repository was seen before.
    """
    return history.weekly_trending(datasets.snapshots(spark, data_dir))


WEEKLY_TRENDING_REPOS_SQL = f"""
WITH closing AS (
    SELECT date_trunc('week', {sql.to_utc_sql("seen_at")})::DATE AS week_start, id, org,
        stargazers_count AS stars
    FROM repo_snapshots WHERE id IS NOT NULL AND stargazers_count >= 0
    QUALIFY row_number() OVER (PARTITION BY id, week_start {sql.NEWEST_FIRST}) = 1),
gains AS (
    SELECT *, stars::BIGINT - lag(stars) OVER by_week AS gain,
        gain / ((week_start - lag(week_start) OVER by_week) / 7) AS weekly_gain
    FROM closing WINDOW by_week AS (PARTITION BY id ORDER BY week_start))
SELECT week_start,
    (row_number() OVER (PARTITION BY week_start ORDER BY weekly_gain DESC, id))::INTEGER AS place,
    id, org, stars, gain, weekly_gain
FROM gains WHERE gain > 0 QUALIFY place <= 20
"""


def _linked_groups_sql(memberships: str) -> str:
    """``member, least_member, members, links`` by transitive closure over shared links."""
    return f"""(
    WITH RECURSIVE pairs AS ({memberships}),
    edges AS (SELECT DISTINCT a.member, b.member AS other FROM pairs a JOIN pairs b USING (link)),
    reach AS (
        SELECT member, member AS origin FROM pairs
        UNION
        SELECT other, origin FROM reach JOIN edges USING (member) WHERE origin < other),
    labelled AS (SELECT member, min(origin) AS least_member FROM reach GROUP BY member),
    sizes AS (
        SELECT least_member, count(DISTINCT member) AS members, count(DISTINCT link) AS links
        FROM labelled JOIN pairs USING (member) GROUP BY least_member)
    FROM labelled JOIN sizes USING (least_member))"""


def owner_transfer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Families of organisations that are linked by moved repositories.

    Every organisation gets a row; ``group_org``, the least name of its family, is the key to roll
    up by.
    """
    return transfers.transfer_groups(datasets.snapshots(spark, data_dir))


OWNER_TRANSFER_GROUPS_SQL = f"""
SELECT member AS org, least_member AS group_org, members AS group_size, links AS group_repos
FROM {_linked_groups_sql("SELECT DISTINCT org AS member, id AS link FROM repo_snapshots")}
"""


def repo_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each id's project, traced through renames, moves and re-creations.

    Every id gets a row; ``lineage_id`` is the least id of its project.
    """
    return transfers.lineages(datasets.snapshots(spark, data_dir))


_PLACES = f"""
    SELECT DISTINCT id AS member,
        CASE WHEN name NOT IN ('', 'unknown')
            THEN [{sql.ascii_lower_sql("org")}, {sql.ascii_lower_sql("name")}] END AS link
    FROM repo_snapshots WHERE id IS NOT NULL"""
REPO_LINEAGE_SQL = f"""
SELECT member AS id, least_member AS lineage_id, members AS lineage_size, links AS places
FROM {_linked_groups_sql(_PLACES)}
"""


def owner_transfer_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organisations scored by how strongly repositories flow towards them.

    The scores are those of twenty PageRank steps on the moves, and add up to 1.
    """
    return transfers.transfer_pagerank(datasets.snapshots(spark, data_dir))


OWNER_TRANSFER_RANK_SQL = f"""
WITH RECURSIVE {sql.timeline_cte()},
moves AS (
    SELECT lag(org) OVER (PARTITION BY id ORDER BY seen_at) AS source, org AS target
    FROM timeline QUALIFY source <> target),
orgs AS (
    SELECT org, count(*) OVER () AS n,
        (SELECT count(*) FROM moves WHERE target = org) AS moves_in,
        (SELECT count(*) FROM moves WHERE source = org) AS moves_out
    FROM (SELECT DISTINCT org FROM repo_snapshots)),
scores AS (
    SELECT 0 AS iteration, org, n, moves_in, moves_out, 1 / n AS score FROM orgs
    UNION ALL
    SELECT iteration + 1, org, n, moves_in, moves_out,
        0.15 / n + 0.85 * (coalesce(received, 0) + sum(if(moves_out = 0, score, 0)) OVER () / n)
    FROM scores LEFT JOIN (
        SELECT target AS org, sum(score / moves_out) AS received
        FROM scores JOIN moves ON source = org GROUP BY target) USING (org)
    WHERE iteration < 20)
SELECT org, moves_in, moves_out, score FROM scores WHERE iteration = 20
"""

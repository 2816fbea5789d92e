"""Ranking, distribution and similarity analyses of the stored repository table."""

from pyspark.sql import DataFrame, SparkSession

from repotally.analytics import languages, owners
from repotally.plans import sql_parts as sql
from repotally.sources import datasets

_KNOWN = "NOT IN ('', 'unknown')"


def top_repos_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most starred repositories for each language.

    Ties are broken by id, so the result is deterministic.
    """
    return languages.top_repositories(datasets.stored_repos(spark, data_dir))


TOP_REPOS_PER_LANGUAGE_SQL = """
WITH best AS (
    SELECT language, id, owner, name, stargazerscount AS stars
    FROM stored_repos WHERE stars IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY language, id ORDER BY stars DESC, owner, name) = 1)
SELECT language,
    (row_number() OVER (PARTITION BY language ORDER BY stars DESC, id))::INTEGER AS place,
    id, owner, name, stars
FROM best QUALIFY place <= 10
"""


def owner_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all owners by total stars, with the cumulative share of all stars.

    Duplicate rows of a repository count once, and owners with equal totals share a rank.
    """
    return owners.leaderboard(datasets.stored_repos(spark, data_dir))


OWNER_LEADERBOARD_SQL = """
WITH repositories AS (
    SELECT id, owner, greatest(max(stargazerscount), 0) AS stars FROM stored_repos GROUP BY ALL),
owners AS (
    SELECT owner, count(*) AS repos, sum(stars)::BIGINT AS total_stars
    FROM repositories GROUP BY ALL)
SELECT *, rank() OVER by_stars AS place,
    sum(total_stars) OVER by_stars / nullif(sum(total_stars) OVER (), 0) AS cumulative_share
FROM owners WINDOW by_stars AS (ORDER BY total_stars DESC)
"""


def language_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each language's share of new repositories, year over year."""
    return languages.share_by_year(datasets.stored_repos(spark, data_dir))


LANGUAGE_SHARE_BY_YEAR_SQL = """
WITH counts AS (
    SELECT substr(createdat, 1, 4)::INTEGER AS year, language, count(*) AS repos
    FROM stored_repos WHERE regexp_matches(createdat, '^[0-9]{4}') GROUP BY ALL),
shares AS (SELECT *, repos / sum(repos) OVER (PARTITION BY year) AS share FROM counts)
SELECT *,
    (SELECT sum(if(earlier.language = shares.language, earlier.share, 0))
        FROM shares AS earlier WHERE earlier.year = shares.year - 1) AS previous_share,
    (sum(repos) OVER (PARTITION BY language ORDER BY year))::BIGINT AS cumulative_repos
FROM shares
"""


def year_language_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate repositories, owners, stars and forks over a cube of year and language.

    ``level`` distinguishes a subtotal from a group whose year is null.
    """
    return languages.subtotals(datasets.stored_repos(spark, data_dir))


YEAR_LANGUAGE_SUBTOTALS_SQL = """
SELECT ['year_language', 'year', 'language', 'total'][grouping(year, language) + 1] AS level,
    year, language, count(*) AS repos, count(DISTINCT owner) AS owners,
    sum(stargazerscount)::BIGINT AS total_stars, sum(forks)::BIGINT AS total_forks
FROM (SELECT *, substr(createdat, 1, 4) AS year FROM stored_repos)
GROUP BY CUBE (year, language)
"""


def owner_star_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute star count percentiles and concentration metrics per owner.

    The median is reported because a single popular repository can skew the mean.
    """
    return owners.star_distribution(datasets.stored_repos(spark, data_dir))


OWNER_STAR_DISTRIBUTION_SQL = """
WITH repositories AS (
    SELECT id, owner, max(stargazerscount)::DOUBLE AS stars
    FROM stored_repos WHERE stargazerscount >= 0 GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY owner ORDER BY stars) AS place,
        count(*) OVER (PARTITION BY owner) AS n
    FROM repositories)
SELECT owner, count(*) AS repos, quantile_cont(stars, 0.5) AS median_stars,
    quantile_cont(stars, 0.9) AS p90_stars, max(stars) / nullif(sum(stars), 0) AS top_share,
    sum((2 * place - n - 1) * stars) / nullif(count(*) * sum(stars), 0) AS gini
FROM ranked GROUP BY owner
"""


def cohort_push_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count repositories still receiving pushes, by creation-year cohort and age in years.

    Each cohort forms a survival curve: ``share`` starts at 1 and falls with each 365 days of age.
    """
    return languages.push_retention_by_cohort(datasets.stored_repos(spark, data_dir))


COHORT_PUSH_LIFETIMES_SQL = f"""
WITH dated AS (
    SELECT id, {sql.parse_timestamp_sql("createdat")} AS created, {sql.parse_timestamp_sql("pushedat")} AS pushed
    FROM stored_repos WHERE created IS NOT NULL AND pushed IS NOT NULL),
lives AS (
    SELECT year({sql.to_utc_sql("min(created)")})::INTEGER AS cohort_year,
        greatest(epoch(max(pushed)) - epoch(min(created)), 0)::BIGINT // (365 * 86400) AS lifetime
    FROM dated GROUP BY id),
ages AS (SELECT cohort_year, unnest(range(lifetime + 1))::INTEGER AS age_years FROM lives)
SELECT cohort_year, age_years, max(count(*)) OVER (PARTITION BY cohort_year) AS cohort_repos,
    count(*) AS still_pushed, still_pushed / cohort_repos AS share
FROM ages GROUP BY cohort_year, age_years
"""


def language_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often pairs of languages co-occur under the same owner.

    A ``lift`` above 1 means that more owners use both than expected by chance.
    """
    return languages.affinity(datasets.stored_repos(spark, data_dir))


LANGUAGE_AFFINITY_SQL = f"""
WITH uses AS (
    SELECT owner, language, count(*) OVER (PARTITION BY language) AS owners
    FROM stored_repos WHERE owner {_KNOWN} AND language {_KNOWN} GROUP BY owner, language)
SELECT a.language AS language_a, b.language AS language_b, a.owners AS owners_a,
    b.owners AS owners_b, count(*) AS owners_both,
    count(*) * (SELECT count(DISTINCT owner) FROM uses) / (a.owners * b.owners) AS lift
FROM uses a JOIN uses b ON a.owner = b.owner AND a.language < b.language
GROUP BY 1, 2, 3, 4
"""


def mirror_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of owners whose repository names largely overlap.

    A pair qualifies with at least three shared names and a Jaccard similarity of at least 0.5. The
    reports double-count such repositories.
    """
    return owners.find_mirrors(datasets.stored_repos(spark, data_dir))


MIRROR_OWNERS_SQL = f"""
WITH names AS (
    SELECT owner, {sql.ascii_lower_sql("name")} AS folded, count(*) OVER (PARTITION BY owner) AS size
    FROM stored_repos WHERE owner {_KNOWN} AND name {_KNOWN} GROUP BY 1, 2)
SELECT a.owner AS owner_a, b.owner AS owner_b, a.size AS names_a, b.size AS names_b,
    count(*) AS shared_names, count(*) / (a.size + b.size - count(*)) AS overlap
FROM names a JOIN names b ON a.folded = b.folded AND a.owner < b.owner
GROUP BY 1, 2, 3, 4 HAVING shared_names >= 3 AND overlap >= 0.5
"""

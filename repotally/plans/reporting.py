"""Plans that refresh the six standard reports individually, together or incrementally."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set

from repotally.functions.times import utc_month
from repotally.jobs import reports
from repotally.jobs.incremental_reports import IncrementalReports
from repotally.jobs.loads import get_first_valid_records
from repotally.operators.joins import anti_join
from repotally.plans import sql_parts as sql
from repotally.schemas import REPOSITORY_KEY
from repotally.sinks.tables import replace_table
from repotally.sources import datasets
from repotally.workspace import Workspace

_SOURCE_TABLE = "repositories"
STACKED_COLUMNS = (
    "report language owner year count avgStars avgForks maxStars "
    "totalStars totalWatchers totalForks totalOpenIssues"
).split()


def _prepare_source_database(spark: SparkSession, data_dir: str) -> str:
    workspace = Workspace(spark, "reports")
    datasets.register_stored_repos(spark, data_dir, workspace.table(_SOURCE_TABLE))
    return workspace.database


def _refresh_report(
    report: reports.Report, spark: SparkSession, data_dir: str
) -> DataFrame:
    return report.refresh(
        spark, _prepare_source_database(spark, data_dir), _SOURCE_TABLE
    )


def report_lang_repo_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count repositories per language."""
    return _refresh_report(reports.LANG_REPO_COUNT, spark, data_dir)


REPORT_LANG_REPO_COUNT_SQL = (
    "SELECT language, count(*) AS count FROM stored_repos GROUP BY ALL"
)


def report_org_avg_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average stars and forks per owner."""
    return _refresh_report(reports.ORG_AVG_STATS, spark, data_dir)


REPORT_ORG_AVG_STATS_SQL = """
SELECT owner, avg(stargazerscount) AS "avgStars", avg(forks) AS "avgForks"
FROM stored_repos GROUP BY ALL
"""


def report_repo_count_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count repositories per creation year."""
    return _refresh_report(reports.REPO_COUNT_BY_YEAR, spark, data_dir)


REPORT_REPO_COUNT_BY_YEAR_SQL = """
SELECT substr(createdat, 1, 4) AS year, count(*) AS count FROM stored_repos GROUP BY ALL
"""


def report_max_stars_per_lang(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum star count per language."""
    return _refresh_report(reports.MAX_STARS_PER_LANG, spark, data_dir)


REPORT_MAX_STARS_PER_LANG_SQL = """
SELECT language, max(stargazerscount) AS "maxStars" FROM stored_repos GROUP BY ALL
"""


def report_forks_open_issues_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum forks and open issues per creation year."""
    return _refresh_report(reports.FORKS_OPEN_ISSUES_BY_YEAR, spark, data_dir)


REPORT_FORKS_OPEN_ISSUES_BY_YEAR_SQL = """
SELECT substr(createdat, 1, 4) AS year, sum(forks)::BIGINT AS "totalForks",
    sum(openissues)::BIGINT AS "totalOpenIssues"
FROM stored_repos GROUP BY ALL
"""


def report_repo_yearly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum stars, watchers, forks and open issues per creation year and owner."""
    return _refresh_report(reports.REPO_YEARLY_SUMMARY, spark, data_dir)


REPORT_REPO_YEARLY_SUMMARY_SQL = """
SELECT substr(createdat, 1, 4) AS year, owner,
    sum(stargazerscount)::BIGINT AS "totalStars", sum(watchers)::BIGINT AS "totalWatchers",
    sum(forks)::BIGINT AS "totalForks", sum(openissues)::BIGINT AS "totalOpenIssues"
FROM stored_repos GROUP BY ALL
"""


def refresh_all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite all six report tables in one run and return the union of their rows.

    ``report`` identifies each row's source table; columns that table lacks are null.
    """
    report_dfs = reports.refresh_reports(
        spark, _prepare_source_database(spark, data_dir), _SOURCE_TABLE
    )
    return reports.union_reports(report_dfs).select(*STACKED_COLUMNS)


REFRESH_ALL_REPORTS_SQL = f"""
SELECT {", ".join(STACKED_COLUMNS)} FROM (
    SELECT 'lang_repo_count' AS report, * FROM ({REPORT_LANG_REPO_COUNT_SQL})
    UNION ALL BY NAME
    SELECT 'org_avg_stats' AS report, * FROM ({REPORT_ORG_AVG_STATS_SQL})
    UNION ALL BY NAME
    SELECT 'repo_count_by_year' AS report, * FROM ({REPORT_REPO_COUNT_BY_YEAR_SQL})
    UNION ALL BY NAME
    SELECT 'max_stars_per_lang' AS report, * FROM ({REPORT_MAX_STARS_PER_LANG_SQL})
    UNION ALL BY NAME
    SELECT 'forks_open_issues_by_year' AS report, * FROM ({REPORT_FORKS_OPEN_ISSUES_BY_YEAR_SQL})
    UNION ALL BY NAME
    SELECT 'repo_yearly_summary' AS report, * FROM ({REPORT_REPO_YEARLY_SUMMARY_SQL}))
"""


def incremental_report_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the archive's new repositories into the reports by month and return owner averages.

    The result matches a full refresh, but no merge rereads previously processed rows.
    """
    stored_df = datasets.stored_repos(spark, data_dir)
    workspace = Workspace(spark, "reports")
    incremental_reports = IncrementalReports(spark, workspace.database)
    incremental_reports.rebuild(stored_df)

    candidates = get_first_valid_records(datasets.snapshots(spark, data_dir))
    new_rows = anti_join(candidates, stored_df, REPOSITORY_KEY)
    increments = replace_table(
        new_rows.select(*reports.REPORTED_COLUMNS, utc_month("seen_at").alias("month")),
        workspace.table("increments"),
        partition_by=["month"],
    )
    for month in sorted(increments.agg(collect_set("month")).first()[0]):
        incremental_reports.merge(
            increments.filter(col("month") == month), name=month.isoformat()
        )
    return incremental_reports.owner_averages()


INCREMENTAL_REPORT_MERGE_SQL = f"""
WITH {sql.STORED_CTE}, {sql.MISSING_KEYS_CTE}
SELECT owner, count(*) AS repos, avg(stargazersCount) AS "avgStars", avg(forks) AS "avgForks"
FROM (FROM stored UNION ALL BY NAME FROM absent)
GROUP BY ALL
"""

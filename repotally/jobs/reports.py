"""Report job that writes six aggregate reports on the repository table, each to its own table.

Reports are defined over *totals*: partial aggregates that can be merged with sum or max. Both a
single repository row and a pre-aggregated summary can be expressed as totals, so the full refresh
and the incremental merge share the same report definitions.
"""

import re
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial, reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from repotally.functions.times import year_text
from repotally.sinks.console import show_report
from repotally.sinks.tables import replace_table

# Repository table columns used by at least one report.
REPORTED_COLUMNS = (
    "owner",
    "language",
    "createdAt",
    "stargazersCount",
    "watchers",
    "forks",
    "openIssues",
)


def as_totals(repositories: DataFrame) -> DataFrame:
    """Convert each repository row to single-row totals. Unused columns are pruned."""
    return repositories.withColumn("year", year_text("createdAt")).selectExpr(
        "language",
        "year",
        "owner",
        "1L AS repos",
        "stargazersCount AS stars",
        "int(stargazersCount IS NOT NULL) AS repos_with_stars",
        "stargazersCount AS max_stars",
        "forks",
        "int(forks IS NOT NULL) AS repos_with_forks",
        "watchers",
        "openIssues AS open_issues",
    )


@dataclass(frozen=True)
class Report:
    """A report definition: table name, grouping keys, and measures as SQL over totals."""

    table: str
    keys: tuple[str, ...]
    measures: Mapping[str, str]

    def from_totals(self, totals: DataFrame) -> DataFrame:
        """Compute the report from totals at the same or a finer grain than its keys."""
        measures = [expr(sql).alias(name) for name, sql in self.measures.items()]
        return totals.groupBy(*self.keys).agg(*measures)

    def columns_of_own_totals(self) -> list[str]:
        """Return SQL select expressions for totals that already have one row per report group."""
        strip_aggregates = partial(re.sub, r"\b(?:sum|max)\((\w+)\)", r"\1")
        measures = [
            f"{strip_aggregates(sql)} AS {name}" for name, sql in self.measures.items()
        ]
        return [*self.keys, *measures]

    def over(self, repositories: DataFrame) -> DataFrame:
        """Compute the report from all repository rows. Aggregates ignore nulls."""
        return self.from_totals(as_totals(repositories))

    def refresh(
        self, spark: SparkSession, database: str, source_table: str
    ) -> DataFrame:
        """Rebuild this report from ``database.source_table`` and return the written table."""
        repositories = spark.table(f"{database}.{source_table}")
        return replace_table(self.over(repositories), f"{database}.{self.table}")


LANG_REPO_COUNT = Report("lang_repo_count", ("language",), {"count": "sum(repos)"})
ORG_AVG_STATS = Report(
    "org_avg_stats",
    ("owner",),
    {
        "avgStars": "try_divide(sum(stars), sum(repos_with_stars))",
        "avgForks": "try_divide(sum(forks), sum(repos_with_forks))",
    },
)
REPO_COUNT_BY_YEAR = Report("repo_count_by_year", ("year",), {"count": "sum(repos)"})
MAX_STARS_PER_LANG = Report(
    "max_stars_per_lang", ("language",), {"maxStars": "max(max_stars)"}
)
FORKS_OPEN_ISSUES_BY_YEAR = Report(
    "forks_open_issues_by_year",
    ("year",),
    {"totalForks": "sum(forks)", "totalOpenIssues": "sum(open_issues)"},
)
REPO_YEARLY_SUMMARY = Report(
    "repo_yearly_summary",
    ("year", "owner"),
    {
        "totalStars": "sum(stars)",
        "totalWatchers": "sum(watchers)",
        "totalForks": "sum(forks)",
        "totalOpenIssues": "sum(open_issues)",
    },
)
REPORTS = (
    LANG_REPO_COUNT,
    ORG_AVG_STATS,
    REPO_COUNT_BY_YEAR,
    MAX_STARS_PER_LANG,
    FORKS_OPEN_ISSUES_BY_YEAR,
    REPO_YEARLY_SUMMARY,
)


def refresh_reports(
    spark: SparkSession, database: str, source_table: str, preview: bool = True
) -> dict[str, DataFrame]:
    """Rebuild all reports concurrently from ``database.source_table``, in the same database.

    Each report scans only the columns it needs and is aggregated once; previews read the written
    tables.
    """
    spark.catalog.refreshTable(f"{database}.{source_table}")
    totals = as_totals(spark.table(f"{database}.{source_table}"))

    def write_report(report: Report) -> DataFrame:
        return replace_table(report.from_totals(totals), f"{database}.{report.table}")

    with ThreadPoolExecutor(len(REPORTS)) as pool:
        futures = {
            report.table: pool.submit(
                inheritable_thread_target(spark)(write_report), report
            )
            for report in REPORTS
        }
    reports = {table: future.result() for table, future in futures.items()}
    if preview:
        for table, report in reports.items():
            show_report(table, report)
    return reports


def union_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the reports, adding a ``report`` column with each row's source table name."""
    labelled = [
        report.select(lit(table).alias("report"), "*")
        for table, report in reports.items()
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), labelled)

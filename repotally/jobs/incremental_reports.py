"""Incremental report updates from newly inserted rows, without rescanning the repository table."""

import logging
import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, lit, pmod, when

from repotally.jobs.reports import ORG_AVG_STATS, REPORTS, Report, as_totals
from repotally.operators.frames import create_empty_df, create_single_row_df
from repotally.operators.joins import split_by_match
from repotally.schemas import REPOSITORY_SCHEMA
from repotally.sinks.merges import MergedTable, build_partition_predicate
from repotally.sinks.tables import TableError, replace_with_view
from repotally.workspace import cached

logger = logging.getLogger(__name__)

TOTALS_TABLE = "report_totals"

# Owners are hash-partitioned into buckets, with one bucket per this many repositories.
REPOS_PER_BUCKET = 1_000_000

# Bucket for rows whose count does not grow with the number of owners.
_SMALL_BUCKET = -1

_DIMENSIONS = ("language", "year", "owner")
_GROUP_KEYS = ("grain", *_DIMENSIONS, "bucket")


def _report_grain(report: Report) -> str:
    return " ".join(report.keys)


def _merge_totals(totals_df: DataFrame) -> DataFrame:
    measures = [
        (F.max if name == "max_stars" else F.sum)(name).alias(name)
        for name in totals_df.columns
        if name not in _GROUP_KEYS
    ]
    return totals_df.groupBy(*_GROUP_KEYS).agg(*measures)


def _aggregate_all_grains(repositories_df: DataFrame, num_buckets: int) -> DataFrame:
    """Aggregate totals by language, by year, by owner, and by year and owner."""
    grains = explode(lit(sorted(set(map(_report_grain, REPORTS)))))
    dimension_columns = {
        name: when(col("grain").contains(name), col(name)) for name in _DIMENSIONS
    }
    bucket = when(
        col("grain").contains("owner"), pmod(F.hash("owner"), lit(num_buckets))
    )
    exploded_df = as_totals(repositories_df).withColumn("grain", grains)
    return _merge_totals(
        exploded_df.withColumns(
            {**dimension_columns, "bucket": bucket.otherwise(_SMALL_BUCKET)}
        )
    )


def _with_metadata_row(
    totals_df: DataFrame, key: str, value: int | None = None
) -> DataFrame:
    metadata = {"grain": lit(key), "repos": lit(value), "bucket": lit(_SMALL_BUCKET)}
    combined_df = totals_df.unionByName(
        create_single_row_df(totals_df.sparkSession, **metadata),
        allowMissingColumns=True,
    )
    return combined_df.hint("rebalance", "bucket")


class IncrementalReports:
    """Maintains a database's reports as views over a table of running totals.

    Each increment is aggregated separately and merged into the matching groups. Owner buckets are
    read and rewritten only if affected, and the language and year reports never scan them. The
    table also records each merged increment, so merges are idempotent on redelivery.
    """

    def __init__(self, spark: SparkSession, database: str) -> None:
        self._spark = spark
        self._database = database
        schema = _aggregate_all_grains(
            create_empty_df(spark, REPOSITORY_SCHEMA), 1
        ).schema
        self._totals = MergedTable(
            spark, f"{database}.{TOTALS_TABLE}", schema, "bucket"
        )

    def rebuild(
        self, repositories_df: DataFrame, repos_per_bucket: int = REPOS_PER_BUCKET
    ) -> None:
        """Rebuild the totals and report views from the full repository table."""
        num_buckets = max(1, math.ceil(repositories_df.count() / repos_per_bucket))
        totals_df = _with_metadata_row(
            _aggregate_all_grains(repositories_df, num_buckets), "buckets", num_buckets
        )
        self._totals.merge(f"rebuild {uuid.uuid4()}", lambda existing_df: totals_df)
        for report in REPORTS:
            view = f"{self._database}.{report.table}"
            replace_with_view(self._spark, view, self._statement(report))

    def merge(self, increment_df: DataFrame, name: str) -> bool:
        """Merge an increment into the totals. Return False if ``name`` was already merged."""
        marker = f"increment:{name}"
        small_bucket_df = self._totals.read(f"bucket = {_SMALL_BUCKET}").select(
            "grain", "repos"
        )
        metadata = dict(
            small_bucket_df.filter(col("grain").isin("buckets", marker)).collect()
        )
        if "buckets" not in metadata:
            raise TableError(
                f"{self._totals.name} has to be set up before anything is merged"
            )
        if marker in metadata:
            logger.info("increment %s was merged before", name)
            return False

        def apply_increment(existing_df: DataFrame) -> DataFrame:
            matched_df, unmatched_df = split_by_match(
                existing_df, delta_df, _GROUP_KEYS
            )
            return _with_metadata_row(
                unmatched_df.unionByName(
                    _merge_totals(matched_df.unionByName(delta_df))
                ),
                marker,
            )

        with cached(
            _aggregate_all_grains(increment_df, metadata["buckets"])
        ) as delta_df:
            affected_buckets = {
                _SMALL_BUCKET,
                *delta_df.agg(collect_set("bucket")).first()[0],
            }
            self._totals.merge(
                marker,
                apply_increment,
                build_partition_predicate("bucket", affected_buckets),
            )
        return True

    def owner_averages(self) -> DataFrame:
        """Return the owner averages report with each owner's repository count in ``repos``."""
        averages_df = self._spark.table(f"{self._database}.{ORG_AVG_STATS.table}")
        counts_df = self._totals.read(self._rows_of(ORG_AVG_STATS)).select(
            "owner", "repos"
        )
        return counts_df.join(averages_df, "owner")

    def _rows_of(self, report: Report) -> str:
        comparison = ">" if "owner" in report.keys else "="
        return (
            f"bucket {comparison} {_SMALL_BUCKET} AND grain = '{_report_grain(report)}'"
        )

    def _statement(self, report: Report) -> str:
        columns = ", ".join(report.columns_of_own_totals())
        return (
            f"SELECT {columns} FROM {self._totals.name} WHERE {self._rows_of(report)}"
        )

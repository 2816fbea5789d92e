"""Maintenance jobs for the repository table. A failed rewrite leaves the table unchanged."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, zeroifnull

from repotally.functions.text import ascii_lower
from repotally.operators.dedup import first_per_key
from repotally.operators.joins import skew_safe_join
from repotally.schemas import REPOSITORY_COLUMNS, REPOSITORY_KEY, UNKNOWN
from repotally.sinks.tables import rewrite_table
from repotally.sources.org_list import parse_org_list
from repotally.workspace import materialise_with_metrics

logger = logging.getLogger(__name__)


def compact(spark: SparkSession, table: str) -> DataFrame:
    """Deduplicate the table by (id, owner), compact its files and return it with ``copies`` counts.

    Keeps the row with the earliest ``updatedAt``. The other columns break ties in schema order,
    nulls last, so the result is independent of file order. Adaptive query execution coalesces
    small shuffle partitions, and each partition is written as one file.
    """
    value_cols = [
        name
        for name in REPOSITORY_COLUMNS
        if name not in (*REPOSITORY_KEY, "updatedAt")
    ]
    null_flags = {name: f"{name}_is_null" for name in ["updatedAt", *value_cols]}
    flagged = (
        spark.table(table)
        .select(*REPOSITORY_COLUMNS)
        .withColumns({flag: isnull(name) for name, flag in null_flags.items()})
    )
    order_cols = [
        column for name, flag in null_flags.items() for column in (flag, name)
    ]
    deduplicated = first_per_key(flagged, REPOSITORY_KEY, order_cols, copies=count("*"))
    return rewrite_table(deduplicated.select(*REPOSITORY_COLUMNS, "copies"), table)


def purge_unlisted(org_lines: DataFrame, table: str) -> int:
    """Delete rows whose owner is not listed, ignoring ASCII case, and return the number deleted.

    Rows with the placeholder owner are kept because their real owner is unknown. An empty list is
    assumed to be a mistake and deletes nothing.
    """
    listed_orgs = parse_org_list(org_lines).select(
        ascii_lower("org").alias("folded_org")
    )
    if listed_orgs.isEmpty():
        logger.warning("the list names no organisation; %s is left as it is", table)
        return 0
    existing = org_lines.sparkSession.table(table)
    # Aggregate by owner first, so the full table is only anti-joined with the few unlisted owners.
    unlisted_owners, metrics = materialise_with_metrics(
        existing.filter(col("owner") != UNKNOWN)
        .groupBy("owner")
        .count()
        .join(
            listed_orgs.distinct(),
            ascii_lower("owner") == col("folded_org"),
            "left_anti",
        ),
        deleted=zeroifnull(F.sum("count")),
    )
    if metrics["deleted"]:
        rewrite_table(
            skew_safe_join(existing, unlisted_owners, ["owner"], "left_anti"), table
        )
    logger.info(
        "deleted %d rows of %d owners from %s",
        metrics["deleted"],
        metrics["rows"],
        table,
    )
    return metrics["deleted"]

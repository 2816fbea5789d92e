"""Producer job that publishes the latest landed response for each listed organisation."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    current_timestamp,
    lit,
    substring,
    when,
)

from repotally.functions.responses import request_path, response_status
from repotally.operators.dedup import last_per_key
from repotally.operators.joins import skew_safe_join
from repotally.sinks.tables import append_by_name
from repotally.sources.messages import MessageChannel
from repotally.sources.org_list import parse_org_list, read_org_lines
from repotally.workspace import materialise_with_metrics

logger = logging.getLogger(__name__)

PREVIEW_CHARACTERS = 100


class PublishSummary(NamedTuple):
    """Counts of the list entries found, published and skipped."""

    found: int
    published: int
    skipped: int


def fetch_status(org_lines: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the request path and latest response status for each listed organisation.

    ``status`` is ``missing``, ``failed``, ``empty`` or ``ok``; a failure never falls back to an
    older response. Bodies are classified during the scan, so only their previews are shuffled.
    """
    preview = when(col("status") == "ok", substring("body", 1, PREVIEW_CHARACTERS))
    classified = responses.withColumn("status", response_status()).select(
        "org",
        "fetched_at",
        "fetch_id",
        "status_code",
        "status",
        preview.alias("preview"),
    )
    latest = last_per_key(classified, ["org"], ["fetched_at", "fetch_id"])
    return skew_safe_join(parse_org_list(org_lines), latest, ["org"], "left").select(
        "line_no",
        "org",
        request_path("org").alias("request_path"),
        "fetch_id",
        "status_code",
        coalesce("status", lit("missing")).alias("status"),
        "preview",
    )


def publish_payloads(
    spark: SparkSession,
    list_file: str,
    responses: DataFrame,
    destination: MessageChannel,
    skipped_table: str,
    numbered_list: bool = False,
) -> PublishSummary:
    """Publish the raw body of each ``ok`` list entry and record the rest in ``skipped_table``.

    The whole list is read before anything is sent, so an unreadable list publishes nothing.
    """
    org_lines = read_org_lines(spark, list_file, numbered_list)
    is_ok = col("status") == "ok"
    entries, metrics = materialise_with_metrics(
        fetch_status(org_lines, responses).drop("request_path", "preview"),
        published=count_if(is_ok),
    )
    found = metrics["rows"]
    published = metrics["published"]
    logger.info("found %d organisations in %s", found, list_file)

    payloads = entries.filter(is_ok).join(
        responses.select("fetch_id", "body"), "fetch_id"
    )
    destination.send(
        payloads.select("line_no", "org", col("body").alias("payload")), "line_no"
    )

    skipped = entries.filter(~is_ok).withColumnRenamed("status", "reason")
    append_by_name(skipped.withColumn("skipped_at", current_timestamp()), skipped_table)
    logger.info(
        "published %d; %s has the %d skipped",
        published,
        skipped_table,
        found - published,
    )
    return PublishSummary(found, published, found - published)

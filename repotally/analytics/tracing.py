"""Trace each fetched repository through the topic to the repository table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    isnotnull,
    isnull,
    struct,
    when,
    zeroifnull,
)

from repotally.functions.responses import HTTP_OK
from repotally.operators.cleaning import fill_defaults, with_owner
from repotally.operators.joins import with_match_flag, skew_safe_join
from repotally.operators.records import parse_messages
from repotally.schemas import REPOSITORY_KEY
from repotally.workspace import materialise


def _aggregate_by_id_and_owner(payloads: DataFrame) -> DataFrame:
    """Return the ``payloads`` count and ``first`` record with a non-null URL per id and owner."""
    records = parse_messages(payloads, ["id", "size", "html_url"]).filter(
        "id IS NOT NULL"
    )
    record_with_url = when(
        isnotnull("html_url"), struct("msg_seq", "position", "owner", "size")
    )
    return (
        fill_defaults(with_owner(records))
        .groupBy(*REPOSITORY_KEY)
        .agg(
            count_distinct("msg_seq").alias("payloads"),
            F.min(record_with_url).alias("first"),
        )
    )


def trace_record_outcomes(
    responses: DataFrame, messages: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return ``fetches`` and ``messages`` counts and the outcome for each fetched id and owner.

    The outcome (``fate``) is the first reason the streaming job skips the record, or ``inserted``.
    """
    ok_responses = responses.filter(col("status_code") == HTTP_OK)
    fetched = _aggregate_by_id_and_owner(
        ok_responses.selectExpr("fetch_id AS msg_seq", "body AS msg_value")
    )
    published = materialise(
        _aggregate_by_id_and_owner(messages.select("msg_seq", "msg_value"))
    )
    first_per_id = published.groupBy("id").agg(F.min("first").alias("deciding"))
    traced = fetched.select(*REPOSITORY_KEY, col("payloads").alias("fetches")).join(
        skew_safe_join(published, first_per_id, ["id"]), list(REPOSITORY_KEY), "left"
    )
    outcome = (
        when(col("is_stored"), "already_stored")
        .when(isnull("payloads"), "not_delivered")
        .when(isnull("first"), "null_url")
        .when(col("deciding.owner") != col("owner"), "other_owner")
        .when(col("deciding.size") >= 0, "inserted")
        .otherwise("bad_size")
    )
    return with_match_flag(traced, stored, REPOSITORY_KEY, "is_stored").select(
        *REPOSITORY_KEY,
        "fetches",
        zeroifnull("payloads").alias("messages"),
        outcome.alias("fate")
    )

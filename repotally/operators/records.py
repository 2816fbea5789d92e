"""Parse messages into typed repository records and format records for export."""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    posexplode,
    posexplode_outer,
)

from repotally.functions.addresses import lenient_owner
from repotally.functions.payloads import parse_payload_numbers, parse_payload_records
from repotally.schemas import RECORD_FIELDS

# Placeholder for null values where exports and labels require a string.
MISSING_TEXT = "None"

# Fields of an exported record, in output order.
EXPORT_FIELDS = (
    "name",
    "id",
    "created_at",
    "updated_at",
    "size",
    "pushed_at",
    "html_url",
    "stargazers_count",
    "language",
    "forks",
    "open_issues",
    "watchers",
    "owner",
)

# Human-readable record format for logs and audits.
LABEL_TEMPLATE = (
    "Repository(owner='{owner}', name='{name}', id='{id}', created_at='{created_at}', "
    "updated_at='{updated_at}', size={size}, pushed_at='{pushed_at}', html_url='{html_url}', "
    "stargazers_count={stargazers_count}, language='{language}', forks={forks}, "
    "open_issues={open_issues}, watchers={watchers})"
)


def parse_messages(
    messages: DataFrame,
    fields: Sequence[str] = RECORD_FIELDS,
    keep_barren: bool = False,
) -> DataFrame:
    """Explode messages into one row per record.

    Each row has the non-payload message columns, the record's 0-based ``position`` and ``fields``.
    If ``keep_barren`` is set, a message with no records produces one row with a null position.
    """
    explode_fn = posexplode_outer if keep_barren else posexplode
    metadata_cols = [name for name in messages.columns if name != "msg_value"]
    records = explode_fn(parse_payload_records(col("msg_value"), fields)).alias(
        "position", "record"
    )
    return messages.select(*metadata_cols, records).select(
        *metadata_cols, "position", "record.*"
    )


def normalise_numbers(messages: DataFrame) -> DataFrame:
    """Parse each record's numeric fields, including those sent as numeric strings.

    ``rescued`` counts the record's fields that were parsed from a string.
    """
    records = posexplode(parse_payload_numbers(col("msg_value"))).alias(
        "position", "record"
    )
    exploded = messages.select("msg_seq", records)
    return exploded.select("msg_seq", "position", "record.numbers.*", "record.rescued")


def to_export_records(records: DataFrame) -> DataFrame:
    """Format records for export with a string id and leniently parsed owner, without cleaning."""
    return records.withColumns(
        {"id": _as_text(col("id")), "owner": lenient_owner(col("html_url"))}
    ).select(*EXPORT_FIELDS)


def with_label(records: DataFrame) -> DataFrame:
    """Add ``label`` by filling :data:`LABEL_TEMPLATE` with the record's unescaped values."""
    values = {name: col(name) for name in RECORD_FIELDS}
    values["owner"] = lenient_owner(col("html_url"))
    parts = []
    for literal, field, _, _ in string.Formatter().parse(LABEL_TEMPLATE):
        parts.append(lit(literal))
        if field:
            parts.append(_as_text(values[field]))
    return records.withColumn("label", concat(*parts))


def _as_text(value: Column) -> Column:
    return coalesce(value.cast("string"), lit(MISSING_TEXT))

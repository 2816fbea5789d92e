"""Cleaning rules that transform raw records into repository table rows.

Rule order matters. Defaults are filled before required fields are validated, so that check only
drops records with a missing id or URL. Records are deduplicated by id before size is validated, so
if the first record has an invalid size, its later duplicates are excluded too.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from repotally.functions.addresses import strict_owner
from repotally.operators.dedup import first_per_key
from repotally.schemas import RECORD_FIELDS, FIELD_TO_COLUMN, UNKNOWN

DEFAULTED_FIELDS = ("name", "language", "owner")


def has_required_fields() -> Column:
    """Check that a record has the id and URL required to store it."""
    return col("id").isNotNull() & col("html_url").isNotNull()


def has_valid_size() -> Column:
    """Check that a record's size is non-negative. A null size yields null, which fails a filter."""
    return col("size") >= 0


def is_valid_record() -> Column:
    """Check that an individual record has the required fields and a valid size."""
    return has_required_fields() & has_valid_size()


def with_owner(records: DataFrame) -> DataFrame:
    """Add ``owner``, parsed from the URL, or null if the URL has no owner."""
    return records.withColumn("owner", strict_owner(col("html_url")))


def fill_defaults(records: DataFrame) -> DataFrame:
    """Fill a null name, language or owner with the placeholder. Empty strings are preserved."""
    return records.fillna(
        UNKNOWN, [name for name in DEFAULTED_FIELDS if name in records.columns]
    )


def to_table_rows(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert records to the repository table schema, followed by the ``keep`` columns.

    Call this after deduplication to avoid parsing the owner for rows that will be dropped.
    """
    filled = fill_defaults(with_owner(records))
    return filled.select(*RECORD_FIELDS, "owner", *keep).withColumnsRenamed(
        FIELD_TO_COLUMN
    )


def deduplicate_records(records: DataFrame, order: Sequence[str]) -> DataFrame:
    """Keep each id's first record by ``order`` that has the required fields, regardless of size."""
    return first_per_key(records.filter(has_required_fields()), ["id"], order)


def clean_records(
    records: DataFrame, order: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Apply all cleaning rules, returning one row per id whose first record has a valid size."""
    required_cols = dict.fromkeys([*RECORD_FIELDS, *order, *keep])
    deduplicated = deduplicate_records(records.select(*required_cols), order)
    return to_table_rows(deduplicated.filter(has_valid_size()), keep)

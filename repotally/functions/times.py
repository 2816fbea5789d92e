"""Date and time expressions in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    lit,
    pmod,
    substring,
    trunc,
    unix_micros,
    when,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * 60 * MICROS_PER_MINUTE

# The only timestamp format accepted from the feed. 0000 is not a valid calendar year.
_ISO_TIMESTAMP_PATTERN = (
    r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
)


def parse_timestamp(column: str) -> Column:
    """The instant named by text like ``2020-01-31T23:59:59Z``; null for any other text."""
    text = col(column)
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def utc_midnight(iso_date: str) -> Column:
    """Return the timestamp of midnight UTC at the start of an ISO date such as ``2024-07-08``."""
    return lit(f"{iso_date}T00:00:00Z").cast("timestamp")


def year_text(timestamp_text: Column | str) -> Column:
    """Extract the year used by the reports: the first four characters, without validation."""
    return substring(timestamp_text, 1, 4)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds; negative if ``end`` precedes ``start``."""
    return unix_micros(end) - unix_micros(start)


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional 24-hour days."""
    return micros_between(start, end) / MICROS_PER_DAY


def whole_periods(micros: Column, period_micros: int) -> Column:
    """Floor-divide ``micros`` by the period using exact integer arithmetic."""
    period = lit(period_micros)
    return call_function("div", micros - pmod(micros, period), period)


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        whole_periods(unix_micros(instant), MICROS_PER_DAY).cast("int")
    )


def utc_week(instant: Column | str) -> Column:
    """Return the Monday that starts the timestamp's UTC week."""
    return trunc(utc_date(instant), "week")


def utc_month(instant: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(utc_date(instant), "month")

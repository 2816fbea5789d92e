"""Determine which organisations the crawler should refetch, and when.

The publish job skips organisations whose latest fetch failed, and the streaming job drops truncated
payloads. In both cases the repositories are not loaded until the organisation is refetched.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    least,
    lit,
    map_from_arrays,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from repotally.functions.payloads import is_well_formed
from repotally.functions.responses import (
    HTTP_NOT_FOUND,
    RATE_LIMIT_CODES,
    is_publishable,
    request_path,
    response_status,
)
from repotally.functions.times import MICROS_PER_MINUTE
from repotally.operators.dedup import last_per_key
from repotally.operators.joins import skew_safe_join
from repotally.sources.org_list import parse_org_list
from repotally.workspace import materialise

# Delay before the first retry, by failure reason. It doubles with every further attempt.
INITIAL_BACKOFF_MINUTES = {
    "failed": 1,
    "empty": 1,
    "malformed": 1,
    "rate_limited": 60,
    "not_found": 24 * 60,
}
MAX_BACKOFF_MINUTES = 7 * 24 * 60

_RECENCY_COLUMNS = ("fetched_at", "fetch_id")


def _failure_reason() -> Column:
    """Return a response's failure reason, or null if it has a well-formed payload."""
    return (
        when(col("status_code").isin(*RATE_LIMIT_CODES), "rate_limited")
        .when(col("status_code") == HTTP_NOT_FOUND, "not_found")
        .when(~is_publishable(), response_status())
        .when(~is_well_formed(col("body")), "malformed")
    )


def _retry_time() -> Column:
    initial_backoffs = map_from_arrays(
        lit(list(INITIAL_BACKOFF_MINUTES)), lit(list(INITIAL_BACKOFF_MINUTES.values()))
    )
    backoff = initial_backoffs[col("problem")] * F.pow(2, col("attempts") - 1)
    delay_minutes = least(backoff, lit(MAX_BACKOFF_MINUTES)).cast("bigint")
    return timestamp_micros(
        unix_micros("fetched_at") + delay_minutes * MICROS_PER_MINUTE
    )


def pending_fetches(org_lines: DataFrame, responses: DataFrame) -> DataFrame:
    """Return one row per listed organisation whose latest response is missing or has a ``problem``.

    ``attempts`` counts responses since the last successful one, fetched at ``last_sound_at``.
    ``retry_at`` uses exponential backoff; it is null (fetch immediately) if never fetched.
    """
    # Read twice below, so materialise to parse each body only once.
    classified = materialise(
        responses.select("org", *_RECENCY_COLUMNS, _failure_reason().alias("problem"))
    )
    recency = struct(*_RECENCY_COLUMNS)
    last_success = (
        classified.filter("problem IS NULL")
        .groupBy("org")
        .agg(F.max(recency).alias("sound"))
    )
    since_last_success = skew_safe_join(
        classified, last_success, ["org"], "left"
    ).filter(isnull("sound") | (recency >= col("sound")))
    latest = last_per_key(
        since_last_success, ["org"], _RECENCY_COLUMNS, attempts=count("problem")
    )

    listed_orgs = parse_org_list(org_lines).select("org").distinct()
    return (
        listed_orgs.join(latest, "org", "left")
        .filter("fetch_id IS NULL OR problem IS NOT NULL")
        .select(
            "org",
            request_path("org").alias("request_path"),
            coalesce("problem", lit("missing")).alias("problem"),
            zeroifnull("attempts").alias("attempts"),
            col("sound.fetched_at").alias("last_sound_at"),
            _retry_time().alias("retry_at"),
        )
    )

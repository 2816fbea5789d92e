"""Request paths and response classification for the hosting service's API."""

from pyspark.sql import Column
from pyspark.sql.functions import col, format_string, when

# The crawler requests one page of this size per organisation from this endpoint.
PAGE_SIZE = 1000
REQUEST_PATH = f"/orgs/%s/repos?per_page={PAGE_SIZE}&page=1"

HTTP_OK = 200
HTTP_NOT_FOUND = 404
RATE_LIMIT_CODES = (403, 429)


def request_path(org: Column | str) -> Column:
    """Build the API path that lists an organisation's repositories. The name is not URL-encoded."""
    return format_string(REQUEST_PATH, org)


def response_status() -> Column:
    """Classify a response row as ``failed``, ``empty`` or ``ok`` without parsing its body."""
    return (
        when(~col("status_code").eqNullSafe(HTTP_OK), "failed")
        .when(col("body").isNull() | (col("body") == ""), "empty")
        .otherwise("ok")
    )


def is_publishable() -> Column:
    """Check whether a response row has HTTP status 200 and a non-empty body; never null."""
    return response_status() == "ok"

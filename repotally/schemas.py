"""Explicit schemas. Nothing is inferred, so schema drift in the feed cannot alter a table."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Placeholder for a missing name, language or owner.
UNKNOWN = "unknown"

# The twelve fields parsed from each repository object in a payload.
RECORD_SCHEMA = _schema(
    id=LongType(),
    name=StringType(),
    created_at=StringType(),
    updated_at=StringType(),
    size=IntegerType(),
    pushed_at=StringType(),
    html_url=StringType(),
    stargazers_count=IntegerType(),
    language=StringType(),
    forks=IntegerType(),
    open_issues=IntegerType(),
    watchers=IntegerType(),
)
RECORD_FIELDS = tuple(RECORD_SCHEMA.fieldNames())
NUMBER_FIELDS = tuple(
    field.name for field in RECORD_SCHEMA if field.dataType != StringType()
)

# Record fields that are renamed in the repository table.
FIELD_TO_COLUMN = {
    "created_at": "createdAt",
    "updated_at": "updatedAt",
    "pushed_at": "pushedAt",
    "html_url": "htmlUrl",
    "stargazers_count": "stargazersCount",
    "open_issues": "openIssues",
}

REPOSITORY_SCHEMA = _schema(
    **{
        FIELD_TO_COLUMN.get(field.name, field.name): field.dataType
        for field in RECORD_SCHEMA
    },
    owner=StringType(),
)
REPOSITORY_COLUMNS = tuple(REPOSITORY_SCHEMA.fieldNames())

# Columns that a migration can add from feed fields outside RECORD_SCHEMA.
DETAIL_SCHEMA = _schema(
    description=StringType(),
    isFork=BooleanType(),
    licenseName=StringType(),
    topics=ArrayType(StringType()),
)

# Measures used to compare repositories, mapped to their table columns.
MEASURES = {
    "stars": "stargazersCount",
    "forks": "forks",
    "open_issues": "openIssues",
    "size": "size",
}

# Composite key: a load inserts a repository only if its key is not already in the table.
REPOSITORY_KEY = ("id", "owner")

ORG_LINE_SCHEMA = _schema(line_no=LongType(), line=StringType())

RESPONSE_SCHEMA = _schema(
    fetch_id=LongType(),
    org=StringType(),
    fetched_at=TimestampType(),
    status_code=IntegerType(),
    body=StringType(),
)

MESSAGE_SCHEMA = _schema(
    msg_seq=LongType(),
    msg_partition=IntegerType(),
    msg_offset=LongType(),
    msg_time=TimestampType(),
    msg_key=BinaryType(),
    msg_value=BinaryType(),
)

SNAPSHOT_SCHEMA = _schema(
    snapshot_id=LongType(),
    org=StringType(),
    seen_at=TimestampType(),
    **{field.name: field.dataType for field in RECORD_SCHEMA},
)

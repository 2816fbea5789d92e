"""Test data builders and helpers for comparing Spark results with DuckDB."""

import json
import math
import os
import uuid
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from repotally import schemas

START = datetime(2024, 7, 1, tzinfo=UTC)

FILES_PER_TABLE = 3

TABLE_SCHEMAS = {
    "org_lines": schemas.ORG_LINE_SCHEMA,
    "api_responses": schemas.RESPONSE_SCHEMA,
    "topic_messages": schemas.MESSAGE_SCHEMA,
    "repo_snapshots": schemas.SNAPSHOT_SCHEMA,
    "stored_repos": schemas.REPOSITORY_SCHEMA,
}


def get_env_or_skip(variable):
    """Return an environment variable's value, or skip the test if it is unset or empty."""
    return os.environ.get(variable) or pytest.skip(f"{variable} is not set")


def at(**offset):
    """Return the timestamp at the given offset from :data:`START`."""
    return START + timedelta(**offset)


def make_record(repo_id, owner="acme", **overrides):
    """Build a valid raw record, with optional field overrides."""
    return {
        "id": repo_id,
        "name": f"repo-{repo_id}",
        "created_at": "2020-01-31T23:59:59Z",
        "updated_at": "2023-01-01T00:00:00Z",
        "size": 1,
        "pushed_at": "2022-06-01T12:00:00Z",
        "html_url": f"https://code.example/{owner}/repo-{repo_id}",
        "stargazers_count": 10,
        "language": "Gorm",
        "forks": 2,
        "open_issues": 3,
        "watchers": 10,
        **overrides,
    }


def make_stored_row(repo_id, owner="acme", **overrides):
    """Build a valid repository table row, with optional column overrides."""
    fields = make_record(repo_id, owner).items()
    row = {schemas.FIELD_TO_COLUMN.get(name, name): value for name, value in fields}
    return {**row, "owner": owner, **overrides}


def make_snapshot(snapshot_id, repo_id, seen_at=START, org="acme", **overrides):
    """Build a valid repository snapshot, with optional field overrides."""
    fields = make_record(repo_id, org, **overrides)
    return {"snapshot_id": snapshot_id, "org": org, "seen_at": seen_at, **fields}


def make_message(seq, payload, sent=START):
    """Build a topic message whose payload is a list of records, a string or None."""
    text = json.dumps(payload) if isinstance(payload, list) else payload
    return {
        "msg_seq": seq,
        "msg_partition": 0,
        "msg_offset": seq,
        "msg_time": sent,
        "msg_value": None if text is None else text.encode(),
    }


def make_response(fetch_id, org="acme", fetched_at=START, status_code=200, body="[]"):
    """Build a raw API response row."""
    return {
        "fetch_id": fetch_id,
        "org": org,
        "fetched_at": fetched_at,
        "status_code": status_code,
        "body": body,
    }


def _to_arrow_table(rows, schema):
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def make_df(spark, rows, schema):
    """Create a DataFrame from dicts or tuples, using a StructType or DDL string schema."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def append_parquet_file(folder, rows, schema=schemas.MESSAGE_SCHEMA):
    """Atomically add a Parquet file to a folder, so a running stream never reads a partial file."""
    hidden_path = Path(folder, f".{uuid.uuid4().hex}.parquet")
    hidden_path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), hidden_path)
    hidden_path.rename(hidden_path.with_name(hidden_path.name[1:]))


def write_dataset(folder, **tables):
    """Write a dataset folder with several files per table; omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        table_dir = Path(folder, f"{name}.parquet")
        table_dir.mkdir()
        for part in range(FILES_PER_TABLE):
            table = _to_arrow_table(tables.get(name, [])[part::FILES_PER_TABLE], schema)
            lowercased = table.rename_columns(
                [column.lower() for column in table.column_names]
            )
            pq.write_table(lowercased, table_dir / f"{part}.parquet")
    return str(folder)


def _sorted_tuples(table):
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame as sorted tuples, with nulls last and timezone-aware timestamps."""
    return _sorted_tuples((df.select(*columns) if columns else df).toArrow())


def run_sql(data_dir, statement):
    """Run a DuckDB statement against a dataset folder and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def sql_rows(data_dir, statement):
    """Return the result of :func:`run_sql` in the same format as :func:`collect_sorted_rows`."""
    return _sorted_tuples(run_sql(data_dir, statement))


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_matches_sql(df, data_dir, statement):
    """Assert that column names, types and rows match the DuckDB result, ignoring row order."""
    actual = df.toArrow()
    expected = run_sql(data_dir, statement)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(
        _sorted_tuples(actual), _sorted_tuples(expected)
    ):
        assert all(map(_values_match, actual_row, expected_row)), (
            actual_row,
            expected_row,
        )

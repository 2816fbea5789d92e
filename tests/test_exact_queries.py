"""Test every exact query against its reference SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from repotally.operators import components, cooccurrence, joins, ordered, set_overlap
from repotally.plans.catalogue import get_all_queries, get_reference_sql
from tests.support import assert_matches_sql

EXACT_QUERIES = {
    name: query for name, query in get_all_queries().items() if get_reference_sql(query)
}

MAX_CONCURRENT_QUERIES = 6

# Queries that switch to a different plan for skewed keys or large inputs.
SIZE_DEPENDENT_QUERIES = [
    "topic_offset_gaps",
    "late_arrival_profile",
    "repo_history_versions",
    "org_poll_changes",
    "repo_moves_and_renames",
    "owner_transfer_groups",
    "owner_leaderboard",
    "owner_star_distribution",
    "language_affinity",
    "mirror_owners",
    "stream_ingest_existing_table",
    "stream_fetch_sessions",
    "stream_delivery_check",
    "stream_star_surges",
]


def check(spark, name, data_dir):
    query = EXACT_QUERIES[name]
    assert_matches_sql(query(spark, data_dir), data_dir, get_reference_sql(query))


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def checks(request, spark, empty_dir):
    """Check the selected queries on one dataset, yielding a dict of futures keyed by query name.

    Checks run concurrently in separate sessions because, on such small inputs, run time is
    dominated by single-threaded query planning.
    """
    data_dir = request.getfixturevalue(request.param)
    selected_names = dict.fromkeys(
        test.callspec.params["name"]
        for test in request.session.items
        if "checks" in test.fixturenames
    )
    # Warm up foreachBatch: PySpark initializes it on first use, which is not thread-safe.
    EXACT_QUERIES["stream_hourly_volume"](spark, empty_dir)
    with ThreadPoolExecutor(MAX_CONCURRENT_QUERIES) as pool:
        yield {
            name: pool.submit(check, spark.newSession(), name, data_dir)
            for name in selected_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_reference_sql(checks, name):
    checks[name].result()


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_large_input_plan_matches_reference_sql(spark, awkward_dir, monkeypatch, name):
    monkeypatch.setattr(ordered, "ROWS_PER_CUT", 3)
    monkeypatch.setattr(ordered, "HOT_KEY_ROWS", 0)
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(components, "EDGES_PER_TASK", 20)
    monkeypatch.setattr(set_overlap, "SETS_PER_TILE", 2)
    monkeypatch.setattr(cooccurrence, "TOKENS_PER_TILE", 2)
    check(spark, name, awkward_dir)

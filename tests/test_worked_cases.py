"""Check the analytical queries against hand-computed results on a small edge-case dataset."""

import json
from datetime import date

import pytest

from repotally.plans.catalogue import get_all_queries
from tests.support import (
    at,
    make_message,
    make_record,
    make_response,
    collect_sorted_rows,
    make_snapshot,
    make_stored_row,
    write_dataset,
)

# Monday 1 July, the Monday two weeks later, and the first instant of August.
FIRST = at()
SECOND = at(days=14)
THIRD = at(days=31)
JULY, AUGUST = date(2024, 7, 1), date(2024, 8, 1)

# Repo 1 gains stars and then changes owner; its second snapshot arrives 17 days late. Repo 2 has
# an invalid first record and is missing from later polls; repo 3 reuses its name.
SNAPSHOTS = [
    make_snapshot(1, 1, FIRST),
    make_snapshot(1, 1, FIRST),
    make_snapshot(2, 2, FIRST, size=-1),
    make_snapshot(3, 2, FIRST, size=0, pushed_at="2023-07-02T00:00:00Z"),
    make_snapshot(
        4, 1, THIRD, "bolt", stargazers_count=40, pushed_at="2024-02-30T00:00:00Z"
    ),
    make_snapshot(5, 1, SECOND, stargazers_count=40),
    make_snapshot(
        6,
        3,
        SECOND,
        name="REPO-2",
        stargazers_count=None,
        pushed_at="2023-07-15T23:59:59Z",
    ),
    make_snapshot(7, None, THIRD, "cask", language=""),
]

# Repo 1 is stored twice under one owner and once under another.
STORED_REPOSITORIES = [
    make_stored_row(1),
    make_stored_row(1, stargazersCount=30),
    make_stored_row(
        2,
        language="Zeal",
        createdAt="2021-01-01T00:00:00Z",
        pushedAt="2022-01-01T00:00:00Z",
    ),
    make_stored_row(1, "Acme", stargazersCount=40, forks=-1),
    make_stored_row(4, "unknown", createdAt=None, stargazersCount=None),
]

EXPECTED_RESULTS = {
    "repo_history_versions": (
        "id version org valid_from valid_to sightings",
        [
            (1, 1, "acme", FIRST, SECOND, 1),
            (1, 2, "acme", SECOND, THIRD, 1),
            (1, 3, "bolt", THIRD, None, 1),
            (2, 1, "acme", FIRST, None, 1),
            (3, 1, "acme", SECOND, None, 1),
        ],
    ),
    "month_end_org_totals": (
        "month_start org repos total_stars",
        [(JULY, "acme", 3, 50), (AUGUST, "acme", 2, 10), (AUGUST, "bolt", 1, 40)],
    ),
    "org_poll_changes": (
        "*",
        [("acme", SECOND, 2, "removed", FIRST), ("acme", SECOND, 3, "added", FIRST)],
    ),
    "repo_moves_and_renames": (
        "*",
        [(1, THIRD, SECOND, "acme", "bolt", "repo-1", "repo-1", "moved")],
    ),
    "owner_dormancy": ("*", [("acme", 2, 1, 1, 0, 3), ("bolt", 1, 0, 0, 1, 0)]),
    "weekly_trending_repos": ("*", [(date(2024, 7, 15), 1, 1, "acme", 40, 30, 15.0)]),
    "owner_transfer_groups": (
        "*",
        [("acme", "acme", 2, 3), ("bolt", "acme", 2, 3), ("cask", "cask", 1, 0)],
    ),
    "repo_lineage": ("*", [(1, 1, 1, 2), (2, 2, 2, 1), (3, 2, 2, 1)]),
    "lost_first_copy_ids": ("*", [(2, 2, -1, 3, 0, 1)]),
    "late_arrival_profile": (
        "*",
        [
            *((delay, 2, 1, 7) for delay in (0, 60, 3600, 86400, 604800)),
            (2592000, 0, 0, 7),
        ],
    ),
    "field_profile": (
        "field nulls empties distinct_values min_value max_value",
        [
            ("created_at", 0, 0, 1, 20, 20),
            ("forks", 0, 0, 1, 2, 2),
            ("html_url", 0, 0, 5, 32, 35),
            ("id", 1, 0, 3, 1, 3),
            ("language", 0, 1, 2, 0, 4),
            ("name", 0, 0, 4, 6, 9),
            ("open_issues", 0, 0, 1, 3, 3),
            ("pushed_at", 0, 0, 4, 20, 20),
            ("size", 0, 0, 3, -1, 1),
            ("stargazers_count", 1, 0, 2, 10, 40),
            ("updated_at", 0, 0, 1, 20, 20),
            ("watchers", 0, 0, 1, 10, 10),
        ],
    ),
    "top_repos_per_language": (
        "language place id owner stars",
        [("Gorm", 1, 1, "Acme", 40), ("Zeal", 1, 2, "acme", 10)],
    ),
    "owner_leaderboard": (
        "*",
        [("Acme", 1, 40, 1, 1.0), ("acme", 2, 40, 1, 1.0), ("unknown", 1, 0, 3, 1.0)],
    ),
    "owner_star_distribution": (
        "*",
        [("Acme", 1, 40.0, 40.0, 1.0, 0.0), ("acme", 2, 20.0, 28.0, 0.75, 0.25)],
    ),
    "language_share_by_year": (
        "*",
        [(2020, "Gorm", 3, 1.0, None, 3), (2021, "Zeal", 1, 1.0, 0.0, 1)],
    ),
    "year_language_subtotals": (
        "level year language repos owners total_stars",
        [
            ("language", None, "Gorm", 4, 3, 80),
            ("language", None, "Zeal", 1, 1, 10),
            ("total", None, None, 5, 3, 90),
            ("year", "2020", None, 3, 2, 80),
            ("year", "2021", None, 1, 1, 10),
            ("year", None, None, 1, 1, None),
            ("year_language", "2020", "Gorm", 3, 2, 80),
            ("year_language", "2021", "Zeal", 1, 1, 10),
            ("year_language", None, "Gorm", 1, 1, None),
        ],
    ),
    "cohort_push_lifetimes": (
        "cohort_year age_years still_pushed",
        [(2020, 0, 1), (2020, 1, 1), (2020, 2, 1), (2021, 0, 1), (2021, 1, 1)],
    ),
    "language_affinity": ("*", [("Gorm", "Zeal", 2, 1, 1, 1.0)]),
    "stored_table_audit": (
        "rule failing_rows",
        [
            ("bad_created", 1),
            ("negative_count", 1),
            ("null_count", 1),
            ("pushed_before_created", 0),
            ("repeated_pair", 2),
            ("several_owners", 3),
            ("unknown_owner", 1),
        ],
    ),
    "stale_stored_counts": (
        "*",
        [
            ("Acme", 1, 1, 0, 40, 40),
            ("acme", 3, 3, 2, 50, 90),
            ("unknown", 1, 0, 0, None, None),
        ],
    ),
    "split_report_groups": (
        "*",
        [("owner", "Acme", 1, "acme", 4), ("owner", "acme", 3, "acme", 4)],
    ),
    "table_schema": (
        "ordinal nulls",
        [(ordinal, int(ordinal in (3, 8))) for ordinal in range(1, 14)],
    ),
    "org_coverage": (
        "*",
        [
            ("acme", 2, 4, 2, "both"),
            ("bolt", 1, 0, 0, "listed_only"),
            ("unknown", 0, 1, 1, "stored_only"),
        ],
    ),
    "topic_offset_gaps": ("*", [(0, 7, 8, 2, SECOND, FIRST)]),
    "page_limit_audit": ("*", [("acme", 2, 1000, 1, True), ("bolt", 1, 999, 0, False)]),
}


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("worked"),
        repo_snapshots=SNAPSHOTS,
        stored_repos=STORED_REPOSITORIES,
        org_lines=list(enumerate(["ACME", "\tacme\N{NO-BREAK SPACE}", " ", "bolt"])),
        topic_messages=[
            make_message(5, None),
            make_message(6, "", SECOND),
            make_message(9, []),
        ],
        api_responses=[
            make_response(1, body=json.dumps([make_record(1)] * 1000)),
            make_response(2, body="not json"),
            make_response(3, "bolt", body=json.dumps([None] * 999)),
            make_response(4, "cask", status_code=404),
        ],
    )


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_matches_hand_computed_result(spark, worked_dir, name):
    columns, expected = EXPECTED_RESULTS[name]
    assert (
        collect_sorted_rows(
            get_all_queries()[name](spark, worked_dir), *columns.split()
        )
        == expected
    )

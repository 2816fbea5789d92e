"""Tests for record cleaning rules and export formats."""

import json
from pathlib import Path

from repotally.operators.cleaning import clean_records
from repotally.operators.records import EXPORT_FIELDS, with_label
from repotally.schemas import REPOSITORY_SCHEMA, SNAPSHOT_SCHEMA
from repotally.sinks.exports import export_records
from tests.support import make_df, collect_sorted_rows, make_snapshot


def clean_snapshots(spark, *snapshots):
    return clean_records(make_df(spark, snapshots, SNAPSHOT_SCHEMA), ["snapshot_id"])


def test_fills_defaults_before_validating_required_fields(spark):
    cleaned_df = clean_snapshots(
        spark,
        make_snapshot(1, 1, name=None, language=None, forks=None),
        make_snapshot(2, None),
        make_snapshot(3, 3, html_url=None),
        make_snapshot(4, 4, html_url="", language=""),
    )
    assert cleaned_df.dtypes == [
        (f.name, f.dataType.simpleString()) for f in REPOSITORY_SCHEMA
    ]
    assert collect_sorted_rows(
        cleaned_df, "id", "name", "language", "owner", "forks"
    ) == [
        (1, "unknown", "unknown", "acme", None),
        (4, "repo-4", "", "unknown", 2),
    ]


def test_deduplicates_after_null_url_filter_and_before_size_filter(spark):
    cleaned_df = clean_snapshots(
        spark,
        make_snapshot(1, 1, size=-5),
        make_snapshot(2, 2, size=None),
        make_snapshot(3, 3, html_url=None),
        make_snapshot(4, 4, size=0),
        *(make_snapshot(10 + repo_id, repo_id, size=7) for repo_id in (1, 2, 3, 4)),
    )
    assert collect_sorted_rows(cleaned_df, "id", "size") == [(3, 7), (4, 0)]


def test_label_renders_nulls_as_none_and_does_not_escape(spark):
    records_df = make_df(
        spark, [make_snapshot(1, None, name="it's {%s}", forks=None)], SNAPSHOT_SCHEMA
    )
    assert with_label(records_df).first().label == (
        "Repository(owner='acme', name='it's {%s}', id='None', created_at='2020-01-31T23:59:59Z', "
        "updated_at='2023-01-01T00:00:00Z', size=1, pushed_at='2022-06-01T12:00:00Z', "
        "html_url='https://code.example/acme/repo-None', stargazers_count=10, language='Gorm', "
        "forks=None, open_issues=3, watchers=10)"
    )


def test_json_export_writes_all_fields_in_order(spark, tmp_path):
    name = 'a"\r\n\N{LINE SEPARATOR}🧩'
    records = [
        make_snapshot(1, 2**40, name=name, language="", forks=None, html_url=None)
    ]
    exported_df = export_records(
        make_df(spark, records, SNAPSHOT_SCHEMA), str(tmp_path / "out")
    )

    (line,) = b"".join(map(Path.read_bytes, tmp_path.glob("out/*.json"))).splitlines()
    exported = json.loads(line)
    assert tuple(exported) == EXPORT_FIELDS
    assert (exported["id"], exported["name"], exported["language"]) == (
        str(2**40),
        name,
        "",
    )
    assert (exported["forks"], exported["owner"], exported["size"]) == (None, None, 1)
    assert collect_sorted_rows(exported_df) == [tuple(exported.values())]

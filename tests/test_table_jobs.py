"""Load, maintenance, export and report jobs: idempotency, partial failures and output files."""

import json
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from repotally import folders
from repotally.jobs import loads, upkeep
from repotally.jobs.incremental_reports import IncrementalReports
from repotally.jobs.quarantine import quarantine, rejected_records
from repotally.jobs.reports import REPORTS, refresh_reports
from repotally.jobs.widen import add_detail_columns
from repotally.operators.cleaning import clean_records
from repotally.schemas import (
    MESSAGE_SCHEMA,
    ORG_LINE_SCHEMA,
    REPOSITORY_COLUMNS,
    REPOSITORY_SCHEMA,
    SNAPSHOT_SCHEMA,
)
from repotally.sinks.exports import export_by_year
from repotally.sinks.tables import (
    ConcurrentWriteError,
    TableMismatchError,
    append_by_name,
    rewrite_table,
    get_table_location,
)
from repotally.sources import datasets
from repotally.sources.messages import read_payload_files
from tests.support import (
    at,
    make_df,
    make_message,
    make_record,
    collect_sorted_rows,
    make_snapshot,
    make_stored_row,
)


def repositories(spark, *rows):
    return make_df(spark, rows, REPOSITORY_SCHEMA)


@pytest.fixture
def table(spark, workspace):
    table_name = workspace.table("repositories")
    append_by_name(
        repositories(
            spark,
            make_stored_row(1),
            make_stored_row(1),
            make_stored_row(2, "Bolt", forks=None),
        ),
        table_name,
    )
    return table_name


def test_backfill_reads_whole_files_and_is_idempotent(spark, table, tmp_path):
    (tmp_path / "1.json").write_text('[{"id": 4, "html_url": "cut off')
    (tmp_path / "2.json").write_text(
        json.dumps([make_record(1), make_record(3, forks=5)], indent=2)
    )
    (tmp_path / "10.json").write_text(
        json.dumps([make_record(3, forks=6), make_record(2)])
    )
    backlog_df = read_payload_files(spark, str(tmp_path))

    assert collect_sorted_rows(loads.backfill(backlog_df, table), "id", "forks") == [
        (2, 2),
        (3, 5),
    ]
    assert loads.backfill(backlog_df, table).isEmpty()
    assert spark.table(table).count() == 5


def test_append_missing_creates_table_and_is_idempotent(spark, workspace):
    table = workspace.table("new")
    snapshots = [
        make_snapshot(1, 1, size=-1),
        make_snapshot(2, 1),
        make_snapshot(3, 1, org="bolt"),
    ]
    archive_df = make_df(spark, snapshots, SNAPSHOT_SCHEMA)

    assert collect_sorted_rows(
        loads.append_missing_from_archive(archive_df, table), "snapshot_id"
    ) == [(2,), (3,)]
    assert loads.append_missing_from_archive(archive_df, table).isEmpty()
    assert tuple(spark.table(table).columns) == REPOSITORY_COLUMNS
    assert collect_sorted_rows(spark.table(table), "id", "owner") == [
        (1, "acme"),
        (1, "bolt"),
    ]


def test_upsert_replaces_all_rows_for_id_and_is_idempotent(spark, table):
    snapshots = [
        make_snapshot(1, 1, at(days=2), "moved"),
        make_snapshot(2, 1, at(days=1)),
        make_snapshot(3, 3),
    ]
    for _ in range(2):
        loads.upsert_latest(make_df(spark, snapshots, SNAPSHOT_SCHEMA), table)
        assert tuple(spark.table(table).columns) == REPOSITORY_COLUMNS
        id_owner_pairs = collect_sorted_rows(spark.table(table), "id", "owner")
        assert id_owner_pairs == [(1, "moved"), (2, "Bolt"), (3, "acme")]


def test_compaction_writes_single_file_and_allows_appends(spark, table):
    append_by_name(
        repositories(
            spark, make_stored_row(2, "Bolt"), make_stored_row(1, updatedAt=None)
        ),
        table,
    )
    assert len(spark.table(table).inputFiles()) > 1

    compacted_rows = collect_sorted_rows(
        upkeep.compact(spark, table), "id", "updatedAt", "forks", "copies"
    )
    assert compacted_rows == [
        (1, "2023-01-01T00:00:00Z", 2, 3),
        (2, "2023-01-01T00:00:00Z", 2, 2),
    ]
    assert len(spark.table(table).inputFiles()) == 1
    append_by_name(repositories(spark, make_stored_row(3)), table)
    assert collect_sorted_rows(upkeep.compact(spark, table), "copies") == [(1,)] * 3


def test_compacted_table_can_be_rebuilt(spark, table):
    upkeep.compact(spark, table)
    loads.rebuild_from_archive(
        make_df(spark, [make_snapshot(1, 9)], SNAPSHOT_SCHEMA), table
    )
    assert collect_sorted_rows(spark.table(table), "id") == [(9,)]


def list_workspace_paths(workspace):
    return set(Path(urlsplit(workspace.root).path).rglob("*"))


@pytest.mark.parametrize("is_external", [False, True])
def test_failed_rewrite_preserves_table_and_leaves_no_orphan_files(
    spark, workspace, is_external
):
    table = workspace.table("rewritten")
    write_options = {"path": workspace.path("own")} if is_external else {}
    repositories(spark, make_stored_row(1), make_stored_row(2)).write.saveAsTable(
        table, **write_options
    )
    rows_before = collect_sorted_rows(spark.table(table))
    paths_before = list_workspace_paths(workspace)
    failing_expr = when(col("id") == 2, raise_error("out of luck")).otherwise(
        col("name")
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="out of luck"):
        rewrite_table(
            spark.table(table).coalesce(1).withColumn("name", failing_expr), table
        )
    assert (
        collect_sorted_rows(spark.table(table)),
        list_workspace_paths(workspace),
    ) == (rows_before, paths_before)

    assert (
        collect_sorted_rows(rewrite_table(spark.table(table).filter("id = 1"), table))
        == rows_before[:1]
    )
    assert (paths_before <= list_workspace_paths(workspace)) == is_external


def test_purge_deletes_rows_from_disk_and_table_can_be_recreated(
    spark, workspace, table
):
    upkeep.purge_unlisted(make_df(spark, [(1, "bolt")], ORG_LINE_SCHEMA), table)
    on_disk_df = spark.read.parquet(workspace.root, recursiveFileLookup=True)
    assert collect_sorted_rows(on_disk_df, "owner") == [("Bolt",)]

    spark.sql(f"DROP TABLE {table}")
    assert [path for path in list_workspace_paths(workspace) if path.is_file()] == []
    append_by_name(repositories(spark, make_stored_row(9)), table)
    assert collect_sorted_rows(spark.table(table), "id") == [(9,)]


def test_append_logs_existing_table_schema(spark, table, caplog):
    with caplog.at_level("INFO", "repotally"):
        append_by_name(repositories(spark, make_stored_row(9)), table)
    assert f"{table} with schema {REPOSITORY_SCHEMA.simpleString()}" in caplog.text


def test_loads_keep_key_filter_up_to_date(spark, workspace, table):
    def append_missing(*ids):
        archive_df = make_df(
            spark, [make_snapshot(repo_id, repo_id) for repo_id in ids], SNAPSHOT_SCHEMA
        )
        return collect_sorted_rows(
            loads.append_missing_from_archive(
                archive_df, table, workspace.table("keys")
            ),
            "id",
        )

    assert append_missing(1, 5) == [(5,)]
    assert append_missing(6) == [(6,)]
    assert append_missing(1, 5, 6) == []


def test_add_detail_columns_uses_latest_record_and_nulls_mistyped_values(spark, table):
    valid = {"description": " a:", "fork": False, "license": {"name": "Open"}}
    valid["topics"] = ["x", 1.5, None, ' "y', ["z"], "x"]
    mistyped = {
        "description": 7,
        "fork": "true",
        "license": '{"name":"Open"}',
        "topics": '["x"]',
    }
    messages = [
        make_message(
            1,
            [
                make_record(1, **mistyped),
                make_record(1, **valid),
                make_record(2, **mistyped),
            ],
            at(days=1),
        ),
        make_message(2, [make_record(1), make_record(2, **valid)]),
    ]
    for _ in range(2):
        enriched_df = add_detail_columns(
            make_df(spark, messages, MESSAGE_SCHEMA), table
        )
        assert tuple(enriched_df.columns[:-4]) == REPOSITORY_COLUMNS
        assert collect_sorted_rows(enriched_df, "id", *enriched_df.columns[-4:]) == [
            *[(1, " a:", False, "Open", ["x", ' "y', "x"])] * 2,
            (2, None, None, None, None),
        ]


def test_rewrite_aborts_on_concurrent_append(spark, table):
    stale_df = spark.table(table).distinct()
    append_by_name(repositories(spark.newSession(), make_stored_row(3)), table)
    with pytest.raises(ConcurrentWriteError):
        rewrite_table(stale_df, table)
    assert collect_sorted_rows(spark.table(table), "id") == [(1,), (1,), (2,), (3,)]


def test_compaction_rejects_partitioned_table(spark, workspace):
    table = workspace.table("partitioned")
    repositories(spark, make_stored_row(1)).write.partitionBy("owner").saveAsTable(
        table
    )
    with pytest.raises(TableMismatchError):
        upkeep.compact(spark, table)


def test_append_rejects_column_type_mismatch(spark, table):
    with pytest.raises(TableMismatchError, match="id:string"):
        append_by_name(
            repositories(spark, make_stored_row(9)).withColumn("id", lit("9")), table
        )


def test_purge_counts_deleted_rows_and_skips_empty_org_list(spark, table):
    def purge(*org_lines):
        return upkeep.purge_unlisted(
            make_df(spark, list(enumerate(org_lines)), ORG_LINE_SCHEMA), table
        )

    append_by_name(repositories(spark, make_stored_row(3, "unknown")), table)
    assert purge("", " \t") == 0
    assert purge("BOLT", " bolt ") == 2
    location = get_table_location(spark, table)
    assert purge("bolt") == 0
    assert get_table_location(spark, table) == location
    assert collect_sorted_rows(spark.table(table), "owner") == [("Bolt",), ("unknown",)]


def test_export_partitions_by_year_and_overwrites_on_rerun(spark, workspace):
    table = workspace.table("typed")
    export_by_year(
        repositories(spark, make_stored_row(1, createdAt="2011-01-01T00:00:00Z")), table
    )
    exported_df = export_by_year(
        repositories(spark, make_stored_row(2), make_stored_row(3, createdAt="2020")),
        table,
    )

    assert collect_sorted_rows(exported_df, "id", "created_year", "bad_times") == [
        (2, 2020, 0),
        (3, None, 1),
    ]
    entry_names = folders.list_entries(spark, get_table_location(spark, table))
    assert {name for name in entry_names if "=" in name} == {
        "created_year=2020",
        "created_year=__HIVE_DEFAULT_PARTITION__",
    }


def test_quarantined_and_clean_counts_reconcile_with_archive(
    spark, workspace, awkward_dir
):
    archive_df = datasets.snapshots(spark, awkward_dir)
    table = workspace.table("rejected")
    counts_by_reason = quarantine(rejected_records(archive_df), table)

    assert set(counts_by_reason) == {
        "null_id",
        "null_url",
        "repeat_id",
        "null_size",
        "negative_size",
    }
    clean_count = clean_records(archive_df, ["snapshot_id"]).count()
    assert sum(counts_by_reason.values()) + clean_count == archive_df.distinct().count()
    assert set(archive_df.columns) < set(spark.table(table).columns)


def test_refresh_overwrites_report_tables_and_preserves_source(
    spark, workspace, table, capsys
):
    spark.range(3).write.saveAsTable(workspace.table("lang_repo_count"))
    source_rows = collect_sorted_rows(spark.table(table))
    refresh_reports(spark, workspace.database, "repositories")

    def read_report(name):
        report_df = spark.table(workspace.table(name))
        return report_df.columns, collect_sorted_rows(report_df)

    assert read_report("lang_repo_count") == (["language", "count"], [("Gorm", 3)])
    assert read_report("org_avg_stats") == (
        ["owner", "avgStars", "avgForks"],
        [("Bolt", 10.0, None), ("acme", 10.0, 2.0)],
    )
    assert collect_sorted_rows(spark.table(table)) == source_rows
    stdout = capsys.readouterr().out
    assert all(report.table in stdout for report in REPORTS)


def test_incremental_reports_match_full_recompute_despite_replayed_increments(
    spark, workspace, awkward_dir
):
    repos_df = datasets.stored_repos(spark, awkward_dir)
    incremental_reports = IncrementalReports(spark, workspace.database)
    incremental_reports.rebuild(repos_df.filter("id < 7"))

    assert incremental_reports.merge(repos_df.filter("id = 7"), "first")
    assert incremental_reports.merge(repos_df.filter("id > 7"), "second")
    assert not IncrementalReports(spark, workspace.database).merge(
        repos_df.filter("id = 7"), "first"
    )
    for report in REPORTS:
        assert collect_sorted_rows(
            spark.table(workspace.table(report.table))
        ) == collect_sorted_rows(report.over(repos_df))


def test_rebuild_resets_incremental_report_state(spark, workspace):
    incremental_reports = IncrementalReports(spark, workspace.database)
    for _ in range(2):
        incremental_reports.rebuild(repositories(spark, make_stored_row(1)))
        assert incremental_reports.merge(
            repositories(spark, make_stored_row(2)), "only"
        )
        assert collect_sorted_rows(spark.table(workspace.table("lang_repo_count"))) == [
            ("Gorm", 2)
        ]


def test_incremental_merge_rewrites_only_affected_buckets(spark, workspace, table):
    repos_df = repositories(
        spark, *(make_stored_row(n, f"owner-{n}") for n in range(200))
    )
    incremental_reports = IncrementalReports(spark, workspace.database)
    incremental_reports.rebuild(repos_df, repos_per_bucket=20)
    files_before = set(spark.table(workspace.table("report_totals")).inputFiles())

    incremental_reports.merge(
        repositories(spark, make_stored_row(200, "owner-7", stargazersCount=20)), "one"
    )
    assert len(files_before) == 11
    assert (
        len(
            files_before
            - set(spark.table(workspace.table("report_totals")).inputFiles())
        )
        == 2
    )
    assert collect_sorted_rows(
        incremental_reports.owner_averages().filter("repos > 1")
    ) == [("owner-7", 2, 15.0, 2.0)]


def test_full_refresh_and_incremental_reports_can_alternate(spark, workspace, table):
    for _ in range(2):
        IncrementalReports(spark, workspace.database).rebuild(
            repositories(spark, make_stored_row(1))
        )
        assert collect_sorted_rows(spark.table(workspace.table("lang_repo_count"))) == [
            ("Gorm", 1)
        ]
        refresh_reports(spark, workspace.database, "repositories", preview=False)
        assert collect_sorted_rows(spark.table(workspace.table("lang_repo_count"))) == [
            ("Gorm", 3)
        ]

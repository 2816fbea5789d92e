"""Tests for the CLI, using the shared test Spark session."""

import json
import subprocess
import sys
from pathlib import Path

import pytest

from repotally import folders
from repotally.cli import build_parser, run_command
from repotally.cli.commands import COMMANDS
from repotally.plans.catalogue import get_all_queries
from repotally.schemas import REPOSITORY_SCHEMA, RESPONSE_SCHEMA, SNAPSHOT_SCHEMA
from repotally.workspace import get_shared_folder
from tests.support import (
    at,
    append_parquet_file,
    make_message,
    make_record,
    make_response,
    collect_sorted_rows,
    make_snapshot,
    make_stored_row,
)


@pytest.fixture
def run(spark, workspace):
    def run_cli(line):
        arguments = ["--database", workspace.database, *line.split()]
        return run_command(spark, build_parser().parse_args(arguments))

    return run_cli


@pytest.fixture
def content(spark, workspace):
    def read_table_rows(table, *columns):
        spark.catalog.refreshTable(workspace.table(table))
        return collect_sorted_rows(spark.table(workspace.table(table)), *columns)

    return read_table_rows


@pytest.fixture
def inputs(tmp_path):
    (tmp_path / "orgs.txt").write_text("bolt\nacme\nnobody\nbolt\n")
    responses = [
        make_response(1, "acme", body=json.dumps([make_record(1), make_record(2)])),
        make_response(
            2, "bolt", body=json.dumps([make_record(2, "bolt", stargazers_count=7)])
        ),
    ]
    append_parquet_file(tmp_path / "responses", responses, RESPONSE_SCHEMA)
    return f"--list {tmp_path}/orgs.txt --responses {tmp_path}/responses --folder {tmp_path}/topic"


@pytest.fixture
def home(tmp_path):
    """Return a directory with small ``topic``, ``responses`` and ``archive`` datasets."""
    append_parquet_file(tmp_path / "topic", [make_message(1, [])])
    append_parquet_file(tmp_path / "responses", [make_response(1)], RESPONSE_SCHEMA)
    snapshots = [
        make_snapshot(1, 1),
        make_snapshot(2, 1, at(days=1), stargazers_count=500),
    ]
    append_parquet_file(tmp_path / "archive", snapshots, SNAPSHOT_SCHEMA)
    return tmp_path


def test_run_all_is_idempotent(run, content, inputs):
    for _ in range(2):
        assert run(f"run-all {inputs} --quiet") == 0
        assert content("repo_yearly_summary", "year", "owner", "totalStars") == [
            ("2020", "acme", 10),
            ("2020", "bolt", 7),
        ]


def test_stages_run_individually(run, content, inputs, tmp_path):
    topic_option = f"--folder {tmp_path}/topic"
    assert run(f"publish {inputs}") == 0
    assert (
        run(
            f"ingest {topic_option} --checkpoint {tmp_path}/progress --metrics-table metrics"
        )
        == 0
    )
    assert run(f"backfill {topic_option} --table backfilled") == 0
    assert run("reports") == 0
    assert (
        run(f"watch-languages {topic_option} --into live --checkpoint {tmp_path}/live")
        == 0
    )

    assert content("skipped_orgs", "org") == [("nobody",)]
    assert content("metrics", "messages", "inserted") == [(3, 2)]
    assert content("backfilled") == content("repositories")
    assert (
        content("lang_repo_count")
        == content("live", "language", "count")
        == [("Gorm", 2)]
    )


def test_ingest_and_reports_share_warehouse_across_processes(spark, tmp_path):
    append_parquet_file(
        tmp_path / "topic",
        [make_message(1, [make_record(1), make_record(2, "bolt", language=None)])],
    )
    warehouse_options = f"--warehouse {tmp_path}/warehouse --quiet"
    lines = [
        f"ingest --folder {tmp_path}/topic {warehouse_options}",
        f"reports {warehouse_options}",
    ]
    session_options = f"--master local[2] --conf spark.sql.warehouse.dir={tmp_path}/unused --database code"
    for line in lines:
        command = [
            sys.executable,
            "-m",
            "repotally",
            *f"{session_options} {line}".split(),
        ]
        subprocess.run(command, cwd=Path(__file__).parents[1], check=True, timeout=600)

    # This third process resolves all seven tables by name; rerunning both jobs is idempotent.
    for line in lines:
        assert (
            run_command(
                spark, build_parser().parse_args(f"--database code {line}".split())
            )
            == 0
        )
        assert len(spark.catalog.listTables("code")) == 7
        assert collect_sorted_rows(spark.table("code.lang_repo_count")) == [
            ("Gorm", 1),
            ("unknown", 1),
        ]
        assert spark.table("code.repositories").count() == 2


def test_truncated_messages_are_recovered_for_backfill_and_schema_evolution(
    run, content, tmp_path
):
    # The payload is intentionally truncated.
    append_parquet_file(
        tmp_path / "topic",
        [make_message(1, json.dumps([make_record(1, fork=True), make_record(2)])[:-5])],
    )
    assert run(f"salvage-cut --folder {tmp_path}/topic --output {tmp_path}/mended") == 0
    assert run(f"backfill --folder {tmp_path}/mended --key-filter keys") == 0
    assert run(f"widen --folder {tmp_path}/mended") == 0
    assert content("repositories", "id", "isFork") == [(1, True)]


def test_refetch_writes_queue_table(run, content, inputs):
    assert run(f"refetch {inputs.partition('--folder')[0]} --into queue") == 0
    assert content("queue", "org", "problem") == [("nobody", "missing")]


def test_load_and_maintenance_commands(run, content, tmp_path):
    snapshots = [
        make_snapshot(1, 1),
        make_snapshot(2, 1, at(days=1), "bolt"),
        make_snapshot(3, 2),
    ]
    append_parquet_file(tmp_path / "archive", snapshots, SNAPSHOT_SCHEMA)
    append_parquet_file(tmp_path / "increment", [make_stored_row(3)], REPOSITORY_SCHEMA)
    (tmp_path / "orgs.txt").write_text("bolt\n")

    for line, expected_count in [
        (f"rebuild --archive {tmp_path}/archive", 2),
        (f"top-up --archive {tmp_path}/archive", 3),
        ("compact", 3),
        (f"upsert --archive {tmp_path}/archive", 2),
        (f"purge --list {tmp_path}/orgs.txt", 1),
        ("export --into typed", 1),
        ("merge-reports", 1),
        (f"merge-reports --increment {tmp_path}/increment", 1),
    ]:
        assert run(line) == 0
        assert len(content("repositories")) == expected_count, line
    assert content("typed", "id", "created_year") == [(1, 2020)]
    assert content("lang_repo_count") == [("Gorm", 2)]


def test_query_writes_result_to_output_folder(spark, run, sample_dir, tmp_path):
    assert (
        run(f"query stored_table_audit --data {sample_dir} --output {tmp_path}/out")
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 7


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("ingest --kafka broker.example:9092", "--topic"),
        ("reports --table absent", "cannot be found"),
        ("watch-volume --into hours --checkpoint unused", "--folder"),
    ],
)
def test_invalid_inputs_log_error_and_exit_nonzero(run, caplog, line, complaint):
    assert run(line) == 1
    assert complaint in caplog.text


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("watch-surges --into alerts --checkpoint unused", "--archive"),
        ("--conf spark.ui.enabled reports", "KEY=VALUE"),
    ],
)
def test_invalid_options_are_rejected_before_spark_starts(capsys, line, complaint):
    with pytest.raises(SystemExit):
        build_parser().parse_args(line.split())
    assert complaint in capsys.readouterr().err.splitlines()[-1]


@pytest.mark.parametrize(
    ("line", "rows"),
    [
        ("watch-volume --folder {home}/topic", 1),
        ("watch-errors --responses {home}/responses", 4),
        ("watch-sessions --responses {home}/responses", 1),
        ("watch-deliveries --responses {home}/responses --folder {home}/topic", 1),
        ("watch-latest --archive {home}/archive", 1),
        ("watch-weekly --archive {home}/archive", 1),
        ("watch-surges --archive {home}/archive", 1),
    ],
)
def test_monitors_populate_output_tables(run, content, home, line, rows):
    assert (
        run(f"{line.format(home=home)} --into result --checkpoint {home}/progress") == 0
    )
    assert len(content("result")) == rows


def test_quarantine_and_json_export_commands(spark, run, content, home):
    assert run(f"quarantine-messages --folder {home}/topic --into messages") == 0
    assert run(f"quarantine-records --archive {home}/archive --into records") == 0
    assert run(f"export-json --archive {home}/archive --output {home}/json") == 0

    assert content("messages", "msg_seq", "reason") == [(1, "empty_list")]
    assert content("records", "snapshot_id", "reason") == [(2, "repeat_id")]
    assert collect_sorted_rows(spark.read.json(f"{home}/json"), "id") == [
        ("1",),
        ("1",),
    ]


def test_command_cleans_up_only_its_own_temp_files(spark, run, content, home):
    assert run(f"rebuild --archive {home}/archive") == 0
    entries_before = sorted(folders.list_entries(spark, get_shared_folder(spark)))
    assert run(f"upsert --archive {home}/archive") == 0
    assert (
        sorted(folders.list_entries(spark, get_shared_folder(spark))) == entries_before
    )
    assert content("repositories", "stargazersCount") == [(500,)]


def test_every_query_and_command_is_documented(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["query", "--help"])
    help_text = capsys.readouterr().out
    root = Path(__file__).parents[1]
    guide = (root / "docs" / "queries.md").read_text()
    readme = (root / "README.md").read_text()

    assert [name for name in get_all_queries() if name not in help_text] == []
    assert [name for name in get_all_queries() if f"`{name}`" not in guide] == []
    assert [
        command.name for command in COMMANDS if f"`{command.name}" not in readme
    ] == []

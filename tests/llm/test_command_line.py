"""Tests for the corpus operator CLI, run in the shared test SparkSession."""

from repotally import folders
from repotally.llm.__main__ import build_parser, run
from repotally.llm.staging import JOB_SETTINGS
from repotally.workspace import get_shared_folder
from tests.llm.corpus import read_sample_rows


def test_query_writes_output_without_leaking_temp_files_or_config(
    spark, sample_dir, tmp_path
):
    def snapshot_state():
        temp_entries = set(folders.list_entries(spark, get_shared_folder(spark)))
        return temp_entries, [spark.conf.get(key) for key in JOB_SETTINGS]

    initial_state = snapshot_state()
    argv = ["archive_pages", "--data", sample_dir, "--output", f"{tmp_path}/records"]
    run(spark, build_parser().parse_args(argv))
    pages = read_sample_rows(sample_dir, "pages", "page_id")
    assert spark.read.parquet(f"{tmp_path}/records").count() == len(pages)
    assert snapshot_state() == initial_state

"""Tests for physical plan and scratch storage properties that matter on a cluster."""

import re
from contextlib import ExitStack
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from repotally import folders
from repotally.jobs.reports import MAX_STARS_PER_LANG
from repotally.operators import joins
from repotally.operators.cleaning import clean_records
from repotally.operators.records import parse_messages
from repotally.operators.sightings import pair_consecutive_snapshots
from repotally.plans import changes, publishing, rankings, records
from repotally.session import session_setting
from repotally.sources import datasets
from repotally.sources.splits import repartition_small_scan
from repotally.workspace import (
    cached,
    materialise,
    materialise_with_metrics,
    get_shared_folder,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_report_prunes_unused_columns(spark, sample_dir, plan_of):
    plan = plan_of(MAX_STARS_PER_LANG.over(datasets.stored_repos(spark, sample_dir)))
    assert "ReadSchema: struct<stargazerscount:int,language:string>" in plan
    assert "partial_max" in plan


def test_filters_are_pushed_down_to_scan(spark, sample_dir, plan_of):
    assert "GreaterThanOrEqual(size,0)" in plan_of(
        records.nonneg_filter(spark, sample_dir)
    )


def test_cleaning_parses_and_shuffles_once_without_python_udfs(
    spark, sample_dir, plan_of
):
    parsed_df = parse_messages(datasets.messages(spark, sample_dir))
    plan = plan_of(clean_records(parsed_df, ["msg_seq", "position"]))
    assert sum("from_json" in operator for operator in plan.split("\n\n")) == 1
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1
    assert "Python" not in plan


@pytest.mark.parametrize(
    "query",
    [
        rankings.top_repos_per_language,
        changes.weekly_trending_repos,
        changes.owner_dormancy,
        publishing.org_fetch_status,
        records.dedup_by_id,
        records.row_label,
    ],
)
def test_every_ranking_applies_window_group_limit_before_shuffle(
    spark, sample_dir, plan_of, query
):
    plan = plan_of(query(spark, sample_dir))
    partial_limits = re.findall(r"row_number\(\), \d+, Partial", plan)
    assert len(partial_limits) == plan.count("row_number() windowspecdefinition") > 0


def test_cleaning_applies_window_group_limit_before_shuffle_despite_later_filter(
    spark, sample_dir, plan_of
):
    plan = plan_of(
        clean_records(datasets.snapshots(spark, sample_dir), ["snapshot_id"])
    )
    assert "row_number(), 1, Partial" in plan


def test_snapshot_pairing_shuffles_once_unless_keys_are_skewed(spark, plan_of):
    def get_plan(id_expr):
        snapshots_df = spark.range(150_000).selectExpr(
            f"{id_expr} AS snapshot_id",
            f"{id_expr} % 5000 AS id",
            f"timestamp({id_expr}) AS seen_at",
        )
        return plan_of(pair_consecutive_snapshots(snapshots_df))

    assert len(re.findall(r"\(\d+\) Exchange", get_plan("id"))) == 1
    assert "row_number(), 1, Partial" in get_plan("if(id % 3 = 0, 0, id)")


def test_join_with_aggregate_splits_skewed_partition(spark, plan_of):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    df = spark.range(100_000).selectExpr(
        "xxhash64(id) AS amount", "if(id % 4 > 0, 0, id) AS key"
    )
    with ExitStack() as stack:
        for setting in settings.items():
            stack.enter_context(session_setting(spark, *setting))
        joined_df = joins.skew_safe_join(df, df.groupBy("key").count(), ["key"])
        assert joined_df.toArrow().num_rows == 100_000
    assert "skew=true" in plan_of(joined_df)


def test_batch_keys_are_broadcast_only_up_to_threshold(spark, plan_of):
    table_df = spark.range(100)
    batch_df = spark.range(95, 105)
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        for batch_size, is_broadcast in [
            (10, True),
            (joins.MAX_BROADCAST_KEYS + 1, False),
        ]:
            filtered_df = joins.filter_by_batch_keys(
                table_df, batch_df, ["id"], batch_size
            )
            assert ("BroadcastExchange" in plan_of(filtered_df)) == is_broadcast
            assert filtered_df.count() == 5


def test_intermediate_results_are_written_to_shared_folder(spark):
    folder = spark.conf.get("spark.checkpoint.dir", None) or get_shared_folder(spark)
    files = materialise(spark.range(3)).inputFiles()
    assert files and all(urlsplit(folder).path in name for name in files)


def test_cluster_without_shared_folder_raises_error():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_metrics_are_collected_during_write(spark):
    df, metrics = materialise_with_metrics(spark.range(4), total=F.sum("id"))
    assert metrics == {"rows": 4, "total": 6}
    assert folders.exists(spark, df.inputFiles()[0])


def test_cached_dataframe_is_unpersisted_on_failure(spark):
    with pytest.raises(ZeroDivisionError), cached(spark.range(4)) as df:
        assert df.storageLevel.useDisk
        raise ZeroDivisionError
    assert not df.storageLevel.useDisk


def test_repartitions_only_inputs_with_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=parallelism)
    assert repartition_small_scan(partitioned_df) is partitioned_df
    assert (
        repartition_small_scan(spark.range(100, numPartitions=1)).rdd.getNumPartitions()
        == parallelism
    )

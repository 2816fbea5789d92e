"""Tests for partition-scoped merges: selective overwrites and failure recovery."""

import pytest
from pyspark.sql.functions import col, input_file_name, lit
from pyspark.sql.types import StructType

from repotally.sinks.merges import MergedTable, build_partition_predicate
from tests.support import make_df, collect_sorted_rows

SCHEMA = "amount int, part int"


@pytest.fixture
def table(spark, workspace):
    table = MergedTable(
        spark, workspace.table("amounts"), StructType.fromDDL(SCHEMA), "part"
    )
    table.merge(
        "start", lambda stored: make_df(spark, [(10, 1), (20, 2), (30, 3)], SCHEMA)
    )
    return table


def doubled(stored):
    return stored.withColumn("amount", col("amount") * 2)


def test_merge_moves_rows_without_rewriting_other_partitions(table):
    files_before = collect_sorted_rows(table.read("part = 3"), input_file_name())
    table.merge(
        "move",
        lambda stored: stored.withColumn("part", lit(2)),
        build_partition_predicate("part", [1, 2]),
    )
    assert collect_sorted_rows(table.read()) == [(10, 2), (20, 2), (30, 3)]
    assert (
        collect_sorted_rows(table.read("part = 3"), input_file_name()) == files_before
    )


def test_retry_completes_interrupted_merge_idempotently(spark, table, monkeypatch):
    def drop_partition_and_fail(self, scope):
        spark.sql(f"ALTER TABLE {table.name} DROP PARTITION (part = 1)")
        raise RuntimeError("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="on purpose"
    ):
        patch.setattr(MergedTable, "_copy", drop_partition_and_fail)
        table.merge("it's double", doubled, build_partition_predicate("part", [1, 2]))
    for _ in range(2):
        table.merge("it's double", doubled, build_partition_predicate("part", [1, 2]))
        assert collect_sorted_rows(table.read()) == [(20, 1), (30, 3), (40, 2)]

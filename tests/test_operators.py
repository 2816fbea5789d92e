"""Tests comparing the generic operators with brute-force results, with large-input plans enabled."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise, product

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    lead,
    spark_partition_id,
    struct,
    zeroifnull,
)

from repotally.operators import components, neighbours, ordered, set_overlap
from repotally.operators.key_filter import probe_key_filter, store_key_filter
from repotally.operators.ordered import KeyOrder, running_max, running_min, running_sum
from repotally.operators.pagerank import pagerank, propagate_scores, partition_edges
from repotally.session import session_setting
from tests.support import make_df, collect_sorted_rows


def test_scan_distributes_hot_key_across_tasks_and_matches_plain_window(spark):
    df = spark.range(150_000).selectExpr(
        "if(id % 3 = 0, NULL, id % 5000) AS key",
        "id * id AS place",
        "nullif(pmod(xxhash64(id), 1000), 7) AS amount",
    )
    order = KeyOrder.probe(df, ["key"], ["place"])
    result_df = order.scan(
        df,
        before={"total": running_sum("amount"), "most": running_max("amount")},
        after={"least": running_min("amount"), "next": order.next_row()},
    )

    def build_preceding_window(direction):
        window = Window.partitionBy("key").orderBy(direction("place"))
        return window.rowsBetween(Window.unboundedPreceding, -1)

    expected_df = df.select(
        "*",
        zeroifnull(F.sum("amount").over(build_preceding_window(asc))),
        F.max("amount").over(build_preceding_window(asc)),
        F.min("amount").over(build_preceding_window(desc)),
        lead(struct("place")).over(Window.partitionBy("key").orderBy("place")),
    )
    assert result_df.count() == 150_000
    assert result_df.exceptAll(expected_df).isEmpty()
    assert len({key_hash for key_hash, _ in order.cuts}) == 1
    assert len(order.cuts) >= ordered.HOT_KEY_CUTS

    with session_setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        rows_with_task = result_df.withColumn("task", spark_partition_id()).collect()
    assert max(Counter(row.task for row in rows_with_task).values()) < 150_000 / 4


def test_preserves_order_for_multiple_hot_keys_with_extreme_positions(
    spark, monkeypatch
):
    monkeypatch.setattr(ordered, "ROWS_PER_CUT", 10)
    monkeypatch.setattr(ordered, "HOT_KEY_ROWS", 0)
    positions = [
        *range(-(2**63), -(2**63) + 100),
        *range(-50, 50),
        *range(2**63 - 100, 2**63),
    ]
    df = make_df(spark, list(product("abc", positions)), "key string, place long")
    order = KeyOrder.probe(df, ["key"], ["place"])

    assert len({key_hash for key_hash, _ in order.cuts}) == 3
    assert collect_sorted_rows(
        order.with_previous(df), "key", "place", "previous.place"
    ) == [
        (key, position, previous)
        for key in "abc"
        for previous, position in pairwise([None, *positions])
    ]


def test_unskewed_keys_are_not_split(spark):
    df = spark.range(150_000).selectExpr("id % 5000 AS key", "id AS place")
    assert KeyOrder.probe(df, ["key"], ["place"]).cuts == ()


def test_connected_components_handle_long_chains_and_hubs(spark):
    chain = random.Random(0).sample(range(1000), 1000)
    memberships = [
        (member, link + offset)
        for link, member in enumerate(chain)
        for offset in (0, 1)
    ]
    memberships += [(member, -1) for member in range(2000, 2500)] * 2
    memberships += [(3000, None), (3001, None), (3001, -2)]

    components_df = components.group_linked_members(
        make_df(spark, memberships, "member long, link long")
    )
    assert collect_sorted_rows(components_df) == [
        *((member, 0, 1000, 1001) for member in range(1000)),
        *((member, 2000, 500, 1) for member in range(2000, 2500)),
        (3000, 3000, 1, 0),
        (3001, 3001, 1, 1),
    ]


def test_pagerank_matches_dense_power_iteration(spark):
    rng = np.random.default_rng(0)
    weights = rng.integers(1, 4, (30, 30)) * (rng.random((30, 30)) < 0.05)
    out_weights = weights.sum(axis=1, keepdims=True)
    transition = np.where(out_weights > 0, weights / np.maximum(out_weights, 1), 1 / 30)
    expected = np.full(30, 1 / 30)
    for _ in range(7):
        expected = 0.15 / 30 + 0.85 * expected @ transition

    edges = [(int(a), int(b), int(weights[a, b])) for a, b in np.argwhere(weights)]
    scores_df = pagerank(
        spark.range(30).toDF("node"),
        make_df(spark, edges, "source long, target long, weight long"),
        iterations=7,
    )
    assert [score for _, score in collect_sorted_rows(scores_df)] == pytest.approx(
        expected, rel=1e-12
    )


def test_pagerank_iteration_shuffles_scores_but_not_edges(spark):
    raw_edges_df = spark.range(1000).selectExpr(
        "id % 50 AS source", "id % 70 AS target", "1 AS weight"
    )
    edges_df = partition_edges(raw_edges_df).persist()
    contributions_df = spark.range(70).selectExpr(
        "id AS target", "1L AS slices", "0.01D AS received"
    )
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        edges_df.count()
        result_df = propagate_scores(edges_df, contributions_df, 0.1, 0.85)
        result_df.collect()
    plan = result_df._jdf.queryExecution().executedPlan().executedPlan().toString()
    edges_df.unpersist()
    assert (
        "Exchange"
        not in plan[plan.index("SortMergeJoin") : plan.index("InMemoryTableScan")]
    )


@pytest.mark.parametrize("items", [500, 5000])
def test_overlap_join_has_far_fewer_candidates_than_tokens_with_shared_vocabulary(
    spark, items
):
    positions_df = spark.range(items).selectExpr(
        "id AS item", "explode(sequence(1, 3 + id % 40)) place"
    )
    token_expr = "int(pow(5000, pmod(xxhash64(item, place), 1000000) / 1e6)) AS token"
    join = set_overlap.OverlapJoin(3, Fraction(1, 2))
    assert (
        join.count_meetings(positions_df.selectExpr("item", token_expr))
        < positions_df.count() / 4
    )


@pytest.mark.parametrize(
    ("min_shared", "min_overlap"), [(3, Fraction(1, 2)), (1, Fraction(2, 3))]
)
def test_overlap_join_matches_brute_force_jaccard(
    spark, monkeypatch, min_shared, min_overlap
):
    monkeypatch.setattr(set_overlap, "SETS_PER_TILE", 5)
    monkeypatch.setattr(ordered, "ROWS_PER_CUT", 20)
    monkeypatch.setattr(ordered, "HOT_KEY_ROWS", 0)
    rng = random.Random(0)
    sets = {}
    for size in [*range(1, 24), 60, 200] * 3:
        base_tokens = rng.sample(range(max(12, 2 * size)), size)
        for _ in range(8):
            sampled_tokens = rng.sample(base_tokens, rng.randint((size + 1) // 2, size))
            sets[len(sets)] = {
                *sampled_tokens,
                *rng.sample(range(5000), rng.randint(0, 2)),
            }

    expected = [
        (
            a,
            b,
            len(sets[a]),
            len(sets[b]),
            shared_count,
            shared_count / len(sets[a] | sets[b]),
        )
        for a, b in combinations(sets, 2)
        if (shared_count := len(sets[a] & sets[b])) >= min_shared
        and shared_count >= min_overlap * len(sets[a] | sets[b])
    ]
    memberships = [(item, token) for item, tokens in sets.items() for token in tokens]
    join = set_overlap.OverlapJoin(min_shared, min_overlap)
    assert len(expected) > 300
    assert (
        collect_sorted_rows(
            join.pairs(make_df(spark, memberships, "item int, token int"))
        )
        == expected
    )


def test_approximate_neighbours_stay_accurate_with_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCKS_PER_TASK", 30)
    rng = np.random.default_rng(0)
    popularity = 3 / np.arange(1, 31) / np.log(31)
    counts = np.array(
        [rng.multinomial(15, probs) for probs in rng.dirichlet(popularity, 12_000)]
    )
    counts[8_000:] = counts[-1]
    weights = [(str(a), int(b), int(counts[a, b])) for a, b in np.argwhere(counts)]

    peers_by_item = defaultdict(list)
    result_df = neighbours.nearest_by_cosine(
        make_df(spark, weights, "item string, dimension int, weight int"), peers=5
    )
    for item, _, peer, similarity in collect_sorted_rows(result_df):
        peers_by_item[int(item)].append((int(peer), similarity))
    assert all(
        len({peer for peer, _ in peers_by_item[item]} - {item}) == 5
        for item in range(12_000)
    )

    unit_vectors = counts / np.linalg.norm(counts, axis=1, keepdims=True)
    within_tolerance = []
    for item in range(1_000):
        exact_similarities = unit_vectors @ unit_vectors[item]
        peers, similarities = map(list, zip(*peers_by_item[item]))
        assert similarities == pytest.approx(exact_similarities[peers])
        within_tolerance += [
            similarity >= np.sort(exact_similarities)[-6] - 0.02
            for similarity in similarities
        ]
    assert np.mean(within_tolerance) >= 0.95


def test_full_key_filter_is_compact_with_low_false_positive_rate(spark, workspace):
    keys_df = spark.range(400_000).selectExpr("id", "concat('owner-', id % 7) AS owner")
    key_filter = store_key_filter(
        keys_df.filter("id < 200000"), keys_df.columns, workspace.table("keys")
    )
    probed_df = probe_key_filter(keys_df, keys_df.columns, key_filter)
    positive_counts = dict(
        probed_df.filter("maybe_stored").groupBy(col("id") < 200_000).count().collect()
    )

    assert positive_counts[True] == 200_000
    assert positive_counts[False] < 0.003 * 200_000
    files_df = key_filter.select(
        "_metadata.file_path", "_metadata.file_size"
    ).distinct()
    assert files_df.agg(F.sum("file_size")).first()[0] < 3 * 200_000

"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
Each node is relabelled with the node of lowest random priority that it is known to be connected to.
This removes a constant fraction of the nodes per level, so even very long chains take a logarithmic
number of levels. Edges are partitioned evenly across tasks, so high-degree nodes cause no skew.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, xxhash64

from repotally.operators.joins import skew_safe_join
from repotally.operators.kernels import local_leaders
from repotally.workspace import materialise, materialise_with_metrics

# Number of edges each task holds in memory. Larger values contract the graph further per level.
EDGES_PER_TASK = 500_000


def _find_local_representatives(
    edges: DataFrame, num_partitions: int, level: int
) -> DataFrame:
    node_type = edges.schema["a"].dataType.simpleString()
    return (
        edges.withColumns(
            {f"{side}_priority": xxhash64(lit(level), side) for side in "ab"}
        )
        .repartition(num_partitions)
        .mapInArrow(
            local_leaders, f"node {node_type}, priority bigint, leader {node_type}"
        )
        .groupBy("node")
        .agg(F.min(struct("priority", "leader"))["leader"].alias("component"))
    )


def renamed(rows: DataFrame, column: str, names: DataFrame) -> DataFrame:
    """Relabel ``column`` using the ``names`` (node, component) lookup, keeping unmatched values."""
    joined = skew_safe_join(rows, names.toDF(column, "_new_name"), [column], "left")
    return joined.withColumn(column, coalesce("_new_name", column)).drop("_new_name")


def connected_components(edges: DataFrame, edge_count: int) -> DataFrame:
    """Return ``(node, component)`` for each node in ``edge_count`` distinct ``(a, b)`` edges.

    Each component is labelled with an arbitrary one of its nodes. The algorithm is the same for
    all graph sizes: the first level uses all cores, each subsequent level uses half as many unless
    its edge count requires more, and iteration stops when no edges remain.
    """
    if not edge_count:
        return edges.selectExpr("a AS node", "a AS component").limit(0)
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    levels = []
    while edge_count:
        num_partitions = max(
            parallelism >> len(levels), math.ceil(edge_count / EDGES_PER_TASK)
        )
        levels.append(
            materialise(_find_local_representatives(edges, num_partitions, len(levels)))
        )
        contracted = renamed(renamed(edges, "a", levels[-1]), "b", levels[-1]).filter(
            "a <> b"
        )
        edges, metrics = materialise_with_metrics(
            contracted.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
        )
        edge_count = metrics["rows"]

    # Compose the mappings from the smallest level up, so only the last join spans the full graph.
    components = levels.pop()
    while levels:
        components = renamed(levels.pop(), "component", components)
    return materialise(components)


def group_linked_members(memberships: DataFrame) -> DataFrame:
    """Group members that share a link, either directly or transitively.

    Takes ``(member, link)`` rows, where a null link creates no edge. Returns one row per ``member``
    with its ``group`` (the minimum member) and the group's counts of ``members`` and distinct
    ``links``. Members of a link are connected only to its minimum member, never pairwise.
    """
    pairs = memberships.distinct()
    hubs = (
        pairs.filter("link IS NOT NULL")
        .groupBy("link")
        .agg(F.min("member").alias("hub"))
    )
    is_edge = col("member") != col("hub")
    member_hubs, metrics = materialise_with_metrics(
        skew_safe_join(pairs, hubs, ["link"], "left")
        .groupBy("member", "hub")
        .agg(count_if(~is_edge).alias("links")),
        edges=count_if(is_edge),
    )
    edges = member_hubs.filter(is_edge).selectExpr("member AS a", "hub AS b")
    members = member_hubs.groupBy("member").agg(F.sum("links").alias("links"))
    labelled = renamed(
        members.withColumn("component", col("member")),
        "component",
        connected_components(edges, metrics["edges"]),
    )
    groups = labelled.groupBy("component").agg(
        F.min("member").alias("group"),
        count("*").alias("members"),
        F.sum("links").alias("links"),
    )
    return skew_safe_join(labelled.drop("links"), groups, ["component"]).drop(
        "component"
    )

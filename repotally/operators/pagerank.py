"""PageRank on a weighted graph, with a fixed number of iterations.

A node's score is the sum of its incoming edge contributions and a scalar *base score*, which all
nodes receive equally from teleportation and dangling nodes. Edges are partitioned once, with
high-degree sources salted into slices, so each iteration shuffles only scores and skips
isolated nodes entirely.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, zeroifnull

from repotally.operators.joins import skew_safe_join
from repotally.workspace import materialise_with_metrics

EDGES_PER_SLICE = 100_000


def partition_edges(edges: DataFrame) -> DataFrame:
    """Return ``(source, slice, target, share, slices)``, partitioned and sorted by source/slice.

    ``share`` is the edge's fraction of its source's total outgoing weight, and ``slices`` is the
    target's slice count.
    """
    sources = edges.groupBy("source").agg(
        F.sum("weight").alias("outflow"),
        ceil(count("*") / EDGES_PER_SLICE).alias("slices"),
    )
    normalised = skew_safe_join(edges, sources, ["source"]).selectExpr(
        "source",
        "pmod(xxhash64(target), slices) AS slice",
        "target",
        "weight / outflow AS share",
    )
    joined = skew_safe_join(
        normalised, sources.selectExpr("source AS target", "slices"), ["target"], "left"
    )
    joined, metrics = materialise_with_metrics(joined)
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, metrics["rows"] // (20 * EDGES_PER_SLICE))
    return joined.repartition(num_partitions, "source", "slice").sortWithinPartitions(
        "source", "slice"
    )


def propagate_scores(
    edges: DataFrame, received: DataFrame, base_score: float, damping: float
) -> DataFrame:
    """Run one iteration and return the score ``received`` by each ``(target, slices)``."""
    slice_scores = received.selectExpr(
        "target AS source", "explode(sequence(0L, slices - 1)) AS slice", "received"
    )
    contribution = damping * col("share") * (zeroifnull("received") + base_score)
    joined = edges.join(slice_scores, ["source", "slice"], "left")
    return joined.groupBy("target", "slices").agg(F.sum(contribution).alias("received"))


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Add ``score`` to ``nodes``, one row per ``node``, given ``(source, target, weight)`` edges.

    Scores are initialised uniformly. Each node distributes its score across its outgoing edges by
    weight, or across all nodes if it has no outgoing edges.
    """
    nodes, node_metrics = materialise_with_metrics(nodes)
    node_count = max(node_metrics["rows"], 1)
    edges = partition_edges(edges).persist()
    received = edges.selectExpr("target", "slices", "0D AS received").limit(0)
    base_score = 1 / node_count
    try:
        for _ in range(iterations):
            received, score_metrics = materialise_with_metrics(
                propagate_scores(edges, received, base_score, damping),
                total=zeroifnull(F.sum("received")),
            )
            # Scores sum to 1, so spread the mass not propagated along edges over all nodes.
            base_score = (1 - score_metrics["total"]) / node_count
    finally:
        edges.unpersist()
    scored = nodes.join(
        received.selectExpr("target AS node", "received"), "node", "left"
    )
    return scored.withColumn("score", zeroifnull("received") + base_score).drop(
        "received"
    )

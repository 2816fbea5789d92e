"""Approximate nearest neighbours by cosine similarity, scaling linearly with the item count.

Uses the sorted-neighbourhood method (Hernández and Stolfo, 1995). Items are sorted several
times by their highest-weighted dimensions, each time with a different random perturbation of the
weights, and each item is compared with the block of rows around it. Unlike hash bucketing, sorting
partitions even a very large group of identical vectors evenly.
"""

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    least,
    lit,
    pmod,
    sort_array,
    sqrt,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from repotally.operators.dedup import top_per_key
from repotally.operators.kernels import nearest_in_blocks
from repotally.workspace import materialise_with_metrics

ORDERINGS = 6
BLOCK_ROWS = 256
BLOCKS_PER_TASK = 400


def _build_unit_vectors(weights: DataFrame, min_weight: float) -> DataFrame:
    entries = collect_list(struct(xxhash64("dimension").alias("dimension"), "weight"))
    l2_norm = sqrt(F.sum(F.pow("weight", 2)))
    return (
        weights.groupBy("item")
        .agg(
            entries.alias("entries"),
            l2_norm.alias("length"),
            F.sum("weight").alias("total"),
        )
        .filter(col("total") >= min_weight)
        .select(
            "item",
            col("entries.dimension").alias("dimensions"),
            transform("entries.weight", lambda weight: weight / col("length")).alias(
                "weights"
            ),
        )
    )


def _sort_key() -> Column:
    """Sort dimensions by descending weight, each scaled by a per-ordering factor from 1 to 3."""

    def perturb_weight(dimension: Column, weight: Column) -> Column:
        dimension_hash = xxhash64("ordering", dimension)
        factor = F.pow(lit(3), pmod(dimension_hash, lit(1024)) / 1024)
        return struct(
            (-weight * factor).alias("lightness"), dimension_hash.alias("dimension")
        )

    return sort_array(zip_with("dimensions", "weights", perturb_weight))["dimension"]


def nearest_by_cosine(
    weights: DataFrame,
    peers: int,
    min_weight: float = 0,
    *,
    orderings: int = ORDERINGS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``(item, place, peer, similarity)`` for up to ``peers`` nearest neighbours per item.

    ``weights`` has one row per ``(item, dimension)`` with a positive ``weight``; the dimensions
    form a moderately sized vocabulary. Items with a total weight below ``min_weight`` are excluded.
    Similarities are exact, but a closer neighbour may be missed: each item is compared with about
    ``block_rows`` candidates in each of the ``orderings``. Increasing either improves recall.
    """
    vectors, metrics = materialise_with_metrics(
        _build_unit_vectors(weights, min_weight)
    )
    num_blocks = max(1, metrics["rows"] * orderings // block_rows)
    parallelism = weights.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(parallelism, num_blocks), math.ceil(num_blocks / BLOCKS_PER_TASK)
    )
    order = ["ordering", "sort_key", "tie_break"]
    candidates = (
        vectors.withColumn("ordering", explode(lit(list(range(orderings)))))
        .withColumns(
            {"sort_key": _sort_key(), "tie_break": xxhash64("ordering", "item")}
        )
        .repartitionByRange(num_partitions, *order)
        .sortWithinPartitions(*order)
        .select("item", "dimensions", "weights")
        .mapInArrow(
            partial(nearest_in_blocks, block_rows=block_rows, peers=peers),
            "item string, peer string, similarity double",
        )
    )
    unique_pairs = candidates.groupBy("item", "peer").agg(
        least(F.max("similarity"), lit(1.0)).alias("similarity")
    )
    neighbours = top_per_key(
        unique_pairs, ["item"], [desc("similarity"), "peer"], peers
    )
    return neighbours.select("item", "place", "peer", "similarity")

"""Generate candidate pairs with an LSH forest (Bawa, Condie and Ganesan, WWW 2005).

Each tree orders documents by a MinHash signature. A region is the shallowest subtree within the
size limit, so depth adapts to density: one level where documents are sparse, many where they are
dense. Regions are sorted independently and stay small even if a third of the corpus is similar.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    col,
    count,
    explode,
    expr,
    inline,
    lag,
    lit,
    min_by,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

from repotally.llm.shingles import LABEL_BITS, PATH_LEVELS
from repotally.operators.joins import skew_safe_join
from repotally.workspace import materialise


def _prefix(path: Column, depth: int) -> Column:
    """Return a path's first ``depth`` labels, with a leading sentinel bit to distinguish depths."""
    return shiftright(
        path + (1 << PATH_LEVELS * LABEL_BITS), (PATH_LEVELS - depth) * LABEL_BITS
    )


def build_forest(sketches: DataFrame, region_size: int) -> DataFrame:
    """Return ``(root, path, doc_id, copies, region, crowd)`` per document and non-singleton root.

    ``crowd`` is the sum of the subtree sizes along the document's path. Subtrees that are still too
    large at maximum depth are hash-partitioned into several regions, differently in each tree.
    """
    leaves = sketches.select("doc_id", "copies", inline(arrays_zip("roots", "paths")))
    leaves = leaves.toDF("doc_id", "copies", "root", "path")
    shared_roots = leaves.groupBy("root").count().filter("count > 1")
    leaves = materialise(skew_safe_join(leaves, shared_roots, ["root"], "left_semi"))

    prefixes = [_prefix(col("path"), depth) for depth in range(PATH_LEVELS + 1)]
    leaf_prefixes = leaves.withColumn("prefix", explode(array(*prefixes)))
    subtree_sizes = leaf_prefixes.groupBy("root", "prefix").agg(
        count("*").alias("size")
    )
    is_eligible = (col("size") <= region_size) | (col("prefix") == prefixes[-1])
    salt = pmod(xxhash64("root", "doc_id"), ceil(col("size") / region_size))
    region = min_by(xxhash64("root", "prefix", salt), when(is_eligible, col("prefix")))
    return materialise(
        skew_safe_join(leaf_prefixes, subtree_sizes, ["root", "prefix"])
        .groupBy("root", "path", "doc_id", "copies")
        .agg(region.alias("region"), F.sum("size").alias("crowd"))
    )


def rank_by_centrality(forest: DataFrame) -> DataFrame:
    """Return ``(doc_id, standing)``, where ``standing`` sorts the most central document first.

    Documents are ranked by total subtree size across all trees, then by duplicate count.
    """
    sort_key = struct(
        (-F.sum("crowd")).alias("crowd"), (-F.max("copies")).alias("copies")
    )
    return forest.groupBy("doc_id").agg(sort_key.alias("standing"))


def _neighbour_candidates(forest: DataFrame) -> DataFrame:
    """Return ``(doc_id, other, role, votes)`` for adjacent signatures, one vote per shared prefix."""
    region_window = Window.partitionBy("region").orderBy("path", "doc_id")
    common_prefix_length = sum(
        (_prefix(col("path"), depth) == _prefix(col("path_before"), depth)).cast("int")
        for depth in range(PATH_LEVELS + 1)
    )
    symmetric_pairs = array(
        struct("doc_id", "other"),
        struct(col("other").alias("doc_id"), col("doc_id").alias("other")),
    )
    return (
        forest.withColumn("other", lag("doc_id").over(region_window))
        .withColumn("path_before", lag("path").over(region_window))
        .filter("other IS NOT NULL")
        .select(inline(symmetric_pairs), common_prefix_length.alias("votes"))
        .withColumn("role", expr("if(other < doc_id, 'earlier', 'later')"))
    )


def _centre_candidates(forest: DataFrame, centrality: DataFrame) -> DataFrame:
    """Pair each document with its root's most central document, as ``(doc_id, other, votes, role)``.

    An outlier diverges early from a cluster's path, so it has the same common prefix with every
    member. The most central member is then its most likely match.
    """
    members = forest.select("root", "doc_id")
    centres = (
        members.join(centrality, "doc_id")
        .groupBy("root")
        .agg(F.min(struct("standing", "doc_id"))["doc_id"].alias("other"))
    )
    return skew_safe_join(members, centres, ["root"]).select(
        "doc_id", "other", lit(1).alias("votes"), lit("centre").alias("role")
    )


def nearest_pairs(forest: DataFrame, centrality: DataFrame) -> DataFrame:
    """Pair each document with its best lower-ID neighbour, higher-ID neighbour and centre as ``(a, b)``."""
    return (
        _neighbour_candidates(forest)
        .unionByName(_centre_candidates(forest, centrality))
        .filter("doc_id <> other")
        # A document has at most three rows per tree, so one shuffle can serve both aggregations.
        .repartition("doc_id")
        .groupBy("doc_id", "role", "other")
        .agg(F.sum("votes").alias("votes"))
        .groupBy("doc_id", "role")
        .agg(F.min(struct(-col("votes"), "other"))["other"].alias("other"))
        .selectExpr("least(doc_id, other) AS a", "greatest(doc_id, other) AS b")
        .distinct()
    )

"""Graph analyses of transferred and re-created repositories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, length, when

from repotally.functions.text import ascii_lower, is_known
from repotally.operators.components import group_linked_members
from repotally.operators.pagerank import pagerank
from repotally.operators.sightings import pair_consecutive_snapshots
from repotally.workspace import materialise


def transfer_groups(snapshots: DataFrame) -> DataFrame:
    """Find connected components of organisations linked by having owned the same repository."""
    components = group_linked_members(
        snapshots.selectExpr("org AS member", "id AS link")
    )
    return components.toDF("org", "group_org", "group_size", "group_repos")


def lineages(snapshots: DataFrame) -> DataFrame:
    """Group ids that shared an organisation and name into lineages, ignoring ASCII case."""
    # A string key sorts and joins faster than a struct. The name length keeps it unambiguous.
    link_key = concat_ws("/", ascii_lower("name"), ascii_lower("org"), length("name"))
    memberships = snapshots.filter("id IS NOT NULL").select(
        col("id").alias("member"), when(is_known("name"), link_key).alias("link")
    )
    return group_linked_members(memberships).toDF(
        "id", "lineage_id", "lineage_size", "places"
    )


def transfer_pagerank(snapshots: DataFrame) -> DataFrame:
    """Compute each organisation's transfers in and out, and its PageRank in the transfer graph."""
    edges = materialise(
        pair_consecutive_snapshots(snapshots, "org")
        .filter("previous.org <> org")
        .groupBy(col("previous.org").alias("source"), col("org").alias("target"))
        .agg(count("*").alias("weight"))
    )
    nodes = (
        snapshots.selectExpr("org AS node", "0L AS moves_in", "0L AS moves_out")
        .union(edges.selectExpr("stack(2, target, weight, 0L, source, 0L, weight)"))
        .groupBy("node")
        .agg(F.sum("moves_in").alias("moves_in"), F.sum("moves_out").alias("moves_out"))
    )
    return pagerank(nodes, edges).withColumnRenamed("node", "org")

"""Token co-occurrence counts across items.

Each item's tokens are split into tiles of bounded size, so no task holds all tokens of a very wide
item and its token pairs are distributed across the cluster. Identical tile pairs are aggregated
before being exploded, so that cost scales with the distinct token combinations, not the item count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    collect_list,
    count,
    explode,
    pmod,
    sort_array,
    xxhash64,
)

from repotally.operators.joins import skew_safe_join

TOKENS_PER_TILE = 64


def count_cooccurrences(memberships: DataFrame) -> DataFrame:
    """Count the items containing each token pair, given distinct ``(item, token)`` rows.

    Returns ``(token_a, token_b, items)`` with ``token_a <= token_b``. A token paired with itself
    gives the total number of items containing it.
    """
    wide_items = (
        memberships.groupBy("item")
        .agg(ceil(count("*") / TOKENS_PER_TILE).alias("tiles"))
        .filter("tiles > 1")
    )
    tiles = (
        skew_safe_join(memberships, wide_items, ["item"], "left")
        .groupBy("item", pmod(xxhash64("token"), "tiles"))
        .agg(sort_array(collect_list("token")).alias("tile"))
        .select("item", "tile")
    )
    return (
        tiles.toDF("item", "tile_a")
        .join(tiles.toDF("item", "tile_b"), "item")
        .groupBy("tile_a", "tile_b")
        .count()
        .withColumn("token_a", explode("tile_a"))
        .withColumn("token_b", explode("tile_b"))
        .filter("token_a <= token_b")
        .groupBy("token_a", "token_b")
        .agg(F.sum("count").alias("items"))
    )

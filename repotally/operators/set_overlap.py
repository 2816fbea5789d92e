"""Exact set similarity self-join on Jaccard similarity.

Uses prefix, size and position filters (Xiao, Wang, Lin and Yu, "Efficient similarity joins for
near duplicate detection", WWW 2008). With each set sorted by ascending token frequency, similar
sets must share tokens in their prefixes, so very common tokens generate no candidates. The join
key is a signature: a combination of prefix tokens within a size band (Wang, Xiao, Qin, Wang, Zhang
and Ishikawa, "Local similarity search for unstructured text", SIGMOD 2016). Most false positives
are then pruned by comparing two short bitmaps (Sandes, Teodoro and Melo, "Bitmap filter", 2020).
None of the filters produces false negatives.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    call_function,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    sort_array,
    struct,
    xxhash64,
)

from repotally.operators.joins import skew_safe_join
from repotally.operators.ordered import KeyOrder, running_sum
from repotally.workspace import materialise, materialise_with_metrics

# A pair is banded by its smaller set. The first band ends at this size; later bounds double.
SMALL_SET = 8

# Sets that share a signature are split into tiles of about this size, which join in parallel.
SETS_PER_TILE = 500

# The length of a set's bitmap, in 64-bit words.
BITMAP_WORDS = 2


def _bitmap() -> Column:
    """Aggregate a set's tokens into a bitmap, XOR-ing one hashed bit per token."""
    bit_index = f"pmod(hash(token), {64 * BITMAP_WORDS})"
    word_exprs = [
        f"bit_xor(if({bit_index} div 64 = {word}, shiftleft(1L, {bit_index} % 64), 0L))"
        for word in range(BITMAP_WORDS)
    ]
    return array(*map(expr, word_exprs))


def _min_symmetric_difference(bitmap: Column, other: Column) -> Column:
    """Return the bitmaps' Hamming distance, a lower bound on the symmetric difference size.

    Shared tokens flip the same bits, so each differing bit implies a token in only one set.
    """
    return sum(
        bit_count(bitmap[word].bitwiseXOR(other[word])) for word in range(BITMAP_WORDS)
    )


@dataclass(frozen=True)
class OverlapJoin:
    """Finds set pairs with at least ``min_shared`` common tokens and Jaccard >= ``min_overlap``."""

    min_shared: int
    min_overlap: Fraction

    def pairs(self, memberships: DataFrame) -> DataFrame:
        """Return all similar pairs from ``(item, token)`` rows, which may contain duplicates.

        The columns are ``item_a`` < ``item_b``, ``size_a``, ``size_b``, ``shared`` and ``overlap``.
        """
        tokens, matches = self._meet(memberships)
        return self._verified(self._candidates(matches), tokens)

    def count_meetings(self, memberships: DataFrame) -> int:
        """Count the rows produced by the signature join, as a measure of its cost."""
        return self._meet(memberships)[1].count()

    def _meet(self, memberships: DataFrame) -> tuple[DataFrame, DataFrame]:
        tokens, metrics = materialise_with_metrics(
            self._shareable_tokens(memberships.distinct())
        )
        order = KeyOrder.probe(tokens, ["item"], ["rarity", "token"], metrics["rows"])
        ranked = order.scan(tokens, after={"behind": running_sum(lit(1))})
        signatures = self._in_small_band(ranked).unionByName(
            self._in_large_bands(ranked)
        )
        return tokens, self._meetings(materialise(signatures))

    def _at_least(self, ratio: Fraction, size: Column) -> Column:
        ceiling = call_function(
            "div",
            size * ratio.numerator + (ratio.denominator - 1),
            lit(ratio.denominator),
        )
        return greatest(ceiling, lit(self.min_shared))

    def _needed(self, size_a: Column, size_b: Column) -> Column:
        """Return the minimum number of tokens that two sets of these sizes must share."""
        return self._at_least(
            self.min_overlap / (1 + self.min_overlap), size_a + size_b
        )

    def _needed_with_any(self) -> Column:
        """Return the number of tokens a set must share with even its smallest possible match."""
        return self._at_least(self.min_overlap, col("size"))

    def _shareable_tokens(self, memberships: DataFrame) -> DataFrame:
        """Keep tokens that occur in multiple sets, dropping sets with too few of them to match."""
        frequencies = (
            memberships.groupBy("token")
            .agg(count("*").alias("sets"))
            .filter("sets > 1")
        )
        joined = skew_safe_join(memberships, frequencies, ["token"], "left")
        eligible_sets = (
            joined.groupBy("item")
            .agg(
                count("*").alias("size"),
                count("sets").alias("shareable"),
                _bitmap().alias("bitmap"),
            )
            .filter(col("shareable") >= self._needed_with_any())
        )
        # Low-order hash bits spread equally frequent tokens across the slices of a very large set.
        rarity = shiftleft("sets", 20) + pmod(xxhash64("token"), lit(1 << 20))
        return skew_safe_join(
            joined.filter("sets IS NOT NULL"), eligible_sets, ["item"]
        ).select("item", "size", "bitmap", "token", rarity.alias("rarity"))

    def _in_small_band(self, ranked: DataFrame) -> DataFrame:
        """Build signatures of ``min_shared`` tokens for sets that can match a small set."""
        size = col("size")
        banded = ranked.filter(size <= int(SMALL_SET / self.min_overlap)).withColumns(
            {"band": lit(0), "classes": lit(1), "is_own_band": size <= SMALL_SET}
        )
        return self._combinations(banded, self.min_shared)

    def _in_large_bands(self, ranked: DataFrame) -> DataFrame:
        """Build signatures of up to three tokens for large sets.

        A set gets signatures in every band that could contain a match of equal or smaller size.
        """

        def get_band_index(size: Column) -> Column:
            return length(F.bin(floor(size / (SMALL_SET + 1)))) - 1

        own_index = get_band_index(col("size"))
        band = col("band")
        banded = (
            ranked.filter(col("size") > SMALL_SET)
            .withColumn(
                "doublings",
                explode(sequence(get_band_index(self._needed_with_any()), own_index)),
            )
            .withColumn("band", expr(f"shiftleft({SMALL_SET + 1}L, doublings)"))
            .withColumn(
                "classes", greatest(floor(self._needed(band, band) / 3), lit(1))
            )
            .withColumn("is_own_band", col("doublings") == own_index)
        )
        min_required = math.ceil(
            2 * (SMALL_SET + 1) * self.min_overlap / (1 + self.min_overlap)
        )
        return self._combinations(banded, min(3, max(self.min_shared, min_required)))

    def _combinations(self, banded: DataFrame, width: int) -> DataFrame:
        """Build signatures from combinations of ``width`` tokens in the same hash class.

        ``band`` is the band's minimum set size. Tokens are hashed into the band's ``classes``,
        which keeps the signature count linear in the set size. Among any
        ``(width - 1) * classes + 1`` shared tokens, at least ``width`` fall in the same class.
        ``reach`` is an upper bound on the intersection size, assuming the signature comes from
        those first shared tokens.
        """
        set_columns = ["item", "size", "bitmap", "is_own_band"]
        required = greatest(
            self._needed_with_any(), self._needed(col("size"), col("band"))
        )
        token_class = xxhash64("band", pmod(xxhash64("band", "token"), "classes"))
        signatures = (
            banded.withColumn("reach", col("behind") + (width - 1) * col("classes") + 1)
            .filter(col("reach") >= required)
            .groupBy(*set_columns, token_class.alias("signature"))
            .agg(
                sort_array(collect_list(struct("reach", "token")), asc=False).alias(
                    "rest"
                )
            )
        )
        for _ in range(width):
            signatures = signatures.select(
                "*", posexplode("rest").alias("at", "next")
            ).selectExpr(
                *set_columns,
                "xxhash64(signature, next.token) AS signature",
                "next.reach",
                "slice(rest, at + 2, size(rest)) AS rest",
            )
        return signatures.drop("rest")

    def _meetings(self, signatures: DataFrame) -> DataFrame:
        """Join each potential smaller set (``s``) to all sets with the same signature (``l``)."""
        size = col("size")
        can_be_smaller = col("is_own_band") & (col("reach") >= self._needed(size, size))
        tile_counts = (
            signatures.groupBy("signature")
            .agg(
                count("*").alias("sets"),
                ceil(count_if(can_be_smaller) / SETS_PER_TILE).alias("tiles"),
            )
            .filter("sets > 1 AND tiles > 0")
        )
        tiled = skew_safe_join(signatures, tile_counts, ["signature"])
        smaller = tiled.filter(can_be_smaller).withColumn(
            "tile", expr("pmod(xxhash64(item), tiles)")
        )
        larger = tiled.withColumn("tile", explode(expr("sequence(0L, tiles - 1)")))
        return smaller.alias("s").join(larger.alias("l"), ["signature", "tile"])

    def _candidates(self, matches: DataFrame) -> DataFrame:
        """Return distinct pairs of ``(item, size)`` structs ``a`` < ``b`` that pass all filters."""
        required = self._needed(col("s.size"), col("l.size"))
        max_distance = col("s.size") + col("l.size") - 2 * required
        item_structs = [struct(f"{side}.item", f"{side}.size") for side in "sl"]
        return (
            matches.filter("(s.size, s.item) < (l.size, l.item)")
            .filter(least("s.reach", "l.reach") >= required)
            .filter(
                _min_symmetric_difference(col("s.bitmap"), col("l.bitmap"))
                <= max_distance
            )
            .select(least(*item_structs).alias("a"), greatest(*item_structs).alias("b"))
            .distinct()
        )

    def _verified(self, candidates: DataFrame, tokens: DataFrame) -> DataFrame:
        pairs = candidates.selectExpr(
            "a.item AS item_a",
            "b.item AS item_b",
            "a.size AS size_a",
            "b.size AS size_b",
        )
        return (
            pairs.join(tokens.selectExpr("item AS item_a", "token"), "item_a")
            .join(tokens.selectExpr("item AS item_b", "token"), ["item_b", "token"])
            .groupBy(*pairs.columns)
            .agg(count("*").alias("shared"))
            .filter(col("shared") >= self._needed(col("size_a"), col("size_b")))
            .withColumn("overlap", expr("shared / (size_a + size_b - shared)"))
        )

"""A Bloom filter stored as a table, so it can scale beyond a single machine's memory.

This is a split-block filter (Putze, Sanders and Singler, "Cache-, hash- and space-efficient Bloom
filters", 2007): all bits for a key are in one block, so building the filter is an aggregation and
probing it is a join on the block index.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr, lit, pmod, xxhash64

from repotally.sinks.tables import replace_table, rewrite_table

# A block stores four 64-bit words and its index. At 16 keys per block, that is 2.5 bytes per key
# with a false positive rate of about 1 in 700.
WORDS_PER_BLOCK = 4
BITS_PER_WORD = 2
KEYS_PER_BLOCK = 16
MIN_BLOCKS = 1024

_WORD_INDICES = range(WORDS_PER_BLOCK)


def _with_bit_masks(rows: DataFrame, keys: Sequence[str], num_blocks: int) -> DataFrame:
    """Add each key's ``block`` index and a ``mask_<n>`` bit mask for each word in that block."""

    def build_mask(word: int) -> str:
        fields = range(word * BITS_PER_WORD, (word + 1) * BITS_PER_WORD)
        return " | ".join(
            f"shiftleft(1L, int(shiftright(bits, {6 * n}) & 63))" for n in fields
        )

    hashed = rows.withColumns(
        {
            "block": pmod(xxhash64(*keys), lit(num_blocks)),
            "bits": xxhash64(lit(1), *keys),
        }
    )
    return hashed.withColumns(
        {f"mask_{word}": expr(build_mask(word)) for word in _WORD_INDICES}
    )


def _build_filter(
    rows: DataFrame, keys: Sequence[str], num_blocks: int, existing: DataFrame | None
) -> DataFrame:
    words = [f"word_{word}" for word in _WORD_INDICES]
    masks = _with_bit_masks(rows.select(*keys), keys, num_blocks)
    bits = masks.select("block", *[f"mask_{word}" for word in _WORD_INDICES]).toDF(
        "block", *words
    )
    if existing is not None:
        bits = bits.union(existing.select(*bits.columns))
    merged = bits.groupBy("block").agg(*[bit_or(word).alias(word) for word in words])
    # The block count is constant across rows, so it compresses to almost nothing in Parquet.
    return merged.withColumn("blocks", lit(num_blocks).cast("bigint"))


def _get_block_count(key_filter: DataFrame) -> int:
    first_row = key_filter.select("blocks").first()
    return first_row.blocks if first_row else MIN_BLOCKS


def store_key_filter(rows: DataFrame, keys: Sequence[str], table: str) -> DataFrame:
    """Overwrite ``table`` with a Bloom filter of the keys, sized by row count, and return it."""
    num_blocks = max(MIN_BLOCKS, rows.count() // KEYS_PER_BLOCK)
    return replace_table(_build_filter(rows, keys, num_blocks, None), table)


def add_keys(rows: DataFrame, keys: Sequence[str], table: str) -> DataFrame:
    """Merge new keys into a stored Bloom filter and return it.

    The filter is not resized, so its false positive rate grows as it fills. Rebuild it once the
    number of keys has doubled.
    """
    existing = rows.sparkSession.table(table)
    return rewrite_table(
        _build_filter(rows, keys, _get_block_count(existing), existing), table
    )


def probe_key_filter(
    rows: DataFrame, keys: Sequence[str], key_filter: DataFrame
) -> DataFrame:
    """Add ``maybe_stored``, which is true for all keys in the filter and rare false positives."""
    probes = _with_bit_masks(rows, keys, _get_block_count(key_filter))
    all_bits_set = " AND ".join(
        f"(word_{i} & mask_{i}) <=> mask_{i}" for i in _WORD_INDICES
    )
    return probes.join(key_filter, "block", "left").select(
        *rows.columns, expr(all_bits_set).alias("maybe_stored")
    )

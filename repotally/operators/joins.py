"""Join helpers for skewed keys and very large tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, isnotnull, lit, xxhash64

# Maximum number of 8-byte key hashes to broadcast.
MAX_BROADCAST_KEYS = 2_000_000


def skew_safe_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, to ``table`` using null-safe equality.

    Adaptive query execution splits a skewed partition only if both sides are shuffled for the join
    itself. A regular join would reuse the partitioning of a ``table`` that was just grouped by the
    keys, leaving a hot key in one task. A null-safe join forces both sides to be reshuffled.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return rows.join(table.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def prefilter(
    table: DataFrame, batch: DataFrame, keys: Sequence[str], batch_size: int
) -> DataFrame:
    """Drop rows of ``table`` whose keys are not in ``batch``, if possible without a shuffle.

    ``batch_size`` is an upper bound on the batch's row count. Up to :data:`MAX_BROADCAST_KEYS`, its
    key hashes are broadcast to filter the table scan. Above that, the table is returned unfiltered.
    """
    if batch_size > MAX_BROADCAST_KEYS:
        return table
    key_hash = xxhash64(*keys)
    batch_hashes = broadcast(batch.select(key_hash.alias("_key_hash")))
    return table.join(batch_hashes, key_hash == col("_key_hash"), "left_semi")


def filter_by_batch_keys(
    table: DataFrame, batch: DataFrame, keys: Sequence[str], batch_size: int
) -> DataFrame:
    """Filter ``table`` to the keys in a batch of any size, with rare false positives."""
    if batch_size > MAX_BROADCAST_KEYS:
        return skew_safe_join(table, batch.select(*keys).distinct(), keys, "left_semi")
    return prefilter(table, batch, keys, batch_size)


def split_by_match(
    table: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``table`` into rows with and without a matching key in ``batch``."""
    batch_keys = batch.select(*keys)
    return skew_safe_join(table, batch_keys, keys, "semi"), skew_safe_join(
        table, batch_keys, keys, "anti"
    )


def anti_join(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``rows`` whose keys are not in ``table``. Expects one input row per key.

    The table's keys are deduplicated first to reduce the shuffle for frequently repeated keys.
    """
    return rows.join(table.select(*keys).distinct(), list(keys), "left_anti").select(
        *rows.columns
    )


def with_match_flag(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], flag: str
) -> DataFrame:
    """Add a boolean ``flag`` column indicating whether the row's keys exist in ``table``."""
    table_keys = table.select(*keys).distinct().withColumn(flag, lit(True))
    return skew_safe_join(rows, table_keys, keys, "left").withColumn(
        flag, isnotnull(flag)
    )

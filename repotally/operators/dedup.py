"""Deduplication and top-N selection per key.

Rows are reduced map-side before the shuffle, so each task sends only its top rows for a hot key.
Spark does this for aggregations and for filters on a window rank (the partial ``WindowGroupLimit``
in the query plan). The latter is cheaper when selecting entire rows.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, struct


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows per key, with their 1-based rank in ``rank_col``."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, rank).filter(col(rank_col) <= limit)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the first row per key by ``order``, plus any per-key ``aggregates``."""
    if aggregates:
        return _pick_per_key_with_aggregates(rows, keys, order, F.min, aggregates)
    return top_per_key(rows, keys, order, 1, "_place").drop("_place")


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row per key by ``order``, plus any per-key ``aggregates``."""
    if aggregates:
        return _pick_per_key_with_aggregates(rows, keys, order, F.max, aggregates)
    return top_per_key(rows, keys, [desc(name) for name in order], 1, "_place").drop(
        "_place"
    )


def _pick_per_key_with_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    min_or_max: Callable[[Column], Column],
    aggregates: dict[str, Column],
) -> DataFrame:
    other_cols = [name for name in rows.columns if name not in (*keys, *order)]
    aggregated = rows.groupBy(*keys).agg(
        min_or_max(struct(*order, *other_cols)).alias("_row"),
        *[aggregate.alias(name) for name, aggregate in aggregates.items()],
    )
    select_exprs = [
        f"`{name}`" if name in keys else f"_row.`{name}`" for name in rows.columns
    ]
    return aggregated.selectExpr(*select_exprs, *aggregates)

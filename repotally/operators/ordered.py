"""Skew-safe running aggregates over the ordered rows of each key.

A regular window sends all rows of a key to the same task. :class:`KeyOrder` first samples the data
to detect hot keys and splits them into slices, which are contiguous ranges of the sort order.
The window then runs per slice, and the other slices' contributions are merged in from one summary
row per slice. The split points never affect the result, and without hot keys the query plan is
the same as for a regular window.
"""

import math
import operator
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    lag,
    lead,
    least,
    lit,
    struct,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import TimestampType

# Sample one split point per this many rows, up to about MAX_CUTS. Slices vary in size and are
# hash-partitioned, so many small slices are needed to balance the load across tasks.
ROWS_PER_CUT = 500
MAX_CUTS = 10_000

# A key is only split if it has at least this many sampled split points and estimated rows.
HOT_KEY_CUTS = 3
HOT_KEY_ROWS = 15_000


class RunningAggregate(NamedTuple):
    """An aggregate whose partial results over two row ranges can be combined.

    If ``is_neighbour`` is set, the result depends only on the adjacent row, so no cumulative
    window frame is needed.
    """

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    if_no_rows: int | None = None
    is_neighbour: bool = False

    def or_default(self, result: Column) -> Column:
        """Return ``result``, replacing nulls with the default for an empty frame."""
        return (
            result
            if self.if_no_rows is None
            else coalesce(result, lit(self.if_no_rows))
        )

    def over(self, window: WindowSpec, value: Column | str) -> Column:
        """Aggregate ``value`` over the window frame."""
        return self.or_default(self.aggregate(value).over(window))


def running_sum(value: Column | str) -> RunningAggregate:
    """Build a running sum of ``value``, which is 0 for an empty frame."""
    return RunningAggregate(value, F.sum, operator.add, 0)


def running_max(value: Column | str) -> RunningAggregate:
    """Build a running maximum of ``value``, which is null for an empty frame."""
    return RunningAggregate(value, F.max, greatest)


def running_min(value: Column | str) -> RunningAggregate:
    """Build a running minimum of ``value``, which is null for an empty frame."""
    return RunningAggregate(value, F.min, least)


def _key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(lit(0), *keys)


def _order_value(rows: DataFrame, column: str) -> Column:
    is_timestamp = rows.schema[column].dataType == TimestampType()
    return unix_micros(column) if is_timestamp else col(column).cast("bigint")


def _preceding_window(
    partition: Sequence[str], order: Sequence[str], direction: Callable
) -> WindowSpec:
    """Build a window over all rows preceding the current row when sorted in ``direction``."""
    window = Window.partitionBy(*partition).orderBy(*map(direction, order))
    return window.rowsBetween(Window.unboundedPreceding, -1)


def with_rank(
    rows: DataFrame, name: str, value: Column, bounds: Sequence[float]
) -> DataFrame:
    """Set the column ``name`` to the number of ascending ``bounds`` that are at most ``value``."""
    splits = [-math.inf, *bounds, math.inf]
    bucketizer = Bucketizer(splits=splits, inputCol="_value", outputCol="_bucket")
    bucketed = bucketizer.transform(rows.withColumn("_value", value))
    return bucketed.withColumn(name, col("_bucket").cast("int")).drop(
        "_value", "_bucket"
    )


@dataclass(frozen=True)
class KeyOrder:
    """A per-key row ordering, with ``(key hash, position)`` split points for hot keys.

    The first ``order`` column must be a non-null integer or timestamp. The key and order columns
    must uniquely identify a row, so deduplicate first. With no keys, the ordering is global.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: tuple[tuple[int, int], ...] = ()

    @classmethod
    def probe(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        row_count: int | None = None,
    ) -> "KeyOrder":
        """Sample split points from ``rows``, which may be a cheaper, unaggregated input."""
        row_count = rows.count() if row_count is None else row_count
        sample_size = min(row_count // ROWS_PER_CUT, MAX_CUTS)
        if sample_size < HOT_KEY_CUTS or row_count < HOT_KEY_ROWS:
            return cls(tuple(keys), tuple(order))
        fraction = sample_size / row_count
        points = rows.select(_key_hash(keys), _order_value(rows, order[0]))
        samples = [tuple(point) for point in points.sample(fraction, seed=0).collect()]
        key_counts = Counter(key_hash for key_hash, _ in samples)
        hot_threshold = max(HOT_KEY_CUTS, HOT_KEY_ROWS * fraction)
        split_points = sorted(
            {point for point in samples if key_counts[point[0]] >= hot_threshold}
        )
        return cls(tuple(keys), tuple(order), tuple(split_points))

    def previous_row(self, *columns: str) -> RunningAggregate:
        """Build a ``before`` aggregate: the previous row's order and ``columns`` as a struct."""
        return running_max(struct(*self.order, *columns))._replace(is_neighbour=True)

    def next_row(self, *columns: str) -> RunningAggregate:
        """Build an ``after`` aggregate: the next row's order and ``columns`` as a struct."""
        return running_min(struct(*self.order, *columns))._replace(is_neighbour=True)

    def with_previous(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Add ``previous``, the preceding row for the same key, or null if there is none."""
        return self.scan(rows, before={"previous": self.previous_row(*columns)})

    def scan(
        self,
        rows: DataFrame,
        before: Mapping[str, RunningAggregate] | None = None,
        after: Mapping[str, RunningAggregate] | None = None,
    ) -> DataFrame:
        """Add named aggregates over the key's rows strictly ``before`` or ``after`` each row."""
        agg_specs = [(name, agg, asc) for name, agg in (before or {}).items()]
        agg_specs += [(name, agg, desc) for name, agg in (after or {}).items()]

        def build_window_columns(partition: Sequence[str]) -> dict[str, Column]:
            return {
                name: self._within(partition, agg, direction)
                for name, agg, direction in agg_specs
            }

        if not self.cuts:
            return rows.withColumns(build_window_columns(self.keys))

        slice_keys = [*self.keys, "_slice"]
        sliced = self._with_slice(rows)
        summaries = (
            sliced.filter(self._is_hot())
            .groupBy(*slice_keys)
            .agg(*[agg.aggregate(agg.value).alias(name) for name, agg, _ in agg_specs])
        )
        carryover_cols = [
            agg.over(_preceding_window(self.keys, ["_slice"], direction), name).alias(
                name
            )
            for name, agg, direction in agg_specs
        ]
        carryovers = summaries.select(
            struct(*slice_keys).alias("_carry_to"),
            struct(*carryover_cols).alias("_carry"),
        )
        # Safe to broadcast: one carryover row per slice, bounded by the number of split points.
        joined = sliced.withColumns(build_window_columns(slice_keys)).join(
            broadcast(carryovers), struct(*slice_keys) == col("_carry_to"), "left"
        )
        combined = {
            name: agg.combine(col(name), agg.or_default(col("_carry")[name]))
            for name, agg, _ in agg_specs
        }
        return joined.withColumns(combined).drop("_slice", "_carry_to", "_carry")

    def _within(
        self, partition: Sequence[str], agg: RunningAggregate, direction: Callable
    ) -> Column:
        if agg.is_neighbour:
            lag_or_lead = lag if direction is asc else lead
            window = Window.partitionBy(*partition).orderBy(*self.order)
            return lag_or_lead(agg.value).over(window)
        return agg.over(_preceding_window(partition, self.order, direction), agg.value)

    def _hot_keys(self) -> list[int]:
        return sorted({key_hash for key_hash, _ in self.cuts})

    def _is_hot(self) -> Column:
        return _key_hash(self.keys).isin(self._hot_keys())

    def _with_slice(self, rows: DataFrame) -> DataFrame:
        """Add ``_slice``: the number of split points at or before the row for hot keys, else 0.

        The key and position are each replaced by their rank among the split points. The two ranks
        are packed into one number that gives rows and split points a common sort order.
        """
        hot_keys = self._hot_keys()
        positions = sorted({float(position) for _, position in self.cuts})
        stride = len(positions) + 1
        split_points = {
            bisect_right(hot_keys, key_hash) * stride
            + bisect_right(positions, float(position))
            for key_hash, position in self.cuts
        }
        ranked = with_rank(rows, "_rank", _order_value(rows, self.order[0]), positions)
        key_rank = array_position(lit(hot_keys), _key_hash(self.keys))
        packed_rank = when(self._is_hot(), key_rank * stride + col("_rank")).otherwise(
            0
        )
        return with_rank(ranked, "_slice", packed_rank, sorted(split_points)).drop(
            "_rank"
        )

"""Replay a stored table to a streaming job in arrival order.

The file stream source reads all new files at once with no row ordering guarantee. A replay
therefore stages later rows in chunks and moves one chunk at a time into the stream's input
directory. Each chunk becomes one micro-batch, regardless of its file count.
"""

import math
from collections.abc import Callable, Iterator
from itertools import count, islice, zip_longest
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from repotally import folders
from repotally.operators.ordered import with_rank
from repotally.workspace import Workspace

# Approximate maximum number of rows per micro-batch in an ordered replay.
ROWS_PER_BATCH = 20_000_000

# Starts a job on a streaming DataFrame: ``start(stream_df, follow=...)``.
StartJob = Callable[..., StreamingQuery]


class Replay:
    """Split rows into chunks by an integer expression and deliver them in ascending order.

    ``backlog`` is an optional stream of earlier rows. It forms the first batch and is not copied.
    """

    def __init__(
        self, rows: DataFrame, chunk_expr: Column, backlog: DataFrame | None = None
    ) -> None:
        self.spark = rows.sparkSession
        self._schema = rows.drop("instalment").schema
        self._backlog = backlog
        workspace = Workspace(self.spark, "replay")
        self._waiting = workspace.path("waiting")
        self._delivered = workspace.path("delivered")
        folders.create(self.spark, self._delivered)

        chunked_df = rows.withColumn("instalment", chunk_expr.cast("bigint"))
        chunked_df.write.partitionBy("instalment").parquet(self._waiting)
        self._instalments = sorted(
            int(name.removeprefix("instalment="))
            for name in folders.list_entries(self.spark, self._waiting)
            if name.startswith("instalment=")
        )
        if not self._instalments:
            # Stage one empty batch so the job can still initialise its output.
            rows.drop("instalment").limit(0).write.parquet(
                f"{self._waiting}/instalment=0"
            )
            self._instalments = [0]

    @classmethod
    def holding_back(
        cls, rows: DataFrame, stream_df: DataFrame, is_later: Column
    ) -> Self:
        """Split ``rows`` into two batches on ``is_later``; ``stream_df`` streams the same table."""
        return cls(rows.filter(is_later), lit(0), backlog=stream_df.filter(~is_later))

    @classmethod
    def in_order(
        cls, rows: DataFrame, stream_df: DataFrame, order_col: str, num_batches: int = 2
    ) -> Self:
        """Split by ``order_col`` into ``num_batches`` similar-sized batches, or more to cap size."""
        fractions = [i / num_batches for i in range(1, num_batches)]
        quantiles = percentile_approx(order_col, fractions, 50 * num_batches)
        row_count, split_points = rows.agg(F.count("*"), quantiles).first()
        if row_count > num_batches * ROWS_PER_BATCH:
            return cls.in_order(
                rows, stream_df, order_col, math.ceil(row_count / ROWS_PER_BATCH)
            )
        split_points = split_points or [0]
        is_later = col(order_col) > split_points[0]
        bounds = sorted({math.nextafter(point, math.inf) for point in split_points})
        deferred_df = with_rank(
            rows.filter(is_later), "instalment", col(order_col), bounds
        )
        return cls(deferred_df, col("instalment"), backlog=stream_df.filter(~is_later))

    def stream(self) -> DataFrame:
        """Return the union of the backlog and the delivered rows as a streaming DataFrame."""
        reader = self.spark.readStream.schema(self._schema)
        delivered_df = reader.parquet(self._delivered, recursiveFileLookup=True)
        return (
            delivered_df
            if self._backlog is None
            else self._backlog.unionByName(delivered_df)
        )

    def deliveries(self) -> Iterator[int]:
        """Make one batch available per iteration and yield its 1-based step number."""
        step_counter = count(1)
        if self._backlog is not None:
            yield next(step_counter)
        for chunk_id in self._instalments:
            staged_path = f"{self._waiting}/instalment={chunk_id}"
            folders.move(self.spark, staged_path, f"{self._delivered}/{chunk_id}")
            yield next(step_counter)

    def run(self, start: StartJob) -> None:
        """Run a job over all batches without restarting it."""
        run_replays(start(self.stream(), follow=True), self)

    def run_with_restart(self, start: StartJob) -> None:
        """Stop a job after the first batch, then restart it from its checkpoint for the rest."""
        deliveries = self.deliveries()
        for steps in (islice(deliveries, 1), deliveries):
            _process_steps(start(self.stream(), follow=True), steps)


def run_replays(query: StreamingQuery, *replays: Replay) -> None:
    """Feed the replays to a running query in lockstep, one batch per step, then stop the query."""
    _process_steps(query, zip_longest(*(replay.deliveries() for replay in replays)))


def _process_steps(query: StreamingQuery, steps: Iterator) -> None:
    try:
        for _ in steps:
            query.processAllAvailable()
    finally:
        query.stop()

"""Base classes for streaming jobs that incrementally update a table."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from repotally import folders
from repotally.session import session_setting
from repotally.sinks.tables import append_by_name, find_new_rows
from repotally.workspace import Workspace

# RocksDB keeps keyed state off-heap; changelog checkpointing uploads only each batch's changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
}


def get_batch_key(batch_df: DataFrame, batch_id: int) -> str:
    """Return a micro-batch key that is stable across restarts and unique across checkpoints."""
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    return f"batch {batch_id} of {query_id}"


class StreamJob(ABC):
    """A streaming job that writes to ``table`` and stores its offsets and state in ``checkpoint``.

    If no checkpoint is given, the job creates one in the shared workspace and starts from the
    earliest input with empty state.
    """

    output_mode = "append"

    def __init__(
        self, spark: SparkSession, table: str, checkpoint: str | None = None
    ) -> None:
        self.table = table
        self.checkpoint = folders.qualify_path(
            spark, checkpoint or Workspace(spark, "stream").path("checkpoint")
        )

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Define the streaming transformations. Called once before the query starts."""

    @abstractmethod
    def launch(self, writer: DataStreamWriter) -> StreamingQuery:
        """Attach the sink and start the query."""

    def start(self, stream_df: DataFrame, follow: bool = False) -> StreamingQuery:
        """Start or resume the job. Unless ``follow`` is set, it stops after consuming the backlog.

        State defaults to :data:`STATE_SETTINGS` and one partition per core; session config takes
        precedence. An existing checkpoint keeps its original state store and partition count.
        """
        spark = stream_df.sparkSession
        shuffle_conf = {
            "spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism
        }
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.checkpoint}/progress")
        )
        with ExitStack() as stack:
            for key, value in (STATE_SETTINGS | shuffle_conf).items():
                stack.enter_context(
                    session_setting(spark, key, spark.conf.get(key, None) or value)
                )
            return self.launch(writer if follow else writer.trigger(availableNow=True))


class ForeachBatchJob(StreamJob):
    """A streaming job that processes each micro-batch with the batch API."""

    _first_batch: int | None = None

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent, as the batch is retried after a failure."""

    def launch(self, writer: DataStreamWriter) -> StreamingQuery:
        self._first_batch = None

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if self._first_batch is None:
                self._first_batch = batch_id
            self.process(batch_df, batch_id)

        return writer.foreachBatch(process_batch).start()

    def append_once(
        self, df: DataFrame, table: str, key_cols: Sequence[str], batch_id: int
    ) -> None:
        """Append a micro-batch idempotently, skipping rows written by a previous attempt.

        Only the first batch of a run can be a retry, so only that batch is checked against the table.
        """
        if self._first_batch in (None, batch_id):
            df = find_new_rows(df, table, key_cols)
        append_by_name(df, table)

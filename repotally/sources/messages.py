"""Message channels between the publisher and streaming jobs: a Kafka topic or a landing folder.

Both expose the same columns. ``msg_seq`` is only used in comparisons, so its type may differ.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    get,
    lit,
    regexp_replace,
    struct,
    unix_micros,
)

from repotally import folders
from repotally.schemas import MESSAGE_SCHEMA

# Timestamp header that identifies which send() call produced a message.
_SENT_AT = "sent_at"

# Numbers in file names are zero-padded to this width so that they sort numerically.
_NUMBER_PAD_WIDTH = 20


def _parse_numeric_header(name: str) -> Column:
    header = get(F.filter("headers", lambda header: header["key"] == name), 0)
    return header["value"].cast("string").try_cast("bigint").alias(name)


def from_kafka_columns(
    kafka_df: DataFrame, order_header: str | None = None
) -> DataFrame:
    """Map Kafka columns to message columns, sequencing by offset rather than Kafka timestamp.

    Kafka does not guarantee ordering across partitions, so messages are ordered by micro-batch,
    then offset, then partition. With ``order_header``, the send time and then that header's
    numeric value take precedence over the offset.
    """
    header_sort_keys = (
        [_parse_numeric_header(_SENT_AT), _parse_numeric_header(order_header)]
        if order_header
        else []
    )
    return kafka_df.select(
        struct(*header_sort_keys, "offset", "partition").alias("msg_seq"),
        col("partition").alias("msg_partition"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("msg_time"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
    )


def to_kafka_columns(payloads_df: DataFrame) -> DataFrame:
    """Build Kafka records: null key, ``payload`` as the UTF-8 value, other columns as headers."""
    headers = [
        struct(
            lit(name).alias("key"),
            col(name).cast("string").cast("binary").alias("value"),
        )
        for name in payloads_df.columns
        if name != "payload"
    ]
    return payloads_df.select(
        lit(None).cast("binary").alias("key"),
        col("payload").cast("binary").alias("value"),
        array(*headers).alias("headers"),
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. Requires the ``spark-sql-kafka`` package."""

    servers: str
    topic: str
    max_messages_per_batch: int | None = None

    def source_options(self, spark: SparkSession) -> dict[str, str]:
        """Return options to read from the earliest offsets with at least one partition per core."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            "minPartitions": str(spark.sparkContext.defaultParallelism),
        }
        if self.max_messages_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.max_messages_per_batch)
        return options

    def stream(self, spark: SparkSession, order_col: str | None = None) -> DataFrame:
        """Stream the topic, sequenced by offset or by the ``order_col`` passed to :meth:`send`.

        Tasks publish concurrently, so send order can only be restored within a micro-batch.
        Setting ``order_col`` therefore disables the rate limit and reads the whole backlog at once.
        """
        options = self.source_options(spark)
        if order_col:
            options.pop("maxOffsetsPerTrigger", None)
            options["includeHeaders"] = "true"
        return from_kafka_columns(
            spark.readStream.load(format="kafka", **options), order_col
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Batch-read the messages currently retained in the topic."""
        return from_kafka_columns(
            spark.read.load(format="kafka", **self.source_options(spark))
        )

    def send(self, payloads_df: DataFrame, order_col: str) -> None:
        """Publish one message per row, in ascending ``order_col`` within each Spark partition."""
        timestamped_df = payloads_df.withColumn(
            _SENT_AT, unix_micros(current_timestamp())
        )
        kafka_df = to_kafka_columns(timestamped_df.sortWithinPartitions(order_col))
        writer = kafka_df.write.format("kafka").option(
            "kafka.bootstrap.servers", self.servers
        )
        writer.option("topic", self.topic).save()


def file_limit_options(max_files_per_batch: int | None) -> dict[str, int]:
    """Return the rate limit options for a file stream, or an empty dict if there is no limit."""
    return {"maxFilesPerTrigger": max_files_per_batch} if max_files_per_batch else {}


@dataclass(frozen=True)
class LandingFolder:
    """A folder of Parquet files with one row per message, so newlines cannot split a message.

    With ``max_files_per_batch``, a stream reads the backlog in bounded micro-batches, oldest files
    first. Set it on the producer too, so it sorts messages and sets file modification times in order.
    """

    path: str
    max_files_per_batch: int | None = None

    def stream(self, spark: SparkSession, order_col: str | None = None) -> DataFrame:
        """Stream the messages. ``order_col`` is unused, as ``msg_seq`` already reflects it."""
        reader = spark.readStream.schema(MESSAGE_SCHEMA)
        return reader.load(
            self.path, "parquet", **file_limit_options(self.max_files_per_batch)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Batch-read the messages currently in the folder."""
        return spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)

    def send(self, payloads_df: DataFrame, order_col: str) -> None:
        """Append one message per row, numbered as ``order_col`` plus the current max ``msg_seq``.

        Columns other than ``payload`` are written alongside the message columns.
        """
        spark = payloads_df.sparkSession
        last_seq = 0
        if folders.exists(spark, self.path):
            last_seq = self.read(spark).agg(F.max("msg_seq")).first()[0] or 0
        messages_df = payloads_df.withColumns(
            {
                "msg_seq": col(order_col).cast("bigint") + last_seq,
                "msg_time": current_timestamp(),
                "msg_key": lit(None).cast("binary"),
                "msg_value": col("payload").cast("binary"),
            }
        )
        if self.max_files_per_batch:
            self._land_in_order(messages_df.drop("payload"))
        else:
            messages_df.drop("payload").write.mode("append").parquet(self.path)

    def _land_in_order(self, messages_df: DataFrame) -> None:
        spark = messages_df.sparkSession
        with folders.temporary(spark, self.path, "_sending_") as staging_dir:
            messages_df.sort("msg_seq").write.mode("append").parquet(staging_dir)
            part_files = [
                name
                for name in folders.list_entries(spark, staging_dir)
                if name.startswith("part-")
            ]
            for name in sorted(part_files):
                folders.touch(spark, f"{staging_dir}/{name}")
                folders.move(spark, f"{staging_dir}/{name}", f"{self.path}/{name}")


MessageChannel = KafkaTopic | LandingFolder


def read_payload_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each raw payload file as one message, sequenced by path in natural sort order.

    Numbers in a path are compared numerically, so ``2.json`` comes before ``10.json``.
    """
    padded_path = regexp_replace("path", r"\d+", "0" * _NUMBER_PAD_WIDTH + "$0")
    sort_key = regexp_replace(
        padded_path, rf"(?<!\d)0+(?=\d{{{_NUMBER_PAD_WIDTH}}})", ""
    )
    files_df = spark.read.load(input_dir, format="binaryFile", recursiveFileLookup=True)
    return files_df.select(
        struct(sort_key.alias("by_value"), "path").alias("msg_seq"),
        col("modificationTime").alias("msg_time"),
        col("content").alias("msg_value"),
    )

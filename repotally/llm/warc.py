"""Read and write WARC files as a table of chunks, which bounds row size for oversized records.

A chunk row is ``(record_id, page_id, url, chunk_no, data, payload_bytes, payload_digest,
is_last)``. The length and base32 SHA-1 are cumulative, so the last chunk of a record describes its
full payload. Both pages and archives convert to this schema, and page or response chunks can be
written as archives. Tasks stream files through Arrow's file systems.
"""

import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    nullif,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from repotally import folders
from repotally.llm import warc_streams
from repotally.llm.columns import text_or_empty
from repotally.llm.staging import staged_job
from repotally.llm.words import Batches
from repotally.operators.joins import skew_safe_join
from repotally.workspace import materialise

CHUNK_BYTES = 64 << 10
ARCHIVE_BYTES = 1 << 30

_BATCH_BYTES, _BATCH_ROWS = 2 << 20, 2_000

# Maximum number of record ids cached per task to deduplicate rows before the shuffle.
_MAX_CACHED_RECORDS = 100_000

_CHUNK_FIELDS = {
    "record_id": pa.string(),
    "page_id": pa.int64(),
    "url": pa.string(),
    "chunk_no": pa.int32(),
    "data": pa.binary(),
    "payload_bytes": pa.int64(),
    "payload_digest": pa.string(),
    "is_last": pa.bool_(),
}
_HEADER_FIELDS = dict.fromkeys(
    ["record_type", "refers_to", "stated_digest", "archive"], pa.string()
)


def _to_record_batches(
    chunks: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for chunk in chunks:
        rows.append(chunk)
        batch_bytes += len(chunk["data"])
        if batch_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def chunk_pages(pages: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Split ``(page_id, url, html)`` rows into chunks, using the UTF-8 HTML as the payload.

    Null HTML is treated as empty. The record id is derived deterministically from all three
    columns, so duplicate rows map to the same record. Other columns are ignored.
    """

    def iter_chunks(batches: Batches) -> Iterator[dict]:
        seen_ids = set()
        for batch in batches:
            for page, payload in zip(
                batch.drop_columns("payload").to_pylist(), batch["payload"]
            ):
                record_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(page)).urn}>"
                if record_id in seen_ids:
                    continue
                if len(seen_ids) >= _MAX_CACHED_RECORDS:
                    seen_ids.clear()
                seen_ids.add(record_id)
                view = payload.as_buffer()
                for chunk in warc_streams.read_chunks(
                    pa.BufferReader(view), view.size, chunk_bytes
                ):
                    yield {"record_id": record_id, **page, **chunk}

    schema = pa.schema(_CHUNK_FIELDS)
    return pages.select(
        col("page_id").cast("bigint"),
        "url",
        xxhash64(text_or_empty("html")).alias("html_hash"),
        text_or_empty("html").cast("binary").alias("payload"),
    ).mapInArrow(
        lambda batches: _to_record_batches(iter_chunks(batches), schema),
        from_arrow_schema(schema),
    )


def _build_record_headers(chunks: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Build a header row per record that sorts before its chunks; duplicates get ``refers_to``."""
    payload_keys = ["payload_digest", "payload_bytes"]
    records = materialise(
        chunks.where("is_last").select("record_id", "page_id", "url", *payload_keys)
    )
    original_id = F.min(struct(isnull("page_id"), "page_id", "record_id"))["record_id"]
    originals = (
        records.where(col("payload_bytes") >= min_revisit_bytes)
        .groupBy(*payload_keys)
        .agg(original_id.alias("refers_to"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    return skew_safe_join(records, originals, payload_keys, "left").withColumns(
        {"refers_to": nullif("refers_to", "record_id"), "chunk_no": lit(-1)}
    )


def write_archives(
    chunks: DataFrame,
    output_dir: str,
    *,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
    captured_at: datetime | None = None,
    compression_level: int = 1,
) -> DataFrame:
    """Write chunks as ``.warc.gz`` files and return the record and byte counts per ``archive``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the record with the lowest page id
    is written as a response and the rest as revisits. Null ids sort last, and record id breaks
    ties. A null URL is written as ``about:blank``. Files roll over once they reach
    ``archive_bytes``, and empty input produces no files. ``output_dir`` must be new or empty. A
    retried task overwrites its own files.
    """
    spark = chunks.sparkSession
    output_dir = folders.qualify_path(spark, output_dir)
    folders.create(spark, output_dir)
    if folders.list_entries(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        records = (
            record_rows for _, record_rows in groupby(rows, itemgetter("record_id"))
        )
        for file_no, first_record in enumerate(records):
            archive = f"{output_dir}/part-{TaskContext.get().partitionId():05}-{file_no:03}.warc.gz"
            with warc_streams.new_archive(archive) as stream:
                for count, record_rows in enumerate(chain([first_record], records), 1):
                    warc_streams.write_record(
                        stream, next(record_rows), record_rows, date, compression_level
                    )
                    stats = {
                        "archive": [archive],
                        "records": [count],
                        "bytes": [stream.tell()],
                    }
                    if stream.tell() >= archive_bytes:
                        break
            yield pa.record_batch(stats)

    with staged_job(spark) as finish:
        return finish(
            _build_record_headers(chunks, min_revisit_bytes)
            .unionByName(
                chunks.select("record_id", "chunk_no", "data"), allowMissingColumns=True
            )
            .repartition("record_id")
            .sortWithinPartitions("record_id", "chunk_no")
            .mapInArrow(write_partition, "archive string, records bigint, bytes bigint")
        )


def read_archives(
    spark: SparkSession, input_dir: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files in ``input_dir`` as chunks, one task per file.

    Rows also include ``record_type``, ``refers_to`` (a revisit's original record id),
    ``stated_digest`` (from the header) and the source ``archive``. Payloads exclude HTTP headers.
    """

    def iter_chunks(batches: Batches) -> Iterator[dict]:
        for archive in (
            path for batch in batches for path in batch["path"].to_pylist()
        ):
            for chunk in warc_streams.read_archive(archive, chunk_bytes):
                yield chunk | {"archive": archive}

    schema = pa.schema(_CHUNK_FIELDS | _HEADER_FIELDS)
    files = spark.read.load(input_dir, "binaryFile", pathGlobFilter="*.{warc,warc.gz}")
    return (
        files.select("path")
        .repartitionByRange(max(1, len(files.inputFiles())), "path")
        .mapInArrow(
            lambda batches: _to_record_batches(iter_chunks(batches), schema),
            from_arrow_schema(schema),
        )
    )


def list_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record from :func:`read_archives`, with revisits resolved.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to`` (a revisit's original page id), ``is_intact`` (whether the payload matches the
    header digest), ``url`` and ``archive``. A revisit reports its original's payload size and
    digest, or nulls if the original is not in ``chunks``.
    """
    is_revisit = col("record_type") == warc_streams.REVISIT
    stored_payload = struct(
        lit(None).cast("bigint").alias("page_id"), "payload_bytes", "payload_digest"
    )
    payload = when(is_revisit, col("original")).otherwise(stored_payload)
    with staged_job(chunks.sparkSession) as finish:
        records = materialise(chunks.where("is_last").drop("data"))
        originals = (
            records.where(~is_revisit & isnotnull("record_id"))
            .groupBy(col("record_id").alias("refers_to"))
            .agg(
                F.min(struct("page_id", "payload_bytes", "payload_digest")).alias(
                    "original"
                )
            )
        )
        return finish(
            skew_safe_join(records, originals, ["refers_to"], "left").select(
                "page_id",
                payload["payload_bytes"].alias("payload_bytes"),
                payload["payload_digest"].alias("payload_digest"),
                "record_type",
                payload["page_id"].alias("refers_to"),
                (payload["payload_digest"] == col("stated_digest")).alias("is_intact"),
                "url",
                "archive",
            )
        )

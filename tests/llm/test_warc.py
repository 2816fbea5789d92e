"""Tests for writing and reading WARC archives. All pages are synthetic."""

import base64
import gzip
import hashlib
import io
import tracemalloc
import zlib
from collections import Counter

import pytest

from repotally.llm import queries, warc, warc_streams
from tests.llm.corpus import (
    collect_multiset,
    generate_prose,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import make_df

PAGES_SCHEMA = "page_id bigint, url string, html string"
RECORD_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)

EDGE_CASE_PAGES = [
    (5, "https://a.example/é", "<p>é😀</p>"),
    (2, "https://b.example/\r\nWARC-Type: forged", "<p>é😀</p>"),
    (None, "https://c.example/", "<p>é😀</p>"),
    (3, None, None),
    (4, "", ""),
    (6, "https://d.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00"),
    (7, "https://e.example/", generate_prose(20_000, "long")),
    (7, "https://e.example/", "x" * 1000),
    (0, "https://f.example/", "x" * 2000),
]


def compute_digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def expected_records(pages, min_revisit_bytes=0):
    first_page_by_payload = {}
    for page_id, _, html in sorted(pages, key=lambda page: (page[0] is None, page[0])):
        payload = (html or "").encode()
        original_id = (
            first_page_by_payload.get(payload)
            if len(payload) >= min_revisit_bytes
            else None
        )
        first_page_by_payload.setdefault(payload, page_id)
        record_type = "response" if original_id is None else "revisit"
        yield page_id, len(payload), compute_digest(payload), record_type, original_id


def test_edge_case_pages_round_trip_in_chunks(spark, tmp_path):
    archive_dir = str(tmp_path / "with space")
    pages = with_clashing_columns(
        make_df(spark, EDGE_CASE_PAGES * 2, PAGES_SCHEMA).repartition(4)
    )
    archives = warc.write_archives(
        warc.chunk_pages(pages, 1000), archive_dir, archive_bytes=600
    )
    assert archives.count() > 1 and archives.groupBy().sum("records").first()[0] == len(
        EDGE_CASE_PAGES
    )

    chunks = warc.read_archives(spark, archive_dir, 777)
    payloads = {}
    for chunk in (
        chunks.filter("record_type = 'response'").orderBy("chunk_no").collect()
    ):
        payload_prefix = payloads[chunk.record_id] = (
            payloads.get(chunk.record_id, b"") + chunk.data
        )
        assert len(chunk.data) <= 777
        assert (chunk.payload_bytes, chunk.payload_digest) == (
            len(payload_prefix),
            compute_digest(payload_prefix),
        )
    assert sorted(payloads.values()) == sorted(
        {(page[2] or "").encode() for page in EDGE_CASE_PAGES}
    )
    records = warc.list_records(chunks)
    assert collect_multiset(records.filter("is_intact"), *RECORD_COLUMNS) == Counter(
        expected_records(EDGE_CASE_PAGES)
    )


def test_small_payloads_skip_deduplication_and_each_record_is_a_gzip_member(
    spark, tmp_path
):
    chunks = warc.chunk_pages(make_df(spark, EDGE_CASE_PAGES, PAGES_SCHEMA))
    warc.write_archives(chunks, str(tmp_path), min_revisit_bytes=1)
    records = warc.list_records(warc.read_archives(spark, str(tmp_path)))
    assert collect_multiset(records, *RECORD_COLUMNS) == Counter(
        expected_records(EDGE_CASE_PAGES, 1)
    )

    members = []
    remaining = b"".join(path.read_bytes() for path in tmp_path.iterdir())
    while remaining:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    assert len(members) == len(EDGE_CASE_PAGES)
    for member in members:
        header, _, block = member.partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n") and block.endswith(b"\r\n\r\n")
        assert header.endswith(b"Content-Length: %d" % (len(block) - 4))
    with pytest.raises(FileExistsError):
        warc.write_archives(chunks, str(tmp_path))


def test_streams_large_record_with_bounded_memory(tmp_path):
    size = 64 << 20
    path = f"file:{tmp_path}/large.warc.gz"
    header = {"record_id": "<urn:x>", "page_id": 1, "url": None, "refers_to": None}
    header |= {"payload_bytes": size, "payload_digest": compute_digest(bytes(size))}
    tracemalloc.start()
    with warc_streams.new_archive(path) as stream:
        chunks = ({"chunk_no": n, "data": bytes(1 << 16)} for n in range(size >> 16))
        warc_streams.write_record(stream, header, chunks, "2024-07-01T00:00:00Z", 1)
    (last_chunk,) = [
        chunk for chunk in warc_streams.read_archive(path, 1 << 16) if chunk["is_last"]
    ]
    peak_memory = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (last_chunk["payload_bytes"], last_chunk["payload_digest"]) == (
        size,
        last_chunk["stated_digest"],
    )
    assert peak_memory < size / 10


def test_reads_uncompressed_third_party_archive_and_rejects_truncated_files(tmp_path):
    record = b"WARC/1.0\r\nwarc-type: resource\r\nX: a\r\n b\r\n"
    record += b"content-length: 5\r\n\r\nhello\r\n\r\n"
    (tmp_path / "whole.warc").write_bytes(record * 2)
    chunks = warc_streams.read_archive(f"file:{tmp_path}/whole.warc", 9)
    assert [(x["record_type"], x["data"]) for x in chunks] == [
        ("resource", b"hello")
    ] * 2
    # These files are intentionally truncated.
    for name, content in ("a.warc", record[:-6]), (
        "b.warc.gz",
        gzip.compress(record)[:-12],
    ):
        (tmp_path / name).write_bytes(content)
        with pytest.raises(ValueError, match="not a sound WARC file"):
            list(warc_streams.read_archive(f"file:{tmp_path}/{name}", 9))


def test_missing_chunk_raises_and_leaves_no_partial_file(tmp_path):
    first_chunk, _, last_chunk = warc_streams.read_chunks(io.BytesIO(b"abc"), 3, 1)
    header = last_chunk | {
        "record_id": "<urn:x>",
        "page_id": 1,
        "url": None,
        "refers_to": None,
    }
    with (
        pytest.raises(ValueError, match="lacks its chunk 1"),
        warc_streams.new_archive(f"file:{tmp_path}/a.warc.gz") as stream,
    ):
        warc_streams.write_record(
            stream, header, [first_chunk, last_chunk], "2024-07-01T00:00:00Z", 1
        )
    assert not list(tmp_path.iterdir())


def test_empty_input_produces_no_archives_or_records(spark, tmp_path):
    assert warc.write_archives(
        warc.chunk_pages(make_df(spark, [], PAGES_SCHEMA)), str(tmp_path)
    ).isEmpty()
    assert warc.list_records(warc.read_archives(spark, str(tmp_path))).isEmpty()


def test_query_matches_reference_on_sample(spark, sample_dir):
    pages = read_sample_rows(sample_dir, "pages", "page_id", "url", "html")
    records = queries.archive_pages(spark, sample_dir)
    assert collect_multiset(records, *RECORD_COLUMNS) == Counter(
        expected_records(pages)
    )

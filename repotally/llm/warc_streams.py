"""Read and write a single WARC file (ISO 28500) as a stream of chunk rows.

The reader and writer hold at most one chunk of a record in memory.
"""

import base64
import gzip
import hashlib
import io
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

from pyarrow.fs import FileSystem

RESPONSE, REVISIT = "response", "revisit"

# Extension header that preserves the page id in the archive.
_PAGE_ID_HEADER = "WARC-Page-ID"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_MAX_HEADER_BYTES = 1 << 24
_GZIP_WBITS = 31


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))


@contextmanager
def new_archive(uri: str) -> Iterator[BinaryIO]:
    """Open a temporary file and move it to ``uri`` on success, overwriting any earlier attempt."""
    file_system, path = _resolve_uri(uri)
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.open"
    try:
        with file_system.open_output_stream(
            temp_path, None, buffer_size=1 << 20
        ) as stream:
            yield stream
    except BaseException:
        file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, path)


def read_chunks(stream: BinaryIO, length: int, chunk_bytes: int) -> Iterator[dict]:
    """Yield the next ``length`` bytes as chunk rows; an empty payload yields one empty chunk.

    ``payload_bytes`` and ``payload_digest`` cover the payload up to the end of each chunk.
    """
    digest, bytes_read = hashlib.sha1(), 0
    for chunk_no, start in enumerate(range(0, max(length, 1), chunk_bytes)):
        data = stream.read(min(chunk_bytes, length - start))
        digest.update(data)
        bytes_read += len(data)
        if bytes_read < min(start + chunk_bytes, length):
            raise ValueError("the archive ends inside a record")
        yield {
            "chunk_no": chunk_no,
            "data": data,
            "payload_bytes": bytes_read,
            "payload_digest": base64.b32encode(digest.digest()).decode(),
            "is_last": bytes_read == length,
        }


def _format_header(first_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def write_record(
    stream: BinaryIO,
    header: dict,
    chunks: Iterable[dict],
    date: str,
    compression_level: int,
) -> None:
    """Write a record as one gzip member. It is a revisit if ``header`` has ``refers_to`` set."""
    is_revisit = header["refers_to"] is not None
    expected_bytes = 0 if is_revisit else header["payload_bytes"]
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": header["payload_bytes"],
        },
    )
    fields = {
        "WARC-Type": REVISIT if is_revisit else RESPONSE,
        "WARC-Record-ID": header["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": quote(
            header["url"] or "about:blank", safe=string.punctuation
        ),
        "WARC-Payload-Digest": f"sha1:{header['payload_digest']}",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
        "WARC-Refers-To": header["refers_to"],
        _PAGE_ID_HEADER: header["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_header) + expected_bytes,
    }
    compressor = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
    stream.write(compressor.compress(_format_header("WARC/1.1", fields) + http_header))
    bytes_written, expected_chunk = 0, 0
    for chunk in chunks:
        if not is_revisit and chunk["chunk_no"] == expected_chunk:
            stream.write(compressor.compress(chunk["data"]))
            bytes_written = bytes_written + len(chunk["data"])
            expected_chunk = expected_chunk + 1
    if bytes_written != expected_bytes:
        raise ValueError(
            f"record {header['record_id']} lacks its chunk {expected_chunk}"
        )
    stream.write(compressor.compress(b"\r\n\r\n") + compressor.flush())


def _read_fields(stream: BinaryIO, max_bytes: int) -> tuple[dict[str, str], int]:
    """Parse headers up to a blank line; return them by lowercase name, and the byte count."""
    fields, bytes_read, name = {}, 0, ""
    while line := stream.readline(min(max_bytes, _MAX_HEADER_BYTES) - bytes_read):
        bytes_read += len(line)
        text = line.decode(errors="replace")
        if not text.strip():
            break
        if text[0] in " \t" and name:
            fields[name] += f" {text.strip()}"
        else:
            name, _, value = text.partition(":")
            name = name.lower()
            fields[name] = value.strip()
    return fields, bytes_read


def _read_records(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    while line := stream.readline(_MAX_HEADER_BYTES):
        if not line.strip():
            continue
        fields, _ = _read_fields(stream, _MAX_HEADER_BYTES)
        if (
            not line.startswith(b"WARC/")
            or not fields.get("content-length", "").isdecimal()
        ):
            raise ValueError(f"expected the header of a record, found {line[:40]!r}")
        length = int(fields["content-length"])
        if fields.get("content-type", "").startswith("application/http"):
            length -= _read_fields(stream, length)[1]
        page_id = fields.get(_PAGE_ID_HEADER.lower())
        digest = fields.get("warc-payload-digest", "")
        header = {
            "record_id": fields.get("warc-record-id"),
            "page_id": int(page_id) if page_id else None,
            "url": fields.get("warc-target-uri"),
            "record_type": fields.get("warc-type"),
            "refers_to": fields.get("warc-refers-to"),
            "stated_digest": (
                digest.removeprefix("sha1:") if digest.startswith("sha1:") else None
            ),
        }
        for chunk in read_chunks(stream, length, chunk_bytes):
            yield header | chunk


def read_archive(uri: str, chunk_bytes: int) -> Iterator[dict]:
    """Yield all chunk rows of a plain or gzipped WARC file; raise ``ValueError`` if corrupt."""
    file_system, path = _resolve_uri(uri)
    with io.BufferedReader(file_system.open_input_stream(path, None), 1 << 20) as raw:
        stream = gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else raw
        try:
            yield from _read_records(stream, chunk_bytes)
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise ValueError(f"{uri} is not a sound WARC file: {error}") from error

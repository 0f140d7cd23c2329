"""Stream chunked record rows to and from gzipped WARC 1.1 files (ISO 28500).

Both the reader and the writer hold at most one payload chunk in memory and keep a running SHA-1.
"""

from __future__ import annotations

import base64
import hashlib
import io
import os
import string
import zlib
from collections.abc import Iterator
from itertools import count
from typing import BinaryIO
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs

RECORD_END = b"\r\n\r\n"
MAX_LINE_BYTES = 1024 * 1024
GZIP_LEVEL = 3
# Standard profile URI for a revisit record whose payload is identical to an earlier record's.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

READ_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "target_uri": pa.string(),
        "refers_to": pa.string(),
        "chunk_no": pa.int32(),
        "data": pa.binary(),
        "digest_so_far": pa.string(),
        "is_last": pa.bool_(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path or URI to an Arrow filesystem and a path within it."""
    scheme = urlsplit(location).scheme
    if scheme in ("", "file"):
        local_path = (
            "/" + location.removeprefix("file:").lstrip("/") if scheme else location
        )
        return fs.LocalFileSystem(), os.path.abspath(local_path)
    return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))


def _format_header_block(start_line: str, headers: dict[str, object]) -> bytes:
    lines = [start_line, *(f"{name}: {value}" for name, value in headers.items())]
    return "\r\n".join(lines).encode() + RECORD_END


def _quote_uri(uri: str | None) -> str:
    return quote(uri or "about:blank", safe=string.punctuation)


def _build_record_headers(chunk: dict, date: str) -> bytes:
    """Build the WARC and HTTP headers. Revisits keep the HTTP headers, preserving payload length."""
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": chunk["payload_bytes"],
    }
    http_block = _format_header_block("HTTP/1.1 200 OK", http_headers)
    digest = base64.b32encode(bytes.fromhex(chunk["payload_digest"])).decode()
    warc_headers = {
        "WARC-Type": chunk["record_type"],
        "WARC-Record-ID": f"<{chunk['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": _quote_uri(chunk["target_uri"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_block) + chunk["payload_bytes"],
    }
    if chunk["record_type"] == "revisit":
        warc_headers["Content-Length"] = len(http_block)
        warc_headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": f"<{chunk['refers_to']}>",
        }
    return _format_header_block("WARC/1.1", warc_headers) + http_block


def write_record(
    out: BinaryIO, first_chunk: dict, remaining_chunks: Iterator[dict], date: str
) -> None:
    """Write one record as a gzip member, consuming its later chunks from ``remaining_chunks``."""
    compressor = zlib.compressobj(GZIP_LEVEL, wbits=16 + zlib.MAX_WBITS)
    digest = hashlib.sha1()
    out.write(compressor.compress(_build_record_headers(first_chunk, date)))
    for chunk_no in count():
        chunk = next(remaining_chunks, {}) if chunk_no else first_chunk
        if (chunk.get("record_id"), chunk.get("chunk_no")) != (
            first_chunk["record_id"],
            chunk_no,
        ):
            raise ValueError(
                f"chunk {chunk_no} of {first_chunk['record_id']} is missing or misplaced"
            )
        digest.update(chunk["data"])
        out.write(compressor.compress(chunk["data"]))
        if chunk["is_last"]:
            break
    if (
        first_chunk["record_type"] != "revisit"
        and digest.hexdigest() != first_chunk["payload_digest"]
    ):
        raise ValueError(
            f"the chunks of {first_chunk['record_id']} do not match its digest"
        )
    out.write(compressor.compress(RECORD_END) + compressor.flush())


def _read_headers(
    stream: BinaryIO, max_bytes: float = float("inf")
) -> tuple[dict[str, str], int]:
    """Read up to a blank line and return the headers, keyed by lowercase name, and the byte count."""
    headers, name, bytes_read = {}, "", 0
    while True:
        line = stream.readline(min(MAX_LINE_BYTES, max_bytes - bytes_read))
        bytes_read += len(line)
        text = line.decode(errors="replace")
        if not text.strip():
            return headers, bytes_read
        if text[0] in " \t" and headers:
            headers[name] = f"{headers[name]} {text.strip()}".lstrip()
        else:
            name, _, value = text.partition(":")
            headers[name := name.strip().lower()] = value.strip()


def _parse_header_digest(headers: dict[str, str]) -> str | None:
    """Return the declared payload SHA-1 as hex, if any. Archives encode it in Base32 or Base16."""
    algorithm, _, value = headers.get("warc-payload-digest", "").partition(":")
    if algorithm.lower() != "sha1":
        return None
    return (
        base64.b32decode(value, casefold=True).hex()
        if len(value) == 32
        else value.lower()
    )


def _read_record(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    warc_headers, _ = _read_headers(stream)
    if not warc_headers.get("content-length", "").isdigit():
        raise ValueError("a record states no length")
    record = {
        "record_id": warc_headers.get("warc-record-id", "").strip("<>"),
        "record_type": warc_headers.get("warc-type"),
        "target_uri": warc_headers.get("warc-target-uri"),
        "refers_to": warc_headers.get("warc-refers-to", "").strip("<>") or None,
    }
    payload_bytes = int(warc_headers["content-length"])
    http_headers = {}
    expected_digest = _parse_header_digest(warc_headers)
    if warc_headers.get("content-type", "").startswith("application/http"):
        http_headers, header_bytes = _read_headers(stream, payload_bytes)
        payload_bytes -= header_bytes

    digest = hashlib.sha1()
    for chunk_no, start in enumerate(range(0, max(payload_bytes, 1), chunk_bytes)):
        read_size = min(chunk_bytes, payload_bytes - start)
        if len(data := stream.read(read_size)) < read_size:
            raise ValueError(f"{record['record_id']} is cut short")
        digest.update(data)
        running_digest = digest.hexdigest()
        is_last = start + read_size == payload_bytes
        chunk = {
            "chunk_no": chunk_no,
            "data": data,
            "digest_so_far": running_digest,
            "is_last": is_last,
        }
        if is_last and record["record_type"] == "revisit":
            content_length = http_headers.get("content-length", "")
            chunk["payload_bytes"] = (
                int(content_length) if content_length.isdigit() else None
            )
            chunk["payload_digest"] = expected_digest
        elif is_last:
            if expected_digest not in (None, running_digest):
                raise ValueError(
                    f"the payload of {record['record_id']} does not match its digest"
                )
            chunk |= {"payload_bytes": payload_bytes, "payload_digest": running_digest}
        yield record | chunk


def read_file(location: str, chunk_bytes: int) -> Iterator[dict]:
    """Yield all record chunks in a ``.warc`` or ``.warc.gz`` file as ``READ_SCHEMA`` rows."""
    filesystem, path = resolve_filesystem(location)
    with io.BufferedReader(filesystem.open_input_stream(path), 1 << 16) as stream:
        while line := stream.readline(MAX_LINE_BYTES):
            if line.startswith(b"WARC/"):
                yield from _read_record(stream, chunk_bytes)
            elif line.strip():
                raise ValueError(f"{location} holds something other than WARC records")

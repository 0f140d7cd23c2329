"""Read and write web archives as a chunked record table, with one row per record ID and chunk.

Pages are converted to this format, which can be streamed to and from WARC files. Each row holds at
most one chunk, regardless of the size of the record.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    replace,
    sequence,
    sha1,
    substring,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tabmill.llm.corpus import Batches, map_batches, to_utf8_bytes
from tabmill.llm.warc_files import (
    READ_SCHEMA,
    read_file,
    resolve_filesystem,
    write_record,
)
from tabmill.operators.joins import lookup_join
from tabmill.sources import files

CHUNK_BYTES = 64 * 1024
MIN_REVISIT_BYTES = 1_000
ARCHIVE_BYTES = 128 * 1024 * 1024
BATCH_BYTES, BATCH_ROWS = 8 * 1024 * 1024, 4_096
MANIFEST = "_manifest"

_RECORD_PREFIX = "urn:x-page:"


def _record_id(page_id_col: str) -> Column:
    return concat_ws("", lit(_RECORD_PREFIX), col(page_id_col))


def parse_page_id(record_id_col: str) -> Column:
    """Extract the page ID from a record ID generated by :func:`chunk_pages`."""
    return replace(col(record_id_col), lit(_RECORD_PREFIX)).try_cast("long")


def chunk_pages(
    pages: DataFrame,
    chunk_bytes: int = CHUNK_BYTES,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Convert ``page_id, url, html`` rows to chunked records, keeping a record's chunks contiguous.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest
    ID becomes the response record, and the rest become revisit records with one empty chunk. Every
    input row, including duplicates, produces a record. Null HTML is treated as an empty payload,
    and null IDs sort lowest.
    """
    payloads = pages.select(
        "page_id",
        col("url").cast("string").alias("target_uri"),
        to_utf8_bytes("html").alias("payload"),
        length(to_utf8_bytes("html")).cast("long").alias("payload_bytes"),
        sha1(to_utf8_bytes("html")).alias("payload_digest"),
    )
    dedup_keys = ["payload_digest", "payload_bytes"]
    originals = (
        payloads.where(col("payload_bytes") >= min_revisit_bytes)
        .groupBy(*dedup_keys)
        .agg(F.max("page_id").alias("original"), count("*").alias("copies"))
        .where("copies > 1")
    )
    is_revisit = expr("original IS NOT NULL AND original IS DISTINCT FROM page_id")
    stored_bytes = when(is_revisit, 0).otherwise(col("payload_bytes"))
    last_chunk_no = greatest(ceil(stored_bytes / chunk_bytes) - 1, lit(0)).cast("int")
    slice_length = least(stored_bytes, lit(chunk_bytes)).cast("int")
    return (
        lookup_join(payloads, originals, dedup_keys)
        .withColumn("chunk_no", explode(sequence(lit(0), last_chunk_no)))
        .select(
            _record_id("page_id").alias("record_id"),
            when(is_revisit, "revisit").otherwise("response").alias("record_type"),
            "target_uri",
            when(is_revisit, _record_id("original")).alias("refers_to"),
            "chunk_no",
            substring("payload", col("chunk_no") * chunk_bytes + 1, slice_length).alias(
                "data"
            ),
            (col("chunk_no") == last_chunk_no).alias("is_last"),
            *dedup_keys,
        )
    )


def _write_files(
    folder: str, date: str, archive_bytes: int, batches: Batches
) -> Batches:
    """Write a partition to WARC files, yielding one manifest row per file.

    Files get their final name only once complete, so a retried task overwrites its own output.
    """
    filesystem, path = resolve_filesystem(folder)
    chunks = (chunk for batch in batches for chunk in batch.to_pylist())
    for file_no, file_first_chunk in enumerate(chunks):
        filename = f"pages-{TaskContext.get().partitionId():06d}-{file_no:04d}.warc.gz"
        temp_path = f"{path}/.{filename}.{uuid.uuid4().hex}.open"
        num_records = 0
        filesystem.create_dir(path)
        with filesystem.open_output_stream(temp_path, buffer_size=1 << 20) as out:
            for first_chunk in chain([file_first_chunk], chunks):
                write_record(out, first_chunk, chunks, date)
                num_records += 1
                if out.tell() >= archive_bytes:
                    break
        filesystem.move(temp_path, f"{path}/{filename}")
        yield pa.record_batch(
            {"path": [f"{folder}/{filename}"], "records": [num_records]}
        )


def write_archives(
    chunks: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write :func:`chunk_pages` output as WARC files in a new directory shared by all executors.

    Returns a manifest with ``path`` and ``records`` for each file. Spark commits the manifest under
    ``folder``, so it lists only output from successful tasks. A record's chunks must be contiguous
    and in order, and are validated against its digest. A null URI is written as ``about:blank``,
    and empty input produces no WARC files.
    """
    spark = chunks.sparkSession
    folder = folder.rstrip("/")
    if files.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    date = (
        (captured_at or datetime.now()).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    manifest = map_batches(
        chunks,
        partial(_write_files, folder, date, archive_bytes),
        "path string, records long",
    )
    manifest.write.parquet(f"{folder}/{MANIFEST}/files")
    return spark.read.schema(manifest.schema).parquet(f"{folder}/{MANIFEST}/files")


def _batch_chunks(chunks: Iterable[dict]) -> Batches:
    buffer, buffered_bytes = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        buffered_bytes += len(chunk["data"])
        if buffered_bytes >= BATCH_BYTES or len(buffer) >= BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(buffer, READ_SCHEMA)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, READ_SCHEMA)


def _read_files(chunk_bytes: int, batches: Batches) -> Batches:
    paths = (path for batch in batches for path in batch["path"].to_pylist())
    return _batch_chunks(
        chunk for path in paths for chunk in read_file(path, chunk_bytes)
    )


def read_archives(manifest: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the WARC files in the ``path`` column into a chunked record table, one task per file.

    ``digest_so_far`` is the running SHA-1 of the payload through the current chunk. The last chunk
    also has ``payload_bytes`` and ``payload_digest``; for a revisit record, these describe the
    referenced payload. A truncated record or digest mismatch fails the job.
    """
    paths = manifest.select("path").repartition(max(manifest.count(), 1))
    schema = from_arrow_schema(READ_SCHEMA).toDDL()
    return map_batches(paths, partial(_read_files, chunk_bytes), schema)

import gzip
import hashlib
import tracemalloc

import pyarrow.parquet as pq
import pytest

from tabmill.llm import jobs
from tabmill.llm.warc import chunk_pages, read_archives, write_archives
from tabmill.llm.warc_files import read_file
from tabmill.plans.catalog import equivalent_sql
from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.tables import assert_same_table, collect_sorted_rows, run_sql

PAGE_SCHEMA = "page_id long, url string, html string"
# Synthetic header injected into a payload and a URL to mimic WARC record framing.
FORGED_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
ROWS = [
    (1, "https://a.example/é b", "é" * 500),
    (2, None, "é" * 500),
    (3, "https://a.example/" + FORGED_WARC_HEADER, FORGED_WARC_HEADER),
    (4, "https://a.example/", None),
    (5, "https://a.example/", ""),
    (6, "https://a.example/", "x" * 999),
    (7, "https://a.example/", "x" * 999),
    (-8, "https://a.example/", generate_text(8, 60_000)),
    (9, "https://a.example/", "y" * 2000),
    (9, "https://a.example/", "y" * 2000),
    (None, "https://a.example/", "y" * 2000),
]


@pytest.mark.parametrize("rows", [ROWS, []])
def test_job_matches_equivalent_sql(spark, table, tmp_path, rows):
    pq.write_table(
        with_conflicting_columns(table(PAGE_SCHEMA, rows)).toArrow(),
        tmp_path / "pages.parquet",
    )
    expected = run_sql(equivalent_sql(jobs.archived_pages), str(tmp_path))
    assert_same_table(jobs.archived_pages(spark, str(tmp_path)).toArrow(), expected)


def test_chunks_contain_payload_and_running_digest(table, tmp_path):
    chunks = chunk_pages(table(PAGE_SCHEMA, ROWS).coalesce(1), chunk_bytes=777)
    manifest = write_archives(chunks, str(tmp_path), archive_bytes=1000)
    assert manifest.count() > 2 and manifest.groupBy().sum().first()[0] == len(ROWS)
    record_chunks = read_archives(manifest, chunk_bytes=50_000).filter(
        "record_id LIKE '%-8'"
    )
    payload = b""
    for _, data, digest in collect_sorted_rows(
        record_chunks.select("chunk_no", "data", "digest_so_far")
    ):
        payload += data
        assert len(data) <= 50_000 and digest == hashlib.sha1(payload).hexdigest()
    assert payload.decode() == ROWS[7][2]

    text = gzip.decompress(min(tmp_path.glob("*.warc.gz")).read_bytes()).decode()
    assert (
        text.startswith("WARC/1.1\r\nWARC-Type: revisit\r\n")
        and "/%C3%A9%20b\r\n" in text
    )
    with pytest.raises(FileExistsError):
        write_archives(chunks, str(tmp_path))


def test_missing_chunk_raises_and_writes_no_archive(table, tmp_path):
    chunks = chunk_pages(table(PAGE_SCHEMA, ROWS[7:8])).filter("chunk_no != 1")
    with pytest.raises(Exception, match="chunk 1 .* is missing"):
        write_archives(chunks, str(tmp_path))
    assert not list(tmp_path.glob("*.warc.gz"))


def test_large_third_party_record_is_read_in_bounded_memory(tmp_path):
    size = 40 * 1024 * 1024
    header = f"WARC/1.0\r\nwarc-type: resource\r\nContent-Length:\r\n {size}\r\n\r\n".encode()
    (tmp_path / "big.warc.gz").write_bytes(
        gzip.compress(header + bytes(size) + b"\r\n\r\n", 1)
    )
    tracemalloc.start()
    chunk_sizes = [
        len(chunk["data"]) for chunk in read_file(f"{tmp_path}/big.warc.gz", 65_536)
    ]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(chunk_sizes) == size and peak_bytes < 1024 * 1024


@pytest.mark.parametrize("payload, complaint", [("abd", "digest"), ("ab", "cut short")])
def test_corrupt_record_raises(tmp_path, payload, complaint):
    # These synthetic records are deliberately corrupted.
    digest = hashlib.sha1(b"abc").hexdigest()
    record = f"WARC/1.1\r\nWARC-Payload-Digest: sha1:{digest}\r\nContent-Length: 3\r\n\r\n{payload}"
    (tmp_path / "bad.warc").write_bytes(record.encode())
    with pytest.raises(ValueError, match=complaint):
        list(read_file(f"{tmp_path}/bad.warc", 100))

import gzip
import hashlib
import random

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tablefit.llm.queries import archived_pages
from tablefit.llm.warc import Archive, read_warc_files, write_warc_files
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    write_sample_tables,
    pages,
    read_stored_rows,
)
from tests.support import assert_same_rows

# Synthetic data: payloads near the revisit size threshold, and payloads that resemble WARC headers.
BODIES = [
    *EDGE_CASE_TEXTS,
    "a" * 99,
    "é" * 50,
    "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n" * 9,
]
URLS = [None, "http://a.example/é", "http://a.example/\r\n\r\nWARC-Type: x"]
ROWS = [
    (900 - i, URLS[i % 3], body)
    for i, body in enumerate(BODIES * 2 + [None, "b" * 100] * 300)
]


def reference_index(rows):
    first_id_by_payload = {}
    for page_id, _, html in sorted(rows, key=lambda row: row[0]):
        payload = (html or "").encode()
        original_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        yield page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref


def record(warc_type, block, content_type=b"application/http"):
    headers = b"WARC/1.0\r\nwarc-type:  %b\r\nContent-Type: %b\r\n" % (
        warc_type,
        content_type,
    )
    return headers + b"Content-Length: %d\r\n\r\n%b" % (len(block), block)


def test_archives_pages_as_responses_and_revisits(spark, data_dir, tmp_path):
    for input_dir in write_sample_tables(tmp_path, page_rows=ROWS), data_dir:
        actual = archived_pages(spark, input_dir).drop("target_uri").collect()
        assert_same_rows(actual, reference_index(read_stored_rows(input_dir, "pages")))


def test_deduplicates_payloads_and_round_trips_warc_records(spark, tmp_path):
    archive = Archive.of_pages(pages(spark, ROWS), f"{tmp_path}/archive")
    payloads = pq.read_table(tmp_path / "archive/payloads")["payload"].to_pylist()
    assert sorted(payloads) == sorted({(html or "").encode() for *_, html in ROWS})
    write_warc_files(archive.records(), f"{tmp_path}/files", per_file=100)
    reloaded = read_warc_files(spark, f"{tmp_path}/files").collect()
    assert len(reloaded) == len(ROWS) and sorted(reloaded) == sorted(
        archive.records().collect()
    )


def test_reconstructs_external_records_byte_for_byte(spark, tmp_path):
    image = bytes(range(256)) * 2
    records = [
        record(b"warcinfo", b"software: none\r\n\r\nmore", b"application/warc-fields"),
        record(b"response", b"HTTP/1.0 200 OK\r\nX: \xff\r\n\r\n" + image),
        record(b"response", b"HTTP/1.1 404 Gone\r\n\r\n" + image),
        record(b"request", b"GET / HTTP/1.1"),
        record(b"resource", b"", b"text/plain"),
    ]
    gzip_members = (gzip.compress(raw_record + b"\r\n\r\n") for raw_record in records)
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(gzip_members))
    archive = Archive.of_records(
        read_warc_files(spark, f"{tmp_path}/crawl.warc.gz"), f"{tmp_path}/a"
    )
    assert sorted(row.record for row in archive.records().collect()) == sorted(records)
    assert (
        pq.read_table(tmp_path / "a/payloads")["payload"].to_pylist().count(image) == 1
    )


def test_read_fails_on_corrupt_payload_or_truncated_file(spark, tmp_path):
    Archive.of_pages(pages(spark, [(1, None, "original")]), f"{tmp_path}/good")
    payloads = pq.read_table(tmp_path / "good/payloads")
    (tmp_path / "bad").mkdir()
    corrupted = payloads.set_column(
        1, "payload", pc.binary_reverse(payloads["payload"])
    )
    pq.write_table(corrupted, tmp_path / "bad/payloads")
    pq.write_table(pq.read_table(tmp_path / "good/headers"), tmp_path / "bad/headers")
    with pytest.raises(Exception, match="damaged payload"):
        Archive(spark, f"{tmp_path}/bad").records().collect()
    (tmp_path / "cut.warc").write_bytes(record(b"response", b"whole block")[:-3])
    with pytest.raises(Exception, match="ends inside a record"):
        read_warc_files(spark, f"{tmp_path}/cut.warc").collect()


def test_read_preserves_bytes_across_batches_and_splits(spark, tmp_path):
    rng = random.Random(3)
    # Synthetic data: blocks built from line endings, non-text bytes and WARC record start markers.
    fragments = [
        b"\n",
        b"\r",
        b"\r\n\r\n",
        b"\xff\x00",
        b"\xef\xbb\xbf",
        b"WARC/1.0\r\n",
    ]
    blocks = [
        b"".join(rng.choices(fragments, k=rng.randint(0, 200))) for _ in range(199)
    ]
    records = [
        record(b"resource", block, b"text/plain")
        for block in [b"x" * 5_000_000, *blocks]
    ]
    files = [
        b"".join(raw_record + b"\r\n\r\n" for raw_record in records[i::5])
        for i in range(5)
    ]
    (tmp_path / "plain.warc").write_bytes(files.pop())
    for name, content in zip(
        ["a.warc.gz", "b.warc.gz", "c.warc.gz", "packed", "empty.gz"], [*files, b""]
    ):
        (tmp_path / name).write_bytes(gzip.compress(content))
    for setting, value in ("minPartitionNum", "1"), ("maxPartitionBytes", "2000"):
        session = spark.newSession()
        session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
        session.conf.set(f"spark.sql.files.{setting}", value)
        actual = read_warc_files(session, str(tmp_path)).collect()
        assert sorted(row.record for row in actual) == sorted(records)


def test_read_fails_on_gzip_file_missing_last_payload_byte(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(record(b"response", b"whole block\n")[:-1])
    )
    with pytest.raises(Exception, match="ends inside a record"):
        read_warc_files(spark, str(tmp_path)).collect()

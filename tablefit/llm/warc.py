"""A content-addressed web archive that deduplicates payloads and preserves WARC records byte for byte.

An archive is a directory of two tables. ``payloads`` stores each distinct payload, keyed by its SHA-256
digest. ``headers`` stores, per record, the exact bytes before its payload and that payload's digest.
Joining them reconstructs the records. Digests are verified on write, by comparing the payloads that
share one, and on read, by rehashing.

A table of records has one binary column, ``record``: a WARC 1.1 record without the two line breaks
that follow it in a file.
"""

import gzip
import io
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    length,
    lit,
    lower,
    md5,
    nullif,
    octet_length,
    raise_error,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    sha2,
    struct,
    substr,
    substring_index,
    when,
    xxhash64,
)

from tablefit.llm.arrays import find_run_offsets, unpack_binary
from tablefit.llm.corpus import select_web_pages
from tablefit.llm.scratch import materialize, write_table
from tablefit.llm.spreading import find_hot_keys, lane
from tablefit.operators.lookup import Lookup

MIN_REVISIT_BYTES = 100
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
UNKNOWN_URI = "about:blank"
RECORDS_PER_FILE = 10_000
BATCH_BYTES = 4 << 20

# Constants defined by the WARC 1.1 format (ISO 28500).
CRLF = "\r\n"
HEADER_TERMINATOR = "\r\n\r\n"
HTTP_CONTENT_TYPE = "application/http"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@dataclass(frozen=True)
class Archive:
    """A web archive stored in the directory `path`."""

    spark: SparkSession
    path: str

    @classmethod
    def of_pages(
        cls,
        pages: DataFrame,
        path: str,
        date: str = UNKNOWN_DATE,
        min_revisit_bytes: int = MIN_REVISIT_BYTES,
    ) -> "Archive":
        """Archive one record per page in a new directory. The payload is the UTF-8 encoded HTML.

        Among identical payloads of at least `min_revisit_bytes`, the smallest page id gets the response
        record and the others get a revisit record that refers to it. Duplicate rows produce duplicate
        records. A missing URL becomes `UNKNOWN_URI`, and line breaks in a URL are percent-encoded.
        """
        rows = select_web_pages(pages).select(
            "page_id", "url", col("html").cast("binary").alias("payload")
        )
        rows = rows.withColumns(
            {"digest": sha2("payload", 256), "size": length("payload")}
        )
        _write_payloads(rows, path)
        captures = materialize(rows.drop("payload"), "captures")
        by_digest = captures.filter(col("size") >= min_revisit_bytes).groupBy("digest")
        id_ranges = by_digest.agg(
            F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id")
        )
        first_ids = Lookup.build(
            id_ranges.filter("first_id < last_id").drop("last_id"), ["digest"]
        )
        is_revisit = coalesce(col("page_id") > col("first_id"), lit(False))
        headers = first_ids.attach(captures).select(
            _build_page_header(is_revisit, date).alias("header"),
            when(~is_revisit, col("digest")).alias("digest"),
        )
        write_table(headers, f"{path}/headers")
        return cls(pages.sparkSession, path)

    @classmethod
    def of_records(cls, records: DataFrame, path: str) -> "Archive":
        """Archive existing records of any type unchanged, in a new directory. Nulls are skipped."""
        parts = split_records(records.filter(col("record").isNotNull()))
        parts = parts.withColumn("digest", sha2("payload", 256))
        _write_payloads(parts, path)
        write_table(parts.select("header", "digest"), f"{path}/headers")
        return cls(records.sparkSession, path)

    def records(self) -> DataFrame:
        """Reconstruct every record as it was archived. A missing or corrupt payload fails the read."""
        headers = self.spark.read.parquet(f"{self.path}/headers")
        payloads = self.spark.read.parquet(f"{self.path}/payloads")
        with_digest = headers.filter("digest IS NOT NULL")
        header_only = headers.filter("digest IS NULL")
        hot_keys = find_hot_keys(
            materialize(with_digest.groupBy("digest").count(), "payload-uses")
        )
        with_digest = with_digest.join(hot_keys, "digest", "left").withColumn(
            "lane", lane("header")
        )
        all_salts = explode(sequence(lit(0), coalesce("lanes", lit(1)) - 1))
        payloads = payloads.join(hot_keys, "digest", "left").withColumn(
            "lane", all_salts
        )
        joined = with_digest.join(payloads.hint("merge"), ["digest", "lane"], "left")
        verified_record = when(
            sha2("payload", 256) == col("digest"), concat("header", "payload")
        )
        integrity_error = raise_error(
            concat(lit("Missing or damaged payload "), "digest")
        )
        rebuilt = joined.select(
            verified_record.otherwise(integrity_error).alias("record")
        )
        return rebuilt.unionByName(header_only.select(col("header").alias("record")))

    def page_index(self) -> DataFrame:
        """Build an index of the archived pages by parsing their records.

        Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``
        and ``target_uri``. For a revisit, the payload columns and ``refers_to`` describe the original.
        """
        metadata = struct(
            warc_field("Page-ID").cast("bigint").alias("page_id"),
            length("payload").cast("bigint").alias("size"),
            sha2("payload", 256).alias("digest"),
        )
        parsed = split_records(self.records()).select(
            metadata.alias("own"),
            warc_field("WARC-Type").alias("record_type"),
            warc_field("WARC-Target-URI").alias("target_uri"),
            warc_field("WARC-Record-ID").alias("record_id"),
            warc_field("WARC-Refers-To").alias("named_id"),
        )
        parsed = materialize(parsed, "warc-index")
        referenced_ids = parsed.select("named_id").dropna().distinct()
        originals = parsed.select(
            col("record_id").alias("named_id"), col("own.*")
        ).distinct()
        originals = Lookup.build(
            originals.join(referenced_ids, "named_id", "semi"), ["named_id"]
        )
        return originals.attach(parsed).select(
            col("own.page_id").alias("page_id"),
            coalesce("size", "own.size").alias("payload_bytes"),
            coalesce("digest", "own.digest").alias("payload_digest"),
            "record_type",
            col("page_id").alias("refers_to"),
            "target_uri",
        )


def split_records(records: DataFrame) -> DataFrame:
    """Split records into ``warc_fields`` (text), ``header`` (bytes before the payload) and ``payload``."""
    text = col("record").cast("string")
    rows = records.select(
        "record", substring_index(text, HEADER_TERMINATOR, 1).alias("warc_fields")
    )
    has_http_header = lower(warc_field("Content-Type")).startswith(HTTP_CONTENT_TYPE)
    header_text = when(has_http_header, substring_index(text, HEADER_TERMINATOR, 2))
    rows = rows.withColumn(
        "cut",
        octet_length(coalesce(header_text, "warc_fields")) + len(HEADER_TERMINATOR),
    )
    header = substr("record", lit(1), "cut")
    payload = substr("record", col("cut") + 1)
    return rows.select("warc_fields", header.alias("header"), payload.alias("payload"))


def warc_field(name: str) -> Column:
    """Extract a field's value from ``warc_fields``, or null if it is missing or empty."""
    value = regexp_extract(
        "warc_fields", rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1
    )
    return nullif(value, lit(""))


def write_warc_files(
    records: DataFrame, path: str, per_file: int = RECORDS_PER_FILE
) -> None:
    """Write the records to a new directory of gzipped WARC files that other tools can read."""
    lines = records.select(col("record").cast("string")).dropna()
    lines.write.option("maxRecordsPerFile", per_file).text(
        path, "gzip", lineSep=HEADER_TERMINATOR
    )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read records from plain or gzipped WARC files.

    Files named ``*.gz`` may have any size: Spark never splits them, so their lines stream through one
    task in order. Other files are loaded fully into memory, since a split could begin inside a record.
    """
    is_gzipped = col("_metadata.file_name").endswith(".gz")
    file_id = xxhash64("_metadata.file_path").alias("file")
    line = concat(lit(b"\n"), col("value").cast("binary")).alias("content")
    lines = spark.read.text(path, lineSep="\n").filter(is_gzipped).select(file_id, line)
    whole_files = (
        spark.read.format("binaryFile")
        .load(path)
        .filter(~is_gzipped)
        .select(file_id, "content")
    )
    return lines.unionByName(whole_files).mapInArrow(_read_records, "record binary")


class _ChunkedByteStream(io.RawIOBase):
    """A readable stream over an iterable of byte chunks."""

    def __init__(self, chunks: Iterable[memoryview]) -> None:
        self._pieces = filter(len, chunks)
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        chunk = self._rest or next(self._pieces, self._rest)
        size = min(len(buffer), len(chunk))
        buffer[:size], self._rest = chunk[:size], chunk[size:]
        return size


def _read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse the ``content`` of each ``file`` into records. A file's rows must be consecutive."""
    chunks = (
        (
            batch["file"][start].as_py(),
            unpack_binary(batch["content"][start:end], "u1").data,
        )
        for batch in batches
        for start, end in pairwise(find_run_offsets(batch["file"].to_numpy()))
    )
    records, size = [], 0
    for _, file_chunks in groupby(chunks, itemgetter(0)):
        stream = io.BufferedReader(_ChunkedByteStream(map(itemgetter(1), file_chunks)))
        for record in _scan_records(
            gzip.open(stream) if stream.peek().startswith(b"\x1f\x8b") else stream
        ):
            records.append(record)
            size += len(record)
            if size >= BATCH_BYTES:
                yield pa.record_batch({"record": pa.array(records, pa.binary())})
                records, size = [], 0
    yield pa.record_batch({"record": pa.array(records, pa.binary())})


def _scan_records(stream: BinaryIO) -> Iterator[bytes]:
    header = b""
    while line := stream.readline():
        if line.strip():
            header += line
        elif header:
            length_match = re.search(rb"(?im)^Content-Length:\s*(\d+)", header)
            if not header.startswith(b"WARC/") or not length_match:
                raise ValueError(f"Not a WARC record: {header[:80]!r}")
            block = stream.read(int(length_match[1]))
            if len(block) < int(length_match[1]):
                break
            yield header + line + block
            header = b""
    if header:
        raise ValueError(f"A WARC file ends inside a record: {header[:80]!r}")


def _write_payloads(rows: DataFrame, path: str) -> None:
    """Write distinct payloads, failing on a digest collision. Each task deduplicates by comparing bytes."""
    distinct = rows.select("digest", "payload").distinct()
    write_table(distinct, f"{path}/payloads")
    digest_counts = (
        rows.sparkSession.read.parquet(f"{path}/payloads").groupBy("digest").count()
    )
    if collision := digest_counts.filter("count > 1").first():
        raise ValueError(f"Different payloads share the digest {collision['digest']}")


def _build_page_header(is_revisit: Column, date: str) -> Column:
    """Build the WARC and HTTP headers of a page's record."""
    uri = coalesce("url", lit(UNKNOWN_URI))
    for unsafe_char in " \t\r\n":
        uri = replace(uri, lit(unsafe_char), lit(f"%{ord(unsafe_char):02X}"))
    http_fields = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": col("size"),
    }
    http_header = _build_header_block("HTTP/1.1 200 OK", http_fields)
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": lit(date),
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id("first_id")),
        "Page-ID": col("page_id"),
        "Content-Type": lit(f"{HTTP_CONTENT_TYPE}; msgtype=response"),
        "Content-Length": octet_length(http_header)
        + when(is_revisit, 0).otherwise(col("size")),
    }
    return concat(_build_header_block("WARC/1.1", fields), http_header).cast("binary")


def _build_header_block(first_line: str, fields: dict[str, Column]) -> Column:
    """Build a header from `first_line`, one line per non-null field and a terminating blank line."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat(concat_ws(CRLF, lit(first_line), *lines), lit(HEADER_TERMINATOR))


def _record_id(page_id_col: str) -> Column:
    """Build a name-based UUID from the page id and digest, so it is stable across reruns and retries."""
    hex_digest = md5(concat_ws(":", page_id_col, "digest"))
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )

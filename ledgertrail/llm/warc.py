"""Rewrite gzipped WARC files for random access.

A file compressed as a single gzip stream is not splittable: one task must read it from the start.
Each file is decompressed once, and every record is rewritten as a separate gzip member. A sidecar
index stores the member offsets so that any task can fetch any record.

Tasks open files through PyArrow, so the folders must be on shared storage that it supports: a mounted
folder, HDFS, S3, Google Cloud Storage or Azure, using either Hadoop's URI scheme or PyArrow's. PyArrow
reads credentials from the executors' environment, not from the Hadoop configuration.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from ledgertrail.llm.batches import rows_to_record_batches
from ledgertrail.llm.storage import store

INDEX_SCHEMA = "file STRING, offset BIGINT, length BIGINT, record_id STRING, record_type STRING, url STRING"

_INDEXED_HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
}
_REPORT_ARROW_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "file": pa.string(),
        "records": pa.int64(),
        "fault": pa.string(),
    }
)
_RECORD_ARROW_SCHEMA = pa.schema(
    {
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "payload": pa.binary(),
    }
)
_BLANK_LINE = b"\r\n\r\n"
_READ_CHUNK_BYTES = 2**20
# Map Hadoop URI schemes to their PyArrow equivalents.
_HADOOP_TO_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3", "wasb": "abfs", "wasbs": "abfss"}


def normalise_archives(
    spark: SparkSession, source: str, folder: str, level: int = 4
) -> DataFrame:
    """Rewrite each gzipped WARC file in `source` to a new `folder`, with a sidecar JSON Lines index.

    Record bytes and order are preserved, and each task holds one record in memory at a time.
    Multi-member gzip files are handled the same way. If a file is corrupt, the records before the
    corruption are kept. Files are published only when complete, under deterministic names, so task
    retries are idempotent.

    Returns:
        One row per `source` file, with the output `file` name, its number of `records`, and any error
        message as `fault`.

    Raises:
        ValueError: PyArrow does not support the filesystem of one of the folders. Raised before
            anything is written.
    """
    _resolve_filesystem(folder)
    archives = spark.read.format("binaryFile").load(source).select("path")
    if first_row := archives.first():
        _resolve_filesystem(first_row.path)
    # Fail if the folder exists, so that only this run's own files can be overwritten.
    archives.limit(0).write.text(folder)
    reports = archives.mapInArrow(
        partial(_normalise_partition, folder=folder, level=level),
        "source STRING, file STRING, records BIGINT, fault STRING",
    )
    return store(reports).frame


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index of a folder of normalised archives, with one `INDEX_SCHEMA` row per record."""
    return spark.read.schema(INDEX_SCHEMA).json(
        folder, pathGlobFilter="*.idx", mode="FAILFAST"
    )


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records referenced by the given index rows, fetching only their byte ranges.

    Returns:
        `headers` with lowercased names, `http_head` if the block is an HTTP message, and the rest
        of the block as `payload`.
    """
    return index.select("file", "offset", "length").mapInArrow(
        lambda batches: rows_to_record_batches(
            _fetch_records(batches, folder), _RECORD_ARROW_SCHEMA
        ),
        "headers MAP<STRING, STRING>, http_head BINARY, payload BINARY",
    )


def to_arrow_uri(location: str) -> str:
    """Convert a Spark path to a form PyArrow accepts. Spark paths look like URIs but are not percent-encoded."""
    if location.startswith("/"):
        return location
    scheme, colon, rest = location.partition(":")
    if scheme in ("wasb", "wasbs"):
        rest = rest.replace(".blob.", ".dfs.", 1)
    return quote(
        f"{_HADOOP_TO_ARROW_SCHEMES.get(scheme, scheme)}{colon}{rest}", safe=":/@"
    )


def _normalise_partition(
    batches: Iterator[pa.RecordBatch], folder: str, level: int
) -> Iterator[pa.RecordBatch]:
    paths = (path for batch in batches for path in batch["path"].to_pylist())
    return rows_to_record_batches(
        (_normalise_archive(path, folder, level) for path in paths),
        _REPORT_ARROW_SCHEMA,
    )


def _normalise_archive(source: str, folder: str, level: int) -> dict:
    file_name = f"{posixpath.basename(source).partition('.')[0]}-{hashlib.sha256(source.encode()).hexdigest()[:16]}.warc.gz"
    report = {"source": source, "file": file_name, "records": 0, "fault": None}
    fs, path = _resolve_filesystem(source)
    # The index is published last, so it never references a missing archive.
    with (
        _open_atomic_output(f"{folder}/{file_name}.idx") as index,
        _open_atomic_output(f"{folder}/{file_name}") as archive,
        fs.open_input_stream(path, compression=None) as compressed,
        gzip.GzipFile(fileobj=compressed, mode="rb") as decompressed,
    ):
        try:
            for headers, raw_headers, block in _parse_records(decompressed):
                member = gzip.compress(
                    raw_headers + block + _BLANK_LINE, level, mtime=0
                )
                entry = {
                    "file": file_name,
                    "offset": archive.tell(),
                    "length": len(member),
                }
                entry |= {
                    column: headers.get(header)
                    for column, header in _INDEXED_HEADERS.items()
                }
                archive.write(member)
                index.write(f"{json.dumps(entry)}\n".encode())
                report["records"] += 1
        except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as error:
            report["fault"] = str(error)
    return report


def _fetch_records(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[dict]:
    fs, path = _resolve_filesystem(folder)
    for file_name, entries in groupby(
        (entry for batch in batches for entry in batch.to_pylist()), itemgetter("file")
    ):
        with fs.open_input_file(f"{path}/{file_name}") as archive:
            for entry in entries:
                member = gzip.decompress(
                    archive.read_at(entry["length"], entry["offset"])
                )
                ((headers, _, block),) = _parse_records(io.BytesIO(member))
                http_head, payload = None, block
                if headers.get("content-type", "").startswith("application/http"):
                    http_head, _, payload = block.partition(_BLANK_LINE)
                yield {"headers": headers, "http_head": http_head, "payload": payload}


def _parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """Yield each record's parsed headers, raw header bytes and block. Only Content-Length delimits a block."""
    while line := stream.readline(_READ_CHUNK_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("a record doesn't start with its version")
        headers, raw_headers = {}, bytearray(line)
        while not line.isspace():
            if not (line := stream.readline(_READ_CHUNK_BYTES)):
                raise EOFError("the file ends inside a header")
            raw_headers += line
            name, colon, value = line.decode(errors="replace").partition(":")
            if colon:
                headers[name.lower()] = value.strip()
        if not (length := headers.get("content-length", "")).isdecimal():
            raise ValueError("a record doesn't state its length")
        yield headers, bytes(raw_headers), _read_exactly(stream, int(length))


def _read_exactly(stream: BinaryIO, length: int) -> bytes:
    """Read `length` bytes in chunks, so a corrupt length cannot allocate more memory than the file's contents need."""
    chunks = []
    while length:
        if not (chunk := stream.read(min(length, _READ_CHUNK_BYTES))):
            raise EOFError("the file ends inside a block")
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


@contextmanager
def _open_atomic_output(location: str) -> Iterator[pa.NativeFile]:
    """Open a hidden temporary file for writing, and rename it to `location` on success."""
    fs, path = _resolve_filesystem(location)
    temp_path = f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_READ_CHUNK_BYTES
    ) as stream:
        yield stream
    fs.move(temp_path, path)


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(to_arrow_uri(location))

"""Test WARC archive round trips and random access to individual gzip members."""

from __future__ import annotations

import gzip
import hashlib
import json
import zlib
from datetime import UTC, datetime

import pytest
from pyspark.errors import AnalysisException

from ledgertrail.llm.warc import (
    to_arrow_uri,
    normalise_archives,
    read_index,
    read_records,
)
from ledgertrail.llm.warc_records import describe_captures, write_archives
from tests.llm.corpora import (
    documents,
    sort_row_numbers_by_id,
    random_text,
    build_rows_with_edge_cases,
)

PAGE_SCHEMA = "page_id BIGINT, html STRING, url STRING"
CAPTURE_TIME = datetime(2024, 3, 1, 12, tzinfo=UTC)


def compute_expected_captures(rows):
    """Yield the ID, payload size, payload digest, record type and referenced page ID for each page."""
    first_row_by_payload = {}
    for row_no in sort_row_numbers_by_id(rows):
        page_id = rows[row_no][0]
        payload = (rows[row_no][1] or "").encode()
        first_row_no = (
            first_row_by_payload.setdefault(payload, row_no)
            if len(payload) >= 100
            else row_no
        )
        type_and_reference = (
            ("response", None)
            if first_row_no == row_no
            else ("revisit", rows[first_row_no][0])
        )
        yield page_id, len(payload), hashlib.sha256(
            payload
        ).hexdigest(), *type_and_reference


def build_warc_record(record_id, block):
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:{record_id}>\r\nContent-Length: {len(block)}"
    return b"\r\n\r\n".join([header.encode(), block, b""])


def decompress_single_member(compressed):
    decompressor = zlib.decompressobj(31)
    decompressed = decompressor.decompress(compressed)
    assert decompressor.eof and not decompressor.unused_data
    return decompressed


def round_trip(spark, folder, rows):
    raw_dir = f"{folder}/one stream"
    normalised_dir = f"{folder}/100% members"
    write_archives(documents(spark, rows, PAGE_SCHEMA), raw_dir, CAPTURE_TIME)
    assert (
        normalise_archives(spark, raw_dir, normalised_dir)
        .where("fault IS NOT NULL")
        .isEmpty()
    )
    return describe_captures(
        read_records(read_index(spark, normalised_dir), normalised_dir)
    ).collect()


def test_round_trip_preserves_pages_and_stores_duplicates_as_revisits(
    spark, tmp_path, either_join
):
    # Synthetic content that mimics a WARC record boundary and header.
    fake_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\nPage-Id: 99\r\n\r\n"
    pages = build_rows_with_edge_cases(
        [
            random_text(1, 99),
            fake_header * 3,
            *["é" * 50] * 3,
            *["x" * 99] * 2,
            random_text(2, 50),
        ]
    )
    rows = [
        (*page, [None, f"http://a.test/{fake_header}", "http://b.test/é"][i % 3])
        for i, page in enumerate(pages)
    ]
    actual = round_trip(spark, f"file:{tmp_path}", rows)
    assert sorted((row[:5] for row in actual), key=repr) == sorted(
        compute_expected_captures(rows), key=repr
    )
    streams = [
        decompress_single_member(path.read_bytes())
        for path in (tmp_path / "one stream").glob("*.gz")
    ]
    assert sum(stream.count(("é" * 50).encode()) for stream in streams) == 1
    assert sorted(streams) == sorted(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*/*.warc.gz")
    )


def test_writes_one_gzip_member_per_record_and_reports_corruption(spark, tmp_path):
    records = [build_warc_record(i, bytes(range(256)) * i**3) for i in range(20)]
    # Synthetic archives; the last three are deliberately malformed.
    sources = {
        "whole": gzip.compress(b"".join(records)),
        "members": b"".join(map(gzip.compress, records)),
        "cut": gzip.compress(b"".join(records)[:-100]),
        "garbled": gzip.compress(b"".join([*records[:3], b"junk\r\n", *records[3:]])),
        "plain": records[0],
    }
    (tmp_path / "in").mkdir()
    for name, contents in sources.items():
        (tmp_path / "in" / f"{name}.warc.gz").write_bytes(contents)
    output_dir = tmp_path / "out"
    reports = normalise_archives(spark, str(tmp_path / "in"), str(output_dir)).collect()
    outcomes = {
        report.file.partition("-")[0]: (report.records, report.fault is None)
        for report in reports
    }
    assert outcomes == {
        "whole": (20, True),
        "members": (20, True),
        "cut": (19, False),
        "garbled": (3, False),
        "plain": (0, False),
    }
    for report in reports:
        archive, index = (output_dir / report.file).read_bytes(), (
            output_dir / f"{report.file}.idx"
        ).read_text()
        members = [
            archive[entry["offset"] :][: entry["length"]]
            for entry in map(json.loads, index.splitlines())
        ]
        assert list(map(decompress_single_member, members)) == records[: report.records]
    selected_df = read_records(
        read_index(spark, str(output_dir)).where("record_id = '<urn:2>'"),
        str(output_dir),
    )
    assert [row.payload for row in selected_df.collect()] == [bytes(range(256)) * 8] * 4
    with pytest.raises(AnalysisException, match="already exists"):
        normalise_archives(spark, str(tmp_path / "in"), str(output_dir))


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert round_trip(spark, tmp_path, []) == []


# The bucket and storage account names are fictitious.
@pytest.mark.parametrize(
    ("location", "uri"),
    [
        ("s3a://crawl/may 2024", "s3://crawl/may%202024"),
        (
            "wasbs://crawl@pages.blob.core.windows.net/a.blob.gz",
            "abfss://crawl@pages.dfs.core.windows.net/a.blob.gz",
        ),
        ("hdfs://names:8020/100%", "hdfs://names:8020/100%25"),
        ("/mounted/s3a: copy", "/mounted/s3a: copy"),
    ],
)
def test_converts_hadoop_paths_to_arrow_uris(location, uri):
    assert to_arrow_uri(location) == uri


def test_unsupported_uri_scheme_fails_fast(spark, tmp_path):
    with pytest.raises(ValueError, match="tape://"):
        normalise_archives(spark, str(tmp_path), "tape://vault/archives")

"""Serialise pages as WARC 1.1 records, deduplicating payloads with revisit records."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame

from ledgertrail.frames import aggregate
from ledgertrail.llm.corpus import KEY_COLUMNS, Corpus
from ledgertrail.llm.storage import store
from ledgertrail.llm.words import sql_literal
from ledgertrail.operators.skew import join_evenly

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORDS_PER_FILE = 50_000
_CRLF = sql_literal("\r\n")


def write_archives(
    pages: DataFrame, folder: str, captured_at: datetime, min_revisit_bytes: int = 100
) -> None:
    """Write one record per page (`page_id`, `url`, `html`) to a new folder. Each file is a single gzip stream.

    The payload is the full HTML in UTF-8, with null treated as empty. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the page with the lowest ID becomes the response record and
    the others become revisit records. Null IDs sort last, and among duplicate rows the first is the
    response. Non-null IDs are written to the `Page-Id` header. A null URL becomes `about:blank`, and
    control characters become `%20` to prevent header injection. Other columns are ignored, and empty
    input produces no records.
    """
    payloads = (
        Corpus(pages, "page_id")
        .rows.selectExpr(
            *KEY_COLUMNS, "row.page_id", "row.url", "coalesce(row.html, '') AS payload"
        )
        .selectExpr("*", "sha2(payload, 256) AS digest")
    )
    large_payloads = payloads.where(f"octet_length(payload) >= {min_revisit_bytes}")
    duplicates = aggregate(
        large_payloads, ["digest"], first="min(struct(id, twin))", pages="count(*)"
    ).where("pages > 1")
    http_headers = _header_block(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "'text/html; charset=utf-8'",
            "Content-Length": "octet_length(payload)",
        },
    )
    warc_headers = {
        "WARC-Type": "if(revisit, 'revisit', 'response')",
        "WARC-Record-ID": _record_id("id", "twin"),
        "WARC-Date": f"'{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}'",
        "WARC-Target-URI": f"coalesce(regexp_replace(url, {sql_literal(r'[ \p{Cntrl}]')}, '%20'), 'about:blank')",
        "WARC-Payload-Digest": "'sha256:' || digest",
        "WARC-Profile": f"if(revisit, '{_REVISIT_PROFILE}', NULL)",
        "WARC-Refers-To": f"if(revisit, {_record_id('first.id', 'first.twin')}, NULL)",
        "Page-Id": "page_id",
        "Content-Type": "'application/http; msgtype=response'",
        "Content-Length": "octet_length(block)",
    }
    records = (
        join_evenly(payloads, store(duplicates), "digest", how="left")
        .selectExpr("*", "coalesce(first != struct(id, twin), false) AS revisit")
        .selectExpr("*", f"concat({http_headers}, if(revisit, '', payload)) AS block")
        .selectExpr(
            f"concat({_header_block('WARC/1.1', warc_headers)}, block) AS record"
        )
    )
    # These files are read only once, for normalisation, so favour speed over compression ratio.
    writer = records.write.option("zlib.compress.level", "BEST_SPEED").option(
        "maxRecordsPerFile", _RECORDS_PER_FILE
    )
    writer.text(folder, compression="gzip", lineSep="\r\n\r\n")


def describe_captures(records: DataFrame) -> DataFrame:
    """Return one row per response or revisit record from `warc.read_records`, with revisits resolved.

    Returns:
        `page_id`, the `payload_bytes` and `payload_digest` (hex SHA-256) of the response's payload,
        `record_type`, the page that a revisit `refers_to`, and `url`. The columns that a revisit
        inherits from its response are null if that response is missing from `records`.
    """
    captures = store(
        records.where("headers['warc-type'] IN ('response', 'revisit')").selectExpr(
            "try_cast(headers['page-id'] AS BIGINT) AS page_id",
            "bigint(length(payload)) AS payload_bytes",
            "sha2(payload, 256) AS payload_digest",
            "headers['warc-type'] AS record_type",
            "bigint(NULL) AS refers_to",
            "headers['warc-target-uri'] AS url",
            "headers[if(headers['warc-type'] = 'revisit', 'warc-refers-to', 'warc-record-id')] AS response_id",
        )
    ).frame
    responses = captures.where("record_type = 'response'")
    response_lookup = responses.selectExpr(
        "response_id", "payload_bytes", "payload_digest", "page_id AS refers_to"
    )
    revisits = captures.where("record_type = 'revisit'").select(
        "page_id", "record_type", "url", "response_id"
    )
    resolved = join_evenly(
        revisits,
        store(response_lookup.dropDuplicates(["response_id"])),
        "response_id",
        how="left",
    )
    return responses.unionByName(resolved).drop("response_id")


def _header_block(start_line: str, fields: dict[str, str]) -> str:
    """Build SQL for the header lines and their terminating blank line. Fields that evaluate to null are omitted."""
    lines = (f"'{name}: ' || string({value})" for name, value in fields.items())
    return f"concat_ws({_CRLF}, '{start_line}', {', '.join(lines)}, '', '')"


def _record_id(id_expr: str, duplicate_index_expr: str) -> str:
    """Build SQL for a deterministic, name-based UUID, so that a retried task writes identical records."""
    hash_expr = f"md5(concat_ws(':', {id_expr}, {duplicate_index_expr}, digest))"
    return f"regexp_replace({hash_expr}, '(.{{8}})(.{{4}}).(.{{3}}).(.{{3}})(.{{12}})', '<urn:uuid:$1-$2-3$3-8$4-$5>')"

"""Exact document deduplication by sorting on content, so hash collisions cannot cause false matches.

The normalized bytes are range-partitioned on sampled boundaries. Within each partition, Spark's
external sort makes equal texts adjacent, lowest id first, and each is compared in full with the previous one.

The partition key is a text prefix, then a checksum and an id. This keeps the sample small regardless
of text length, spreads out texts that share a boilerplate prefix, and lets a very large duplicate
group span many partitions. Only runs at the two boundaries of a partition can continue in another,
and those are compared in full again.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from ledgertrail.frames import aggregate
from ledgertrail.llm.batches import rows_to_record_batches
from ledgertrail.llm.corpus import KEY_COLUMNS, KEY_SCHEMA, Corpus, original_id_expr
from ledgertrail.llm.storage import store
from ledgertrail.llm.words import sql_literal
from ledgertrail.operators.skew import join_evenly

RANGE_BYTES = 32 * 2**20

_SPLITTER = ["substring(content, 1, 32) AS opening", "xxhash64(content) AS checksum"]
# Skip single spaces: they need no replacement and are by far the most common case.
_IRREGULAR_WHITESPACE_PATTERN = sql_literal(r"[\x09-\x0D ]{2,}|[\x09-\x0D]")
_ROW_OVERHEAD_BYTES = 128

_KEY_TYPE = pa.struct([(name, pa.int64()) for name in KEY_COLUMNS])
_RUN_SCHEMA = pa.schema(
    [
        ("run", _KEY_TYPE),
        ("member", _KEY_TYPE),
        ("text_sha256", pa.string()),
        ("edge", pa.binary()),
    ]
)


def normalize_whitespace(text: str) -> str:
    """Return SQL that collapses each run of ASCII whitespace to one space, without trimming or changing case."""
    return f"regexp_replace({text}, {_IRREGULAR_WHITESPACE_PATTERN}, ' ')"


def group_exact_duplicates(
    documents: DataFrame, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Group documents (`doc_id`, `text`) by their text after `normalize_whitespace` and mark the row to keep.

    Null text is treated as empty, and texts are compared in full regardless of length. The lowest id
    is kept, with null ids sorted last. Among repeated rows, only the first is kept. Empty input returns
    no rows. Other columns pass through unless their name collides with an output column.

    Args:
        range_bytes: approximate amount of text sorted per task. Does not affect the result.

    Returns:
        The input columns plus:
        - `keep_id`: the id of the retained row, and `kept`: whether this is that row;
        - `group_size`: the number of rows with this text;
        - `text_sha256`: the lowercase hex digest of the normalized UTF-8 text.
    """
    corpus = Corpus(documents)
    return corpus.annotated(store(_build_duplicate_groups(corpus, range_bytes)))


def drop_exact_duplicates(
    documents: DataFrame, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Return the rows that `group_exact_duplicates` keeps, with only the input columns and the text unchanged."""
    corpus = Corpus(documents)
    return corpus.without(
        _build_duplicate_groups(corpus, range_bytes).where("NOT kept")
    )


def _build_duplicate_groups(corpus: Corpus, range_bytes: int) -> DataFrame:
    schema = f"run STRUCT<{KEY_SCHEMA}>, member STRUCT<{KEY_SCHEMA}>, text_sha256 STRING, edge BINARY"
    runs = store(
        _sort_by_content(corpus.texts(), range_bytes).mapInArrow(_find_runs, schema)
    ).frame
    # Each text appears as a boundary run at most once per partition.
    boundary_runs = aggregate(
        runs.where("edge IS NOT NULL"), ["edge"], parts="collect_list(run)"
    )
    run_mapping = store(
        boundary_runs.selectExpr(
            "array_min(parts) AS first", "explode(parts) AS run"
        ).where("run != first")
    )
    members = join_evenly(
        runs.where("edge IS NULL"), run_mapping, "run", how="left"
    ).selectExpr("member", "coalesce(first, run) AS first", "text_sha256")
    duplicate_counts = store(
        aggregate(members.where("member != first"), ["first"], copies="count(*)")
    )
    return join_evenly(members, duplicate_counts, "first", how="left").selectExpr(
        "member.*",
        f"{original_id_expr('first')} AS keep_id",
        "coalesce(copies, 0) + 1 AS group_size",
        "member = first AS kept",
        "text_sha256",
    )


def _sort_by_content(texts: DataFrame, range_bytes: int) -> DataFrame:
    if range_bytes < 1:
        raise ValueError("range_bytes must be positive")
    (total_bytes,) = texts.selectExpr(
        f"coalesce(sum(octet_length(text) + {_ROW_OVERHEAD_BYTES}L), 0)"
    ).first()
    num_partitions = max(
        math.ceil(total_bytes / range_bytes),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        texts.selectExpr(
            *KEY_COLUMNS, f"binary({normalize_whitespace('text')}) AS content"
        )
        .selectExpr("*", *_SPLITTER)
        .repartitionByRange(num_partitions, "opening", "checksum", *KEY_COLUMNS)
        .sortWithinPartitions("opening", "checksum", "content", *KEY_COLUMNS)
        .selectExpr(
            "opening",
            "checksum",
            "content",
            *KEY_COLUMNS,
            "sha2(content, 256) AS text_sha256",
        )
    )


def _find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return rows_to_record_batches(
        _iter_run_members(
            row for batch in batches for row in zip(*batch.to_pydict().values())
        ),
        _RUN_SCHEMA,
    )


def _iter_run_members(sorted_rows: Iterator[tuple]) -> Iterator[dict]:
    """Yield each `member` with the first key of its `run` of equal texts, then each boundary run's content as `edge`.

    A boundary run has the same prefix and checksum as the first or last text in the partition.
    """
    previous_content = None
    split_key = None
    leading_runs = []
    trailing_runs = []
    for prefix, checksum, content, *key, digest in sorted_rows:
        if content != previous_content:
            previous_content, run_key = content, tuple(key)
            if (prefix, checksum) != split_key:
                split_key = (prefix, checksum)
                leading_runs = leading_runs or trailing_runs
                trailing_runs = []
            trailing_runs.append({"run": run_key, "edge": content})
        yield {"run": run_key, "member": tuple(key), "text_sha256": digest}
    yield from leading_runs + trailing_runs

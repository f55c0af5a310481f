"""Tests for sort-based exact deduplication against a dictionary-based reference implementation."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from ledgertrail.llm import exact_dedup
from ledgertrail.llm.corpus import MAX_ID, Corpus
from ledgertrail.llm.exact_dedup import drop_exact_duplicates, group_exact_duplicates
from tests.llm.corpora import (
    documents,
    collect_in_input_order,
    sort_row_numbers_by_id,
    random_text,
    build_rows_with_edge_cases,
)

BOILERPLATE = random_text("opening", 30)
LONG = random_text("long", 60_000)


def compute_expected_dedup(rows):
    """Return the expected `keep_id`, `group_size`, `kept` and `text_sha256` for each row."""
    normalized_texts = [
        re.sub(r"[\x20\x09-\x0D]+", " ", row[1] or "").encode() for row in rows
    ]
    groups = defaultdict(list)
    for row_no in sort_row_numbers_by_id(rows):
        groups[normalized_texts[row_no]].append(row_no)
    return [
        (
            rows[groups[text][0]][0],
            len(groups[text]),
            groups[text][0] == row_no,
            hashlib.sha256(text).hexdigest(),
        )
        for row_no, text in enumerate(normalized_texts)
    ]


def build_corpus():
    whitespace_variants = [
        "a b",
        "a  b",
        "a\t\r\n\v\fb",
        " a b",
        "a b\n",
        "a b ",
        "A b",
        "a b",
        "a\x1cb",
        "a\x85b",
        "ab",
        " ",
    ]
    shared_prefix_texts = [f"{BOILERPLATE} {i % 3}" for i in range(90)] + [
        f"{BOILERPLATE} {random_text(i, 2)}" for i in range(40)
    ]
    rows = build_rows_with_edge_cases(
        [
            *whitespace_variants,
            *shared_prefix_texts,
            f"{LONG} x",
            f"{LONG} y",
            f"{LONG}\nx",
        ]
    )
    return [
        *rows,
        (None, "last"),
        (MAX_ID, "last"),
        (None, "nameless"),
        (None, "nameless"),
    ]


def collect_dedup_results(df):
    return [
        (row.keep_id, row.group_size, row.kept, row.text_sha256)
        for row in collect_in_input_order(df)
    ]


def test_duplicate_groups_match_reference(spark, either_join):
    docs_df = documents(spark, build_corpus()).selectExpr(
        "*", "'old' AS kept", "'c' AS content"
    )
    grouped_df = group_exact_duplicates(docs_df, range_bytes=80_000)
    assert grouped_df.columns == [
        *docs_df.columns,
        "keep_id",
        "group_size",
        "text_sha256",
    ]
    assert collect_dedup_results(grouped_df) == compute_expected_dedup(build_corpus())


def test_checksum_collisions_are_not_treated_as_duplicates(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup,
        "_SPLITTER",
        ["substring(content, 1, 1) AS opening", "0L AS checksum"],
    )
    assert collect_dedup_results(
        group_exact_duplicates(documents(spark, build_corpus()), range_bytes=80_000)
    ) == compute_expected_dedup(build_corpus())


def test_dropping_duplicates_leaves_kept_rows_unchanged(spark):
    docs_df = documents(spark, build_corpus())
    expected = [
        row
        for row, (_, _, is_kept, _) in zip(
            collect_in_input_order(docs_df), compute_expected_dedup(build_corpus())
        )
        if is_kept
    ]
    assert collect_in_input_order(drop_exact_duplicates(docs_df)) == expected


def test_duplicates_and_shared_prefix_do_not_skew_range_partitions(spark):
    docs_df = spark.range(6000).selectExpr(
        "id AS doc_id", f"concat('{BOILERPLATE}', greatest(id, 3000)) AS text"
    )
    partitioned_df = exact_dedup._sort_by_content(
        Corpus(docs_df).texts(), range_bytes=100_000
    )
    partition_sizes = (
        partitioned_df.selectExpr("spark_partition_id() AS range_no")
        .groupBy("range_no")
        .count()
        .collect()
    )
    assert max(size for _, size in partition_sizes) < 600


def test_empty_input_returns_no_rows(spark):
    assert group_exact_duplicates(documents(spark, [])).collect() == []

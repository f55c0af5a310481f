"""Tests for sharding by extendible hashing against a reference that splits one bucket at a time."""

from __future__ import annotations

from collections import Counter

import xxhash

from ledgertrail.llm.sharding import assign_shards, lookup_shards, write_shards
from tests.llm.corpora import (
    documents,
    collect_in_input_order,
    random_text,
    build_rows_with_edge_cases,
)


def compute_expected_shards(doc_sizes, max_bytes, prefix=""):
    if sum(doc_sizes.values()) <= max_bytes or len(doc_sizes) <= 1:
        return dict.fromkeys(doc_sizes, (f"h{prefix}", sum(doc_sizes.values())))
    child_buckets = {"0": {}, "1": {}}
    for doc_id, size in doc_sizes.items():
        hash_bits = f"{xxhash.xxh64_intdigest(doc_id.to_bytes(8, 'little', signed=True), 42):064b}"
        child_buckets[hash_bits[len(prefix)]][doc_id] = size
    return compute_expected_shards(
        child_buckets["0"], max_bytes, prefix + "0"
    ) | compute_expected_shards(child_buckets["1"], max_bytes, prefix + "1")


def test_only_oversized_buckets_split(spark, either_join):
    doc_sizes = {
        doc_id: 100 if doc_id % 3 else doc_id % 211 for doc_id in range(-200, 1500)
    }
    actual = collect_in_input_order(
        assign_shards(
            documents(
                spark, [(doc_id, "x" * size) for doc_id, size in doc_sizes.items()]
            ),
            200,
        )
    )
    assert {
        row.doc_id: (row.shard, row.shard_bytes) for row in actual
    } == compute_expected_shards(doc_sizes, 200)
    assert max(len(row.shard) for row in actual) > 13


def test_edge_case_rows_round_trip_through_write_and_lookup(spark, tmp_path):
    rows = (
        build_rows_with_edge_cases([random_text(i, 30) for i in range(40)])
        + [(7, "é" * 300)] * 25
    )
    sharded_df = assign_shards(documents(spark, rows), 2000)
    write_shards(sharded_df, str(tmp_path))
    actual = collect_in_input_order(spark.read.parquet(f"{tmp_path}/documents"))
    assert [(row.doc_id, row.text) for row in actual] == rows
    shard_sizes = Counter()
    docs_per_shard = Counter(row.shard for row in actual)
    for row in actual:
        shard_sizes[row.shard] += len((row.text or "").encode())
    assert all(row.shard_bytes == shard_sizes[row.shard] for row in actual)
    assert [
        docs_per_shard[shard] for shard, size in shard_sizes.items() if size > 2000
    ] == [1]
    lookup_result_df = lookup_shards(
        sharded_df, spark.read.parquet(f"{tmp_path}/directory")
    ).select("doc_id", "shard")
    assert set(map(tuple, lookup_result_df.collect())) == {
        (row.doc_id, row.shard) for row in actual
    }


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, [])).collect() == []

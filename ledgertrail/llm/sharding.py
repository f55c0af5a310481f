"""Split a corpus into size-bounded shards with extendible hashing (Fagin, Nievergelt, Pippenger and Strong, 1979).

A shard holds the documents whose hash starts with its bit *prefix*. All documents start in the
shard with the empty prefix, and an oversized shard is split on the next bit. As the corpus grows,
documents therefore only move out of shards that overflow, and locating a document requires only
its ID and the prefix directory.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame

from ledgertrail.frames import aggregate, union_all
from ledgertrail.llm.corpus import KEY_COLUMNS, MAX_ID, Corpus
from ledgertrail.llm.storage import store
from ledgertrail.operators.skew import join_evenly

SHARD_BYTES = 64 * 2**20

_BITS_PER_PASS = 12


def assign_shards(documents_df: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Assign documents (`doc_id`, `text`) to shards holding at most `shard_bytes` of UTF-8 text.

    A text over the limit is never split and gets its own shard. Null and empty texts count as zero
    bytes. Rows with the same ID, including null, stay in one shard if they fit and are otherwise
    split on additional hash bits. Empty input returns no rows. Other columns pass through unless
    their names collide with an output column.

    Returns:
        The input columns plus:
        - `n_bytes`: the size of the text;
        - `shard`: the letter "h" followed by the prefix in binary;
        - `shard_bytes`: the total size of the texts in that shard.
    """
    if shard_bytes < 1:
        raise ValueError("shard_bytes must be positive")
    corpus = Corpus(documents_df)
    pending_df = store(
        corpus.texts().selectExpr(*KEY_COLUMNS, "bigint(octet_length(text)) AS n_bytes")
    ).frame
    hash_bits_expr = f"concat({_hash_bits_expr('id')}, {_hash_bits_expr('id, twin')})"
    assigned_dfs = []
    for depth in count(_BITS_PER_PASS, _BITS_PER_PASS):
        hashed_df = pending_df.selectExpr(
            *KEY_COLUMNS, "n_bytes", f"left({hash_bits_expr}, {depth}) AS slot"
        )
        directory = store(
            _resolve_shard_prefixes(hashed_df, depth, shard_bytes),
            overflowing="count_if(shard IS NULL)",
        )
        joined_df = join_evenly(hashed_df, directory, "slot").drop("slot")
        if directory.figures["overflowing"] == 0:
            return corpus.annotated(store(union_all([*assigned_dfs, joined_df])))
        materialized_df = store(joined_df).frame
        assigned_dfs.append(materialized_df.where("shard IS NOT NULL"))
        pending_df = materialized_df.where("shard IS NULL")


def build_shard_directory(sharded_df: DataFrame) -> DataFrame:
    """Summarize each `shard` from `assign_shards`: its prefix `depth`, `documents` count and `shard_bytes`."""
    return aggregate(
        sharded_df,
        ["shard", "length(shard) - 1 AS depth"],
        documents="count(*)",
        shard_bytes="sum(n_bytes)",
    )


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write `documents` (partitioned by shard) and `directory` as Parquet under `folder`. Fail if either exists."""
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(
        f"{folder}/documents"
    )
    build_shard_directory(sharded_df).write.parquet(f"{folder}/directory")


def lookup_shards(ids_df: DataFrame, directory_df: DataFrame) -> DataFrame:
    """Map each distinct `doc_id` to its `shard`: no row if the shard is empty, several if the ID's rows were split."""
    shards = store(
        directory_df.selectExpr("shard", "substring(shard, 2, 64) AS prefix"),
        depths="collect_set(length(prefix))",
    )
    hashed_df = ids_df.selectExpr(
        "doc_id", f"{_hash_bits_expr(f'coalesce(bigint(doc_id), {MAX_ID}L)')} AS bits"
    ).distinct()
    prefix_exprs = ", ".join(
        f"left(bits, {depth})" for depth in shards.figures["depths"] or [0]
    )
    prefixes_df = hashed_df.selectExpr(
        "doc_id", f"explode(array({prefix_exprs})) AS prefix"
    )
    return join_evenly(prefixes_df, shards, "prefix").drop("prefix")


def _hash_bits_expr(columns: str) -> str:
    return f"lpad(bin(xxhash64({columns})), 64, '0')"


def _resolve_shard_prefixes(
    hashed_df: DataFrame, depth: int, shard_bytes: int
) -> DataFrame:
    """Map each `slot` of `depth` bits to its shortest prefix that needs no split, or to null if there is none."""
    slots_df = aggregate(hashed_df, ["slot"], size="sum(n_bytes)", documents="count(*)")
    total_exprs = (
        f"sum({name}) OVER (PARTITION BY prefix) AS all_{name}"
        for name in ("size", "documents")
    )
    buckets_df = (
        slots_df.selectExpr(
            "*", f"explode(sequence({depth - _BITS_PER_PASS}, {depth})) AS depth"
        )
        .selectExpr("*", "left(slot, depth) AS prefix")
        .selectExpr("slot", "depth", *total_exprs)
    )
    valid_depth_expr = (
        f"if(all_size <= {shard_bytes}L OR all_documents = 1, depth, NULL)"
    )
    return aggregate(
        buckets_df,
        ["slot"],
        shard=f"concat('h', left(slot, min({valid_depth_expr})))",
        shard_bytes=f"min_by(all_size, {valid_depth_expr})",
    )

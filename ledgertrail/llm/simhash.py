"""Near-duplicate detection with SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

The 64 bits are split into more blocks than the maximum Hamming distance, so similar fingerprints
match exactly on some blocks. Matching fingerprints share a bucket, and each bucket is compared with
bit slicing. Fingerprints are deduplicated first, and each task emits a spanning forest rather than all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgertrail.frames import aggregate
from ledgertrail.llm.bit_slices import find_close_pairs
from ledgertrail.llm.corpus import KEY_COLUMNS, Corpus, original_id_expr
from ledgertrail.llm.storage import store
from ledgertrail.llm.words import lower_case_words
from ledgertrail.operators.components import connected_components
from ledgertrail.operators.skew import join_evenly

_ROWS_PER_TASK = 200_000
_TYPICAL_BUCKET_SIZE = 256
_MAX_MASKS = 64


@dataclass(frozen=True)
class SimHash:
    """Configuration for near-duplicate detection.

    Attributes:
        radius: maximum Hamming distance between matching fingerprints.
        stripe_rows: target stripe size for skewed buckets. These are split into stripes, and each pair
            of stripes is compared separately. Does not affect results.
    """

    shingle_words: int = 3
    radius: int = 3
    stripe_rows: int = 4096

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 <= self.radius < 64:
            raise ValueError(
                "a shingle needs a word, and the radius must be from 0 to 63"
            )


def group_near_duplicates(
    documents_df: DataFrame, config: SimHash = SimHash()
) -> DataFrame:
    """Assign each document (`doc_id`, `text`) to a group of near duplicates.

    Text is split on ASCII whitespace, with A-Z lowercased. A fingerprint bit is set if it is set in
    more than half of the XXH64 hashes of the text's shingles; long texts are not truncated. A text
    shorter than a shingle counts as one shingle. Null and empty texts have fingerprint zero, which is
    matched like any other. Identical rows are duplicates of each other, and empty input returns no
    rows. Other columns pass through unless their names collide with an output column.

    Returns:
        The input columns plus:
        - `fingerprint`: the 64-bit SimHash as a BIGINT;
        - `component_id`: the smallest `doc_id` in the connected component, null only if all its IDs are null;
        - `is_first`: true for exactly one row per group, the first row with that ID.
    """
    corpus = Corpus(documents_df)
    return corpus.annotated(store(_assign_duplicate_groups(corpus, config)))


def drop_near_duplicates(
    documents_df: DataFrame, config: SimHash = SimHash()
) -> DataFrame:
    """Return the first row of each group from `group_near_duplicates`, with only the input columns."""
    corpus = Corpus(documents_df)
    return corpus.without(
        _assign_duplicate_groups(corpus, config).where("NOT is_first")
    )


def fingerprint_components(
    fingerprints_df: DataFrame, config: SimHash = SimHash()
) -> DataFrame:
    """Map each `fingerprint` with a near match to its connected `component`, identified by one of its members."""
    distinct_fingerprints = store(fingerprints_df.select("fingerprint").distinct())
    masks = _bucket_masks(distinct_fingerprints.rows, config.radius)
    bucket_exprs = ", ".join(
        f"xxhash64({mask}L, fingerprint & {mask}L)" for mask in masks
    )
    bucketed_df = distinct_fingerprints.frame.selectExpr(
        "fingerprint", f"explode(array({bucket_exprs})) AS bucket"
    )
    stripe_counts_df = aggregate(
        bucketed_df, ["bucket"], stripes=f"ceil(count(*) / {config.stripe_rows})"
    )
    skewed_buckets = store(
        stripe_counts_df.where("stripes > 2"),
        tiles="coalesce(sum(stripes * (stripes - 1) DIV 2), 0)",
    )
    tiled_df = (
        join_evenly(bucketed_df, skewed_buckets, "bucket", how="left")
        .selectExpr("*", "pmod(xxhash64(fingerprint), stripes) AS own")
        .selectExpr(
            "*", "explode_outer(array_remove(sequence(0L, stripes - 1), own)) AS other"
        )
        .selectExpr(
            "fingerprint",
            "xxhash64(bucket, least(own, other), greatest(own, other)) AS bucket",
        )
    )
    estimated_rows = (
        distinct_fingerprints.rows * len(masks)
        + skewed_buckets.figures["tiles"] * 2 * config.stripe_rows
    )
    num_partitions = max(
        math.ceil(estimated_rows / _ROWS_PER_TASK),
        fingerprints_df.sparkSession.sparkContext.defaultParallelism,
    )
    edges_df = tiled_df.repartition(num_partitions, "bucket").mapInArrow(
        partial(_spanning_forest, radius=config.radius), "source BIGINT, target BIGINT"
    )
    return connected_components(store(edges_df).frame).withColumnRenamed(
        "vertex", "fingerprint"
    )


def _assign_duplicate_groups(corpus: Corpus, config: SimHash) -> DataFrame:
    fingerprints_df = store(
        _compute_fingerprints(corpus.texts(), config.shingle_words)
    ).frame
    joined_df = join_evenly(
        fingerprints_df,
        store(fingerprint_components(fingerprints_df, config)),
        "fingerprint",
        how="left",
    )
    members_df = store(
        joined_df.selectExpr(
            *KEY_COLUMNS, "fingerprint", "coalesce(component, fingerprint) AS component"
        )
    ).frame
    groups_df = aggregate(
        members_df, ["component"], first="min(struct(id, twin))", size="count(*)"
    ).where("size > 1")
    return join_evenly(
        members_df, store(groups_df), "component", how="left"
    ).selectExpr(
        *KEY_COLUMNS,
        "fingerprint",
        f"{original_id_expr('coalesce(first, struct(id, twin))')} AS component_id",
        "coalesce(first = struct(id, twin), true) AS is_first",
    )


def _compute_fingerprints(texts_df: DataFrame, shingle_words: int) -> DataFrame:
    word_exprs = ", ".join(
        f"get(words, place + {offset})" for offset in range(shingle_words)
    )
    hashes_df = (
        texts_df.selectExpr(*KEY_COLUMNS, f"{lower_case_words('text')} AS words")
        .selectExpr(
            "*",
            f"explode(sequence(0, greatest(size(words) - {shingle_words}, 0))) AS place",
        )
        .selectExpr(
            *KEY_COLUMNS,
            f"if(size(words) = 0, 0L, xxhash64(concat_ws(' ', {word_exprs}))) AS hash",
        )
    )
    bit_exprs = (
        f"shiftleft(bigint(2 * sum(shiftright(hash, {bit}) & 1) > count(*)), {bit})"
        for bit in range(64)
    )
    return aggregate(hashes_df, KEY_COLUMNS, fingerprint=" | ".join(bit_exprs))


def _bucket_masks(num_fingerprints: int, radius: int) -> list[int]:
    """Return bit masks such that similar fingerprints match under at least one. Larger inputs get more, wider masks."""
    num_blocks = radius + 1
    while (
        num_fingerprints >> 64 * (num_blocks - radius) // num_blocks
        > _TYPICAL_BUCKET_SIZE
    ):
        if math.comb(num_blocks + 1, radius) > _MAX_MASKS:
            break
        num_blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(block_masks, num_blocks - radius)],
            np.uint64,
        )
        .view(np.int64)
        .tolist()
    )


def _spanning_forest(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield an edge from each non-root fingerprint to the root of its component within the partition."""
    if not (batch_list := list(batches)):
        return
    table = pa.Table.from_batches(batch_list).sort_by("bucket")
    fingerprints = table["fingerprint"].to_numpy()
    roots = np.arange(len(fingerprints))
    for left, right in find_close_pairs(
        fingerprints.view(np.uint64), table["bucket"].to_numpy(), radius
    ):
        roots = _union_roots(roots, left, right)
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    yield pa.record_batch(
        {"source": fingerprints[non_roots], "target": fingerprints[roots[non_roots]]}
    )


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots

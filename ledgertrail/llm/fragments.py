"""Split texts into fragments so that identical byte windows can be routed to the same shard.

A window's *anchor* is its minimizer: the minimum hash of its fixed-length substrings, which depends
only on the window's content. A *fragment* is a run of consecutive windows with the same anchor. Most
anchors occur in a single document, so their windows cannot be duplicated in another. Anchors are
therefore compared first, without any text, and only the remaining fragments are returned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgertrail.llm.batches import (
    sliding_uint64_words,
    flatten_to_bytes,
    ranges,
    find_runs,
)

_FRAGMENT_FIELDS = {
    "id": "BIGINT",
    "twin": "BIGINT",
    "start": "INT",
    "windows": "TINYINT",
    "anchor": "INT",
}
_MAX_WINDOWS = 127
_TEXT_BYTES_PER_BUCKET = 8 * 2**20
_WINDOW_BATCH_SIZE = 2**15
# Anchors that occur more often than this in a batch are treated as shared and spread across buckets to avoid skew.
_COMMON_ANCHOR_THRESHOLD = 4
# 2**64 divided by the golden ratio, the standard Fibonacci hashing multiplier.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_shared_fragments(
    texts: DataFrame, total_bytes: int, window_bytes: int
) -> DataFrame:
    """Return all fragments of keyed texts that share a window with a text of another id, allowing false positives.

    Returns:
        The key columns, the byte offset of the fragment's first window (`start`), the number of
        `windows`, and 32 bits of the `anchor`.
    """
    buckets = max(math.ceil(total_bytes / _TEXT_BYTES_PER_BUCKET), 1)
    # One row per fragment would be larger than the texts, so each batch emits one row of arrays per bucket.
    array_schema = ", ".join(
        f"{name} ARRAY<{sql_type}>"
        for name, sql_type in (_FRAGMENT_FIELDS | {"common": "BOOLEAN"}).items()
    )
    packed = texts.mapInArrow(
        partial(_pack_fragments, buckets=buckets, window_bytes=window_bytes),
        f"bucket BIGINT, {array_schema}",
    )
    return packed.groupBy("bucket").applyInArrow(
        _filter_shared_fragments, ", ".join(map(" ".join, _FRAGMENT_FIELDS.items()))
    )


def _pack_fragments(
    batches: Iterator[pa.RecordBatch], buckets: int, window_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, starts, window_counts, anchors = _extract_fragments(
            *flatten_to_bytes(batch["text"]), window_bytes
        )
        _, first_indices, inverse, counts = np.unique(
            anchors, return_index=True, return_inverse=True, return_counts=True
        )
        indices = np.arange(len(anchors))
        is_common = counts[inverse] > _COMMON_ANCHOR_THRESHOLD
        # Salt common anchors. The first fragment stays unsalted to flag the anchor in its bucket; the rest can go anywhere.
        salts = np.where(is_common, indices - first_indices[inverse], 0)
        bucket_ids = ((anchors >> 32).astype(np.int64) + salts) % buckets
        order = np.argsort(
            bucket_ids.astype(np.min_scalar_type(buckets)), kind="stable"
        )
        bucket_starts, _ = find_runs(bucket_ids[order])
        offsets = pa.array(np.append(bucket_starts, len(order)), pa.int32())
        columns = {
            "id": batch["id"].to_numpy()[rows],
            "twin": batch["twin"].to_numpy()[rows],
            "start": starts.astype(np.int32),
            "windows": window_counts.astype(np.int8),
            "anchor": anchors.astype(np.int32),
            "common": is_common,
        }
        list_columns = {
            name: pa.ListArray.from_arrays(offsets, values[order])
            for name, values in columns.items()
        }
        yield pa.record_batch(
            {"bucket": bucket_ids[order[bucket_starts]]} | list_columns
        )


def _filter_shared_fragments(packed: pa.Table) -> pa.Table:
    fragments = pa.table(
        {name: pc.list_flatten(packed[name]) for name in (*_FRAGMENT_FIELDS, "common")}
    )
    anchors = fragments["anchor"].to_numpy()
    order = np.argsort(anchors)
    starts, lengths = find_runs(anchors[order])
    ids = fragments["id"].to_numpy()[order]
    is_common_or_other_id = fragments["common"].to_numpy()[order] | (
        ids != np.repeat(ids[starts], lengths)
    )
    is_shared = np.repeat(
        np.logical_or.reduceat(is_common_or_other_id, starts), lengths
    )
    return fragments.drop_columns("common").take(np.sort(order[is_shared]))


def _extract_fragments(
    data: np.ndarray, offsets: np.ndarray, window_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return each fragment's row, start offset, window count and anchor. Every text must be at least one window long."""
    anchor_starts, anchors = _find_anchor_changes(data, window_bytes)
    window_ends = offsets[1:] - window_bytes + 1
    boundaries = np.sort(
        np.concatenate([anchor_starts, offsets[:-1], window_ends]), kind="stable"
    )
    rows = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
    fragment_counts = np.where(
        boundaries[:-1] < window_ends[rows], -(-np.diff(boundaries) // _MAX_WINDOWS), 0
    )
    run_ids = np.repeat(np.arange(len(fragment_counts)), fragment_counts)
    starts = boundaries[run_ids] + _MAX_WINDOWS * ranges(
        np.zeros_like(fragment_counts), fragment_counts
    )
    # The minimum of many hashes has mostly zero high bits, so rehash it.
    rehashed = _mix_hash(
        anchors[np.searchsorted(anchor_starts, starts, side="right") - 1]
    )
    return (
        rows[run_ids],
        starts - offsets[rows[run_ids]],
        np.minimum(boundaries[run_ids + 1] - starts, _MAX_WINDOWS),
        rehashed,
    )


def _find_anchor_changes(
    data: np.ndarray, window_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and anchor of each run of windows with the same anchor, working in chunks that fit the CPU cache."""
    anchor_bytes = max(window_bytes // 16 * 8, min(window_bytes, 8))
    hashes_per_window = window_bytes - anchor_bytes + 1
    anchor_starts = []
    anchors = []
    for chunk_start in range(0, len(data) - window_bytes + 1, _WINDOW_BATCH_SIZE):
        chunk = data[chunk_start : chunk_start + _WINDOW_BATCH_SIZE + window_bytes - 1]
        words = sliding_uint64_words(chunk) << max(64 - 8 * anchor_bytes, 0)
        hashes = np.zeros(len(chunk) - anchor_bytes + 1, np.uint64)
        for shift in range(0, anchor_bytes, 8):
            hashes = _mix_hash(hashes ^ words[shift : shift + len(hashes)])
        span = 1
        while shift := min(span, hashes_per_window - span):
            hashes = np.minimum(hashes[:-shift], hashes[shift:])
            span = span + shift
        starts, _ = find_runs(hashes)
        anchor_starts.append(chunk_start + starts)
        anchors.append(hashes[starts])
    return np.concatenate(anchor_starts), np.concatenate(anchors)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    product = values * _HASH_MULTIPLIER
    return product ^ product >> 32

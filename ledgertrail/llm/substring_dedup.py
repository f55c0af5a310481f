"""Exact substring deduplication across documents using suffix arrays (based on Lee et al., 2022).

A corpus-wide suffix array would not fit on one machine, and sharding by document would miss
duplicates across shards. Shards are therefore built from `fragments`, which co-locate all copies of
a byte window. In a shard's suffix array those copies form one run of long common prefixes, and the
window is removed from every document in the run except the one with the smallest ID.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from ledgertrail.frames import aggregate
from ledgertrail.llm.batches import to_binary_array, flatten_to_bytes, ranges, find_runs
from ledgertrail.llm.corpus import KEY_COLUMNS, KEY_SCHEMA, MAX_ID, Corpus
from ledgertrail.llm.fragments import find_shared_fragments
from ledgertrail.llm.induced_sorting import build_permuted_lcp_array, build_suffix_array
from ledgertrail.llm.spans import SPANS_EXPR, merge_spans
from ledgertrail.llm.storage import store
from ledgertrail.operators.skew import join_evenly

_SPAN_COLUMNS = [*KEY_COLUMNS, "start", "stop"]
# Cast to string: strings can hold arbitrary bytes and, unlike binary values, can be concatenated with array_join.
_TEXT_OUTSIDE_SPANS_EXPR = """binary(array_join(zip_with(
    concat(array(0), stops), concat(starts, array(length(data))),
    (start, stop) -> string(substring(data, start + 1, stop - start))
), ''))"""


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Configuration for substring deduplication.

    Attributes:
        window_bytes: minimum length of a duplicate substring.
        shard_bytes: approximate amount of text per suffix array. Does not affect results.
    """

    window_bytes: int = 50
    shard_bytes: int = 2**20

    def __post_init__(self):
        if min(self.window_bytes, self.shard_bytes) < 1:
            raise ValueError("window_bytes and shard_bytes must be positive")


def remove_duplicate_substrings(
    documents_df: DataFrame, config: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Remove from each document (`doc_id`, `text`) the byte windows that also occur in one with a smaller ID.

    Texts are processed as UTF-8 bytes without truncation, and null is treated as empty. Windows are
    matched against the original input and never cross document boundaries. Duplicates within a text,
    or between rows with the same ID, are kept. Null IDs sort last. Empty input returns no rows. Other
    columns pass through unless their names collide with an output column.

    Returns:
        The input columns plus:
        - `n_bytes`: the size of the text, and `n_removed`: the number of bytes removed;
        - `removed_spans`: the merged spans of removed bytes, as `start` and `stop` byte offsets;
        - `kept_bytes`: the remaining text, as binary because a span may end inside a multi-byte character.
    """
    corpus = Corpus(documents_df)
    texts_df = corpus.texts().where(f"octet_length(text) >= {config.window_bytes}")
    digests = store(
        texts_df.selectExpr(
            *KEY_COLUMNS,
            "unhex(sha2(text, 256)) AS digest",
            "0 AS start",
            "octet_length(text) AS stop",
        ),
        total="coalesce(sum(stop), 0)",
    )
    # Exact duplicates add no new windows, so only the first occurrence of each text is sharded.
    exact_duplicates = store(_exclude_first_occurrences(digests.frame, "digest"))
    spans_df = _find_duplicate_spans(
        texts_df.join(exact_duplicates.for_join(), KEY_COLUMNS, "anti"),
        digests.figures["total"],
        config,
    )
    removed_spans = store(merge_spans(spans_df.union(exact_duplicates.frame)))
    return corpus.restored(
        corpus.joined(removed_spans).selectExpr(
            "*", "binary(coalesce(row.text, '')) AS data"
        ),
        n_bytes="bigint(length(data))",
        n_removed="coalesce(covered, 0L)",
        removed_spans=SPANS_EXPR,
        kept_bytes=f"if(covered IS NULL, data, {_TEXT_OUTSIDE_SPANS_EXPR})",
    )


def _find_duplicate_spans(
    texts_df: DataFrame, total_bytes: int, config: SubstringDedupConfig
) -> DataFrame:
    window_bytes = config.window_bytes
    length_expr = f"windows + {config.window_bytes - 1}"
    fragments = store(
        find_shared_fragments(texts_df, total_bytes, window_bytes),
        total=f"coalesce(sum({length_expr}), 1)",
    )
    num_shards = math.ceil(fragments.figures["total"] / config.shard_bytes)
    salt_counts_df = aggregate(
        fragments.frame,
        ["anchor"],
        salts=f"ceil(sum({length_expr}) / {config.shard_bytes / 2}D)",
    )
    sharded_df = join_evenly(
        fragments.frame, store(salt_counts_df.where("salts > 1")), "anchor", how="left"
    ).selectExpr(
        "*",
        "salts IS NOT NULL AS salted",
        f"pmod(xxhash64(anchor, pmod(xxhash64(id, twin, start), salts)), {num_shards}) AS shard",
    )
    doc_fragments_df = aggregate(
        sharded_df,
        KEY_COLUMNS,
        fragments="collect_list(struct(shard, salted, start, windows))",
    )
    fragment_data_df = (
        texts_df.join(doc_fragments_df, KEY_COLUMNS)
        .selectExpr(*KEY_COLUMNS, "fragments", "binary(text) AS data")
        .selectExpr(*KEY_COLUMNS, "data", "inline(fragments)")
        .selectExpr(
            *KEY_COLUMNS,
            "shard",
            "salted",
            "start",
            f"substring(data, start + 1, {length_expr}) AS data",
        )
    )
    shard_results_df = fragment_data_df.groupBy("shard").applyInArrow(
        lambda shard: _search(shard, window_bytes),
        f"{KEY_SCHEMA}, start INT, stop INT, undecided BINARY",
    )
    candidates_df = store(shard_results_df).frame
    # A skewed anchor is salted across shards, so the first occurrence in a shard may not be the first globally.
    cross_shard_duplicates_df = _exclude_first_occurrences(
        candidates_df.where("undecided IS NOT NULL"), "undecided"
    )
    return (
        candidates_df.where("undecided IS NULL")
        .select(_SPAN_COLUMNS)
        .union(cross_shard_duplicates_df)
    )


def _exclude_first_occurrences(spans_df: DataFrame, content_col: str) -> DataFrame:
    """Return the spans whose `content_col` value also occurs in a document with a smaller ID."""
    duplicate_keys_df = aggregate(
        spans_df, [content_col], first="min(id)", last="max(id)"
    ).where("first < last")
    return (
        join_evenly(spans_df, store(duplicate_keys_df.drop("last")), content_col)
        .where("id > first")
        .select(_SPAN_COLUMNS)
    )


def _search(shard: pa.Table, window_bytes: int) -> pa.Table:
    """Return a shard's duplicate spans, plus the bytes of `undecided` salted windows that need a cross-shard check."""
    ids, tiebreakers, starts, is_salted = (
        shard[name].to_numpy() for name in (*KEY_COLUMNS, "start", "salted")
    )
    encoded = shard["data"].combine_chunks().dictionary_encode()
    dict_indices, (data, offsets) = encoded.indices.to_numpy(), flatten_to_bytes(
        encoded.dictionary
    )
    min_ids = np.full(len(encoded.dictionary), MAX_ID)
    np.minimum.at(min_ids, dict_indices, ids)
    window_counts = np.diff(offsets) - window_bytes + 1
    owner_ids = np.full(len(data), MAX_ID)
    owner_ids[ranges(offsets[:-1], window_counts)] = np.repeat(min_ids, window_counts)
    min_owner_ids = _min_owner_per_window(data, owner_ids, window_bytes)

    rows = np.repeat(np.arange(len(ids)), window_counts[dict_indices])
    positions = ranges(offsets[dict_indices], window_counts[dict_indices])
    is_duplicate = min_owner_ids[positions] < ids[rows]

    def build_spans(
        first_window: np.ndarray, num_windows: np.ndarray | int, undecided: pa.Array
    ) -> pa.Table:
        row = rows[first_window]
        start = starts[row] + positions[first_window] - offsets[dict_indices[row]]
        bounds = {
            "start": start.astype(np.int32),
            "stop": (start + num_windows + window_bytes - 1).astype(np.int32),
        }
        return pa.table(
            {"id": ids[row], "twin": tiebreakers[row], **bounds, "undecided": undecided}
        )

    run_starts, run_lengths = find_runs(2 * rows + is_duplicate)
    is_duplicate_run = is_duplicate[run_starts]
    undecided_windows = np.flatnonzero(is_salted[rows] & ~is_duplicate)
    undecided_bytes = sliding_window_view(data, window_bytes)[
        positions[undecided_windows]
    ].ravel()
    return pa.concat_tables(
        [
            build_spans(
                run_starts[is_duplicate_run],
                run_lengths[is_duplicate_run],
                pa.nulls(is_duplicate_run.sum(), pa.binary()),
            ),
            build_spans(
                undecided_windows,
                1,
                to_binary_array(
                    undecided_bytes,
                    np.arange(len(undecided_windows) + 1) * window_bytes,
                ),
            ),
        ]
    )


def _min_owner_per_window(
    data: np.ndarray, owner_ids: np.ndarray, window_bytes: int
) -> np.ndarray:
    """For each position, return the minimum of `owner_ids` over all positions where the same window starts."""
    suffix_array = build_suffix_array(data)
    run_starts = np.flatnonzero(
        build_permuted_lcp_array(data, suffix_array)[suffix_array] < window_bytes
    )
    min_owner_ids = np.empty_like(owner_ids)
    min_owner_ids[suffix_array] = np.repeat(
        np.minimum.reduceat(owner_ids[suffix_array], run_starts),
        np.diff(run_starts, append=len(suffix_array)),
    )
    return min_owner_ids

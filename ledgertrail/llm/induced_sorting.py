"""Suffix array construction for one shard by induced sorting (SA-IS: Nong, Zhang and Chan, 2009).

A suffix is *S-type* if it sorts before the next suffix and *L-type* otherwise. An S-type suffix preceded
by an L-type one is *leftmost S-type* (LMS). Two linear scans induce the full order from the LMS order.
"""

from __future__ import annotations

import numpy as np

from ledgertrail.llm.batches import sliding_uint64_words, ranges, find_runs

_PENDING = -1
_SEQUENTIAL_SCAN_THRESHOLD = 64


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of a byte array's suffixes in lexicographic order."""
    return _sort_suffixes(np.append(data.astype(np.int32) + 1, np.int32(0)))[1:]


def build_permuted_lcp_array(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return, per position, the longest common prefix (LCP) length of its suffix and the previous one in `suffix_array`.

    If the same byte precedes both suffixes, the LCP is one less than at the previous position. Only
    the remaining, irreducible pairs are compared (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    size = len(data)
    previous_suffix = np.full(size, size)
    previous_suffix[suffix_array[1:]] = suffix_array[:-1]
    preceding_bytes = np.append(np.int16(-1), data)
    active = np.flatnonzero(preceding_bytes[:-1] != preceding_bytes[previous_suffix])
    words = sliding_uint64_words(data)
    match_ends = np.zeros(size, np.int64)
    left, right = active, previous_suffix[active]
    while len(active):
        diff_bits = words[left] ^ words[right]
        remaining_bytes = size - np.maximum(left, right)
        matched_bytes = np.minimum(
            np.bitwise_count(~diff_bits & diff_bits - 1) >> 3, remaining_bytes
        )
        match_ends[active] = left + matched_bytes
        still_matching = np.flatnonzero(matched_bytes == 8)
        active = active[still_matching]
        left = left[still_matching] + 8
        right = right[still_matching] + 8
    return np.maximum.accumulate(match_ends) - np.arange(size)


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix array of `symbols`, which must end with a unique zero sentinel."""
    bucket_sizes = np.bincount(symbols)
    if bucket_sizes.max() == 1:
        return np.argsort(symbols)
    if len(bucket_sizes) <= np.iinfo(np.int16).max:
        symbols = symbols.astype(np.int16)
    starts, lengths = find_runs(symbols)
    is_s_type = np.repeat(np.append(np.diff(symbols[starts]) > 0, True), lengths)
    lms_positions = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1
    partial_order = _induced_sort(
        symbols,
        is_s_type,
        bucket_sizes,
        lms_positions[np.argsort(symbols[lms_positions], kind="stable")],
    )
    lms_ranks = _rank_lms_substrings(symbols, lms_positions, partial_order)
    return _induced_sort(
        symbols, is_s_type, bucket_sizes, lms_positions[_sort_suffixes(lms_ranks)]
    )


def _rank_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, partial_order: np.ndarray
) -> np.ndarray:
    """Rank the substrings between consecutive LMS positions. Equal substrings share a rank."""
    lms_indices = np.full(len(symbols), -1, np.int32)
    lms_indices[lms_positions] = np.arange(len(lms_positions))
    lms_order = lms_indices[partial_order]
    lms_order = lms_order[lms_order >= 0]
    starts = lms_positions[lms_order]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[lms_order] + 1
    differs = lengths[1:] != lengths[:-1]
    same_length = np.flatnonzero(~differs)
    pair_lengths = lengths[same_length]
    mismatches = (
        symbols[ranges(starts[same_length], pair_lengths)]
        != symbols[ranges(starts[same_length + 1], pair_lengths)]
    )
    differs[np.repeat(same_length, pair_lengths)[mismatches]] = True
    ranks = np.zeros(len(lms_positions), np.int32)
    ranks[lms_order[1:]] = np.cumsum(differs)
    return ranks


def _induced_sort(
    symbols: np.ndarray,
    is_s_type: np.ndarray,
    bucket_sizes: np.ndarray,
    sorted_lms: np.ndarray,
) -> np.ndarray:
    """Induce the order of all suffixes from an ordering of the LMS suffixes.

    Suffixes with the same first symbol form a bucket, with the S-type suffixes last.
    """
    bucket_ends = np.cumsum(bucket_sizes)
    s_type_counts = np.bincount(symbols[is_s_type], minlength=len(bucket_sizes))
    sub_bucket_sizes = np.column_stack(
        [bucket_sizes - s_type_counts, s_type_counts]
    ).ravel()
    is_s_slot = np.repeat(np.tile([False, True], len(bucket_sizes)), sub_bucket_sizes)
    # Position 0 has no predecessor, so it is a safe placeholder for the slots the first scan leaves empty.
    suffix_array = np.where(is_s_slot, 0, _PENDING)
    lms_counts = np.bincount(symbols[sorted_lms], minlength=len(bucket_sizes))
    suffix_array[ranges(bucket_ends - lms_counts, lms_counts)] = sorted_lms
    _scan(suffix_array, np.where(is_s_type, -1, symbols), bucket_ends - bucket_sizes)
    suffix_array[1:][is_s_slot[1:]] = _PENDING
    _scan(
        suffix_array[::-1], np.where(is_s_type, symbols, -1), len(symbols) - bucket_ends
    )
    return suffix_array


def _scan(
    suffix_array: np.ndarray, buckets: np.ndarray, bucket_heads: np.ndarray
) -> None:
    """Scan `suffix_array` and append each suffix's predecessor to its bucket, skipping negative buckets.

    All slots before the next pending one are final, so they are processed in one vectorized step unless there are too few.
    """
    predecessor_buckets = np.insert(buckets[:-1], 0, -1)
    views = [
        memoryview(array) for array in (suffix_array, predecessor_buckets, bucket_heads)
    ]
    cursor = 0
    lookahead = 4 * _SEQUENTIAL_SCAN_THRESHOLD
    while cursor < len(suffix_array):
        ready = suffix_array[cursor : cursor + lookahead]
        if ready[first_pending := ready.argmin()] == _PENDING:
            ready = ready[:first_pending]
        if len(ready) < _SEQUENTIAL_SCAN_THRESHOLD:
            _scan_sequentially(*views, cursor, cursor + _SEQUENTIAL_SCAN_THRESHOLD)
        else:
            target_buckets = predecessor_buckets[ready]
            (inducing,) = (target_buckets >= 0).nonzero()
            order = inducing[target_buckets[inducing].argsort(kind="stable")]
            target_buckets = target_buckets[order].astype(np.intp)
            slots = (
                bucket_heads[target_buckets]
                + np.arange(len(target_buckets))
                - target_buckets.searchsorted(target_buckets)
            )
            suffix_array[slots] = ready[order] - 1
            # When a bucket index repeats, the last assignment takes effect.
            bucket_heads[target_buckets] = slots + 1
        cursor = cursor + max(len(ready), _SEQUENTIAL_SCAN_THRESHOLD)
        lookahead = 2 * len(ready) + 4 * _SEQUENTIAL_SCAN_THRESHOLD


def _scan_sequentially(
    suffix_array: memoryview,
    predecessor_buckets: memoryview,
    bucket_heads: memoryview,
    start: int,
    stop: int,
) -> None:
    for suffix in suffix_array[start:stop]:
        if (bucket := predecessor_buckets[suffix]) >= 0:
            slot = bucket_heads[bucket]
            suffix_array[slot], bucket_heads[bucket] = suffix - 1, slot + 1

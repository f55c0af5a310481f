"""Bit-sliced Hamming distances between 64-bit fingerprints, with 64 comparisons per machine word.

Fingerprints are transposed in *blocks* of 64: bit plane `b` of a block is one word that holds
bit `b` of each fingerprint, and a bit position in these words is a *lane*. The distance counters
use the same layout, so a few bitwise operations update all lanes at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from ledgertrail.llm.batches import ranges, find_runs

_ALL_LANES = ~np.uint64(0)
_BLOCKS_AT_ONCE = 2**14
_PLANES_BETWEEN_CHECKS = 8


def find_close_pairs(
    fingerprints: np.ndarray, buckets: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs in the same run of `buckets` whose Hamming distance is at most `radius`."""
    planes = _to_bit_planes(fingerprints)
    starts, lengths = find_runs(buckets)
    bucket_ends = np.repeat(starts + lengths, lengths)
    probes = np.flatnonzero(np.arange(1, len(bucket_ends) + 1) < bucket_ends)
    first_blocks = (probes + 1) // 64
    block_counts = (bucket_ends[probes] - 1) // 64 - first_blocks + 1
    for start, length in zip(*find_runs(np.cumsum(block_counts) // _BLOCKS_AT_ONCE)):
        batch = slice(start, start + length)
        probe_idx = np.repeat(probes[batch], block_counts[batch])
        block_idx = ranges(first_blocks[batch], block_counts[batch])
        candidate_lanes = _lane_mask_from(
            probe_idx + 1 - 64 * block_idx
        ) & ~_lane_mask_from(bucket_ends[probe_idx] - 64 * block_idx)
        matches, lane_masks = _match_within_radius(
            planes, fingerprints[probe_idx], block_idx, candidate_lanes, radius
        )
        match_idx, lane_idx = np.nonzero(_unpack_bits(lane_masks))
        yield probe_idx[matches][match_idx], 64 * block_idx[matches][
            match_idx
        ] + lane_idx


def _match_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with the selected lanes of its block.

    Returns the indices of the comparisons with a match within `radius`, and their masks of matching lanes.
    """
    counter_width = max(radius.bit_length(), 1)
    # Bias the counters so they overflow as soon as the distance exceeds the radius.
    bias = 2**counter_width - 1 - radius
    counters = np.zeros((counter_width, len(probes)), np.uint64)
    counters[
        [counter_bit for counter_bit in range(counter_width) if bias >> counter_bit & 1]
    ] = _ALL_LANES
    candidates = np.arange(len(probes))
    for first_plane in range(0, 64, _PLANES_BETWEEN_CHECKS):
        for bit in range(first_plane, first_plane + _PLANES_BETWEEN_CHECKS, 2):
            diff_a, diff_b = (
                planes[plane][blocks] ^ -(probes >> plane & 1)
                for plane in (bit, bit + 1)
            )
            lane_masks = lane_masks & ~_carry_save_add(counters, diff_a, diff_b)
        active = np.flatnonzero(lane_masks)
        candidates, probes, blocks, lane_masks = (
            candidates[active],
            probes[active],
            blocks[active],
            lane_masks[active],
        )
        counters = counters[:, active]
    return candidates, lane_masks


def _carry_save_add(counters: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Add two bits to each lane's counter in place with a carry-save adder, and return the overflow mask."""
    partial_sum = a ^ b
    carry = a & b | partial_sum & counters[0]
    counters[0] ^= partial_sum
    for counter_plane in counters[1:]:
        counter_plane[:], carry = counter_plane ^ carry, counter_plane & carry
    return carry


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    padded = np.pad(fingerprints, (0, -len(fingerprints) % 64))
    return np.packbits(_unpack_bits(padded).T.copy(), axis=1, bitorder="little").view(
        "<u8"
    )


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )


def _lane_mask_from(first_lane: np.ndarray) -> np.ndarray:
    return np.where(
        first_lane < 64, _ALL_LANES << first_lane.clip(0, 63).astype(np.uint64), 0
    )

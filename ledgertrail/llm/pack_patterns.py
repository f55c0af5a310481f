"""Plan sequence packing from a histogram of piece sizes (based on Krell, Kosec, Perez and Fitzgibbon, 2021).

A *pattern* is a combination of up to three sizes that fills a sequence exactly. Non-negative least
squares (NNLS) fits a count for each pattern so that together they match the histogram. The counts
are rounded, and the remaining pieces are packed with best-fit decreasing. The cost depends only on
the capacity, not on the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

# Three-piece patterns grow quadratically with the number of sizes considered. This covers all sizes at capacity 2048.
TRIPLE_SIZES = 1024

_NNLS_ITERATIONS = 300


@dataclass(frozen=True)
class PackingPlan:
    """Slot table sorted by size. Each row assigns `copies` pieces of its size to every sequence in a contiguous range."""

    sizes: np.ndarray
    first_sequences: np.ndarray
    sequences: np.ndarray
    copies: np.ndarray

    def sequence_of(self, sizes: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Return each piece's sequence id, given its zero-based rank among pieces of the same size."""
        row_offsets = np.append(0, np.cumsum(self.sequences * self.copies))
        global_ranks = row_offsets[np.searchsorted(self.sizes, sizes)] + ranks
        rows = np.searchsorted(row_offsets, global_ranks, side="right") - 1
        return (
            self.first_sequences[rows]
            + (global_ranks - row_offsets[rows]) // self.copies[rows]
        )


def plan_packing(
    histogram: np.ndarray, max_triple_sizes: int = TRIPLE_SIZES
) -> PackingPlan:
    """Allocate a slot for every piece. `histogram[size]` counts pieces of each size up to the capacity, with none of size 0."""
    patterns = enumerate_exact_patterns(histogram, max_triple_sizes)
    pattern_counts = _round_pattern_counts(fit_pattern_counts(patterns, histogram))
    remaining = histogram.tolist()
    slots = []
    num_sequences = 0
    for pattern, target_count in zip(
        patterns.T[pattern_counts > 0].tolist(),
        pattern_counts[pattern_counts > 0].tolist(),
    ):
        copies_by_size = {size: pattern.count(size) for size in pattern if size}
        if count := min(
            target_count,
            *(remaining[size] // copies for size, copies in copies_by_size.items()),
        ):
            for size, copies in copies_by_size.items():
                slots.append((size, num_sequences, count, copies))
                remaining[size] -= count * copies
            num_sequences += count
    return PackingPlan(
        *np.array(
            sorted(slots + _best_fit_decreasing(remaining, num_sequences)), np.int64
        )
        .reshape(-1, 4)
        .T.copy()
    )


def enumerate_exact_patterns(
    histogram: np.ndarray, max_triple_sizes: int = TRIPLE_SIZES
) -> np.ndarray:
    """Return one column per pattern: three observed sizes, in descending order, that sum to the capacity.

    Zero means no piece. All one- and two-piece patterns are included. In three-piece patterns, the two
    smaller pieces are limited to the `max_triple_sizes` most frequent sizes up to half the capacity.
    """
    capacity = len(histogram) - 1
    is_usable = np.append(True, histogram[1:] > 0)
    small_sizes = np.flatnonzero(histogram[: capacity // 2 + 1])
    frequent_sizes = np.sort(
        small_sizes[
            np.argsort(-histogram[small_sizes], kind="stable")[:max_triple_sizes]
        ]
    )
    smaller, larger = (
        frequent_sizes[indices] for indices in np.triu_indices(len(frequent_sizes))
    )
    smallest = np.pad(smaller, (len(small_sizes) + 1, 0))
    middle = np.concatenate([[0], small_sizes, larger])
    largest = capacity - smallest - middle
    return np.stack([largest, middle, smallest]).compress(
        (largest >= middle) & is_usable[largest], axis=1
    )


def fit_pattern_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Solve NNLS for the pattern counts by accelerated projected gradient descent (Beck and Teboulle, 2009).

    Each size's squared error is divided by its number of occurrences in the patterns. This prioritises
    large pieces, which are the hardest to place, and makes 1/3 a safe step size.
    """

    def count_pieces_by_size(counts: np.ndarray) -> np.ndarray:
        return sum(np.bincount(sizes, counts, len(histogram)) for sizes in patterns)

    step_sizes = 1 / (
        len(patterns) * np.maximum(count_pieces_by_size(np.ones(patterns.shape[1])), 1)
    )
    step_sizes[0] = 0
    counts = lookahead = np.zeros(patterns.shape[1])
    for iteration in range(_NNLS_ITERATIONS):
        scaled_residual = step_sizes * (histogram - count_pieces_by_size(lookahead))
        prev_counts, counts = counts, np.maximum(
            lookahead + scaled_residual[patterns].sum(axis=0), 0
        )
        lookahead = counts + iteration / (iteration + 3) * (counts - prev_counts)
    return counts


def _round_pattern_counts(counts: np.ndarray) -> np.ndarray:
    """Round cumulatively, carrying remainders between patterns. Most counts are far below 0.5 and would otherwise be lost."""
    order = np.random.default_rng(0).permutation(len(counts))
    rounded = np.empty(len(counts), np.int64)
    rounded[order] = np.diff(np.rint(np.cumsum(counts[order])), prepend=0)
    return rounded


def _best_fit_decreasing(
    histogram: list[int], first_sequence: int
) -> list[tuple[int, int, int, int]]:
    """Allocate slots with best-fit decreasing. Sequences with identical contents form a run and are filled together."""
    capacity, slots = len(histogram) - 1, []
    # Sorted by free space. The last run is a sentinel with more empty sequences than can ever be needed.
    open_runs = [(capacity, first_sequence, sum(histogram) + 1)]
    for size in range(capacity, 0, -1):
        remaining = histogram[size]
        while remaining:
            free_space, run_start, run_length = open_runs.pop(
                bisect_left(open_runs, (size,))
            )
            copies = min(free_space // size, remaining)
            num_filled = min(run_length, remaining // copies)
            slots.append((size, run_start, num_filled, copies))
            remaining -= num_filled * copies
            insort(open_runs, (free_space - copies * size, run_start, num_filled))
            if num_filled < run_length:
                insort(
                    open_runs,
                    (free_space, run_start + num_filled, run_length - num_filled),
                )
    return slots

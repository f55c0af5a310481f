"""Test SimHash fingerprints and groups against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from ledgertrail.llm import simhash
from ledgertrail.llm.bit_slices import find_close_pairs
from ledgertrail.llm.simhash import (
    SimHash,
    drop_near_duplicates,
    fingerprint_components,
    group_near_duplicates,
)
from tests.llm.corpora import (
    find_connected_components,
    documents,
    replace_random_words,
    collect_in_input_order,
    lower,
    sort_row_numbers_by_id,
    random_text,
    build_rows_with_edge_cases,
    split_words,
)


def fingerprint(text):
    words = split_words(lower(text))
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def generate_clustered_fingerprints(count, max_flips):
    """Generate distinct fingerprints by flipping random bits of three cluster centres."""
    rng = random.Random(count)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, max_flips)))
        for _ in range(count)
    )
    return list({rng.choice(centres) ^ mask for mask in flip_masks})


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 12])
def test_find_close_pairs_matches_brute_force(radius, monkeypatch):
    monkeypatch.setattr("ledgertrail.llm.bit_slices._BLOCKS_AT_ONCE", 100)
    values = generate_clustered_fingerprints(300, 8) * 2
    buckets = np.searchsorted(
        [1, 3, 64, 65, len(values) - 2], np.arange(len(values)), side="right"
    )
    actual = [
        pair
        for batch in find_close_pairs(np.array(values, np.uint64), buckets, radius)
        for pair in zip(*batch)
    ]
    assert sorted(actual) == [
        (i, j)
        for i, j in combinations(range(len(values)), 2)
        if buckets[i] == buckets[j] and (values[i] ^ values[j]).bit_count() <= radius
    ]


@pytest.mark.parametrize("fingerprints", [10, 10**8, 10**11])
def test_any_three_bits_are_excluded_by_some_bucket_mask(fingerprints):
    masks = simhash._bucket_masks(fingerprints, 3)
    assert all(
        any(not mask & sum(1 << bit for bit in bits) for mask in masks)
        for bits in combinations(range(64), 3)
    )


def test_near_duplicate_groups_match_brute_force(spark, either_join):
    originals = [random_text(i, 400) for i in range(6)]
    rows = build_rows_with_edge_cases(
        [
            *originals,
            *(replace_random_words(originals[i % 3], i, 1 + i % 5) for i in range(40)),
        ],
        10_000,
    )
    fingerprints = [fingerprint(text) for _, text in rows]
    close_pairs = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in close_pairs)
    components = find_connected_components(sort_row_numbers_by_id(rows), close_pairs)
    actual = collect_in_input_order(group_near_duplicates(documents(spark, rows)))
    assert [
        (row.fingerprint % 2**64, row.component_id, row.is_first) for row in actual
    ] == [
        (fingerprints[i], rows[components[i]][0], components[i] == i)
        for i in range(len(rows))
    ]


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    df = documents(
        spark,
        [
            (7, "A b c d"),
            (3, "a b c  d"),
            (3, "a b c  d"),
            (8, None),
            (9, ""),
            (5, "other"),
        ],
    )
    assert [row.row_no for row in collect_in_input_order(drop_near_duplicates(df))] == [
        1,
        3,
        5,
    ]


def test_striped_buckets_preserve_connected_components(spark):
    values = (
        np.array(generate_clustered_fingerprints(500, 6), np.uint64)
        .view(np.int64)
        .tolist()
    )
    close_pairs = [
        (a, b) for a, b in combinations(values, 2) if ((a ^ b) % 2**64).bit_count() <= 3
    ]
    df = spark.createDataFrame([(value,) for value in values], "fingerprint BIGINT")
    actual = fingerprint_components(df, SimHash(stripe_rows=8)).collect()
    assert find_connected_components(values, actual) == find_connected_components(
        values, close_pairs
    )


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


def test_max_bigint_id_is_not_treated_as_null(spark):
    rows = [(2**63 - 1, random_text(1, 40)), (None, random_text(2, 40))]
    actual = collect_in_input_order(group_near_duplicates(documents(spark, rows)))
    assert [row.component_id for row in actual] == [2**63 - 1, None]

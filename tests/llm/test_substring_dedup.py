"""Test suffix arrays against a naive sort, and substring deduplication against a brute-force window lookup."""

from __future__ import annotations

import math
import os
import random
import re

import numpy as np
import pytest
from hypothesis import example, given, settings, strategies

from ledgertrail.llm.induced_sorting import build_permuted_lcp_array, build_suffix_array
from ledgertrail.llm.substring_dedup import (
    SubstringDedupConfig,
    remove_duplicate_substrings,
)
from tests.llm.corpora import (
    documents,
    replace_random_words,
    collect_in_input_order,
    random_text,
    build_rows_with_edge_cases,
)

SMALL_ALPHABET_STRATEGY = strategies.lists(
    strategies.sampled_from([0, 1, 255]), max_size=300
).map(bytes)


def fibonacci_word(steps):
    """Return a Fibonacci word, the worst case for recursion depth in induced sorting."""
    previous, current = b"a", b"ab"
    for _ in range(steps):
        previous, current = current, current + previous
    return current


@given(strategies.binary(max_size=200) | SMALL_ALPHABET_STRATEGY)
@example(fibonacci_word(14))
@example(b"\0" * 700)
@example(random_text(1, 500).encode() * 2)
@settings(deadline=None, database=None, max_examples=300)
def test_suffix_and_lcp_arrays_match_brute_force(text):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    expected_lcp = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip(suffix_array, [len(text), *suffix_array])
    ]
    assert (
        build_permuted_lcp_array(data, suffix_array)[suffix_array].tolist()
        == expected_lcp
    )


def test_suffix_array_handles_lms_names_exceeding_16_bits():
    text = random.Random(1).randbytes(150_000) + b"abcabcabcabc"
    expected = sorted(range(len(text)), key=lambda start: text[start : start + 20])
    assert build_suffix_array(np.frombuffer(text, np.uint8)).tolist() == expected


def brute_force_substring_dedup(rows, window_bytes=50):
    """Yield the total byte count, removed byte count, removed spans and kept bytes for each row."""
    documents = [
        (math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_id_by_window = {}
    for doc_id, data in sorted(documents):
        for start in range(len(data) - window_bytes + 1):
            min_id_by_window.setdefault(data[start : start + window_bytes], doc_id)
    for doc_id, data in documents:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window_bytes + 1):
            if min_id_by_window[data[start : start + window_bytes]] < doc_id:
                removal_mask[start : start + window_bytes] = b"\1" * window_bytes
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield len(data), sum(removal_mask), [
            match.span() for match in re.finditer(b"\1+", removal_mask)
        ], kept_bytes


def assert_matches_brute_force(spark, rows, config):
    result_rows = collect_in_input_order(
        remove_duplicate_substrings(documents(spark, rows), config)
    )
    actual = [
        (
            row.n_bytes,
            row.n_removed,
            list(map(tuple, row.removed_spans)),
            row.kept_bytes,
        )
        for row in result_rows
    ]
    assert actual == list(brute_force_substring_dedup(rows, config.window_bytes))


def test_handles_repeated_passages_duplicates_and_edge_cases(spark, either_join):
    original = random_text(1, 300)
    digits = "".join(map(str, range(100, 130)))
    texts = [
        original,
        replace_random_words(original, 1, 9),
        original,
        digits,
        f"<{digits[:49]}> <{digits[20:70]}>",
        digits[:30],
        digits[30:60],
        "a " * 900,
        "xé" + "ü" * 40,
        "xũ" + "ü" * 40,
        random_text(2, 40) * 3,
    ]
    assert_matches_brute_force(
        spark, build_rows_with_edge_cases(texts), SubstringDedupConfig()
    )


def test_deduplicates_frequent_passage_across_shards(spark):
    footer = random_text("footer", 14)
    rows = [
        (i * 7 % 150, f"{random_text(i, 20)} {footer[i % 9 :]} {random_text(i % 5, 6)}")
        for i in range(150)
    ]
    assert_matches_brute_force(spark, rows, SubstringDedupConfig(shard_bytes=2000))


@pytest.mark.parametrize("window_bytes", [5, 13])
def test_custom_window_sizes_on_binary_alphabet(spark, window_bytes):
    rng = random.Random(window_bytes)
    rows = [(i, "".join(rng.choices("ab", k=rng.randint(0, 60)))) for i in range(40)]
    assert_matches_brute_force(
        spark, rows, SubstringDedupConfig(window_bytes, shard_bytes=300)
    )


@pytest.mark.parametrize("rows", [[], [(1, random_text(1, 50)), (2, None)]])
def test_input_without_duplicates_is_unchanged(spark, rows):
    assert_matches_brute_force(spark, rows, SubstringDedupConfig())

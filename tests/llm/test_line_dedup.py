"""Tests for fuzzy line deduplication against a brute-force pairwise comparison."""

from __future__ import annotations

import math
import random
import string
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache
from itertools import combinations

import pytest

from ledgertrail.llm.line_dedup import dedup_lines, drop_duplicate_lines
from ledgertrail.llm.minhash import (
    MinHashConfig,
    compute_signatures,
    find_similar_components,
)
from ledgertrail.llm.storage import store
from tests.llm.corpora import (
    find_connected_components,
    documents,
    replace_random_words,
    collect_in_input_order,
    sort_row_numbers_by_id,
    random_text,
    build_rows_with_edge_cases,
    split_words,
)

SIMILARITY_THRESHOLD = Fraction(4, 5)


@cache
def extract_shingles(line):
    encoded = line.encode("utf-16-be")
    return {
        encoded[start : start + 16] for start in range(0, max(len(encoded) - 15, 1), 2)
    }


def jaccard_similarity(left, right):
    return Fraction(
        len(extract_shingles(left) & extract_shingles(right)),
        len(extract_shingles(left) | extract_shingles(right)),
    )


def find_similar_pairs(lines):
    return [
        pair
        for pair in combinations(lines, 2)
        if jaccard_similarity(*pair) >= SIMILARITY_THRESHOLD
    ]


def find_similar_pairs_indexed(lines):
    """Yield similar pairs in large inputs by prefix filtering: similar lines share a shingle among the rarest fifth of each."""
    counts = Counter(shingle for line in lines for shingle in extract_shingles(line))
    inverted_index = defaultdict(list)
    for line in lines:
        ranked_shingles = sorted(sorted(extract_shingles(line)), key=counts.get)
        prefix = [
            shingle
            for shingle in ranked_shingles[
                : math.floor((1 - SIMILARITY_THRESHOLD) * len(ranked_shingles)) + 1
            ]
            if counts[shingle] > 1
        ]
        candidates = {
            candidate for shingle in prefix for candidate in inverted_index[shingle]
        }
        yield from (
            (candidate, line)
            for candidate in candidates
            if jaccard_similarity(candidate, line) >= SIMILARITY_THRESHOLD
        )
        for shingle in prefix:
            inverted_index[shingle].append(line)


def compute_expected_dedup(rows):
    lines = sorted(
        {
            line
            for _, text in rows
            for line in (text or "").split("\n")
            if split_words(line)
        }
    )
    component_by_line = find_connected_components(lines, find_similar_pairs(lines))
    seen = set()
    texts = {}
    for row_no in sort_row_numbers_by_id(rows):
        kept_lines = []
        for line in (rows[row_no][1] or "").split("\n"):
            if line not in component_by_line or component_by_line[line] not in seen:
                kept_lines.append(line)
            seen.add(component_by_line.get(line))
        texts[row_no] = None if rows[row_no][1] is None else "\n".join(kept_lines)
    return [texts[row_no] for row_no in range(len(rows))]


def test_line_dedup_matches_brute_force(spark, either_join, no_python_tasks):
    lines = [random_text(i, 60) for i in range(8)]
    texts = [
        "\n".join(
            [
                lines[i % 8],
                "",
                replace_random_words(lines[i % 3], i),
                "Menu",
                random_text(-i, 12),
                " ",
                "Menu",
            ]
        )
        for i in range(24)
    ]
    rows = build_rows_with_edge_cases(texts)
    actual = collect_in_input_order(dedup_lines(documents(spark, rows)))
    assert [row.text for row in actual] == compute_expected_dedup(rows)
    assert (actual[9].n_lines, actual[9].removed_lines) == (7, [0, 2, 3, 6])


@pytest.mark.parametrize(
    "minhash",
    [MinHashConfig(), MinHashConfig(most_outsiders=0)],
    ids=["directly", "prefix filter"],
)
def test_bucket_components_match_brute_force(spark, either_join, minhash):
    """One bucket has an unrelated pivot; in the other, most members are similar only to their neighbours."""
    chained_lines = [random_text(1, 50)]
    for step in range(25):
        chained_lines.append(
            replace_random_words(chained_lines[-1], step, 1 + step % 4)
        )
    lines = [
        random_text(2, 50),
        *chained_lines,
        *(replace_random_words(random_text(3, 40), i, 1 + i % 3) for i in range(30)),
    ]
    buckets = [range(1, 27), [0, *range(27, len(lines))]]
    members = [(pivot, vertex) for pivot, *others in buckets for vertex in others]
    actual = find_similar_components(
        store(spark.createDataFrame(members, "pivot BIGINT, vertex BIGINT")),
        store(
            spark.createDataFrame(list(enumerate(lines)), "vertex BIGINT, text STRING")
        ),
        minhash,
    )
    expected = find_connected_components(lines, find_similar_pairs(lines))
    assert 5 < len(set(expected.values())) < 45
    assert (
        find_connected_components(
            lines, [(lines[a], lines[b]) for a, b in actual.frame.collect()]
        )
        == expected
    )


def test_templated_lines_avoid_all_pairs_comparison(
    spark, no_python_tasks, stored_sizes
):
    """All lines have a similarity of about 0.7 and share buckets. Only the last two, one character apart, meet the threshold."""
    rng = random.Random(0)
    template = random_text("template", 30)[:83]
    lines = [f"{template}{rng.getrandbits(64):016x}" for _ in range(6000)]
    deduped_df = dedup_lines(
        documents(spark, list(enumerate([*lines, f"{lines[-1]}!"])))
    )
    assert deduped_df.where("size(removed_lines) > 0").select("doc_id").collect() == [
        (6000,)
    ]
    assert max(stored_sizes()) < 20 * len(lines)


def test_lsh_recall_is_high_just_above_threshold(spark):
    pairs = (
        (
            random_text(i, n_words),
            replace_random_words(random_text(i, n_words), i, n_words // 16),
        )
        for i in range(700)
        for n_words in (18, 48)
    )
    pairs = [
        pair
        for pair in pairs
        if SIMILARITY_THRESHOLD <= jaccard_similarity(*pair) < 0.85
    ]
    texts_df = spark.createDataFrame(
        [(line,) for pair in pairs for line in pair], "text STRING"
    )
    buckets = {
        row.text: set(row.buckets)
        for row in compute_signatures(texts_df, ["text"], MinHashConfig()).collect()
    }
    assert len(pairs) > 300
    assert sum(
        bool(buckets[left] & buckets[right]) for left, right in pairs
    ) >= 0.98 * len(pairs)


@pytest.mark.parametrize("n_shingles", [5, 20, 60, 1000])
def test_lsh_recall_is_high_at_threshold_regardless_of_empty_bins(spark, n_shingles):
    rng = random.Random(n_shingles)
    lines = [
        "".join(rng.choices(string.ascii_letters, k=n_shingles + 7))
        for _ in range(1500)
    ]
    pairs = [(line, line[: -n_shingles // 5]) for line in lines]
    texts_df = spark.createDataFrame(
        [(line,) for pair in pairs for line in pair], "text STRING"
    )
    buckets = {
        row.text: set(row.buckets)
        for row in compute_signatures(texts_df, ["text"], MinHashConfig()).collect()
    }
    assert jaccard_similarity(*pairs[0]) == SIMILARITY_THRESHOLD
    assert sum(
        bool(buckets[left] & buckets[right]) for left, right in pairs
    ) >= 0.98 * len(pairs)
    assert len(
        set().union(*(buckets[line] for line in lines))
    ) == MinHashConfig().bands * len(lines)


def test_threshold_is_inclusive_and_emptied_documents_are_dropped(spark):
    line = "".join(map(chr, range(0x100, 0x100 + 57)))
    at_threshold = line[:47]
    below_threshold = line[11:]
    assert (
        jaccard_similarity(line, below_threshold)
        < jaccard_similarity(line, at_threshold)
        == SIMILARITY_THRESHOLD
    )
    rows = [
        (1, line),
        (2, f"{at_threshold}\n "),
        (3, f"{below_threshold}\n{line}"),
        (4, ""),
        (5, None),
    ]
    docs_df = documents(spark, rows).selectExpr("*", "-1L AS n_chars")
    deduped_df = drop_duplicate_lines(docs_df, MinHashConfig(bands=16, band_rows=2))
    assert deduped_df.dtypes == docs_df.dtypes
    assert [(row.text, row.n_chars) for row in collect_in_input_order(deduped_df)] == [
        (line, -1),
        (below_threshold, 46),
        ("", -1),
        (None, -1),
    ]


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).collect() == []

"""Tests for source divergence metrics against a dense pure-Python reference implementation."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from ledgertrail.llm import divergence
from ledgertrail.llm.divergence import (
    count_terms,
    find_distinctive_terms,
    profile_sources,
    compute_source_distances,
)
from tests.llm.corpora import documents, lower, random_text, build_rows_with_edge_cases


def extract_terms(text):
    return re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))


def compute_expected_divergence(rows, min_doc_freq=10):
    """Return the expected rows of `compute_source_distances` and `find_distinctive_terms`."""
    distance_rows, term_rows = [], []
    for lang in {row[2] or "" for row in rows}:
        docs = [
            (row[3] or "", extract_terms(row[1]))
            for row in rows
            if (row[2] or "") == lang
        ]
        doc_freq = Counter(term for _, doc_terms in docs for term in set(doc_terms))
        vocab = {term for term in doc_freq if doc_freq[term] >= min_doc_freq}

        def build_profile(sources):
            counts = Counter(
                term
                for source, doc_terms in docs
                if source in sources
                for term in doc_terms
                if term in vocab
            )
            return counts, {
                term: 1
                + 10**9 * (counts[term] + 2) // (counts.total() + 2 * len(vocab))
                for term in vocab
            }

        def rank_by_score(source, scores):
            sorted_entries = sorted(
                scores.items(), key=lambda entry: (-entry[1], entry[0].encode())
            )
            return [
                (lang, source, *entry, rank)
                for rank, entry in enumerate(sorted_entries, start=1)
            ]

        profiles = {
            source: build_profile({source}) for source in {source for source, _ in docs}
        }
        _, overall_probs = build_profile(profiles)
        for source, (counts, probs) in profiles.items():
            other_sources = {
                name: other_probs
                for name, (_, other_probs) in profiles.items()
                if name != source
            }
            distance_rows += rank_by_score(
                source,
                {
                    name: sum(chi_square_term(probs[t], other_probs[t]) for t in vocab)
                    for name, other_probs in other_sources.items()
                },
            )
            term_rows += rank_by_score(
                source,
                {
                    t: chi_square_term(probs[t], overall_probs[t])
                    for t in counts
                    if probs[t] > overall_probs[t]
                },
            )[:10]
    return sorted(distance_rows), sorted(term_rows)


def chi_square_term(p, q):
    return (p - q) ** 2 // (p + q)


def build_corpus():
    """Build a synthetic corpus with two identical sources, a source with no terms, and languages too small to retain any terms."""
    rng = random.Random(1)
    words = [
        *random_text(0, 60).split(),
        "Ünï",
        "ÜNï",
        "字",
        "\U0001f600",
        "￮",
        "it's",
        "a1b",
    ]
    texts = [
        " ".join(rng.choices(words[i % 7 * 5 :], k=rng.randrange(40)))
        for i in range(240)
    ]
    rows = [
        (
            *row,
            rng.choice(["en", "en", "de", "", None]),
            rng.choice([*"abcé", "", None]),
        )
        for row in build_rows_with_edge_cases(texts)
    ]
    identical_source_rows = [
        (0, text, "en", source) for text in texts[:9] for source in ("twin 1", "twin 2")
    ]
    return [
        *rows,
        *identical_source_rows,
        (1, "1 2 3", "en", "digits"),
        (2, "x", "fr", "a"),
        (3, None, "fr", "b"),
        (4, "y", "es", "a"),
    ]


@pytest.fixture(scope="module")
def profiles(spark):
    return profile_sources(
        documents(spark, build_corpus()).selectExpr(
            "*", "'t' AS term", "-1 AS count", "0 AS p"
        )
    )


@pytest.mark.parametrize("tiles", [(), (16, 3)], ids=["one tile", "many tiles"])
def test_source_distances_match_reference(profiles, tiles, either_join):
    assert (
        sorted(compute_source_distances(profiles, *tiles).collect())
        == compute_expected_divergence(build_corpus())[0]
    )


def test_distinctive_terms_match_reference(profiles):
    assert (
        sorted(find_distinctive_terms(profiles).collect())
        == compute_expected_divergence(build_corpus())[1]
    )


def test_document_frequency_counts_term_once_per_document(spark):
    rows = [
        (1, "Rare rare RARE,wide", "en", "a"),
        (2, "wide_wide", "en", "a"),
        (3, None, None, None),
    ]
    counts = count_terms(documents(spark, rows)).collect()
    assert sorted(counts) == [("en", "a", "rare", 3, 1), ("en", "a", "wide", 3, 2)]


def test_early_flush_preserves_counts(monkeypatch):
    monkeypatch.setattr(divergence, "_COUNTS_PER_TASK", 1)
    batch = pa.record_batch({"lang": ["en"], "source": ["a"], "text": [b"x y X"]})
    counts = pa.Table.from_batches(divergence._count(iter([batch] * 3)))
    assert (
        sorted(zip(*counts.select(["term", "count"]).to_pydict().values()))
        == [(b"x", 2)] * 3 + [(b"y", 1)] * 3
    )


def test_probabilities_are_exact_beyond_64_bits(spark):
    large_counts_df = spark.sql(
        "SELECT 7000000000001L AS count, 9000000000007L AS total, 5L AS kept_terms"
    )
    expected = 1 + 10**9 * 7000000000003 // 9000000000017
    assert large_counts_df.selectExpr(
        divergence._smoothed_probability_expr("count", "total")
    ).first() == (expected,)


def test_empty_input_returns_no_rows(spark):
    profiles = profile_sources(documents(spark, []))
    assert (
        compute_source_distances(profiles).collect()
        == find_distinctive_terms(profiles).collect()
        == []
    )

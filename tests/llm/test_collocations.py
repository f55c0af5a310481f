"""Test collocation mining against brute-force n-gram counting in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgertrail.llm import collocations
from ledgertrail.llm.collocations import (
    FrequentPhrases,
    MiningConfig,
    mine_collocations,
    top_collocations,
)
from ledgertrail.llm.occurrences import Occurrences
from ledgertrail.llm.storage import store
from tests.llm.corpora import documents, lower, random_text, build_rows_with_edge_cases

COLUMNS = [
    "lang",
    "rank",
    "phrase",
    "count",
    "left_count",
    "right_count",
    "word_occurrences",
    "score",
]


def extract_ngrams(text, n):
    for segment in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
        words = re.findall(r"[^\x20\x09]+", segment)
        yield from (
            tuple(words[start : start + n]) for start in range(len(words) - n + 1)
        )


def brute_force_collocations(rows, config, top_k):
    counts_by_lang, results = defaultdict(Counter), []
    for _, text, lang in rows:
        for n in range(1, config.most_words + 1):
            counts_by_lang["und" if lang is None else lang].update(
                extract_ngrams(text, n)
            )
    for lang, counts in counts_by_lang.items():
        candidates = {
            ngram: count
            for ngram, count in counts.items()
            if len(ngram) > 1 and count >= config.least_count
        }
        subsumed = {
            ngram[start:stop]
            for ngram, count in candidates.items()
            for start in range(len(ngram))
            for stop in range(start + 2, len(ngram) + (start > 0))
            if 100 * count >= config.absorbing_percent * counts[ngram[start:stop]]
        }
        total_words, scored_rows = (
            sum(count for ngram, count in counts.items() if len(ngram) == 1),
            [],
        )
        for ngram in candidates.keys() - subsumed:
            split_counts = [
                (counts[ngram[:i]], counts[ngram[i:]]) for i in range(1, len(ngram))
            ]
            scores = [
                10**6 * counts[ngram] ** 2 // (left * right)
                for left, right in split_counts
            ]
            scored_rows.append(
                (
                    " ".join(ngram),
                    counts[ngram],
                    *split_counts[scores.index(min(scores))],
                    total_words,
                    min(scores),
                )
            )
        scored_rows.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        results += [
            (lang, rank, *row) for rank, row in enumerate(scored_rows[:top_k], start=1)
        ]
    return sorted(results)


def build_corpus():
    """Build a corpus with fixed phrases and a small vocabulary, so that counts tie and hit the thresholds exactly."""
    rng = random.Random(2)
    vocabulary = [
        *random_text(0, 7).split(),
        "New  York",
        "new\tyork CITY",
        "É x 字",
        "￮ \U0001f600",
        "a a a",
        *".,\r?",
    ]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(90))) for _ in range(300)]
    rows = [
        (*row, rng.choice(["en", "en", "und", "", None]))
        for row in build_rows_with_edge_cases(texts)
    ]
    return [
        *rows,
        (7, "lone words", "fr"),
        (8, "one two three. " * 10, "es"),
        (9, "exactly half; " * 10, "es"),
    ]


@pytest.mark.parametrize(
    ("mining", "most"),
    [
        (MiningConfig(), 2000),
        (
            MiningConfig(
                least_count=3, most_words=5, absorbing_percent=80, rows_per_task=9000
            ),
            7,
        ),
    ],
    ids=["default", "longer phrases"],
)
def test_collocations_match_brute_force(spark, request, mining, most):
    if most < 2000:
        request.getfixturevalue("nothing_is_small")
    documents_df = documents(spark, build_corpus()).selectExpr(
        "*", "'p' AS phrase", "-1 AS count", "0 AS chunk", "1 AS rank"
    )
    result_df = top_collocations(mine_collocations(documents_df, mining), most).select(
        COLUMNS
    )
    assert sorted(result_df.collect()) == brute_force_collocations(
        build_corpus(), mining, most
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text("aAbé \t\n.\x00\x1c", max_size=40), max_size=4))
def test_deserialized_chunk_extends_to_all_ngrams_within_segments(texts):
    occurrences = Occurrences.of_words([text.encode() for text in texts])
    for n in (1, 2, 3):
        serialized = occurrences.dump()
        occurrences = Occurrences.load(serialized["rows"], serialized["words"])
        group_ids, representatives, _ = occurrences.groups()
        expected = [
            " ".join(ngram).encode()
            for text in texts
            for ngram in extract_ngrams(text, n)
        ]
        assert occurrences.phrases(representatives[group_ids]).to_pylist() == expected
        assert len(representatives) == len(set(expected))
        occurrences = occurrences.semi_join(group_ids).extended()


def test_incremental_count_merge_returns_results_for_every_chunk():
    partial_counts = [
        pa.RecordBatch.from_pylist(
            [
                {
                    "lang": "en",
                    "chunk": chunk_id,
                    "first_no": 5,
                    "phrases": b"rare %d\ncommon" % chunk_id,
                    "counts": [9, 1],
                }
            ]
        )
        for chunk_id in range(25)
    ]
    batches = collocations._merge_partial_counts(
        MiningConfig(rows_per_task=2), False, iter(partial_counts)
    )
    merged_rows = pa.Table.from_batches(batches).to_pylist()
    assert [
        (row["phrase"], row["count"]) for row in merged_rows if row["chunk"] is None
    ] == [(b"common", 25)]
    chunk_results = [
        (row["chunk"], row["numbers"]) for row in merged_rows if row["numbers"]
    ]
    assert sorted(chunk_results) == [(chunk_id, [6]) for chunk_id in range(25)]


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    bigram_count = 4 * 10**12 + 1
    left_count = 9 * 10**12 + 7
    right_count = 5 * 10**12 + 3
    counts = [
        ("en", "a b", 2, bigram_count),
        ("en", "a", 1, left_count),
        ("en", "b", 1, right_count),
    ]
    stub_phrases = FrequentPhrases(
        store(
            spark.createDataFrame(
                counts, "lang STRING, phrase STRING, n_words INT, count BIGINT"
            )
        ),
        store(spark.sql("SELECT 'en' AS lang, 1L AS word_occurrences")),
    )
    monkeypatch.setattr(collocations, "frequent_phrases", lambda *_: stub_phrases)
    assert mine_collocations(None).select("score").collect() == [
        (10**6 * bigram_count**2 // (left_count * right_count),)
    ]


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, " .,\n")]], ids=["no rows", "no words"]
)
def test_empty_corpus_returns_no_rows(spark, rows):
    assert top_collocations(mine_collocations(documents(spark, rows))).collect() == []

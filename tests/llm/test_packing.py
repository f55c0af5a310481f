"""Tests that token IDs match the tokenizer and that sequence packing is complete, contiguous and space-efficient."""

from __future__ import annotations

import math
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from ledgertrail.llm.pack_patterns import (
    enumerate_exact_patterns,
    fit_pattern_counts,
    plan_packing,
)
from ledgertrail.llm.packing import tokenize_and_split, assemble_sequences, pack_pieces
from ledgertrail.llm.token_ids import TokenEncoder
from tests.llm.corpora import (
    documents,
    collect_in_input_order,
    random_text,
    build_rows_with_edge_cases,
)

EDGE_CASE_FRAGMENTS = [
    *"aZ09 \n\t\r.,'×éж字😀\u00a0\u2003\u0085\x00\x1c",
    "'s",
    "'ll",
    "  ",
    " the",
    "<|endoftext|>",
]
EDGE_CASE_TEXT_STRATEGY = strategies.lists(
    strategies.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30
).map("".join)


@pytest.fixture(scope="module")
def tokenizer(tokenizer_file):
    return Tokenizer.from_file(tokenizer_file)


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return TokenEncoder(tokenizer.to_str())


def sequence_lengths(pieces):
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    length_by_sequence = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == length_by_sequence[piece.sequence_id]
        length_by_sequence[piece.sequence_id] += piece.length
    return list(length_by_sequence.values())


def planned_sequence_lengths(sizes, capacity):
    sizes = np.sort(sizes)
    plan = plan_packing(np.bincount(sizes, minlength=capacity + 1))
    return np.bincount(
        plan.sequence_of(sizes, np.arange(len(sizes)) - np.searchsorted(sizes, sizes)),
        sizes,
    )


@given(strategies.lists(EDGE_CASE_TEXT_STRATEGY | strategies.text()))
@settings(deadline=None, database=None, max_examples=400)
def test_chunked_encoding_matches_tokenizer(tokenizer, encoder, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        ids.tolist() for ids in encoder.encode(pa.array(texts, pa.string()))
    ] == expected


def test_other_tokenizer_types_encode_without_chunking(tokenizer_file):
    word_tokenizer = Tokenizer.from_file(
        str(Path(tokenizer_file).with_name("word_bpe_49k.json"))
    )
    text = "It's  Two, words"
    (ids,) = TokenEncoder(word_tokenizer.to_str()).encode(pa.array([text]))
    assert ids.tolist() == word_tokenizer.encode(text, add_special_tokens=False).ids


def test_fit_recovers_pattern_counts_from_histogram():
    histogram = np.bincount(
        [51, 26, 23] * 600 + [44, 28, 28] * 300 + [100] * 7, minlength=101
    )
    patterns = enumerate_exact_patterns(histogram)
    fitted_counts = dict(
        zip(map(tuple, patterns.T), fit_pattern_counts(patterns, histogram))
    )
    assert fitted_counts == pytest.approx(
        {(100, 0, 0): 7, (51, 26, 23): 600, (44, 28, 28): 300}
    )


def test_pattern_packing_outperforms_best_fit():
    """Best-fit packing alone would pair the 44-token pieces and need one sixth more sequences."""
    assert planned_sequence_lengths([44, 28, 28] * 600, 100).tolist() == [100] * 600


@pytest.mark.parametrize(("count", "median"), [(300, 150), (200_000, 150), (50_000, 6)])
def test_packing_plans_are_near_optimal(count, median):
    sizes = (
        np.random.default_rng(count).lognormal(math.log(median), 0.9, count).astype(int)
        % 512
        + 1
    )
    packed_lengths = planned_sequence_lengths(sizes, 512)
    assert 0 < packed_lengths.min() <= packed_lengths.max() <= 512
    assert len(packed_lengths) <= 1.003 * math.ceil(sizes.sum() / 512) + 1


def test_packed_sequences_contain_every_document(spark, tokenizer, tokenizer_file):
    rows = build_rows_with_edge_cases(
        [" a" * 63, " a" * 64, " a" * 127, *(random_text(i, i) for i in range(40))],
        20_000,
    )
    packed_df = pack_pieces(
        tokenize_and_split(documents(spark, rows), tokenizer_file, 64), 64
    )
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    assert max(sequence_lengths(pieces)) == 64
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, stop in enumerate(range(len(ids) % 64 or 64, len(ids) + 1, 64)):
            expected.append(
                (doc_id, piece, max(stop - 64, 0), ids[max(stop - 64, 0) : stop])
            )
    actual = [
        (
            row.doc_id,
            row.piece,
            row.start,
            sequences[row.sequence_id][row.offset :][: row.length],
        )
        for row in pieces
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_packs_long_sequences_with_skewed_piece_lengths(spark, many_partitions):
    lengths = [10_001, 10_000, 1, *[3333] * 300, *range(5, 10_000, 97)]
    pieces = collect_in_input_order(
        pack_pieces(
            documents(spark, [(n, 5) for n in lengths], "length INT, offset INT"),
            10_001,
        )
    )
    assert [piece.length for piece in pieces] == lengths
    assert max(sequence_lengths(pieces)) <= 10_001


def test_long_sequences_are_filled_to_capacity(spark):
    lengths = [4097, 4095, 3603, 2295, 2294] * 40
    pieces = pack_pieces(
        documents(spark, [(n,) for n in lengths], "length INT"), 8192
    ).collect()
    assert sequence_lengths(pieces) == [8192] * 80


def test_sizes_not_covered_by_patterns_are_packed_by_exact_length():
    sizes = (
        np.random.default_rng(1).lognormal(math.log(6000), 0.9, 30_000).astype(int)
        % 32_768
        + 1
    )
    packed_lengths = planned_sequence_lengths(sizes, 32_768)
    assert packed_lengths.sum() == sizes.sum() and packed_lengths.max() <= 32_768
    assert len(packed_lengths) <= 1.003 * math.ceil(sizes.sum() / 32_768) + 1


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_piece_lengths(spark, length):
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_pieces(documents(spark, [(length,)], "length INT"), 8)


def test_empty_input_returns_no_rows(spark, tokenizer_file):
    assert (
        pack_pieces(tokenize_and_split(documents(spark, []), tokenizer_file)).collect()
        == []
    )

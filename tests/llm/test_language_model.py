"""Tests that the language model has exact counts, is normalised, and beats a unigram baseline on held-out text."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from ledgertrail.llm.language_model import (
    TrainingConfig,
    score_documents,
    train_language_model,
)
from ledgertrail.llm.log_bilinear import LogBilinear, NoiseContrastiveTrainer
from ledgertrail.llm.word_network import WordNetwork, WordTrainer
from tests.llm.corpora import (
    documents,
    replace_random_words,
    collect_in_input_order,
    lower,
    random_text,
    build_rows_with_edge_cases,
    split_words,
)

TINY_TRAINING_CONFIG = TrainingConfig(
    units=24, dimensions=6, slices=2, listed_tokens=40
)


def tokenize(text):
    return [*split_words(lower(text)), ""]


def compute_unigram_scores(training_texts, texts):
    """Yield the token count, in-vocabulary token count and smoothed unigram score for each text."""
    counts = Counter(token for text in training_texts for token in tokenize(text))
    total = counts.total() + 0.1 * (len(counts) + 1)
    for tokens in map(tokenize, texts):
        score = sum(math.log10((counts[token] + 0.1) / total) for token in tokens)
        yield len(tokens), sum(token in counts for token in tokens), pytest.approx(
            score, rel=1e-9, abs=1e-9
        )


def get_unit_and_word_ids(lexicon, token):
    dedicated_tokens = lexicon.tokens[: lexicon.own_units].to_pylist()
    token_bytes = token.encode()
    if token in dedicated_tokens:
        return dedicated_tokens.index(token), dedicated_tokens.index(token)
    trigrams = (
        int.from_bytes(token_bytes[start : start + 3], "little")
        for start in range(max(len(token_bytes) - 2, 1))
    )
    shared_unit = (
        min(trigram * 0x9E3779B97F4A7C15 % 2**64 for trigram in trigrams) >> 24
    ) % lexicon.shared_units
    return (
        len(dedicated_tokens) + shared_unit,
        len(dedicated_tokens)
        + shared_unit * lexicon.unit_cells
        + zlib.crc32(token_bytes) % lexicon.unit_cells,
    )


def compute_softmax_score(model, training_texts, text):
    """Score a text with an explicit two-level softmax per token: over units, then over the unit's cells."""
    lexicon = model.vocabulary.lexicon
    network = model.network
    n_dedicated = lexicon.own_units
    cells = np.arange(lexicon.shared_units * lexicon.unit_cells)
    counts = Counter(
        token for training_text in training_texts for token in tokenize(training_text)
    )
    units = np.append(np.arange(n_dedicated), n_dedicated + cells // lexicon.unit_cells)
    word_weights = np.where(units < n_dedicated, 0, 0.1)
    for token, count in counts.items():
        word_weights[get_unit_and_word_ids(lexicon, token)[1]] += count + 0.1
    (_, unit_embeddings, _), context_projections, tokens, score = (
        network.parts(),
        network.guesses(),
        ["", "", *tokenize(text)],
        0,
    )
    context_embeddings, cell_embeddings, position_weights = model.word_network.parts()
    for trigram in zip(tokens, tokens[1:], tokens[2:]):
        (prev2_unit, prev2_word), (prev1_unit, prev1_word), (unit, word) = (
            get_unit_and_word_ids(lexicon, token) for token in trigram
        )
        unit_scores = np.bincount(units, word_weights) * np.exp(
            unit_embeddings
            @ (context_projections[0, prev2_unit] + context_projections[1, prev1_unit])
        )
        predicted_embedding = [
            *(
                context_embeddings[prev2_word] @ position_weights[0]
                + context_embeddings[prev1_word] @ position_weights[1]
            )[:-1],
            1,
        ]
        word_scores = word_weights * np.exp(
            np.append(np.zeros(n_dedicated), cell_embeddings @ predicted_embedding)
        )
        prob_within_unit = word_scores[word] / word_scores[units == unit].sum()
        score += math.log10(
            unit_scores[unit]
            / unit_scores.sum()
            * prob_within_unit
            * (counts[trigram[-1]] + 0.1)
            / word_weights[word]
        )
    return score


def test_scores_match_reference(spark, either_join):
    rows = build_rows_with_edge_cases(
        [
            replace_random_words(random_text(i % 4, 60), i, 9).title() + " " + "x" * 99
            for i in range(30)
        ],
        20_000,
    )
    training_texts = [text for _, text in rows[5:]]
    model = train_language_model(documents(spark, rows[5:]), TINY_TRAINING_CONFIG)
    actual = collect_in_input_order(score_documents(documents(spark, rows), model))
    assert model.vocabulary.rare.rows > 0
    assert [(row.n_tokens, row.n_known, row.base_score) for row in actual] == list(
        compute_unigram_scores(training_texts, [text for _, text in rows])
    )
    for i in (0, 1, 30, 34, 36):
        assert actual[i].score == pytest.approx(
            compute_softmax_score(model, training_texts, rows[i][1]), rel=1e-4
        )


def test_training_uses_both_context_positions_and_stays_normalised():
    prev2, prev1 = np.random.default_rng(0).integers(0, 16, (2, 200_000), np.uint16)
    trigrams = np.column_stack([prev2, prev1, prev2 // 4 * 4 + prev1 % 4])
    trainer = NoiseContrastiveTrainer(
        LogBilinear.untrained(np.full(16, 1 / 16), 12, 0), 8, 0.1, [0]
    )
    trainer.learn(trigrams[1000:])
    normalisers = trainer.model.log_normalisers()
    assert (
        np.exp(trainer.model.log_probabilities(trigrams[:1000], normalisers)).mean()
        > 0.8
    )
    all_log_probs = trainer.model.log_probabilities(
        np.indices((16, 16, 16)).reshape(3, -1).T, normalisers
    )
    assert np.exp(all_log_probs).reshape(-1, 16).sum(axis=1) == pytest.approx(
        1, abs=1e-4
    )


def test_context_distinguishes_words_with_shared_prefix(spark):
    samples = np.random.default_rng(0).integers(0, 30, (4, 60_000))
    texts = [" ".join(f"question{i} answer{i}" for i in row) for row in samples]
    model = train_language_model(
        documents(spark, list(enumerate(texts))), TINY_TRAINING_CONFIG
    )
    lexicon = model.vocabulary.lexicon
    dedicated_tokens = set(lexicon.tokens[: lexicon.own_units].to_pylist())
    suffixes = [
        i
        for i in range(30)
        if dedicated_tokens.isdisjoint([f"question{i}", f"answer{i}"])
    ]
    eval_texts = [
        " ".join(
            f"question{a} answer{b}" for a, b in zip(suffixes, np.roll(suffixes, shift))
        )
        for shift in (0, 1)
    ]
    matched, mismatched = collect_in_input_order(
        score_documents(documents(spark, list(enumerate(eval_texts))), model)
    )
    assert matched.base_score == pytest.approx(mismatched.base_score)
    assert matched.score > mismatched.score + len(suffixes)
    assert mismatched.score == pytest.approx(
        compute_softmax_score(model, texts, eval_texts[1]), rel=1e-4
    )
    assert model.vocabulary.distinct_tokens == 61 > TINY_TRAINING_CONFIG.listed_tokens


def test_context_distinguishes_long_words_differing_only_in_suffix(spark):
    def format_pairs(questions, answers):
        return " ".join(
            f"{'q' * 70}{a} {'a' * 70}{b}" for a, b in zip(questions, answers)
        )

    texts = [
        format_pairs(row, row)
        for row in np.random.default_rng(0).integers(0, 8, (4, 30_000))
    ]
    model = train_language_model(
        documents(spark, list(enumerate(texts))), TINY_TRAINING_CONFIG
    )
    eval_rows = [
        (shift, format_pairs(range(8), np.roll(range(8), shift))) for shift in (0, 1)
    ]
    matched, mismatched = collect_in_input_order(
        score_documents(documents(spark, eval_rows), model)
    )
    assert matched.base_score == pytest.approx(mismatched.base_score)
    assert matched.score > mismatched.score + 8


def test_size_limited_model_counts_every_word(spark):
    texts = [" ".join(f"word{i}" for i in range(200) for _ in range(32 + i))] * 2
    model = train_language_model(
        documents(spark, list(enumerate(texts))),
        replace(TINY_TRAINING_CONFIG, unit_cells=4),
    )
    assert len(model.vocabulary.lexicon.tokens) <= TINY_TRAINING_CONFIG.listed_tokens
    assert len(model.word_network.parts()[0]) <= 64
    (row,) = score_documents(
        documents(spark, [(1, "word0 word199 word7")]), model
    ).collect()
    assert [(row.n_tokens, row.n_known, row.base_score)] == list(
        compute_unigram_scores(texts, [row.text])
    )
    assert row.score == pytest.approx(
        compute_softmax_score(model, texts, row.text), rel=1e-4
    )


def test_word_probabilities_sum_to_one_within_each_unit():
    rng = np.random.default_rng(0)
    weights, (prev2, prev1) = rng.uniform(0.1, 50, (3, 6)), rng.integers(
        0, 20, (2, 50_000)
    )
    trainer = WordTrainer(WordNetwork.untrained(2, weights, 8, 0), 8, 0.1, [0])
    trainer.learn(
        trigrams := np.column_stack([prev2, prev1, prev2 // 4 * 4 + prev1 % 4])
    )
    assert trainer.model.log_lifts(trigrams).mean() > 0.5
    lifts = np.exp(
        trainer.model.log_lifts(np.indices((20, 20, 20)).reshape(3, -1).T)
    ).reshape(-1, 20)
    assert (lifts[:, :2] == 1).all()
    assert (lifts[:, 2:].reshape(-1, 3, 6) * weights).sum(axis=2) / weights.sum(
        axis=1
    ) == pytest.approx(1, abs=1e-4)


def test_training_and_scoring_handle_empty_input(spark):
    model = train_language_model(documents(spark, []), TINY_TRAINING_CONFIG)
    assert score_documents(documents(spark, []), model).collect() == []
    (row,) = score_documents(documents(spark, [(1, "all unknown")]), model).collect()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == pytest.approx(
        (3, 0, 0, 0)
    )

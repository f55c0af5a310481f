"""Score documents with a log-bilinear language model trained on the corpus.

One network predicts the next unit (token class) of `vocabulary`, and a second predicts the cell (hash
bucket) within a shared unit. Both are trained by noise-contrastive estimation, and their size is bounded
by `TrainingConfig` alone. Exact counts, kept in an unbounded table, split a cell's probability among the
words that hash to it. Probabilities therefore sum to one over all known tokens plus one unknown word per cell.

Training is data-parallel and uses every token. In each step, every core trains a replica on its
partition of one slice of the texts, and a shuffle averages the replicas in packed blocks of rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from ledgertrail.frames import aggregate
from ledgertrail.llm.batches import find_runs
from ledgertrail.llm.corpus import KEY_COLUMNS, KEY_SCHEMA, Corpus
from ledgertrail.llm.log_bilinear import (
    CONTEXT_SIZE,
    LogBilinear,
    NoiseContrastiveTrainer,
)
from ledgertrail.llm.storage import store
from ledgertrail.llm.vocabulary import SMOOTHING, Vocabulary, build_vocabulary, tokenise
from ledgertrail.llm.word_network import WordNetwork, WordTrainer
from ledgertrail.operators.skew import join_evenly

# Maximum number of weight rows in one block, summed over all replicas.
_ROWS_PER_BLOCK = 2**18
_BLOCK_SCHEMA = pa.schema({"block": pa.int64(), "rows": pa.binary()})


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    Attributes:
        units: number of classes the first network predicts. Scoring tasks receive four bytes per pair of units.
        slices: number of times the replicas are averaged in each of the `epochs`.
        listed_tokens: number of tokens whose counts are broadcast. The rest are joined, with the same result.
        unit_cells: number of classes the second network predicts per shared unit, unless there are few words.
            Scoring computes one dot product per cell in a token's unit, and each cell stores two vectors
            on the driver and in every task: 17 MB in total by default.
    """

    units: int = 2048
    dimensions: int = 16
    noise_samples: int = 16
    learning_rate: float = 0.1
    epochs: int = 1
    slices: int = 3
    listed_tokens: int = 2**18
    seed: int = 0
    unit_cells: int = 128

    def __post_init__(self):
        if not 1 <= self.units <= 8192 or self.dimensions < 2:
            raise ValueError(
                "a model takes 1 to 8192 units, and two dimensions or more"
            )
        if min(self.unit_cells, self.noise_samples, self.slices) < 1:
            raise ValueError("unit_cells, noise_samples and slices must be positive")


@dataclass(frozen=True)
class LanguageModel:
    """The trained vocabulary and networks returned by `train_language_model`."""

    vocabulary: Vocabulary
    network: LogBilinear
    word_network: WordNetwork


def train_language_model(
    documents: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model on every `text` in full. Nulls are treated as empty, and duplicate rows each count.

    Empty input produces a model with no known tokens. Counts are exact, but the network weights depend
    slightly on how the rows are partitioned. Tokens with equal counts are ranked in byte order.
    Other columns are ignored regardless of their name.
    """
    texts = documents.selectExpr("coalesce(text, '') AS text")
    listed_tokens = max(config.listed_tokens, config.units)
    vocabulary = build_vocabulary(texts, config.units, config.unit_cells, listed_tokens)
    own_units = vocabulary.lexicon.own_units
    cell_weights = vocabulary.cell_weights
    frequencies = vocabulary.unit_weights / vocabulary.unit_weights.sum()
    network = LogBilinear.untrained(frequencies, config.dimensions, config.seed)
    word_network = WordNetwork.untrained(
        own_units, cell_weights, config.dimensions, config.seed
    )
    num_replicas = documents.sparkSession.sparkContext.defaultParallelism
    schema = from_arrow_schema(_BLOCK_SCHEMA)
    block_rows = math.ceil(_ROWS_PER_BLOCK / num_replicas)
    for step in range(config.epochs * config.slices):
        slice_texts = texts.where(
            f"pmod(xxhash64(text), {config.slices}) = {step % config.slices}"
        ).coalesce(num_replicas)
        with _broadcast_model_parts(
            texts, vocabulary.lexicon, network, word_network
        ) as model_broadcast:
            blocks = slice_texts.mapInArrow(
                partial(_train_replica, model_broadcast, config, step, block_rows),
                schema,
            )
            averaged = store(
                blocks.groupBy("block").applyInArrow(
                    lambda block: _average_replicas(block, config), schema
                )
            )
        if averaged.rows:
            weights = np.vstack([network.weights, word_network.weights])
            for block in averaged.frame.toLocalIterator():
                updates = np.frombuffer(block.rows, _weight_row_dtype(config))
                weights[updates["row"]] = updates["weights"]
            network_weights, word_weights = np.split(weights, [len(network.weights)])
            network = LogBilinear(frequencies, network_weights)
            word_network = replace(word_network, weights=word_weights)
        averaged.release()
    return LanguageModel(vocabulary, network, word_network)


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Annotate documents (`doc_id`, `text`) with the log-probability of the full text, regardless of length.

    A null or empty text counts as a single end-of-text token. Duplicate rows and null ids are each scored,
    and empty input returns no rows. Other columns pass through unless their name collides with an output column.

    Returns:
        The input columns plus:
        - `n_tokens`: the token count, and `n_known`: how many of those were seen in training;
        - `base_score`: the log10 probability of the text under smoothed unigram frequencies;
        - `score`: its log10 probability under the model.
    """
    corpus = Corpus(documents)
    vocabulary = model.vocabulary
    network = model.network
    schema = f"{KEY_SCHEMA}, n_tokens BIGINT, log_counts DOUBLE, log_lift DOUBLE, unlisted ARRAY<STRING>"
    with _broadcast_model_parts(
        documents,
        vocabulary.lexicon,
        network,
        model.word_network,
        network.log_normalisers(),
    ) as model_broadcast:
        partial_scores = store(
            corpus.texts().mapInArrow(partial(_score_batches, model_broadcast), schema)
        ).frame
    # Tasks treat every token outside the broadcast lexicon as unknown. The join corrects for those seen in training.
    rare_tokens = join_evenly(
        partial_scores.selectExpr(*KEY_COLUMNS, "explode(unlisted) AS token"),
        vocabulary.rare,
        "token",
    )
    corrections = aggregate(
        rare_tokens,
        KEY_COLUMNS,
        n_rare="count(*)",
        log_rare=f"sum(log10(1 + count / {SMOOTHING}D))",
    )
    log_counts_expr = "log_counts + coalesce(log_rare, 0)"
    smoothed_total = vocabulary.total_tokens + SMOOTHING * (
        vocabulary.distinct_tokens + 1
    )
    listed_scores = partial_scores.selectExpr(
        "* EXCEPT (unlisted)", "n_tokens - size(unlisted) AS n_listed"
    )
    scores = listed_scores.join(corrections, KEY_COLUMNS, "left").selectExpr(
        *KEY_COLUMNS,
        "n_tokens",
        "n_listed + coalesce(n_rare, 0) AS n_known",
        f"{log_counts_expr} - n_tokens * log10({smoothed_total}D) AS base_score",
        f"{log_counts_expr} - n_tokens * log10({vocabulary.unit_weights.sum()}D) + log_lift AS score",
    )
    return corpus.annotated(store(scores))


@contextmanager
def _broadcast_model_parts(df: DataFrame, *parts: object) -> Iterator[Broadcast]:
    """Broadcast model components, pickled with their code, and destroy the broadcast on exit."""
    model_broadcast = df.sparkSession.sparkContext.broadcast(cloudpickle.dumps(parts))
    try:
        yield model_broadcast
    finally:
        model_broadcast.destroy()


def _weight_row_dtype(config: TrainingConfig) -> np.dtype:
    return np.dtype(
        [
            ("row", np.int32),
            ("tokens", np.float32),
            ("weights", np.float32, config.dimensions),
        ]
    )


def _train_replica(
    sent: Broadcast,
    config: TrainingConfig,
    step: int,
    block_rows: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Train a replica on this partition and yield blocks of updated weight rows, each row with its training token count."""
    lexicon, network, word_network = cloudpickle.loads(sent.value)
    seed = [config.seed, step, TaskContext.get().partitionId()]
    trainer = NoiseContrastiveTrainer(
        network, config.noise_samples, config.learning_rate, seed
    )
    tokens_seen = 0.0
    word_trainer = WordTrainer(
        word_network, config.noise_samples, config.learning_rate, seed
    )
    for batch in batches:
        tokens, codes, lengths = tokenise(batch["text"])
        units, words = lexicon.look_up(tokens)
        trainer.learn(_build_trigrams(units[codes], lengths))
        word_trainer.learn(_build_trigrams(words[codes], lengths))
        tokens_seen += len(codes)
    tokens = np.append(np.full(len(network.weights), tokens_seen), word_trainer.uses)
    weights = np.vstack([trainer.model.weights, word_trainer.model.weights])
    updated_rows = np.flatnonzero(tokens)
    for start, length in zip(*find_runs(updated_rows // block_rows)):
        rows = updated_rows[start : start + length]
        packed = np.empty(length, _weight_row_dtype(config))
        packed["row"], packed["tokens"], packed["weights"] = (
            rows,
            tokens[rows],
            weights[rows],
        )
        yield pa.record_batch(
            [[rows[0] // block_rows], [packed.tobytes()]], schema=_BLOCK_SCHEMA
        )


def _average_replicas(block: pa.Table, config: TrainingConfig) -> pa.Table:
    """Average one block across replicas, weighting each replica's row by its training token count."""
    updates = np.frombuffer(
        b"".join(block["rows"].to_pylist()), _weight_row_dtype(config)
    )
    updates = updates[np.argsort(updates["row"], kind="stable")]
    starts, _ = find_runs(updates["row"])
    token_counts = updates["tokens"].astype(np.float64)[:, None]
    merged = updates[starts]
    merged["weights"] = np.add.reduceat(
        token_counts * updates["weights"], starts
    ) / np.add.reduceat(token_counts, starts)
    return pa.table([block["block"][:1], [merged.tobytes()]], schema=_BLOCK_SCHEMA)


def _score_batches(
    sent: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial document scores. A token's probability is its frequency times a context-dependent *lift* factor."""
    lexicon, network, word_network, log_normalisers = cloudpickle.loads(sent.value)
    log_frequencies = np.log(network.frequencies)
    for batch in batches:
        tokens, codes, lengths = tokenise(batch["text"])
        (units, words), counts = lexicon.look_up(tokens), lexicon.listed_counts(tokens)
        trigrams = _build_trigrams(units[codes], lengths)
        log_lifts = (
            network.log_probabilities(trigrams, log_normalisers)
            - log_frequencies[trigrams[:, -1]]
        )
        log_lifts += word_network.log_lifts(_build_trigrams(words[codes], lengths))
        offsets = np.append(0, np.cumsum(lengths))
        unlisted_positions = np.flatnonzero((counts == 0)[codes])
        yield pa.record_batch(
            {
                **{name: batch[name] for name in KEY_COLUMNS},
                "n_tokens": lengths,
                "log_counts": np.add.reduceat(
                    np.log10(counts + SMOOTHING)[codes], offsets[:-1]
                ),
                "log_lift": np.add.reduceat(log_lifts, offsets[:-1]) / math.log(10),
                "unlisted": pa.ListArray.from_arrays(
                    np.searchsorted(unlisted_positions, offsets),
                    tokens.take(codes[unlisted_positions]),
                ),
            }
        )


def _build_trigrams(units: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return one row per token with the two preceding units and its own. Texts are left-padded with end-of-text tokens."""
    trigrams = np.column_stack(
        [np.roll(units, lag) for lag in range(CONTEXT_SIZE, -1, -1)]
    )
    trigrams[np.cumsum(lengths) - lengths, 0] = units[-1]
    return trigrams

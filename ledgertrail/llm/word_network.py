"""A log-bilinear model that predicts the word within a shared unit, using feature hashing (Weinberger et al., 2009).

Every word uses the embeddings of its cell (hash bucket), however rare or long it is, so the model size
is bounded regardless of vocabulary size. Training uses noise-contrastive estimation (NCE) over all
cells. Scoring normalises exactly, by multiplying a unit's cell embeddings with the predicted vectors of
all its tokens in one matrix product.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from ledgertrail.llm.batches import find_runs
from ledgertrail.llm.log_bilinear import (
    CONTEXT_SIZE,
    SCORE_BOUND,
    compute_nce_gradients,
    iter_shuffled_minibatches,
    scatter_add_rows,
)

_SCORING_BATCH_SIZE = 2**12


@dataclass(frozen=True)
class WordNetwork:
    """Word-level model. Word IDs follow `vocabulary`: dedicated units first, then the cells of each shared unit.

    Attributes:
        own_units: the number of words with a dedicated unit. This model uses them only as context.
        cell_weights: the smoothed cell counts, with one row per shared unit.
        weights: all parameters stacked into one matrix. The last component of a predicted vector is
            fixed at 1, so the last column of a target embedding acts as its bias.
    """

    own_units: int
    cell_weights: np.ndarray
    weights: np.ndarray

    @classmethod
    def untrained(
        cls, own_units: int, cell_weights: np.ndarray, embedding_dim: int, seed: int
    ) -> WordNetwork:
        """Initialise a model that predicts each unit's cells in proportion to their weights, regardless of context."""
        shape = (own_units + cell_weights.size, embedding_dim)
        context_embeddings = 0.1 * np.random.default_rng(seed).standard_normal(
            shape, np.float32
        )
        position_matrices = [np.eye(embedding_dim, dtype=np.float32)] * CONTEXT_SIZE
        return cls(
            own_units,
            cell_weights,
            np.vstack(
                [
                    context_embeddings,
                    np.zeros_like(context_embeddings[own_units:]),
                    *position_matrices,
                ]
            ),
        )

    def log_lifts(self, ngrams: np.ndarray) -> np.ndarray:
        """Return ln(P(word | unit, context) / P(word | unit)) for the last word of each n-gram."""
        target_embeddings = self.parts()[1].reshape(*self.cell_weights.shape, -1)
        lifts = np.zeros(len(ngrams))
        priors = (
            self.cell_weights / self.cell_weights.sum(axis=1, keepdims=True)
        ).astype(np.float32)
        shared_rows = np.flatnonzero(ngrams[:, -1] >= self.own_units)
        units, cells = np.divmod(
            ngrams[shared_rows, -1] - self.own_units, priors.shape[1]
        )
        order = np.argsort(units.astype(np.uint16), kind="stable")
        for offset in range(0, len(order), _SCORING_BATCH_SIZE):
            batch = order[offset : offset + _SCORING_BATCH_SIZE]
            predictions = self.guesses(ngrams[shared_rows[batch]])
            scores = np.empty((len(batch), priors.shape[1]), np.float32)
            normalisers = np.empty(len(batch), np.float32)
            for start, length in zip(*find_runs(units[batch])):
                unit = units[batch[start]]
                rows = slice(start, start + length)
                np.exp(
                    (predictions[rows] @ target_embeddings[unit].T).clip(
                        -SCORE_BOUND, SCORE_BOUND
                    ),
                    out=scores[rows],
                )
                normalisers[rows] = scores[rows] @ priors[unit]
            lifts[shared_rows[batch]] = np.log(
                scores[np.arange(len(batch)), cells[batch]] / normalisers
            )
        return lifts

    def parts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split the weights into word context embeddings, cell target embeddings and one matrix per context position."""
        num_words = self.own_units + self.cell_weights.size
        embedding_dim = self.weights.shape[1]
        context_embeddings, target_embeddings, position_matrices = np.split(
            self.weights, [num_words, num_words + self.cell_weights.size]
        )
        return (
            context_embeddings,
            target_embeddings,
            position_matrices.reshape(CONTEXT_SIZE, embedding_dim, embedding_dim),
        )

    def guesses(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the next-word vector predicted from each n-gram's context."""
        context_embeddings, _, position_matrices = self.parts()
        predictions = (
            context_embeddings.take(ngrams.T[:CONTEXT_SIZE], 0) @ position_matrices
        ).sum(axis=0)
        predictions[:, -1] = 1
        return predictions


class WordTrainer:
    """Trains a copy of a model with NCE and Adagrad, and tracks each weight row's usage count in `uses`."""

    def __init__(
        self,
        model: WordNetwork,
        noise_samples: int,
        learning_rate: float,
        seed: list[int],
    ):
        self.model = replace(model, weights=model.weights.copy())
        self.uses = np.zeros(len(model.weights))
        self._noise_samples = noise_samples
        self._learning_rate = learning_rate
        self._random = np.random.default_rng(seed)
        self._weight_up_to = np.cumsum(model.cell_weights)
        self._squares = np.ones(len(model.weights), np.float32)

    def learn(self, ngrams: np.ndarray) -> None:
        """Train for one shuffled epoch on the n-grams whose last word belongs to a shared unit."""
        for minibatch in iter_shuffled_minibatches(
            ngrams[ngrams[:, -1] >= self.model.own_units], self._random
        ):
            self._step(minibatch)

    def _step(self, minibatch: np.ndarray) -> None:
        (context_embeddings, target_embeddings, position_matrices), ngrams = (
            self.model.parts(),
            minibatch.reshape(-1, CONTEXT_SIZE + 1),
        )
        draws = self._random.uniform(
            0, self._weight_up_to[-1], (len(minibatch), self._noise_samples)
        )
        cells = minibatch[..., -1] - self.model.own_units
        noise_cells = np.searchsorted(self._weight_up_to, draws)
        predictions = self.model.guesses(ngrams).reshape(*cells.shape, -1)
        gradients = compute_nce_gradients(
            predictions,
            target_embeddings.take(cells, 0),
            target_embeddings.take(noise_cells, 0),
        )
        prediction_grads, cell_grads, noise_grads = (
            gradient.reshape(-1, target_embeddings.shape[1]) for gradient in gradients
        )
        context = ngrams.T[:CONTEXT_SIZE]
        position_grads = np.vstack(
            context_embeddings.take(context, 0).mT @ prediction_grads
        )
        self._move(context.ravel(), np.vstack(prediction_grads @ position_matrices.mT))
        self._move(
            len(context_embeddings) + np.append(cells, noise_cells),
            np.vstack([cell_grads, noise_grads]),
        )
        self._move(
            len(context_embeddings)
            + len(target_embeddings)
            + np.arange(len(position_grads)),
            position_grads,
        )

    def _move(self, rows: np.ndarray, gradients: np.ndarray) -> None:
        rows, inverse, counts = np.unique(rows, return_inverse=True, return_counts=True)
        row_grads = scatter_add_rows(inverse, gradients, len(rows))
        self.uses[rows] += counts
        self._squares[rows] += (row_grads * row_grads).mean(axis=1)
        self.model.weights[rows] += (
            row_grads * (self._learning_rate / np.sqrt(self._squares[rows]))[:, None]
        )

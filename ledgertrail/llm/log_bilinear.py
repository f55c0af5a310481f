"""A log-bilinear model that predicts the next unit from the previous two (Mnih and Hinton, 2007).

Each context position has a matrix that projects its unit's embedding to a prediction of the next
embedding. A unit's score is the dot product of the summed predictions with its target embedding, plus
a bias and its log frequency. Training uses noise-contrastive estimation (NCE; Mnih and Teh, 2012),
which needs no normalizer; scoring normalizes exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

CONTEXT_SIZE = 2
# Scores are clipped to this magnitude so that their exponentials do not overflow.
SCORE_BOUND = 30

_TOKENS_PER_STEP = 4096
# Tokens in a group share noise samples, so scoring the samples becomes a matrix product.
_TOKENS_PER_GROUP = 64
_SCORING_BATCH_SIZE = 2**13
# Keeps Adagrad's initial steps small for units that a replica has rarely seen.
_ADAGRAD_INITIAL_ACCUMULATOR = 1.0


class LogBilinear:
    """A log-bilinear model with all weights in one matrix, so that replicas can be averaged row by row.

    The last component of a prediction is fixed at one, so the last component of a target embedding acts as its bias.
    """

    def __init__(self, frequencies: np.ndarray, weights: np.ndarray):
        self.frequencies = frequencies
        self.weights = weights.astype(np.float32)

    @classmethod
    def untrained(
        cls, frequencies: np.ndarray, dimensions: int, seed: int
    ) -> LogBilinear:
        """Initialize a model that predicts `frequencies`, which must sum to one, in every context."""
        context_embeddings = np.random.default_rng(seed).normal(
            0, 0.1, (len(frequencies), dimensions)
        )
        return cls(
            frequencies,
            np.vstack(
                [
                    context_embeddings,
                    np.zeros_like(context_embeddings),
                    *[np.eye(dimensions)] * CONTEXT_SIZE,
                ]
            ),
        )

    def log_normalisers(self) -> np.ndarray:
        """Return the log-sum-exp of all unit scores for every context.

        A score is a sum of one term per context position, so a single matrix product computes all the sums.
        """
        _, target_embeddings, _ = self.parts()
        far_scores, near_scores = (
            predictions @ target_embeddings.T for predictions in self.guesses()
        )
        far_max = far_scores.max(axis=1, keepdims=True)
        near_max = near_scores.max(axis=1, keepdims=True)
        sums = (np.exp(far_scores - far_max) * self.frequencies) @ np.exp(
            near_scores - near_max, dtype=np.float64
        ).T
        return (np.log(sums) + far_max + near_max.T).astype(np.float32)

    def log_probabilities(
        self, trigrams: np.ndarray, log_normalisers: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each trigram's last unit given its context."""
        (_, target_embeddings, _), (far_predictions, near_predictions) = (
            self.parts(),
            self.guesses(),
        )
        log_probs = np.log(self.frequencies)[trigrams[:, -1]]
        for start in range(0, len(trigrams), _SCORING_BATCH_SIZE):
            far_ids, near_ids, target_ids = trigrams[
                start : start + _SCORING_BATCH_SIZE
            ].T
            scores = np.einsum(
                "td,td->t",
                far_predictions[far_ids] + near_predictions[near_ids],
                target_embeddings[target_ids],
            )
            log_probs[start : start + _SCORING_BATCH_SIZE] += (
                scores - log_normalisers[far_ids, near_ids]
            )
        return log_probs

    def parts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split the weights into context embeddings, target embeddings and one projection matrix per position."""
        num_units = len(self.frequencies)
        dimensions = self.weights.shape[1]
        context_embeddings, target_embeddings, projections = np.split(
            self.weights, [num_units, 2 * num_units]
        )
        return (
            context_embeddings,
            target_embeddings,
            projections.reshape(CONTEXT_SIZE, dimensions, dimensions),
        )

    def guesses(self) -> np.ndarray:
        """Return each unit's contribution to the predicted embedding from each context position."""
        context_embeddings, _, projections = self.parts()
        predictions = context_embeddings @ projections
        predictions[..., -1] = 1 / CONTEXT_SIZE
        return predictions


class NoiseContrastiveTrainer:
    """Trains a copy of a model with Adagrad to distinguish the true next unit from unigram noise samples."""

    def __init__(
        self,
        model: LogBilinear,
        noise_samples: int,
        learning_rate: float,
        seed: list[int],
    ):
        self.model = LogBilinear(model.frequencies, model.weights)
        self._noise_samples = noise_samples
        self._learning_rate = learning_rate
        self._random = np.random.default_rng(seed)
        self._squares = np.full_like(self.model.weights, _ADAGRAD_INITIAL_ACCUMULATOR)

    def learn(self, trigrams: np.ndarray) -> None:
        """Run one training pass over the trigrams (context and next unit) in random order."""
        for minibatch in iter_shuffled_minibatches(trigrams, self._random):
            gradient = self._gradient(minibatch)
            self._squares += gradient * gradient
            self.model.weights += (
                self._learning_rate * gradient / np.sqrt(self._squares)
            )

    def _gradient(self, minibatch: np.ndarray) -> np.ndarray:
        (context_embeddings, target_embeddings, projections), (
            far_predictions,
            near_predictions,
        ) = (self.model.parts(), self.model.guesses())
        far_ids, near_ids, target_ids = np.moveaxis(minibatch, -1, 0)
        noise_ids = self._random.choice(
            len(target_embeddings),
            (len(target_ids), self._noise_samples),
            p=self.model.frequencies,
        )
        predictions = far_predictions.take(far_ids, 0) + near_predictions.take(
            near_ids, 0
        )
        prediction_grads, true_grads, noise_grads = compute_nce_gradients(
            predictions,
            target_embeddings.take(target_ids, 0),
            target_embeddings.take(noise_ids, 0),
        )
        position_grads = np.stack(
            [
                scatter_add_rows(context_ids, prediction_grads, len(context_embeddings))
                for context_ids in (far_ids, near_ids)
            ]
        )
        target_grads = scatter_add_rows(
            np.hstack([target_ids, noise_ids]),
            np.hstack([true_grads, noise_grads]),
            len(target_embeddings),
        )
        return np.vstack(
            [
                (position_grads @ projections.mT).sum(axis=0),
                target_grads,
                *(context_embeddings.T @ position_grads),
            ]
        )


def scatter_add_rows(
    row_indices: np.ndarray, vectors: np.ndarray, n_rows: int
) -> np.ndarray:
    """Sum the vectors by row index into a matrix with `n_rows` rows."""
    row_indices, columns = (
        row_indices.ravel().astype(np.intp),
        vectors.reshape(row_indices.size, -1).T,
    )
    return np.array(
        [np.bincount(row_indices, column, n_rows) for column in columns], np.float32
    ).T


def iter_shuffled_minibatches(
    trigrams: np.ndarray, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield shuffled rows in minibatches of fixed-size groups. The last group is padded by repeating the first rows."""
    padded_indices = np.resize(
        rng.permutation(len(trigrams)),
        len(trigrams) + -len(trigrams) % _TOKENS_PER_GROUP,
    )
    for start in range(0, len(padded_indices), _TOKENS_PER_STEP):
        yield trigrams.take(
            padded_indices[start : start + _TOKENS_PER_STEP].reshape(
                -1, _TOKENS_PER_GROUP
            ),
            0,
        )


def compute_nce_gradients(
    predictions: np.ndarray, true_embeddings: np.ndarray, noise_embeddings: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the gradients of the NCE objective with respect to each group's predictions, true embeddings and noise embeddings."""

    def compute_posterior(scores: np.ndarray) -> np.ndarray:
        """Return the probability that a target with this score is the true one rather than noise."""
        return 1 / (
            1
            + noise_embeddings.shape[1]
            * np.exp(-scores.clip(-SCORE_BOUND, SCORE_BOUND))
        )

    true_error = (
        1
        - compute_posterior(np.einsum("gtd,gtd->gt", predictions, true_embeddings))[
            ..., None
        ]
    )
    noise_error = compute_posterior(predictions @ noise_embeddings.mT)
    prediction_grads = true_error * true_embeddings - noise_error @ noise_embeddings
    prediction_grads[..., -1] = 0
    return prediction_grads, true_error * predictions, -(noise_error.mT @ predictions)

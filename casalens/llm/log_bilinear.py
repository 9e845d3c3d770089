"""A log-bilinear model of symbol sequences, trained by noise-contrastive estimation (Mnih and Teh, 2012).

The embeddings of the context symbols are multiplied by position-specific matrices and summed into a predicted vector.
A symbol's score is the dot product of its output embedding with that vector, plus its bias and log unigram probability.
"""

from dataclasses import dataclass

import numpy as np

from casalens.llm.batches import counts_to_offsets, sum_by

SCORING_ROWS = 64
NOISE_GROUP_SIZE = 64
# Clip base-2 logits to this magnitude so their exponentials can be summed in single precision.
MAX_BITS = 100.0


@dataclass(frozen=True)
class NetworkConfig:
    """Model and training hyperparameters. `batch` must be a multiple of `NOISE_GROUP_SIZE`."""

    context: int = 4
    dimensions: int = 24
    noise_samples: int = 16
    batch: int = 2048
    learning_rate: float = 0.1


class LogBilinear:
    """Log-bilinear model over the symbols of a `unigram` distribution, which also serves as the noise distribution.

    `state` has two rows: the flattened parameters and Adagrad's accumulated squared gradients. The weight attributes
    are views into it, so models can be stored, serialized and averaged as a single array.
    """

    def __init__(
        self,
        config: NetworkConfig,
        unigram: np.ndarray,
        state: np.ndarray | None = None,
        seed: int = 0,
    ):
        self.network, self.unigram = config, unigram
        n_symbols, dim = len(unigram), config.dimensions
        shapes = [
            (n_symbols, dim),
            (config.context, dim, dim),
            (n_symbols, dim),
            (n_symbols,),
        ]
        offsets = counts_to_offsets([np.prod(shape) for shape in shapes])
        if state is None:
            state = [
                np.random.default_rng(seed).normal(0, 0.1, offsets[-1]),
                np.ones(offsets[-1]),
            ]
            # Zero the output embeddings and biases so the untrained model matches the unigram distribution.
            state[0][offsets[2] :] = 0
        self.state = np.array(state, np.float32).reshape(2, -1)
        views = (
            part.reshape(shape)
            for part, shape in zip(np.split(self.state[0], offsets[1:-1]), shapes)
        )
        self.inputs, self.positions, self.outputs, self.biases = views
        # Viewing vectors as complex numbers lets scatter-add process two coordinates at a time.
        self._cell_type = np.float32 if dim % 2 else np.complex64
        self._cells = np.arange(self.inputs.view(self._cell_type).size).reshape(
            n_symbols, -1
        )

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log-probability of each target given its context, normalised over all symbols."""
        prior = (self.unigram * np.exp(self.biases)).astype(np.float32)
        # Use base-2 logits because exp2 is the cheapest exponential.
        embeddings = self.outputs / np.float32(np.log(2))
        max_norm = np.linalg.norm(embeddings, axis=1).max()
        weights = _empty_aligned(embeddings.T.shape)
        logits_buffer = _empty_aligned((SCORING_ROWS, len(prior)))
        weights[:] = embeddings.T
        projected = self.inputs @ self.positions
        log2_scores = np.empty(len(targets))
        for batch_start in range(0, len(targets), self.network.batch):
            rows = slice(batch_start, batch_start + self.network.batch)
            predicted = _predict(projected, contexts[rows])
            may_overflow = np.linalg.norm(predicted, axis=1).max() * max_norm > MAX_BITS
            exp_sums = []
            for chunk_start in range(0, len(predicted), SCORING_ROWS):
                chunk = predicted[chunk_start : chunk_start + SCORING_ROWS]
                logits = np.matmul(chunk, weights, out=logits_buffer[: len(chunk)])
                if may_overflow:
                    logits.clip(-MAX_BITS, MAX_BITS, out=logits)
                exp_sums.append(np.exp2(logits, out=logits) @ prior)
            target_logits = np.einsum(
                "ij,ij->i", predicted, embeddings.take(targets[rows], axis=0)
            )
            log2_scores[rows] = target_logits.clip(-MAX_BITS, MAX_BITS) - np.log2(
                np.concatenate(exp_sums)
            )
        return log2_scores * np.log(2) + np.log(prior)[targets]

    def train(
        self, contexts: np.ndarray, targets: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Run one Adagrad epoch over shuffled examples, wrapping around to pad the last noise group."""
        order = np.resize(
            rng.permutation(len(targets)),
            -(-len(targets) // NOISE_GROUP_SIZE) * NOISE_GROUP_SIZE,
        )
        noise_shape = len(order) // NOISE_GROUP_SIZE, self.network.noise_samples
        noise = rng.choice(len(self.unigram), noise_shape, p=self.unigram)
        parameters, squared_grad_sums = self.state
        for batch_start in range(0, len(order), self.network.batch):
            rows = order[batch_start : batch_start + self.network.batch]
            batch_noise = noise[
                batch_start
                // NOISE_GROUP_SIZE : (batch_start + len(rows))
                // NOISE_GROUP_SIZE
            ]
            gradient = self.gradient(
                contexts.take(rows, axis=0), targets[rows], batch_noise
            )
            squared_grad_sums += gradient**2
            parameters -= (
                self.network.learning_rate * gradient / np.sqrt(squared_grad_sums)
            )

    def gradient(
        self, contexts: np.ndarray, targets: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the logistic loss for classifying each target against its group's `noise` samples.

        Consecutive examples share a row of `noise`, so their noise scores need only one small matrix product.
        """
        dim = self.network.dimensions
        log_odds = np.float32(np.log(noise.shape[1]))
        predicted = _predict(self.inputs @ self.positions, contexts)
        grouped = predicted.reshape(len(noise), -1, dim)
        true_vectors = self.outputs.take(targets, axis=0)
        noise_vectors = self.outputs[noise]
        true_errors = (
            _sigmoid(
                np.einsum("ij,ij->i", predicted, true_vectors)
                + self.biases[targets]
                - log_odds
            )
            - 1
        )
        noise_errors = _sigmoid(
            grouped @ noise_vectors.mT + (self.biases[noise] - log_odds)[:, None]
        )

        grad_predicted = true_errors[:, None] * true_vectors + (
            noise_errors @ noise_vectors
        ).reshape(-1, dim)
        grad_outputs = np.concatenate(
            [
                true_errors[:, None] * predicted,
                (noise_errors.mT @ grouped).reshape(-1, dim),
            ]
        )
        output_ids = np.concatenate([targets, noise.ravel()])
        grad_projected = np.stack(
            [self._scatter(context_ids, grad_predicted) for context_ids in contexts.T]
        )
        grads = (
            (grad_projected @ self.positions.mT).sum(axis=0),
            self.inputs.T @ grad_projected,
            self._scatter(output_ids, grad_outputs),
            sum_by(
                output_ids,
                np.concatenate([true_errors, noise_errors.sum(axis=1).ravel()]),
                len(self.biases),
            ),
        )
        return np.concatenate(grads, axis=None, dtype=np.float32)

    def _scatter(self, symbols: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Sum `vectors` by symbol using scatter-add."""
        sums = np.zeros_like(self.inputs)
        indices = self._cells.take(symbols, axis=0)
        np.add.at(
            sums.view(self._cell_type).ravel(),
            indices.ravel(),
            vectors.view(self._cell_type).ravel(),
        )
        return sums


def _predict(projected: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """Compute predicted vectors by summing the position-specific `projected` embeddings of each context's symbols."""
    predicted = projected[0].take(contexts[:, 0], axis=0)
    for embeddings, context_ids in zip(projected[1:], contexts.T[1:]):
        predicted += embeddings.take(context_ids, axis=0)
    return predicted


def _empty_aligned(shape: tuple[int, int]) -> np.ndarray:
    """Allocate an uninitialized matrix aligned to a cache line, which makes wide SIMD loads much faster."""
    buffer = np.empty(shape[0] * shape[1] + 16, np.float32)
    return buffer[-buffer.ctypes.data % 64 // 4 :][: shape[0] * shape[1]].reshape(shape)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.tanh(values / 2) / 2 + 0.5

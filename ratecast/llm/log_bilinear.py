"""A log-bilinear model that predicts a symbol from the previous two, trained by noise-contrastive estimation (NCE).

Follows Mnih and Teh (2012): each context embedding is multiplied by a position-specific matrix, and the results are
summed into a predicted vector. A symbol's score is its log frequency plus its bias plus the dot product of its
target embedding with that prediction. Symbol 0 marks the end of a text and pads the context at the start of the next.
"""

from typing import NamedTuple

import numpy as np

END = 0

_GROUP_SIZE = 32
_GROUPS_PER_BATCH = 64
_NOISE_SAMPLES_PER_GROUP = 16
_NOISE_TABLE_SIZE = 1 << 20
_MATMUL_BATCH_ROWS = 256


class Weights(NamedTuple):
    """Views into the parameter matrix. The last column of `targets` is the bias; predictions are fixed to 1 there."""

    contexts: np.ndarray
    targets: np.ndarray
    positions: np.ndarray


def unpack_weights(params: np.ndarray) -> Weights:
    """Split a parameter matrix into context embeddings, target embeddings and the two stacked position matrices."""
    n_symbols = (len(params) - 2 * params.shape[1]) // 2
    return Weights(*np.split(params, [n_symbols, 2 * n_symbols]))


def init_parameters(n_symbols: int, dimensions: int, seed: int) -> np.ndarray:
    """Initialise the parameters so that the model predicts exactly the unigram distribution."""
    params = np.random.default_rng(seed).normal(
        0, dimensions**-0.5, (2 * n_symbols + 2 * dimensions, dimensions)
    )
    unpack_weights(params).targets[:] = 0
    return params.astype(np.float32)


def build_contexts(stream: np.ndarray) -> np.ndarray:
    """Return the two preceding symbols, nearest first, for each position in a stream of complete texts."""
    previous = np.append(END, stream)[:-1]
    return np.column_stack(
        [previous, np.where(previous == END, END, np.append(END, previous)[:-1])]
    )


def train(
    params: np.ndarray,
    stream: np.ndarray,
    frequencies: np.ndarray,
    learning_rate: float,
    seed: int,
) -> np.ndarray:
    """Return the parameters after one AdaGrad epoch over `stream`, with NCE noise sampled from `frequencies`."""
    rng = np.random.default_rng(seed)
    params = params.copy()
    grad_sq_sums = np.ones((len(params), 1), np.float32)
    noise_table = np.searchsorted(
        np.cumsum(frequencies)[:-1],
        (np.arange(_NOISE_TABLE_SIZE) + 0.5) / _NOISE_TABLE_SIZE,
    )
    contexts = build_contexts(stream)
    # Pad the last group by wrapping around to the start of the permutation.
    groups = np.resize(
        rng.permutation(len(stream)), (-(-len(stream) // _GROUP_SIZE), _GROUP_SIZE)
    )
    for start in range(0, len(groups), _GROUPS_PER_BATCH):
        batch = groups[start : start + _GROUPS_PER_BATCH]
        noise = noise_table[
            rng.integers(_NOISE_TABLE_SIZE, size=(len(batch), _NOISE_SAMPLES_PER_GROUP))
        ]
        gradient = nce_gradient(
            params, contexts[batch.ravel()], stream[batch.ravel()], noise
        )
        grad_sq_sums += np.einsum("ij,ij->i", gradient, gradient)[:, None]
        params += gradient * (learning_rate / np.sqrt(grad_sq_sums))
    return params


def nce_gradient(
    params: np.ndarray, contexts: np.ndarray, symbols: np.ndarray, noise: np.ndarray
) -> np.ndarray:
    """Compute the gradient of the NCE log-likelihood. Each row of `noise` is shared by one group of `symbols`."""
    weights = unpack_weights(params)
    dimensions = params.shape[1]
    n_groups, n_noise = noise.shape
    inputs = weights.contexts.take(contexts, axis=0).reshape(len(symbols), -1)
    predicted = inputs @ weights.positions
    predicted[:, -1] = 1
    grouped = predicted.reshape(n_groups, -1, dimensions)
    pos_vectors = weights.targets.take(symbols, axis=0)
    neg_vectors = weights.targets.take(noise, axis=0)

    # The log frequency appears in both the score and the noise distribution, so it cancels in the log-odds.
    pos_grad = (
        n_noise / (n_noise + np.exp(np.einsum("ij,ij->i", predicted, pos_vectors)))
    )[:, None]
    neg_grad = (
        n_noise / (n_noise + np.exp(grouped @ neg_vectors.transpose(0, 2, 1))) - 1
    )
    predicted_grad = pos_grad * pos_vectors + (neg_grad @ neg_vectors).reshape(
        -1, dimensions
    )
    predicted_grad[:, -1] = 0

    row_indices = np.concatenate(
        [contexts.ravel(), len(weights.contexts) + np.append(symbols, noise)]
    )
    row_grads = [
        predicted_grad @ weights.positions.T,
        pos_grad * predicted,
        neg_grad.transpose(0, 2, 1) @ grouped,
    ]
    flat_indices = (row_indices[:, None] * dimensions + np.arange(dimensions)).ravel()
    flat_gradient = np.bincount(
        flat_indices, np.concatenate([grad.ravel() for grad in row_grads]), params.size
    )
    gradient = flat_gradient.astype(np.float32).reshape(params.shape)
    unpack_weights(gradient).positions[:] = inputs.T @ predicted_grad
    return gradient


class Scorer(NamedTuple):
    """A trained model with the exact softmax normaliser precomputed for every context."""

    near: np.ndarray
    far: np.ndarray
    targets: np.ndarray
    log_priors: np.ndarray
    log_normalisers: np.ndarray

    def log_probabilities(self, stream: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each symbol in a stream of complete texts."""
        near, far = build_contexts(stream).T
        predicted = self.near.take(near, axis=0) + self.far.take(far, axis=0)
        scores = (
            np.einsum("ij,ij->i", predicted, self.targets.take(stream, axis=0))
            + self.log_priors[stream]
        )
        return scores - self.log_normalisers[near, far]


def build_scorer(params: np.ndarray, frequencies: np.ndarray) -> Scorer:
    """Precompute the softmax denominator for every context, so that scoring needs no sum over all symbols.

    A score is a sum over the two context positions, so its exponential factorises. The denominators for all pairs
    of context symbols therefore reduce to one matrix multiplication, computed here in batches of rows.
    """
    weights = unpack_weights(params)
    near, far = (
        weights.contexts @ position[:, :-1]
        for position in np.split(weights.positions, 2)
    )
    targets = np.ascontiguousarray(weights.targets[:, :-1])
    log_priors = (np.log(frequencies) + weights.targets[:, -1]).astype(np.float32)
    far_factors = np.exp(targets @ far.T)
    batches = np.array_split(near, -(-len(near) // _MATMUL_BATCH_ROWS))
    log_normalisers = np.vstack(
        [
            np.log(np.exp(batch @ targets.T + log_priors) @ far_factors)
            for batch in batches
        ]
    )
    return Scorer(near, far, targets, log_priors, log_normalisers)

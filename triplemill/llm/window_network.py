"""A small network that predicts a token from its left and right context, without seeing the token itself.

Token ids are frequency ranks. The output is a hierarchical softmax over the octal digits of the id, so a prediction
costs five 8-way softmaxes instead of one over the whole vocabulary. Corpus counts provide each digit's prior,
conditioned on the preceding digits. An untrained network is therefore exactly the unigram model, and training only has
to learn the effect of the context. The logits are ``2 * asinh(output)``, so exponentiating them needs only a square
root and cannot overflow.
"""

import math

import numpy as np

from triplemill.llm.arrays import offsets_to_segment_ids

_DIGITS, _BASE = 5, 8
VOCABULARY_SIZE = _BASE**_DIGITS
_SAME_DIGIT = np.eye(_DIGITS, dtype=np.float32).repeat(_BASE, axis=0)

_CONTEXT_OFFSETS = (-2, -1, 1, 2)
_WINDOW_RADIUS = max(_CONTEXT_OFFSETS)

# Each embedding has two halves. The most frequent tokens and the padding token get dedicated halves. Other tokens share
# halves via the quotient-remainder trick (Shi, Mudigere, Naumov and Yang, 2020), which keeps every embedding unique.
_OWN_EMBEDDINGS, _DIVISOR = 2048, 256
_PADDING_ID = VOCABULARY_SIZE
_SHARED_EMBEDDING_ROWS = (
    np.stack(np.divmod(np.arange(_OWN_EMBEDDINGS, VOCABULARY_SIZE), _DIVISOR), axis=1)
    + _OWN_EMBEDDINGS
)
_EMBEDDING_ROWS = np.vstack(
    [
        np.arange(_OWN_EMBEDDINGS)[:, None].repeat(2, axis=1),
        _SHARED_EMBEDDING_ROWS,
        [_OWN_EMBEDDINGS + _DIVISOR] * 2,
    ]
)
_HALF_EMBEDDING_INDICES = (2 * _EMBEDDING_ROWS + [0, 1]).astype(np.int16)

_EMBEDDING, _HIDDEN = 8, 16
_EMBEDDING_TABLE_SHAPE = int(_HALF_EMBEDDING_INDICES.max()) + 1, _EMBEDDING // 2
_LAYER_SHAPES = (
    _EMBEDDING_TABLE_SHAPE,
    (len(_CONTEXT_OFFSETS) * _EMBEDDING, _HIDDEN),
    (_HIDDEN, _DIGITS * _BASE),
)

_BATCH_TOKENS = 1536
_LEARNING_RATE = 0.1


class WindowNetwork:
    """Context embeddings, a softsign hidden layer and per-digit outputs, with all weights in one flat array."""

    def __init__(self, counts: np.ndarray, weights: np.ndarray | None = None):
        """``counts`` holds the corpus frequency of each token id."""
        self.counts = counts
        self.weights = (
            _init_weights() if weights is None else weights.astype(np.float32)
        )
        leaf_counts = np.pad(counts.astype(float), (0, VOCABULARY_SIZE - len(counts)))
        branch_counts = np.vstack(
            [
                leaf_counts.reshape(_BASE**depth, _BASE, -1).sum(axis=2)
                for depth in range(_DIGITS)
            ]
        )
        self._priors = (
            branch_counts / branch_counts.sum(axis=1, keepdims=True).clip(1)
        ).astype(np.float32)

        ids = np.arange(len(counts))[:, None]
        depth = np.arange(_DIGITS)
        self._nodes = (_BASE**depth - 1) // (_BASE - 1) + ids // _BASE ** (
            _DIGITS - depth
        )
        self._outputs = depth * _BASE + ids // _BASE ** (_DIGITS - 1 - depth) % _BASE

    def log_probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log-probability of each token in the texts, given its context window."""
        windows = _build_context_windows(ids, offsets)
        layers = _unflatten_weights(self.weights)
        digit_probs = np.empty((len(ids), _DIGITS))
        for start in range(0, len(ids), _BATCH_TOKENS):
            batch = slice(start, start + _BATCH_TOKENS)
            *_, scores, normalizers = self._forward(layers, windows[batch], ids[batch])
            digit_probs[batch] = (
                scores.ravel()
                .take(self._true_outputs(ids[batch]))
                .reshape(normalizers.shape)
                / normalizers
            )
        return np.log(math.prod(digit_probs.T))

    def train(
        self, ids: np.ndarray, offsets: np.ndarray, squared_grad_sum: np.ndarray
    ) -> None:
        """Run one Adagrad pass over the texts, accumulating squared gradients in ``squared_grad_sum`` in place."""
        windows = _build_context_windows(ids, offsets)
        num_steps = math.ceil(len(ids) / _BATCH_TOKENS)
        for step in range(num_steps):
            # Strided batches sample across all texts, so no single text dominates an update.
            gradient = self.gradient(
                windows[step::num_steps].astype(np.intp),
                ids[step::num_steps].astype(np.intp),
            )
            squared_grad_sum += gradient * gradient
            self.weights -= _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)

    def gradient(self, windows: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the gradient of the summed negative log-likelihood of the targets."""
        layers = embeddings, hidden_weights, output_weights = _unflatten_weights(
            self.weights
        )
        inputs, hidden, sqrt_terms, output_grads, normalizers = self._forward(
            layers, windows, targets
        )
        output_grads *= (2 / normalizers) @ _SAME_DIGIT.T
        output_grads.ravel()[self._true_outputs(targets)] -= 2
        output_grads /= sqrt_terms
        hidden_grads = output_grads @ output_weights.T * np.square(1 - np.abs(hidden))
        input_grads = (
            (hidden_weights @ hidden_grads.T)
            .reshape(-1, _EMBEDDING_TABLE_SHAPE[1], len(targets))
            .transpose(1, 0, 2)
        )
        embedding_indices = (
            _HALF_EMBEDDING_INDICES.take(windows, axis=0)
            .reshape(len(targets), -1)
            .T.ravel()
            .astype(np.intp)
        )
        embedding_grads = [
            np.bincount(embedding_indices, dim_grads.ravel(), len(embeddings))
            for dim_grads in input_grads.astype(float, "C")
        ]
        layer_grads = (
            np.stack(embedding_grads, axis=1),
            inputs.T @ hidden_grads,
            hidden.T @ output_grads,
        )
        return np.concatenate([grad.ravel() for grad in layer_grads], dtype=np.float32)

    def _forward(
        self, layers: list[np.ndarray], windows: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the inputs, hidden activations, square-root terms, unnormalized digit scores and their normalizers."""
        embeddings, hidden_weights, output_weights = layers
        inputs = embeddings.take(
            _HALF_EMBEDDING_INDICES.take(windows, axis=0), axis=0
        ).reshape(len(windows), -1)
        hidden = inputs @ hidden_weights
        hidden /= 1 + np.abs(hidden)
        scores = hidden @ output_weights
        sqrt_terms = np.sqrt(np.square(scores) + 1)
        scores += sqrt_terms
        scores *= scores
        scores *= self._priors.take(self._nodes.take(targets, axis=0), axis=0).reshape(
            scores.shape
        )
        return inputs, hidden, sqrt_terms, scores, scores @ _SAME_DIGIT

    def _true_outputs(self, targets: np.ndarray) -> np.ndarray:
        """Return the indices of each target's digits in the flattened outputs."""
        row_offsets = np.arange(
            0, len(targets) * _DIGITS * _BASE, _DIGITS * _BASE
        ).repeat(_DIGITS)
        return self._outputs.take(targets, axis=0).ravel() + row_offsets


def _unflatten_weights(weights: np.ndarray) -> list[np.ndarray]:
    flat_layers = np.split(
        weights, np.cumsum([math.prod(shape) for shape in _LAYER_SHAPES[:-1]])
    )
    return [
        layer.reshape(shape)
        for layer, shape in zip(flat_layers, _LAYER_SHAPES, strict=True)
    ]


def _init_weights() -> np.ndarray:
    rng = np.random.default_rng(0)
    flat_layers = (
        rng.normal(0, std, shape).ravel()
        for std, shape in zip((0.3, 0.3, 0), _LAYER_SHAPES, strict=True)
    )
    return np.concatenate(list(flat_layers), dtype=np.float32)


def _build_context_windows(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the context token ids for each token, padded so that windows do not cross text boundaries."""
    positions = np.arange(len(ids)) + _WINDOW_RADIUS * (
        offsets_to_segment_ids(offsets) + 1
    )
    padded_ids = np.full(
        len(ids) + _WINDOW_RADIUS * len(offsets), _PADDING_ID, np.uint16
    )
    padded_ids[positions] = ids
    return np.stack(
        [padded_ids.take(positions + shift) for shift in _CONTEXT_OFFSETS], axis=1
    )

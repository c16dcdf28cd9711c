"""A bidirectional LSTM that classifies each block of a page as main content or boilerplate.

Based on Leonhardt, Anand and Khosla, "Boilerplate Removal using a Neural Sequence Labeling Model" (2020). Each block
is represented by its tag path and hashed words, and classified in the context of all preceding and following blocks.
"""

import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from triplemill.llm.arrays import (
    hash_strings,
    time_step_indices,
    sizes_to_offsets,
    offsets_to_segment_ids,
    sigmoid,
)
from triplemill.llm.html_blocks import Block
from triplemill.llm.lstm import LstmPass
from triplemill.llm.tokens import split_words

_CELLS, _MEASURES = 1 << 16, 7
_WIDTH, _HIDDEN = 16, 16

_PAGES_PER_BATCH = 24
_LEARNING_RATES = {
    "path": 0.25,
    "words": 0.06,
    "measures": 0.1,
    "forwards": 0.1,
    "backwards": 0.1,
    "output": 0.1,
}


class PageBatch:
    """Feature arrays for the blocks in a batch of pages."""

    def __init__(self, pages: Sequence[Sequence[Block]]):
        blocks = [block for page in pages for block in page]
        self.offsets = sizes_to_offsets([len(page) for page in pages])
        self.directions = {
            "forwards": time_step_indices(self.offsets),
            "backwards": time_step_indices(self.offsets, backwards=True),
        }

        path_ids: dict[frozenset[str], int] = {}
        self.path_of_block = np.array(
            [path_ids.setdefault(block.path, len(path_ids)) for block in blocks], int
        )
        self.paths = len(path_ids)
        self.path_of_step = offsets_to_segment_ids(
            sizes_to_offsets([len(path) for path in path_ids])
        )
        path_buckets = np.array(
            [
                zlib.crc32(token.encode()) % _CELLS
                for path in path_ids
                for token in sorted(path)
            ],
            int,
        )

        words, offsets = split_words(
            pc.ascii_lower(pa.array([block.text for block in blocks], pa.string()))
        )
        self.block_of_word = offsets_to_segment_ids(offsets)
        self.lengths = np.diff(offsets).astype(np.float32)[:, None]
        self.cells = {
            "path": path_buckets,
            "words": (hash_strings(words) % _CELLS).astype(int),
        }

        link_densities, levels_up, levels_down = (
            np.array([block[2:] for block in blocks]).reshape(-1, 3).T
        )
        ends_sentence = [block.text[-1] in ".!?" for block in blocks]
        log_length = np.log1p(self.lengths.clip(0, 100)) / 2 - 1
        distance_flags = (
            levels_up > 1,
            levels_up > 2,
            levels_down > 1,
            levels_down > 2,
        )
        self.measures = np.column_stack(
            [log_length, link_densities, ends_sentence, *distance_flags]
        ).astype(np.float32)


class BlockLabeller:
    """The block classification model. Words and path tokens not seen in training have zero embeddings."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        lstm_shape = (_WIDTH + _HIDDEN + 1, 4 * _HIDDEN)
        shapes = {
            "measures": (_MEASURES, _WIDTH),
            "forwards": lstm_shape,
            "backwards": lstm_shape,
        }
        shapes["output"] = (2 * _HIDDEN + _WIDTH + 1,)
        self.weights = {
            name: rng.normal(0, 0.15, shape).astype(np.float32)
            for name, shape in shapes.items()
        }
        self.weights |= {
            name: np.zeros((_CELLS, _WIDTH), np.float32) for name in ("path", "words")
        }

    def predict(self, batch: PageBatch) -> np.ndarray:
        """Return the probability that each block is main content."""
        return sigmoid(self._forward(batch)[-1] @ self.weights["output"])

    def fit(
        self,
        pages: Sequence[Sequence[Block]],
        labels: Sequence[Sequence[bool]],
        epochs: int,
    ) -> "BlockLabeller":
        """Train the model with Adagrad to minimise the cross-entropy loss."""
        batch_slices = [
            slice(start, start + _PAGES_PER_BATCH)
            for start in range(0, len(pages), _PAGES_PER_BATCH)
        ]
        batches = [
            (PageBatch(pages[batch_slice]), np.concatenate(labels[batch_slice]))
            for batch_slice in batch_slices
        ]
        squared_grad_sums = {
            name: np.full_like(weights, 0.01) for name, weights in self.weights.items()
        }
        for batch, targets in batches * epochs:
            for name, (rows, gradient) in self.gradients(batch, targets).items():
                squared_grad_sums[name][rows] += gradient**2
                self.weights[name][rows] -= (
                    _LEARNING_RATES[name]
                    * gradient
                    / np.sqrt(squared_grad_sums[name][rows])
                )
        return self

    def gradients(
        self, batch: PageBatch, targets: np.ndarray
    ) -> dict[str, tuple[np.ndarray | slice, np.ndarray]]:
        """Return, per weight array, the rows used by the batch and the summed cross-entropy gradient for those rows."""
        embeddings, lstm_passes, features = self._forward(batch)
        logit_grads = sigmoid(features @ self.weights["output"]) - targets.astype(
            features.dtype
        )
        dense_grads = {"output": logit_grads @ features}
        *lstm_grads, embedding_grads = np.split(
            np.outer(logit_grads, self.weights["output"][:-1]),
            [_HIDDEN, 2 * _HIDDEN],
            1,
        )
        for (name, lstm), output_grads in zip(
            lstm_passes.items(), lstm_grads, strict=True
        ):
            dense_grads[name], input_grads = lstm.gradients(output_grads)
            embedding_grads = embedding_grads + input_grads
        embedding_grads *= 1 - embeddings**2
        dense_grads["measures"] = batch.measures.T @ embedding_grads
        token_grads = {
            "path": _sum_rows_by_group(
                embedding_grads, batch.path_of_block, batch.paths
            )[batch.path_of_step],
            "words": (embedding_grads / batch.lengths)[batch.block_of_word],
        }
        gradients = {
            name: (slice(None), gradient) for name, gradient in dense_grads.items()
        }
        for name, buckets in batch.cells.items():
            rows, inverse_indices = np.unique(buckets, return_inverse=True)
            gradients[name] = rows, _sum_rows_by_group(
                token_grads[name], inverse_indices, len(rows)
            )
        return gradients

    def _forward(
        self, batch: PageBatch
    ) -> tuple[np.ndarray, dict[str, LstmPass], np.ndarray]:
        path_token_embeddings, word_embeddings = (
            self.weights[name].take(buckets, axis=0)
            for name, buckets in batch.cells.items()
        )
        path_embeddings = _sum_rows_by_group(
            path_token_embeddings, batch.path_of_step, batch.paths
        )[batch.path_of_block]
        text_embeddings = (
            _sum_rows_by_group(
                word_embeddings, batch.block_of_word, len(path_embeddings)
            )
            / batch.lengths
        )
        embeddings = np.tanh(
            path_embeddings
            + text_embeddings
            + batch.measures @ self.weights["measures"]
        )
        lstm_passes = {
            name: LstmPass(self.weights[name], embeddings, time_steps)
            for name, time_steps in batch.directions.items()
        }
        bias = np.ones((len(embeddings), 1), embeddings.dtype)
        return (
            embeddings,
            lstm_passes,
            np.hstack(
                [*(lstm.outputs for lstm in lstm_passes.values()), embeddings, bias]
            ),
        )


def _sum_rows_by_group(
    rows: np.ndarray, group_ids: np.ndarray, num_groups: int
) -> np.ndarray:
    return np.stack(
        [np.bincount(group_ids, column, num_groups) for column in rows.T], axis=1
    ).astype(rows.dtype)

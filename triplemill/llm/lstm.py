"""Unidirectional long short-term memory (LSTM) layer for batches of variable-length sequences."""

import numpy as np

from triplemill.llm.arrays import sigmoid


class LstmPass:
    """Forward pass that computes ``outputs`` from flattened ``inputs``.

    ``steps`` holds the row indices of each time step, from :func:`triplemill.llm.arrays.time_step_indices`.
    ``weights`` has one row per input feature, then one per hidden unit, then the bias. Its columns are the input,
    forget and output gates, followed by the candidate values.
    """

    def __init__(
        self, weights: np.ndarray, inputs: np.ndarray, steps: list[np.ndarray]
    ):
        self._inputs, self._steps = inputs, steps
        self._input_weights = weights[: inputs.shape[1]]
        self._hidden_weights = weights[inputs.shape[1] : -1]
        n_rows = len(inputs)
        hidden_size = len(self._hidden_weights)
        self._gates = (inputs @ self._input_weights + weights[-1]).reshape(
            n_rows, 4, hidden_size
        )
        self.outputs, self._cells, self._outputs_before, self._cells_before = np.zeros(
            (4, n_rows, hidden_size), inputs.dtype
        )

        hidden = cell = np.zeros((n_rows, hidden_size), inputs.dtype)
        for rows in steps:
            hidden = hidden[: len(rows)]
            cell = cell[: len(rows)]
            self._outputs_before[rows], self._cells_before[rows] = hidden, cell
            gates = self._gates[rows] + (hidden @ self._hidden_weights).reshape(
                len(rows), 4, hidden_size
            )
            gates[:, :3], gates[:, 3] = sigmoid(gates[:, :3]), np.tanh(gates[:, 3])
            cell = gates[:, 0] * gates[:, 3] + gates[:, 1] * cell
            hidden = gates[:, 2] * np.tanh(cell)
            self._gates[rows], self._cells[rows], self.outputs[rows] = (
                gates,
                cell,
                hidden,
            )

    def gradients(self, output_grads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate ``output_grads`` through time and return the gradients for the weights and inputs."""
        input_gate, forget_gate, output_gate, candidate = self._gates.transpose(1, 0, 2)
        tanh_cells = np.tanh(self._cells)
        d_hidden_d_cell = output_gate * (1 - tanh_cells**2)
        local_grads = [
            candidate * input_gate * (1 - input_gate),
            self._cells_before * forget_gate * (1 - forget_gate),
            tanh_cells * output_gate * (1 - output_gate),
            input_gate * (1 - candidate**2),
        ]
        gate_grads = np.hstack(local_grads)
        next_hidden_grad, next_cell_grad = np.zeros(
            (2, *self.outputs.shape), self.outputs.dtype
        )
        for rows in reversed(self._steps):
            active = slice(len(rows))
            hidden_grad = output_grads[rows] + next_hidden_grad[active]
            cell_grad = hidden_grad * d_hidden_d_cell[rows] + next_cell_grad[active]
            gate_grads[rows] *= np.hstack(
                [cell_grad, cell_grad, hidden_grad, cell_grad]
            )
            next_hidden_grad[active], next_cell_grad[active] = (
                gate_grads[rows] @ self._hidden_weights.T,
                cell_grad * forget_gate[rows],
            )
        weight_grads = [
            self._inputs.T @ gate_grads,
            self._outputs_before.T @ gate_grads,
            gate_grads.sum(axis=0),
        ]
        return np.vstack(weight_grads), gate_grads @ self._input_weights.T

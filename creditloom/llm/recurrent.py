"""A bidirectional GRU (Cho et al., 2014) for byte-level sequence labelling."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from creditloom.llm.arrays import sizes_to_offsets, concat_ranges

# Padding token outside the byte range. Its weights stay 0, so it leaves the zero hidden state unchanged.
PADDING = 256
# Lower bound on gate activations. Earlier context then decays, so the predicted class can change within a text.
MIN_GATE_ACTIVATION = 1 / 16
UNLABELLED = -1
UPDATE, RESET, CANDIDATE = range(3)
SEGMENT_BYTES = 32
SEGMENTS_PER_LANE = 48
STATE_TOLERANCE = 1e-3


class BidirectionalRnn(NamedTuple):
    """GRU weights by direction (``inputs`` and ``recurrent`` per gate, ``output`` per class) and the output ``bias``."""

    inputs: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, n_units: int, n_classes: int, rng: np.random.Generator
    ) -> BidirectionalRnn:
        inputs = rng.normal(0, 0.3, (2, 3, PADDING + 1, n_units))
        inputs[:, UPDATE] += np.linspace(-2, 1, n_units)
        inputs[:, :, PADDING] = 0
        recurrent, output = (
            rng.normal(0, n_units**-0.5, shape)
            for shape in [(2, 3, n_units, n_units), (2, n_units, n_classes)]
        )
        return cls(
            *(
                weights.astype(np.float32)
                for weights in (inputs, recurrent, output, np.zeros(n_classes))
            )
        )

    def probabilities(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return per-byte probabilities, one row per class, for the texts that ``offsets`` delimit in ``data``."""
        sizes = np.diff(offsets)
        segment_offsets = sizes_to_offsets(-(-sizes // SEGMENT_BYTES))
        byte_indices = concat_ranges(segment_offsets[:-1] * SEGMENT_BYTES, sizes)
        segments = np.full((segment_offsets[-1], SEGMENT_BYTES), PADDING, np.int16)
        segments.ravel()[byte_indices] = data
        is_text_boundary = np.zeros(len(segments) + 1, bool)
        is_text_boundary[segment_offsets] = True

        logits = self._read(0, segments, is_text_boundary)
        logits += self._read(1, segments[::-1, ::-1], is_text_boundary[::-1])[
            :, ::-1, ::-1
        ]
        return _softmax(
            logits.reshape(len(self.bias), segments.size).take(byte_indices, axis=1)
            + self.bias[:, None]
        )

    def loss_and_gradient(
        self, tokens: np.ndarray, labels: np.ndarray
    ) -> tuple[float, BidirectionalRnn]:
        """Return the mean cross-entropy over labelled positions and its gradient. Each column is one sequence."""
        orders = (slice(None), slice(None, None, -1))
        is_labelled = labels != UNLABELLED
        traces = [
            self._trace(direction, tokens[order])
            for direction, order in enumerate(orders)
        ]
        states = np.stack([trace[0][1:][order] for trace, order in zip(traces, orders)])
        probs = _softmax(((states @ self.output[:, None]).sum(axis=0) + self.bias).T).T
        one_hot = labels[..., None] == np.arange(len(self.bias))
        logit_grads = (probs * is_labelled[..., None] - one_hot) / probs.dtype.type(
            is_labelled.sum()
        )

        direction_grads = [
            self._backpropagate(
                direction,
                tokens[order],
                trace,
                (logit_grads @ self.output[direction].T)[order],
            )
            for direction, (trace, order) in enumerate(zip(traces, orders))
        ]
        output_grad = np.tensordot(states, logit_grads, [(1, 2), (0, 1)])
        gradient = BidirectionalRnn(
            *map(np.stack, zip(*direction_grads)),
            output_grad,
            logit_grads.sum(axis=(0, 1)),
        )
        return float(-np.log(probs[one_hot] + 1e-30).mean()), gradient

    def _step(
        self, direction: int, state: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each lane's next state, its three gates, and the recurrent projection that the reset gate scales."""
        gates = self.inputs[direction].take(tokens, axis=1)
        projection = state @ self.recurrent[direction]
        sigmoid_gates = gates[:CANDIDATE]
        candidate = gates[CANDIDATE]
        sigmoid_gates += projection[:CANDIDATE]
        # Sigmoid rescaled to the range from MIN_GATE_ACTIVATION to 1, computed with tanh because it is faster.
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates *= (1 - MIN_GATE_ACTIVATION) / 2
        sigmoid_gates += (1 + MIN_GATE_ACTIVATION) / 2
        candidate += gates[RESET] * projection[CANDIDATE]
        np.tanh(candidate, out=candidate)
        next_state = candidate - state
        next_state *= gates[UPDATE]
        next_state += state
        return next_state, gates, projection[CANDIDATE]

    def _read(
        self, direction: int, segments: np.ndarray, is_text_boundary: np.ndarray
    ) -> np.ndarray:
        """Compute one direction's contribution to the logits, indexed by class, segment and position.

        To vectorize inference, parallel lanes start at regular intervals in a long text. Each continues into the
        next lane's segments and recomputes them until its hidden state converges to the stored one. The
        state therefore propagates through the whole text, except for differences below ``STATE_TOLERANCE``.
        """
        n_units, n_classes = self.output.shape[1:]
        logits = np.empty((n_classes, *segments.shape), np.float32)
        initial_states = np.full((len(segments), n_units), np.inf, np.float32)
        indices = np.arange(len(segments))
        lanes = np.flatnonzero(
            (indices - np.maximum.accumulate(indices * is_text_boundary[:-1]))
            % SEGMENTS_PER_LANE
            == 0
        )
        initial_states[lanes] = 0
        while len(lanes):
            state = initial_states[lanes]
            lane_logits = np.empty((SEGMENT_BYTES, len(lanes), n_classes), np.float32)
            for position, tokens in enumerate(
                segments[lanes].T.astype(np.intp, order="C")
            ):
                state = self._step(direction, state, tokens)[0]
                np.matmul(state, self.output[direction], out=lane_logits[position])
            logits[:, lanes] = lane_logits.T
            has_next_segment = ~is_text_boundary[lanes + 1]
            lanes = lanes[has_next_segment] + 1
            state = state[has_next_segment]
            not_converged = (
                np.abs(initial_states[lanes] - state).max(axis=1) > STATE_TOLERANCE
            )
            lanes = lanes[not_converged]
            initial_states[lanes] = state[not_converged]
        return logits

    def _trace(self, direction: int, tokens: np.ndarray) -> tuple[np.ndarray, ...]:
        """Run one direction's forward pass and return all states (including the initial one), gates and projections."""
        states = [np.zeros((tokens.shape[1], self.output.shape[1]), self.bias.dtype)]
        gates = []
        projections = []
        for step_tokens in tokens:
            for history, value in zip(
                (states, gates, projections),
                self._step(direction, states[-1], step_tokens),
            ):
                history.append(value)
        return np.stack(states), np.stack(gates), np.stack(projections)

    def _backpropagate(
        self,
        direction: int,
        tokens: np.ndarray,
        trace: tuple[np.ndarray, ...],
        state_grads: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the gradients of one direction's input and recurrent weights by backpropagation through time."""
        states, gates, projections = trace
        update, reset, candidate = gates.swapaxes(0, 1)
        d_candidate = update * (1 - candidate**2)
        d_update = (candidate - states[:-1]) * _gate_derivative(update)
        d_reset = d_candidate * projections * _gate_derivative(reset)
        d_projection = np.stack([d_update, d_reset, d_candidate * reset])

        total_grads = np.empty_like(state_grads)
        carry = 0
        recurrent_t = self.recurrent[direction].swapaxes(1, 2)
        for position in reversed(range(len(tokens))):
            grad = total_grads[position] = state_grads[position] + carry
            carry = grad * (1 - update[position]) + (
                (d_projection[:, position] * grad) @ recurrent_t
            ).sum(axis=0)

        gate_grads = (d_projection * total_grads).reshape(3, tokens.size, -1)
        recurrent_grad = states[:-1].reshape(tokens.size, -1).T @ gate_grads
        gate_grads[CANDIDATE] = (d_candidate * total_grads).reshape(tokens.size, -1)
        input_grad = np.zeros_like(self.inputs[direction])
        unique_tokens = np.unique(tokens[tokens != PADDING])
        input_grad[:, unique_tokens] = (
            unique_tokens[:, None] == tokens.ravel()
        ).astype(input_grad.dtype) @ gate_grads
        return input_grad, recurrent_grad


def train(
    network: BidirectionalRnn,
    sample_batch: Callable[[], tuple[np.ndarray, np.ndarray]],
    steps: int,
    learning_rate: float,
) -> tuple[BidirectionalRnn, list[float]]:
    """Train with Adam (Kingma and Ba, 2015), gradient clipping and learning rate decay. Also return each step's loss."""
    first_moments, second_moments, losses = (
        [0.0] * len(network),
        [0.0] * len(network),
        [],
    )
    for step in range(1, steps + 1):
        loss, gradient = network.loss_and_gradient(*sample_batch())
        losses.append(loss)
        clip_scale = 1 / max(sum(float((grad**2).sum()) for grad in gradient) ** 0.5, 1)
        first_moments = [
            0.9 * m + 0.1 * clip_scale * grad
            for m, grad in zip(first_moments, gradient)
        ]
        second_moments = [
            0.99 * v + 0.01 * (clip_scale * grad) ** 2
            for v, grad in zip(second_moments, gradient)
        ]
        step_size = (
            learning_rate
            * min(2 * (1 - (step - 1) / steps), 1)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        updates = (
            step_size * m / (v**0.5 + 1e-8)
            for m, v in zip(first_moments, second_moments)
        )
        network = BidirectionalRnn(*map(np.subtract, network, updates))
    return network, losses


def _gate_derivative(gate: np.ndarray) -> np.ndarray:
    """Return a gate's derivative with respect to its pre-activation, given its activation."""
    return 2 / (1 - MIN_GATE_ACTIVATION) * (gate - MIN_GATE_ACTIVATION) * (1 - gate)


def _softmax(logits: np.ndarray) -> np.ndarray:
    """Apply softmax along the first axis, in place."""
    logits -= logits.max(axis=0)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=0)
    return logits

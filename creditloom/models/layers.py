"""The arithmetic of one network inside a task. It learns in single precision.

Its weights are one vector: per layer a matrix with a line for each input, and a last line of biases.
The hidden units are hyperbolic tangents, which are sigmoids centred on 0 and learn faster for that.
"""

from __future__ import annotations

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# The rows of a block are one matrix product, which passes over the weights once for all of them.
ROWS_PER_BLOCK = 512
# The largest step of a weight, in a layer with one input. With more inputs it shrinks by their square root.
LEARNING_RATE = 0.15
MOMENTUM, SQUARES_MOMENTUM = 0.9, 0.99
WARMUP_FRACTION = 0.1
# The weights of this many units stay in the processor's cache while rows are scored one by one.
UNITS_PER_CHUNK = 64


class FitResult(NamedTuple):
    """New ``weights``. The ``loss`` is that of the later half of the steps, each block's before it was learned."""

    steps: float
    passes: float
    loss: float
    weights: np.ndarray


class MultilayerPerceptron(NamedTuple):
    """A network of ``width`` and ``width / 2`` hidden units whose one output is the log odds of paid."""

    features: int
    width: int

    def initial_weights(self, seed: int) -> np.ndarray:
        """Random weights that keep the spread of the inputs from layer to layer."""
        draws = np.random.default_rng([seed % 2**64, self.width])
        drawn = [
            draws.normal(0, shape[0] ** -0.5, shape).ravel() for shape in self._shapes()
        ]
        return np.concatenate(drawn, dtype=np.float32)

    def log_odds(self, weights: np.ndarray, values: np.ndarray) -> np.ndarray:
        """The output for each of at least one line of feature values."""
        matrices = self._matrices(weights)
        blocks = np.array_split(values, math.ceil(len(values) / ROWS_PER_BLOCK))
        return np.concatenate([_forward(matrices, block)[-1][:, 0] for block in blocks])

    def fitted(
        self, weights: np.ndarray, rows: np.ndarray, fewest_steps: int
    ) -> FitResult:
        """Whole passes of Adam (Kingma and Ba, 2015) over lines of status and features.

        Each block of rows is a step, and the steps grow at first and then shrink to nothing.
        """
        blocks = np.array_split(rows, math.ceil(len(rows) / ROWS_PER_BLOCK))
        passes = math.ceil(max(fewest_steps, 1) / len(blocks))
        blocks = blocks * passes
        weights = weights.copy()
        losses = []
        gradient, mean, squares, spare = np.zeros((4, len(weights)), np.float32)
        matrices, slopes, moves = map(self._matrices, (weights, gradient, spare))
        for step, block in enumerate(blocks, 1):
            losses.append(_backward(matrices, block, slopes))
            mean *= MOMENTUM
            mean += gradient
            squares *= SQUARES_MOMENTUM
            squares += np.square(gradient, out=spare)
            np.sqrt(squares, out=spare)
            spare += 1e-7
            np.divide(mean, spare, out=spare)
            unbiased = math.sqrt(
                _bias_correction(SQUARES_MOMENTUM, step)
            ) / _bias_correction(MOMENTUM, step)
            share = step / (len(blocks) + 1)
            size = (
                LEARNING_RATE
                * unbiased
                * min(share / WARMUP_FRACTION, (1 - share) / (1 - WARMUP_FRACTION))
            )
            for move in moves:
                move *= size / math.sqrt(len(move))
            weights -= spare
        return FitResult(
            float(len(blocks)),
            float(passes),
            float(np.mean(losses[len(losses) // 2 :])),
            weights,
        )

    def for_perceptron(self, weights: np.ndarray) -> np.ndarray:
        """The same function as the weights of MLlib's perceptron, which has sigmoid units and an output per class."""
        first, second, last = self._matrices(weights.astype(float))
        # tanh(x) = 2 * sigmoid(2 * x) - 1
        for matrix in (second, last):
            matrix[-1] -= matrix[:-1].sum(axis=0)
            matrix[:-1] *= 2
        return np.concatenate(
            [
                2 * first.ravel(),
                2 * second.ravel(),
                np.hstack([np.zeros_like(last), last]).ravel(),
            ]
        )

    def _shapes(self) -> list[tuple[int, int]]:
        return [
            (inputs + 1, units)
            for inputs, units in pairwise(
                [self.features, self.width, self.width // 2, 1]
            )
        ]

    def _matrices(self, weights: np.ndarray) -> list[np.ndarray]:
        parts = np.split(
            weights, np.cumsum([math.prod(shape) for shape in self._shapes()])
        )
        return [part.reshape(shape) for part, shape in zip(parts, self._shapes())]


def perceptron_chances(
    sizes: list[int], weights: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """What MLlib's perceptron with these layers and weights gives as the chance of class 1, in double precision.

    Each row has its own matrix products, so that its rounding does not depend on the other rows.
    """
    for layer, (inputs, units) in enumerate(pairwise(sizes)):
        matrix, biases, weights = np.split(
            weights, [inputs * units, (inputs + 1) * units]
        )
        panels = np.array_split(
            matrix.reshape(inputs, units), math.ceil(units / UNITS_PER_CHUNK), axis=1
        )
        values = (1 + np.tanh(values / 2)) / 2 if layer else values
        values = (
            np.hstack([(values[:, None] @ panel.copy())[:, 0] for panel in panels])
            + biases
        )
    return np.exp(-np.logaddexp(0, values[:, 0] - values[:, 1]))


def _bias_correction(momentum: float, steps: int) -> float:
    """What a running sum that fades by ``momentum`` makes of that many ones."""
    return (1 - momentum**steps) / (1 - momentum)


def _forward(matrices: list[np.ndarray], values: np.ndarray) -> list[np.ndarray]:
    """The input of each layer and, last, the log odds."""
    outputs = [values]
    for matrix in matrices:
        sums = outputs[-1] @ matrix[:-1]
        sums += matrix[-1]
        outputs.append(sums if matrix is matrices[-1] else np.tanh(sums, out=sums))
    return outputs


def _backward(
    matrices: list[np.ndarray], block: np.ndarray, slopes: list[np.ndarray]
) -> float:
    """The mean log loss of a block, whose gradient is left in ``slopes``."""
    *inputs, log_odds = _forward(matrices, block[:, 1:])
    status = block[:, :1]
    errors = ((1 + np.tanh(log_odds / 2)) / 2 - status) / len(block)
    for layer in reversed(range(len(matrices))):
        np.matmul(inputs[layer].T, errors, out=slopes[layer][:-1])
        slopes[layer][-1] = errors.sum(axis=0)
        if layer:
            errors = np.dot(errors, matrices[layer][:-1].T)
            errors *= np.subtract(
                1, np.square(inputs[layer], out=inputs[layer]), out=inputs[layer]
            )
    return float(np.mean(np.logaddexp(0, log_odds) - status * log_odds))

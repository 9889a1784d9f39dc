"""A linear-chain conditional random field with binary labels (Lafferty, McCallum and Pereira, 2001)."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from creditloom.llm.arrays import offsets_to_segment_ids
from creditloom.llm.optimiser import minimise

UNLABELLED = -1
TOLERANCE = 1e-3


@dataclass(frozen=True)
class ChainCrf:
    """A binary CRF. ``features @ weights`` scores label 1, and ``transitions[a, b]`` scores label b following a."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        offsets: np.ndarray,
        l2_penalty: float,
    ) -> ChainCrf:
        """Maximise the L2-regularised sequence likelihood, marginalising over ``UNLABELLED`` items."""
        has_next = np.diff(offsets_to_segment_ids(offsets)) == 0
        label_mask = np.array([labels != 1, labels != 0])

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            half_scores = np.clip(features @ params[4:] / 2, -100, 100)
            emissions = np.exp(np.outer([-1, 1], half_scores))
            transitions = np.exp(params[:4].reshape(2, 2))
            free, clamped = (
                _forward_backward(e, transitions, has_next)
                for e in (emissions, emissions * label_mask)
            )
            nll, score_grad, transition_grad = (
                free_stat - clamped_stat
                for free_stat, clamped_stat in zip(free, clamped)
            )
            return (
                nll + l2_penalty * (params @ params) / 2,
                np.append(transition_grad, score_grad @ features) + l2_penalty * params,
            )

        fitted_params = minimise(objective, np.zeros(4 + features.shape[1]), TOLERANCE)
        return cls(fitted_params[4:], fitted_params[:4].reshape(2, 2))

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the most likely labels of each non-empty sequence by Viterbi decoding. Ties resolve to label 1."""
        scores = (features @ self.weights).tolist()
        labels = []
        (t_00, t_01), (t_10, t_11) = self.transitions.tolist()
        for start, end in pairwise(offsets.tolist()):
            best_0 = 0.0
            best_1 = scores[start]
            backpointers = []
            for score in scores[start + 1 : end]:
                backpointers.append(
                    (best_1 + t_10 >= best_0 + t_00, best_1 + t_11 >= best_0 + t_01)
                )
                best_0, best_1 = (
                    max(best_0 + t_00, best_1 + t_10),
                    max(best_0 + t_01, best_1 + t_11) + score,
                )
            path = [best_1 >= best_0]
            for backpointer in reversed(backpointers):
                path.append(backpointer[path[-1]])
            labels += reversed(path)
        return np.array(labels, bool)


def _forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, has_next: np.ndarray
) -> tuple:
    """Return the log partition function, each item's marginal probability of label 1, and expected transition counts.

    ``emissions`` has one row of potentials per label. ``has_next`` flags items followed by one in the same sequence.
    """
    edge_potentials = np.where(has_next, transitions[:, :, None], 1)
    forward = _filtered(emissions, edge_potentials)
    backward = _filtered(
        emissions[:, ::-1], edge_potentials.swapaxes(0, 1)[:, :, ::-1]
    )[:, ::-1]
    messages = np.hstack(
        [np.ones((2, 1)), (forward[:, None, :-1] * edge_potentials).sum(axis=0)]
    )
    node_beliefs = messages * backward
    edge_beliefs = forward[:, None, :-1] * edge_potentials * backward[None, :, 1:]
    log_partition = np.log((messages * emissions).sum(axis=0)).sum()
    return (
        log_partition,
        node_beliefs[1] / node_beliefs.sum(axis=0),
        edge_beliefs @ (has_next / edge_beliefs.sum(axis=(0, 1))),
    )


def _filtered(emissions: np.ndarray, edge_potentials: np.ndarray) -> np.ndarray:
    """Return the filtering distribution: each item's label probabilities given the items up to and including it."""
    step_matrices = np.dstack([np.ones((2, 2, 1)), edge_potentials]) * (
        emissions / emissions.sum(axis=0)
    )
    alpha = _prefix_products(step_matrices).sum(axis=0)
    return alpha / alpha.sum(axis=0)


def _prefix_products(matrices: np.ndarray) -> np.ndarray:
    """Return prefix products of 2 x 2 matrices, up to scale. Each recursion halves the input by pairing neighbours."""

    def normalised_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        product = left[:, :1] * right[:1] + left[:, 1:] * right[1:]
        return product / product.sum(axis=(0, 1))

    prefixes, n = matrices.copy(), matrices.shape[2]
    if n > 1:
        prefixes[..., 1::2] = _prefix_products(
            normalised_matmul(matrices[..., : n - 1 : 2], matrices[..., 1::2])
        )
        prefixes[..., 2::2] = normalised_matmul(
            prefixes[..., 1 : n - 1 : 2], matrices[..., 2::2]
        )
    return prefixes

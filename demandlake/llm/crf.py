"""A linear-chain conditional random field with two labels, 0 and 1 (Lafferty et al., 2001)."""

from dataclasses import dataclass

import numpy as np

from demandlake.llm.fitting import minimize


@dataclass(frozen=True)
class ChainCrf:
    """A binary CRF with emission score ``features @ weights`` for label 1 and ``transitions[a][b]`` from a to b."""

    weights: tuple[float, ...]
    transitions: tuple[tuple[float, float], tuple[float, float]]

    def decode(self, scores: list[float]) -> list[bool]:
        """Viterbi-decode the best label sequence from each position's ``features @ weights``. Ties resolve to 1."""
        if not scores:
            return []
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions
        best_0, best_1, backpointers = 0.0, scores[0], []
        for score in scores[1:]:
            backpointers.append(
                (
                    best_1 + trans_10 >= best_0 + trans_00,
                    best_1 + trans_11 >= best_0 + trans_01,
                )
            )
            best_0, best_1 = (
                max(best_0 + trans_00, best_1 + trans_10),
                max(best_0 + trans_01, best_1 + trans_11) + score,
            )
        labels = [best_1 >= best_0]
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[::-1]


def negative_log_likelihood(
    parameters: np.ndarray,
    features: np.ndarray,
    labels: np.ndarray,
    position: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Compute the negative log-likelihood and its gradient with the forward-backward algorithm.

    ``parameters`` holds the weights followed by the four transition scores. Sequences are concatenated, and
    ``position`` is the zero-based index within each sequence.
    """
    weights = parameters[:-4]
    transitions = parameters[-4:].reshape(2, 2)
    emissions = np.column_stack([np.zeros(len(labels)), features @ weights])
    indices_by_step = [
        np.flatnonzero(position == step) for step in range(1, position.max() + 1)
    ]
    forward = emissions.copy()
    backward = np.zeros_like(emissions)
    for idx in indices_by_step:
        forward[idx] += np.logaddexp.reduce(
            forward[idx - 1, :, None] + transitions, axis=1
        )
    for idx in reversed(indices_by_step):
        backward[idx - 1] = np.logaddexp.reduce(
            transitions + (emissions[idx] + backward[idx])[:, None, :], axis=2
        )

    log_z = np.logaddexp.reduce(forward + backward, axis=1)
    next_idx = np.flatnonzero(position)
    positive_marginals = np.exp(forward[:, 1] + backward[:, 1] - log_z)
    log_pair_marginals = (
        forward[next_idx - 1, :, None]
        + transitions
        + (emissions + backward - log_z[:, None])[next_idx, None, :]
    )
    expected = np.concatenate(
        [positive_marginals @ features, np.exp(log_pair_marginals).sum(axis=0).ravel()]
    )
    observed = np.concatenate(
        [
            labels @ features,
            np.bincount(2 * labels[next_idx - 1] + labels[next_idx], minlength=4),
        ]
    )
    return log_z[position == 0].sum() - observed @ parameters, expected - observed


def fit_crf(
    features: np.ndarray,
    labels: np.ndarray,
    position: np.ndarray,
    prior: ChainCrf,
    penalty: float,
) -> ChainCrf:
    """Fit a CRF by maximum likelihood with an L2 penalty towards ``prior``. Return ``prior`` for empty input."""
    if len(labels) == 0:
        return prior
    prior_parameters = np.concatenate([prior.weights, np.ravel(prior.transitions)])

    def regularized_loss(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = negative_log_likelihood(
            parameters, features, labels.astype(np.int64), position
        )
        delta = parameters - prior_parameters
        return loss + penalty * (delta @ delta) / 2, gradient + penalty * delta

    *weights, trans_00, trans_01, trans_10, trans_11 = minimize(
        regularized_loss, prior_parameters
    ).tolist()
    return ChainCrf(tuple(weights), ((trans_00, trans_01), (trans_10, trans_11)))

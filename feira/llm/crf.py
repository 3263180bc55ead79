"""A binary linear-chain conditional random field (CRF), vectorised across sequences."""

from dataclasses import dataclass

import numpy as np

from feira.llm.arrays import group_indices_by_value, concat_ranges


def chain_marginals(
    emissions: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward and return each position's probability of label 1 and the expected transition counts.

    ``emissions`` is the score of label 1 relative to label 0 at each position, and ``transitions[a, b]`` is the score
    of a transition from label ``a`` to ``b``. With two labels, each message is a single log-odds value.
    """

    def compute_message(logits: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.logaddexp(scores[0, 1], logits + scores[1, 1]) - np.logaddexp(
            scores[0, 0], logits + scores[1, 0]
        )

    positions = concat_ranges(0, np.diff(offsets))
    indices_by_step = group_indices_by_value(positions)[1:]
    forward = emissions.copy()
    backward = emissions.copy()
    for indices in indices_by_step:
        forward[indices] += compute_message(forward[indices - 1], transitions)
    for indices in reversed(indices_by_step):
        backward[indices - 1] += compute_message(backward[indices], transitions.T)

    edge_ends = np.flatnonzero(positions)
    pairwise = np.array(
        [
            [
                a * forward[edge_ends - 1] + transitions[a, b] + b * backward[edge_ends]
                for b in (0, 1)
            ]
            for a in (0, 1)
        ]
    )
    pairwise = np.exp(pairwise - pairwise.max(axis=(0, 1)))
    return 0.5 + 0.5 * np.tanh((forward + backward - emissions) / 2), (
        pairwise / pairwise.sum(axis=(0, 1))
    ).sum(axis=2)


def add_neighbour_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Append the previous and next positions' features (zero-padded at sequence boundaries) and a bias term."""
    prev_features = np.roll(features, 1, axis=0)
    next_features = np.roll(features, -1, axis=0)
    prev_features[offsets[:-1]] = 0
    next_features[offsets[1:] - 1] = 0
    return np.column_stack(
        [features, prev_features, next_features, np.ones(len(features))]
    )


@dataclass(frozen=True)
class LinearChainCRF:
    means: np.ndarray
    spreads: np.ndarray
    weights: np.ndarray
    moves: np.ndarray

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the marginal probability of label 1 at each position. Sequences must be non-empty."""
        emissions = (
            add_neighbour_features((features - self.means) / self.spreads, offsets)
            * self.weights
        ).sum(axis=1)
        return chain_marginals(emissions, offsets, self.moves)[0]


def fit_crf(
    features: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
    num_steps: int = 200,
    l2_penalty: float = 1e-4,
) -> LinearChainCRF:
    """Fit a CRF by maximising the L2-regularised conditional log-likelihood with the Adam optimiser."""
    means = features.mean(axis=0)
    stddevs = np.maximum(features.std(axis=0), 0.02)
    design_matrix = add_neighbour_features((features - means) / stddevs, offsets)
    edge_ends = np.flatnonzero(concat_ranges(0, np.diff(offsets)))
    observed_counts = np.bincount(
        2 * labels[edge_ends - 1] + labels[edge_ends], minlength=4
    )
    params, first_moment, second_moment = np.zeros((3, design_matrix.shape[1] + 4))
    for step in range(1, num_steps + 1):
        marginals, expected_counts = chain_marginals(
            design_matrix @ params[:-4], offsets, params[-4:].reshape(2, 2)
        )
        grad = np.append(
            (labels - marginals) @ design_matrix,
            observed_counts - expected_counts.ravel(),
        ) / len(labels)
        grad -= l2_penalty * params
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.01 * (grad**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
        )
        params += 0.1 * (1 - step / (num_steps + 1)) * direction
    return LinearChainCRF(means, stddevs, params[:-4], params[-4:].reshape(2, 2))

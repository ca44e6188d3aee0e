"""A generative label model of voter outputs on toxic and clean texts, fitted by expectation maximisation (EM).

Given the true class, each voter depends on at most one other. The dependency tree maximises mutual information
(Chow and Liu, 1968) and is rebuilt in every iteration, so correlated voters are not double-counted. Known labels are
held fixed, which prevents label switching. The total weight of unlabelled rows is capped at that of labelled rows
(Nigam et al., 2000); otherwise a large corpus would bias the classes towards clusters unrelated to toxicity.
"""

from dataclasses import dataclass

import numpy as np

# Priors with a pseudo-count of _PRIOR_ROWS: the toxic fraction, and a voter's firing rates on clean and toxic texts.
_PRIOR_SHARE = 0.05
_PRIOR_RATES = np.array([0.005, 0.25])
_PRIOR_ROWS = 1.0
_MAX_STEPS = 200


@dataclass(frozen=True)
class LabelModel:
    """Tree-augmented naive Bayes model over voter outputs.

    `rates[c, v, p]` is the probability that voter v fires on class c, given that voter `parents[v]` fired (p = 1) or
    did not (p = 0). The root of the tree is its own parent. `accuracies` holds each voter's precision, and
    `correlations` holds the pairwise within-class correlations between voters.
    """

    toxic_share: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, n_voters: int
    ) -> "LabelModel":
        """Fit the model to distinct `votes` bitmasks, their text `counts` and `labels` (0, 1 or NaN if unlabelled)."""
        fired = _unpack_votes(votes, n_voters)
        is_unlabelled = np.isnan(labels)
        if 0 < counts[~is_unlabelled].sum() < counts[is_unlabelled].sum():
            counts = counts * np.where(
                is_unlabelled,
                counts[~is_unlabelled].sum() / counts[is_unlabelled].sum(),
                1,
            )
        toxic_probs = np.where(is_unlabelled, np.where(votes > 0, 0.8, 0.01), labels)
        for _ in range(_MAX_STEPS):
            model = cls._estimate(
                fired.astype(float), counts * np.stack([1 - toxic_probs, toxic_probs])
            )
            prev_probs = toxic_probs
            toxic_probs = np.where(is_unlabelled, model.posterior(votes), labels)
            if np.allclose(prev_probs, toxic_probs, rtol=0, atol=1e-5):
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of toxicity for each bitmask in `votes`."""
        fired = _unpack_votes(votes, len(self.parents))
        rates = self.rates[:, np.arange(len(self.parents)), fired[:, self.parents]]
        clean_loglik, toxic_loglik = np.log(np.where(fired, rates, 1 - rates)).sum(
            axis=2
        )
        return logistic(
            toxic_loglik
            - clean_loglik
            + np.log(self.toxic_share / (1 - self.toxic_share))
        )

    @classmethod
    def _estimate(cls, fired: np.ndarray, weights: np.ndarray) -> "LabelModel":
        """Run the M-step. `weights[c]` is the expected number of texts of class c for each row of `fired`."""
        states = (1 - fired, fired)
        # pair_counts[c, v, u, a, b]: expected number of class c texts with voter v in state a and voter u in state b.
        pair_counts = np.array(
            [
                [
                    [(state_a.T * row_weights) @ state_b for state_b in states]
                    for state_a in states
                ]
                for row_weights in weights
            ]
        )
        pair_counts = pair_counts.transpose(0, 3, 4, 1, 2)
        class_totals = weights.sum(axis=1)
        fire_counts = weights @ fired
        marginal_rates = (fire_counts + _PRIOR_ROWS * _PRIOR_RATES[:, None]) / (
            class_totals[:, None] + _PRIOR_ROWS
        )

        voter_idx = np.arange(fired.shape[1])
        parents = _maximum_spanning_tree(_mutual_information(pair_counts))
        edge_counts = pair_counts[:, voter_idx, parents]
        rates = (edge_counts[:, :, 1] + _PRIOR_ROWS * marginal_rates[:, :, None]) / (
            edge_counts.sum(axis=2) + _PRIOR_ROWS
        )
        rates[:, 0] = marginal_rates[:, :1]
        # A real dependency appears in both classes. Correlation only in the clean class indicates missed toxic texts.
        parent_effect = rates[:, :, 1] - rates[:, :, 0]
        excess_effect = (parent_effect[0] - parent_effect[1].clip(min=0)).clip(min=0)
        rates[0] -= excess_effect[:, None] * (
            np.arange(2) - marginal_rates[0, parents, None]
        )

        toxic_share = (class_totals[1] + _PRIOR_ROWS * _PRIOR_SHARE) / (
            class_totals.sum() + _PRIOR_ROWS
        )
        accuracies = (
            toxic_share
            * marginal_rates[1]
            / (toxic_share * marginal_rates[1] + (1 - toxic_share) * marginal_rates[0])
        )
        expected_counts = (
            fire_counts[:, :, None]
            * fire_counts[:, None, :]
            / np.maximum(class_totals, 1e-12)[:, None, None]
        )
        covariances = (pair_counts[..., 1, 1] - expected_counts).sum(axis=0)
        std_devs = np.sqrt(np.maximum(covariances.diagonal(), 1e-12))
        correlations = covariances / np.outer(std_devs, std_devs)
        return cls(
            toxic_share, parents, rates.clip(1e-12, 1 - 1e-12), accuracies, correlations
        )


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _unpack_votes(votes: np.ndarray, n_voters: int) -> np.ndarray:
    return (votes[:, None] >> np.arange(n_voters) & 1).astype(np.int8)


def _mutual_information(pair_counts: np.ndarray) -> np.ndarray:
    """Return the class-conditional mutual information of each voter pair, scaled by the number of texts."""
    pair_counts = pair_counts + 1e-9
    row_totals = pair_counts.sum(axis=4, keepdims=True)
    col_totals = pair_counts.sum(axis=3, keepdims=True)
    return (
        pair_counts
        * np.log(
            pair_counts
            * row_totals.sum(axis=3, keepdims=True)
            / (row_totals * col_totals)
        )
    ).sum(axis=(0, 3, 4))


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in a maximum spanning tree rooted at node 0, using Prim's algorithm."""
    parents = np.zeros(len(weights), np.int64)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        crossing_weights = np.where(np.outer(in_tree, ~in_tree), weights, -np.inf)
        parent, child = np.unravel_index(crossing_weights.argmax(), weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents

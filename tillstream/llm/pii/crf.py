"""A skip-chain conditional random field (Sutton and McCallum, "Collective Segmentation and Labeling of Distant
Entities in Information Extraction", 2004).

In addition to the linear chain, skip edges with a shared potential table connect distant mentions of the same token.
This introduces cycles, so marginals are approximated by loopy belief propagation. A name that is unambiguous in one
context thereby propagates its label to mentions that have no local evidence.

Skip edges form a star from a token's most confident mention (the hub) to its other mentions (the spokes). Messages to
the hub are averaged and damped, so that mentions without a context cue can neither override one that has a cue nor be
labelled as a name through repetition alone.
"""

from dataclasses import dataclass, replace

import numpy as np

from tillstream.llm.pii.tokens import TokenGraph

# A fixed schedule keeps a text's labels independent of the other texts in the batch.
_PROPAGATION_SWEEPS = 4

# In training, the true labels must outscore the others by this margin, to generalise to unseen contexts.
_MARGIN = 3
# Initialise skip edges with strong coupling. Otherwise the model fits the training set before the coupling is strong
# enough to generalise.
_INITIAL_DISAGREEMENT_WEIGHT = -12
_LEARNING_RATE = 0.4
_MOMENTUM_DECAY = 0.7
_SCALE_DECAY = 0.8
_MIN_SCALE = 0.1


@dataclass(frozen=True)
class Weights:
    """Log-potentials: ``unary[feature, label]``, ``chain[prev_label, label]`` and ``skip[hub_label, spoke_label]``.

    ``inward`` is the damping exponent applied to messages into a hub.
    """

    unary: np.ndarray
    chain: np.ndarray
    skip: np.ndarray
    inward: float = 0.25


class Beliefs:
    """Each token's incoming messages after propagation. Messages and ``margin`` have shape (labels, tokens)."""

    def __init__(
        self, graph: TokenGraph, weights: Weights, margin: np.ndarray | float = 0
    ):
        self._graph = graph
        self._chain = np.exp(weights.chain)
        self._skip = np.exp(weights.skip)
        self._inward = weights.inward
        scores = np.ascontiguousarray(
            sum(weights.unary.take(feature, axis=0) for feature in graph.features).T
        )
        scores -= margin
        self._unary = np.exp(np.maximum(scores - scores.max(axis=0), -30))
        self._from_left, self._from_right = np.ones_like(self._unary), np.ones_like(
            self._unary
        )

        mentions = graph.mentions
        self._with_skips = self._unary.copy()
        non_pii_probability = _normalise(self._unary[:, mentions.values])[0]
        mentions = mentions.with_values(
            mentions.values[np.lexsort((non_pii_probability, mentions.owners()))]
        )
        self._hubs = mentions.values[mentions.offsets[:-1]]
        self._spokes = mentions.where(mentions.positions() > 0)
        for _ in range(_PROPAGATION_SWEEPS):
            self._pass_along_chain()
            self._pass_along_skips()
        self._pass_along_chain()

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label at each token."""
        return _normalise(self._with_skips * self._from_left * self._from_right)

    def pair_errors(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return observed minus expected label-pair counts for chain and skip edges, given one-hot ``targets``."""
        right = np.flatnonzero(~self._graph.opens)
        hubs = self._spokes.spread(self._hubs)
        spokes = self._spokes.values
        forward = self._with_skips * self._from_left
        backward = self._with_skips * self._from_right
        expected_chain = _expected_pair_counts(
            forward[:, right - 1], self._chain, backward[:, right]
        )
        expected_skip = _expected_pair_counts(
            self._outward, self._skip, self._local(spokes)
        )
        return (
            targets[:, right - 1] @ targets[:, right].T - expected_chain,
            targets[:, hubs] @ targets[:, spokes].T - expected_skip,
        )

    def _pass_along_chain(self) -> None:
        self._from_left[:, 1:] = _normalise(
            self._chain.T @ (self._with_skips * self._from_left)
        )[:, :-1]
        self._from_right[:, :-1] = _normalise(
            self._chain @ (self._with_skips * self._from_right)
        )[:, 1:]
        chain_starts = np.flatnonzero(self._graph.opens)
        self._from_left[:, chain_starts] = self._from_right[:, chain_starts - 1] = 1

    def _pass_along_skips(self) -> None:
        hubs = self._hubs
        spokes = self._spokes.values
        hub_indices = self._spokes.owners()
        inward = (
            self._inward
            * np.log(_normalise(self._skip @ self._local(spokes)))
            / self._spokes.sizes()[hub_indices]
        )
        inward_sums = np.add.reduceat(inward, self._spokes.offsets[:-1], axis=1)
        self._outward = self._local(hubs)[:, hub_indices] * np.exp(
            inward_sums[:, hub_indices] - inward
        )
        self._with_skips[:, hubs] = self._unary[:, hubs] * np.exp(inward_sums)
        self._with_skips[:, spokes] = self._unary[:, spokes] * _normalise(
            self._skip.T @ self._outward
        )

    def _local(self, tokens: np.ndarray) -> np.ndarray:
        """Return the unnormalised beliefs of ``tokens``, excluding their skip-edge messages."""
        return (
            self._unary[:, tokens]
            * self._from_left[:, tokens]
            * self._from_right[:, tokens]
        )


def train(
    graph: TokenGraph,
    labels: np.ndarray,
    label_count: int,
    epochs: int = 50,
    penalty: float = 0.03,
) -> Weights:
    """Maximise the log-likelihood of ``labels`` minus an L2 ``penalty``, using Adam and belief propagation."""
    active_features, feature_indices = np.unique(graph.features, return_inverse=True)
    compact_graph = replace(
        graph,
        features=list(feature_indices.reshape(len(graph.features), -1)),
        feature_count=len(active_features),
    )
    targets = np.eye(label_count)[labels].T

    params, first_moment, second_moment = np.zeros(
        (3, len(active_features) + 2 * label_count, label_count), np.float32
    )
    weights = Weights(
        *np.split(params, [len(active_features), len(active_features) + label_count])
    )
    weights.skip[:] = _INITIAL_DISAGREEMENT_WEIGHT * (1 - np.eye(label_count))
    for step in range(1, epochs + 1):
        beliefs = Beliefs(compact_graph, weights, _MARGIN * targets)
        errors = np.tile(targets - beliefs.marginals(), len(graph.features))
        unary = np.column_stack(
            [
                np.bincount(feature_indices.reshape(-1), error, len(active_features))
                for error in errors
            ]
        )
        gradient = (
            np.concatenate([unary, *beliefs.pair_errors(targets)]) - penalty * params
        )
        first_moment += (1 - _MOMENTUM_DECAY) * (gradient - first_moment)
        second_moment += (1 - _SCALE_DECAY) * (gradient**2 - second_moment)
        step_size = (
            _LEARNING_RATE * (1 - step / (epochs + 1)) / (1 - _MOMENTUM_DECAY**step)
        )
        params += (
            step_size
            * first_moment
            / (np.sqrt(second_moment / (1 - _SCALE_DECAY**step)) + _MIN_SCALE)
        )
    unary = np.zeros((graph.feature_count, label_count), np.float32)
    unary[active_features] = weights.unary
    return replace(weights, unary=unary)


def _normalise(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=0)


def _expected_pair_counts(
    left: np.ndarray, potentials: np.ndarray, right: np.ndarray
) -> np.ndarray:
    return potentials * (left / (left * (potentials @ right)).sum(axis=0) @ right.T)

"""A binary linear-chain conditional random field (CRF) over concatenated sequences.

The unnormalised log-probability of a tag sequence is the sum of the scores of its positive tokens, plus a transition
weight (the coupling) for each adjacent positive pair. A token's score is a bias plus the weights of its features.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np

from starboard.llm.arrays import Adam, find_equal_runs

TOKENS_PER_STEP = 30_000

_TOLERANCE = 1e-10
_PRIOR_TAG_RATE = 0.001


class ForwardBackward:
    """Forward-backward inference. ``marginals`` holds each token's probability of a positive tag given its sequence."""

    def __init__(self, scores: np.ndarray, coupling: float, bounds: np.ndarray):
        is_boundary = np.zeros(len(scores) + 1, bool)
        is_boundary[bounds] = True
        odds = np.exp(scores)
        self._gain = np.exp(coupling)
        self._is_last = is_boundary[1:]
        self._forward = odds * _pass_messages(odds, self._gain, is_boundary)
        posterior_odds = (
            self._forward
            * _pass_messages(odds[::-1], self._gain, is_boundary[::-1])[::-1]
        )
        self.marginals = posterior_odds / (1 + posterior_odds)

    def expected_pairs(self) -> float:
        """Return the expected number of adjacent token pairs in which both tags are positive."""
        odds_given_next = self._forward * self._gain * ~self._is_last
        return (odds_given_next / (1 + odds_given_next))[:-1] @ self.marginals[1:]


def _pass_messages(
    odds: np.ndarray, gain: float, is_boundary: np.ndarray
) -> np.ndarray:
    """Compute each token's incoming message: the factor by which all preceding tokens multiply its odds.

    All messages are updated in one vectorised pass, then recomputed only where the preceding message changed.
    Influence decays along the chain, so a few passes replace a per-token Python loop.
    """
    messages = np.ones(len(odds))
    stale_indices = np.flatnonzero(~is_boundary)
    while len(stale_indices):
        prev_odds = odds[stale_indices - 1] * messages[stale_indices - 1]
        updated = (1 + prev_odds * gain) / (1 + prev_odds)
        next_indices = (
            stale_indices[abs(updated - messages[stale_indices]) > _TOLERANCE * updated]
            + 1
        )
        messages[stale_indices] = updated
        stale_indices = next_indices[~is_boundary[next_indices]]
    return messages


@dataclass(frozen=True)
class Crf:
    weights: np.ndarray
    bias: float
    coupling: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the score for each row of feature indices, where -1 is padding."""
        return self.bias + np.append(self.weights, 0)[features].sum(axis=1)


def batch_bounds(bounds: np.ndarray) -> list[np.ndarray]:
    """Split sequence boundaries into mini-batches of whole sequences."""
    return [
        bounds[rows.start : rows.stop + 1]
        for rows in find_equal_runs(bounds[:-1] // TOKENS_PER_STEP)
    ]


def fit_crf(
    features: np.ndarray,
    token_types: np.ndarray,
    tags: np.ndarray,
    bounds: np.ndarray,
    steps: int = 300,
    l2_penalty: float = 0.05,
) -> Crf:
    """Fit a CRF by maximising the likelihood of ``tags``. Token ``i`` has features ``features[token_types[i]]``."""
    n_features = features.max(initial=-1) + 1
    has_features = (features >= 0).any(axis=1)
    params = np.zeros(n_features + 2)
    params[-2] = np.log((tags.sum() + 1) / (len(tags) + 1 / _PRIOR_TAG_RATE))
    optimizer = Adam(params, rate=0.2)
    batches = batch_bounds(bounds)
    for batch in islice(cycle(batches), max(steps, 2 * len(batches))):
        tokens = token_types[batch[0] : batch[-1]]
        targets = tags[batch[0] : batch[-1]]
        model = Crf(params[:-2], *params[-2:])
        active_indices = np.flatnonzero(has_features[tokens])
        scores = np.full(len(tokens), model.bias)
        active_features = features[tokens[active_indices]]
        scores[active_indices] = model.scores(active_features)
        posterior = ForwardBackward(scores, model.coupling, batch - batch[0])

        errors = posterior.marginals - targets
        weight_gradient = np.bincount(
            active_features.ravel() + 1,
            np.repeat(errors[active_indices], active_features.shape[1]),
            n_features + 1,
        )[1:]
        n_pairs = np.isin(
            np.flatnonzero(targets[1:] & targets[:-1]) + 1,
            batch - batch[0],
            invert=True,
        ).sum()
        gradient = np.append(
            weight_gradient, [errors.sum(), posterior.expected_pairs() - n_pairs]
        )
        optimizer.step(gradient + l2_penalty / len(batches) * params)
    return Crf(params[:-2], *params[-2:])

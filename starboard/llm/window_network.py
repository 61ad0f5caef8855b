"""A small neural network that predicts a token from its left and right context."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from starboard.llm.arrays import find_equal_runs


@dataclass(frozen=True)
class NetworkShape:
    """Layer sizes for a network that embeds ``reach`` tokens on each side and applies one hidden layer.

    A two-level hierarchical softmax predicts a group and then a member of it, with ``branching`` choices per level.
    This gives ``branching ** 2`` outputs at the cost of ``2 * branching`` logits.
    """

    reach: int = 2
    n_inputs: int = 8192
    embedding_size: int = 16
    hidden_size: int = 32
    branching: int = 32

    @property
    def n_outputs(self) -> int:
        return self.branching**2

    @property
    def layers(self) -> dict[str, tuple[int, ...]]:
        return {
            # The extra row is the padding embedding for positions beyond either end of a text.
            "embedding": (self.n_inputs + 1, self.embedding_size),
            "hidden": (2 * self.reach * self.embedding_size, self.hidden_size),
            "hidden_bias": (self.hidden_size,),
            "group": (self.branching, self.hidden_size),
            "group_bias": (self.branching, 1),
            "member": (self.branching, self.branching, self.hidden_size),
            "member_bias": (self.branching, self.branching, 1),
        }

    def views(self, weights: np.ndarray) -> dict[str, np.ndarray]:
        """Return a view of each layer in the flat ``weights`` array."""
        chunks = np.split(
            weights, np.cumsum([math.prod(size) for size in self.layers.values()])[:-1]
        )
        return {
            name: chunk.reshape(size)
            for (name, size), chunk in zip(self.layers.items(), chunks)
        }

    def initial_weights(self, output_counts: np.ndarray) -> np.ndarray:
        """Return initial weights that predict each output from its frequency alone."""
        weights = np.zeros(sum(map(math.prod, self.layers.values())), np.float32)
        params = self.views(weights)
        rng = np.random.default_rng(0)
        params["embedding"][:] = rng.normal(0, 0.3, params["embedding"].shape)
        params["hidden"][:] = rng.normal(
            0, (2 / len(params["hidden"])) ** 0.5, params["hidden"].shape
        )
        counts_by_group = output_counts.reshape(self.branching, self.branching, 1)
        params["group_bias"][:] = np.log(
            counts_by_group.sum(axis=1) / counts_by_group.sum()
        )
        params["member_bias"][:] = np.log(
            counts_by_group / counts_by_group.sum(axis=1, keepdims=True)
        )
        return weights


class ForwardPass:
    """A forward pass over ``contexts`` (rows of input IDs), evaluated against ``targets``."""

    def __init__(
        self,
        shape: NetworkShape,
        weights: np.ndarray,
        contexts: np.ndarray,
        targets: np.ndarray,
    ):
        self._shape = shape
        self._weights = weights
        params = shape.views(weights)
        # Sort examples by group so that each group's member logits need only one matrix multiplication.
        self._order = np.argsort(targets // shape.branching, kind="stable")
        self._groups, self._members = np.divmod(targets[self._order], shape.branching)
        self._stretches = [
            (self._groups[rows.start], rows) for rows in find_equal_runs(self._groups)
        ]
        self._contexts = contexts[self._order]
        self._inputs = (
            params["embedding"].take(self._contexts, axis=0).reshape(len(targets), -1)
        )
        self._hidden = np.maximum(
            self._inputs @ params["hidden"] + params["hidden_bias"], 0
        )

        self._group_chances = params["group"] @ self._hidden.T + params["group_bias"]
        self._member_chances = np.empty_like(self._group_chances)
        for group, rows in self._stretches:
            self._member_chances[:, rows] = (
                params["member"][group] @ self._hidden[rows].T
                + params["member_bias"][group]
            )
        self.log_probabilities = np.empty(len(targets))
        self.log_probabilities[self._order] = _softmax_in_place(
            self._group_chances, self._groups
        )
        self.log_probabilities[self._order] += _softmax_in_place(
            self._member_chances, self._members
        )

    def gradient(self) -> np.ndarray:
        """Return the gradient of the mean negative log-likelihood with respect to the weights."""
        gradient = np.zeros_like(self._weights)
        examples = np.arange(len(self._order))
        params = self._shape.views(self._weights)
        grads = self._shape.views(gradient)
        group_error = self._group_chances.copy()
        member_error = self._member_chances.copy()
        group_error[self._groups, examples] -= 1
        member_error[self._members, examples] -= 1

        grads["group"][:] = group_error @ self._hidden
        grads["group_bias"][:] = group_error.sum(axis=1, keepdims=True)
        hidden_error = group_error.T @ params["group"]
        for group, rows in self._stretches:
            grads["member"][group] = member_error[:, rows] @ self._hidden[rows]
            grads["member_bias"][group] = member_error[:, rows].sum(
                axis=1, keepdims=True
            )
            hidden_error[rows] += member_error[:, rows].T @ params["member"][group]
        hidden_error *= self._hidden > 0
        grads["hidden"][:] = self._inputs.T @ hidden_error
        grads["hidden_bias"][:] = hidden_error.sum(axis=0)
        flat_indices = self._contexts[
            :, :, None
        ] * self._shape.embedding_size + np.arange(self._shape.embedding_size)
        np.add.at(
            grads["embedding"].reshape(-1),
            flat_indices.ravel(),
            (hidden_error @ params["hidden"].T).ravel(),
        )
        return gradient / len(examples)


def _softmax_in_place(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Apply softmax to each column in place and return the log-probability of each column's target."""
    logits -= logits.max(axis=0)
    target_logits = logits[targets, np.arange(len(targets))]
    totals = np.exp(logits, out=logits).sum(axis=0)
    logits /= totals
    return target_logits - np.log(totals)

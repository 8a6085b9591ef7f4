"""A linear-chain conditional random field (Lafferty et al., 2001) for binary token tagging.

The score of a tag sequence is the sum of the bias and feature weights of every token tagged 1,
plus a transition weight for every adjacent pair tagged 1. With two tags, these parameters can
express any other transition weight.

Sequences are concatenated and processed as a batch. ``features`` has one column of hashed feature
indices per token, and ``has_prev`` marks tokens in the same sequence as the preceding token.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

SLOT_BITS = 22

_CONVERGENCE_TOLERANCE = 1e-7
_MAX_LOG_ODDS = 60.0


@dataclass
class ChainTagger:
    """A binary CRF tagger with hashed feature weights, a bias and a transition weight."""

    weights: np.ndarray
    bias: float
    transition: float = 0.0

    @classmethod
    def fit(
        cls,
        batches: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]],
        positive_rate: float,
        learning_rate: float = 0.5,
    ) -> "ChainTagger":
        """Fit by maximum likelihood, with one AdaGrad step per (features, has_prev, tags) batch."""
        prior_log_odds = float(np.log(positive_rate / (1 - positive_rate)))
        tagger = cls(np.zeros(2**SLOT_BITS, np.float32), prior_log_odds)
        grad_sq_sum = np.ones_like(tagger.weights)
        tag_grad_sq_sum = np.ones(2)
        for features, has_prev, tags in batches:
            token_probs, pair_probs = tagger.marginals_with_pairs(features, has_prev)
            errors = tags - token_probs
            active_tokens = np.flatnonzero(np.abs(errors) > 1e-4)
            feature_ids, inverse = np.unique(
                features[:, active_tokens], return_inverse=True
            )
            gradient = np.bincount(
                inverse.ravel(), np.tile(errors[active_tokens], len(features))
            )
            grad_sq_sum[feature_ids] += gradient**2
            tagger.weights[feature_ids] += (
                learning_rate * gradient / np.sqrt(grad_sq_sum[feature_ids])
            )

            positive_pairs = np.count_nonzero(tags[:-1] & tags[1:] & has_prev[1:])
            tag_gradient = np.array([errors.sum(), positive_pairs - pair_probs.sum()])
            tag_grad_sq_sum += tag_gradient**2
            steps = learning_rate * tag_gradient / np.sqrt(tag_grad_sq_sum)
            tagger.bias, tagger.transition = (
                tagger.bias + steps[0],
                tagger.transition + steps[1],
            )
        return tagger

    def marginals(self, features: np.ndarray, has_prev: np.ndarray) -> np.ndarray:
        """Compute each token's probability of tag 1 using the forward-backward algorithm."""
        unary_odds, forward, backward = self._odds(features, has_prev)
        odds = unary_odds * forward * backward
        return odds / (1 + odds)

    def marginals_with_pairs(
        self, features: np.ndarray, has_prev: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token marginals and the probability that each token and the next are both 1."""
        unary_odds, forward, backward = self._odds(features, has_prev)
        odds = unary_odds * forward * backward
        left = (unary_odds * forward)[:-1]
        right = (unary_odds * backward)[1:]
        joint = left * right * np.exp(self.transition)
        return odds / (1 + odds), has_prev[1:] * joint / (1 + left + right + joint)

    def _odds(
        self, features: np.ndarray, has_prev: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each token's unary odds and its forward and backward messages."""
        scores = self.weights.take(features).sum(axis=0, dtype=np.float64) + self.bias
        unary_odds = np.exp(np.minimum(scores, _MAX_LOG_ODDS))
        transition_factor = np.exp(self.transition)
        has_next = np.append(has_prev, False)[1:]
        forward = _compute_forward_messages(unary_odds, has_next, transition_factor)
        return (
            unary_odds,
            forward,
            _compute_forward_messages(
                unary_odds[::-1], has_prev[::-1], transition_factor
            )[::-1],
        )


def _compute_forward_messages(
    unary_odds: np.ndarray, has_next: np.ndarray, transition_factor: float
) -> np.ndarray:
    """Run the forward recursion, vectorised over all tokens, until the messages converge.

    A token's influence decays geometrically along the chain, so this takes only a few iterations,
    most of them over a handful of tokens. A sequential loop would take one step per token.
    """
    messages = np.ones(len(unary_odds))
    senders = np.flatnonzero(has_next)
    while len(senders):
        odds = unary_odds[senders] * messages[senders]
        receivers = senders + 1
        new_messages = (1 + transition_factor * odds) / (1 + odds)
        changed = receivers[
            np.abs(new_messages - messages[receivers])
            > _CONVERGENCE_TOLERANCE * new_messages
        ]
        messages[receivers] = new_messages
        senders = changed[has_next[changed]]
    return messages

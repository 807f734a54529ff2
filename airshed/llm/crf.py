"""Exact, batched inference for a binary linear-chain conditional random field (CRF).

A tag sequence's score is the sum of the ``emissions`` of its tagged tokens, plus ``transition`` for each adjacent pair
of tagged tokens. With an implicit untagged token at both ends, this is as expressive as a 2 x 2 transition matrix: the
scores for entering and leaving a span are absorbed into the emissions.
"""

from typing import NamedTuple

import numpy as np

_MAX_LOGIT = 40.0


class Marginals(NamedTuple):
    """Per-token P(tagged), P(this and the previous token tagged), and contribution to the log partition function."""

    tagged: np.ndarray
    continued: np.ndarray
    log_partition: np.ndarray


def forward_backward(
    emissions: np.ndarray, transition: float, has_prev: np.ndarray
) -> Marginals:
    """Compute marginals for concatenated sequences. ``has_prev`` is false at the start of each sequence."""
    odds = np.exp(emissions.clip(-_MAX_LOGIT, _MAX_LOGIT), dtype=np.float64)
    coupling = np.where(
        has_prev, np.exp(np.clip(transition, -_MAX_LOGIT, _MAX_LOGIT)), 1.0
    )
    # Odds that a token is tagged, given the emissions up to it (forward) or from it onwards (backward).
    forward = _solve_recurrence(odds, odds * coupling, np.ones_like(odds))
    backward = _solve_recurrence(
        odds[::-1], (odds * np.roll(coupling, -1))[::-1], np.ones_like(odds)
    )[::-1]
    product = forward * backward
    tagged = product / (product + odds)
    prev_odds = np.roll(forward, 1) * coupling * has_prev
    return Marginals(tagged, tagged * prev_odds / (1 + prev_odds), np.log1p(forward))


def negative_log_likelihood(
    emissions: np.ndarray,
    transition: float,
    has_prev: np.ndarray,
    tags: np.ndarray,
    weights: np.ndarray,
) -> tuple[float, np.ndarray, float]:
    """Return the loss and its emission and transition gradients. ``weights`` must be constant within a sequence."""
    emissions = emissions.clip(-_MAX_LOGIT, _MAX_LOGIT)
    transition = np.clip(transition, -_MAX_LOGIT, _MAX_LOGIT)
    marginals = forward_backward(emissions, transition, has_prev)
    continued = tags & np.roll(tags, 1) & has_prev
    loss = (
        weights * (marginals.log_partition - emissions * tags - transition * continued)
    ).sum()
    return (
        loss,
        weights * (marginals.tagged - tags),
        (weights * (marginals.continued - continued)).sum(),
    )


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve ``x[t] = (a[t] + b[t] * x[t - 1]) / (1 + c[t] * x[t - 1])`` for all ``t``, with initial state 0.

    Two steps compose into one of the same form, so the odd indices form a half-length subproblem and the even indices
    are derived from them. This takes O(n) work in O(log n) array operations, regardless of sequence length.
    """
    if len(a) < 2:
        return a
    even = slice(0, len(a) - 1, 2)
    odd = slice(1, None, 2)
    scale = 1 / (1 + c[odd] * a[even])
    x = np.empty(len(a))
    x[0] = a[0]
    x[odd] = _solve_recurrence(
        (a[odd] + b[odd] * a[even]) * scale,
        (a[odd] * c[even] + b[odd] * b[even]) * scale,
        (c[even] + c[odd] * b[even]) * scale,
    )
    x[2::2] = (a[2::2] + b[2::2] * x[1:-1:2]) / (1 + c[2::2] * x[1:-1:2])
    return x

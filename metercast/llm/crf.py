"""A binary linear-chain conditional random field (CRF), vectorized over a batch of texts.

A tag sequence has weight exp(sum of tagged token scores + transition weight * number of adjacent tagged pairs). This
form is fully general for two tags: the other transition weights can be absorbed into a bias and start/end features.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from metercast.llm.batches import counts_to_offsets

# Clip scores to this magnitude (in nats) to keep all odds and their products finite.
SCORE_LIMIT = 50.0


class Marginals(NamedTuple):
    """Marginal probabilities that each token is tagged, and that both it and the previous token are tagged.

    Summing `log_steps` over a text gives its log partition function.
    """

    tagged: np.ndarray
    tagged_with_previous: np.ndarray
    log_steps: np.ndarray


def forward_backward(
    scores: np.ndarray, transition_weight: float, lengths: np.ndarray
) -> Marginals:
    """Compute exact marginals from the concatenated token `scores` of texts with the given `lengths`."""
    unary = np.exp(np.clip(scores, -SCORE_LIMIT, SCORE_LIMIT))
    pairwise = np.exp(np.clip(transition_weight, -SCORE_LIMIT, SCORE_LIMIT))
    has_previous = continuation_mask(lengths)
    forward = _forward_odds(unary, pairwise, has_previous)
    backward = _forward_odds(unary[::-1], pairwise, continuation_mask(lengths[::-1]))[
        ::-1
    ]
    odds = forward * backward / unary
    prev_forward = np.roll(forward, 1) * has_previous
    pair_odds = pairwise * prev_forward * backward
    return Marginals(
        odds / (1 + odds),
        pair_odds / (1 + prev_forward + backward + pair_odds),
        np.log1p(forward),
    )


def continuation_mask(lengths: np.ndarray) -> np.ndarray:
    """Return a mask that is true for every token except the first of each text."""
    has_previous = np.ones(lengths.sum(), bool)
    has_previous[counts_to_offsets(lengths)[:-1][lengths > 0]] = False
    return has_previous


def fit_linear_chain_crf(
    features: np.ndarray,
    tags: np.ndarray,
    lengths: np.ndarray,
    penalties: np.ndarray,
    iterations: int,
) -> tuple[np.ndarray, float, float]:
    """Fit the feature weights, bias and transition weight by maximum likelihood with per-feature L2 penalties.

    `features` has one row per feature template and one column per token, and holds indices into `penalties`.
    """
    n_pairs = np.count_nonzero(tags & np.roll(tags, 1) & continuation_mask(lengths))
    # The bias is almost unregularized; its small penalty only keeps it finite when no token is tagged.
    all_penalties = np.append(penalties, [1e-3, 1.0])
    # Precondition by each weight's estimated curvature, so that frequent and rare features converge at similar rates.
    n_tagged = np.bincount(features[:, tags].reshape(-1), minlength=len(penalties))
    curvature = all_penalties + np.append(n_tagged, [tags.sum(), n_pairs])

    def loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, (bias, transition_weight) = params[:-2], np.clip(
            params[-2:], -SCORE_LIMIT, SCORE_LIMIT
        )
        scores = np.clip(
            bias + sum(weights[template] for template in features),
            -SCORE_LIMIT,
            SCORE_LIMIT,
        )
        marginals = forward_backward(scores, transition_weight, lengths)
        residuals = marginals.tagged - tags
        feature_grad = sum(
            np.bincount(template, residuals, len(weights)) for template in features
        )
        grad = np.append(
            feature_grad,
            [residuals.sum(), marginals.tagged_with_previous.sum() - n_pairs],
        )
        loss = (
            marginals.log_steps.sum() - scores[tags].sum() - transition_weight * n_pairs
        )
        return (
            loss + (all_penalties * params**2).sum() / 2,
            grad + all_penalties * params,
        )

    initial_params = np.zeros(len(all_penalties))
    initial_params[-2] = np.log((tags.sum() + 1) / (len(tags) + 1000))
    fitted_params = minimise_lbfgs(loss_and_grad, initial_params, curvature, iterations)
    return fitted_params[:-2], float(fitted_params[-2]), float(fitted_params[-1])


def minimise_lbfgs(
    loss_and_grad: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    curvature: np.ndarray,
    iterations: int,
    history_size: int = 6,
) -> np.ndarray:
    """Minimise a strictly convex loss using L-BFGS with a backtracking line search."""
    (loss, grad), history = loss_and_grad(params), []
    for _ in range(iterations):
        direction, alphas = -grad, []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction -= alphas[-1] * grad_delta
        direction /= curvature
        if history:
            direction *= (
                history[-1][0]
                @ history[-1][1]
                / (history[-1][1] ** 2 / curvature).sum()
            )
        for (step, grad_delta), alpha in zip(history, reversed(alphas), strict=True):
            direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
        if -grad @ direction < 1e-5 * max(abs(loss), 1):
            break
        while (trial := loss_and_grad(params + direction))[
            0
        ] > loss + 1e-4 * grad @ direction:
            direction /= 2
        if direction @ (trial[1] - grad) > 0:
            history = [*history, (direction, trial[1] - grad)][-history_size:]
        params, (loss, grad) = params + direction, trial
    return params


def _forward_odds(
    unary: np.ndarray, pairwise: float, has_previous: np.ndarray
) -> np.ndarray:
    """Compute each token's odds of being tagged given the tokens up to it.

    In terms of the unary and pairwise potentials, odds = unary * (pairwise * previous odds + 1) / (previous odds + 1).
    """
    return _mobius_prefix_scan(
        unary * pairwise * has_previous, unary, has_previous.astype(np.float64)
    )


def _mobius_prefix_scan(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Return the successive values of the recurrence x -> (a x + b) / (c x + 1), starting from x = 0.

    Two steps compose into one of the same form, so recursively halving the chain avoids a loop over tokens.
    """
    if len(a) <= 1:
        return b.copy()
    even_length = len(a) // 2 * 2
    (a1, b1, c1), (a2, b2, c2) = (
        (a[i:even_length:2], b[i:even_length:2], c[i:even_length:2]) for i in (0, 1)
    )
    scale = 1 / (c2 * b1 + 1)
    values = np.zeros(len(a) + 1)
    values[2::2] = _mobius_prefix_scan(
        (a2 * a1 + b2 * c1) * scale, (a2 * b1 + b2) * scale, (c2 * a1 + c1) * scale
    )
    prev_values = values[:-1:2]
    values[1::2] = (a[::2] * prev_values + b[::2]) / (c[::2] * prev_values + 1)
    return values[1:]

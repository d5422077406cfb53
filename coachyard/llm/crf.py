"""A linear-chain conditional random field (CRF) that tags each token as toxic or non-toxic.

The score of a binary tag sequence is the sum of its toxic tokens' hashed feature weights, plus a
transition weight for each adjacent toxic pair. Texts are concatenated into one chain with a zero
transition weight at text boundaries, so inference is vectorized regardless of text length.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from coachyard.llm.batches import sizes_to_offsets

TABLE_BITS = 21
PREFIX_LENGTHS = (3, 4, 5, 6, 7)
# Features of the token itself (word and prefixes). The previous- and next-word features follow.
FEATURES_PER_TOKEN = 1 + len(PREFIX_LENGTHS)
BIAS = 2**TABLE_BITS
TRANSITION = 2**TABLE_BITS + 1
MAX_LOGIT = 30.0
# 2**64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenBatch(NamedTuple):
    """Flattened tokens for a batch of texts: per-text counts, offsets and feature indices."""

    counts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    slots: np.ndarray


def tokenize(texts: Sequence[str]) -> TokenBatch:
    """Split texts into case-insensitive alphanumeric tokens. Offsets are in code points."""
    code_points = np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le"), np.uint32)
    alphabet = np.flatnonzero(np.bincount(code_points))
    lowercase_map = np.zeros(code_points.max(initial=0) + 1, np.uint64)
    lowercase_map[alphabet] = [
        ord(c.lower()[0]) if c.isalnum() else 0 for c in map(chr, alphabet)
    ]
    chars = lowercase_map[code_points]
    starts, ends = (
        np.flatnonzero(np.diff(chars > 0, prepend=False)).reshape(-1, 2).T.copy()
    )
    text_starts = sizes_to_offsets(np.array([len(text) + 1 for text in texts]))
    counts = np.diff(np.searchsorted(starts, text_starts))

    # Prefix sums of a polynomial hash give the hash of any substring in constant time.
    prefix_sums = np.zeros(len(chars) + 1, np.uint64)
    np.cumsum(
        chars * np.full(len(chars), HASH_MULTIPLIER).cumprod(), out=prefix_sums[1:]
    )
    inverse_powers = np.full(
        len(chars), pow(int(HASH_MULTIPLIER), -1, 2**64), np.uint64
    ).cumprod()[starts]
    start_sums = prefix_sums[starts]
    stops = [ends, *(np.minimum(starts + length, ends) for length in PREFIX_LENGTHS)]
    features = [(prefix_sums[stop] - start_sums) * inverse_powers for stop in stops]

    is_text_start = text_start_mask(counts)
    features.append(np.where(is_text_start, 0, np.roll(features[0], 1)))
    features.append(np.roll(np.where(is_text_start, 0, features[0]), -1))
    feature_indices = np.empty((len(features), len(starts)), np.int32)
    for feature_type, keys in enumerate(features):
        hashes = (keys + feature_type) * HASH_MULTIPLIER
        feature_indices[feature_type] = (
            (hashes ^ (hashes >> 29)) * HASH_MULTIPLIER
        ) >> (64 - TABLE_BITS)
    text_offsets = np.repeat(text_starts[:-1], counts)
    return TokenBatch(
        counts, starts - text_offsets, ends - text_offsets, feature_indices
    )


def hash_word_trigrams(feature_indices: np.ndarray) -> np.ndarray:
    """Return a hash of the (previous, current, next) word trigram for each token."""
    word, prev_word, next_word = feature_indices[
        [0, FEATURES_PER_TOKEN, FEATURES_PER_TOKEN + 1]
    ].astype(np.int64)
    return (prev_word << 2 * TABLE_BITS) | (word << TABLE_BITS) | next_word


def text_start_mask(counts: np.ndarray) -> np.ndarray:
    """Return a mask marking the first token of each text, given per-text token counts."""
    is_text_start = np.zeros(counts.sum() + 1, bool)
    is_text_start[sizes_to_offsets(counts)] = True
    return is_text_start[:-1]


def compute_marginals(
    weights: np.ndarray, feature_indices: np.ndarray, is_text_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute unary and pairwise marginals with the forward-backward algorithm.

    Returns the probability that each token is toxic, and that both it and its predecessor are.
    """
    logits = weights[feature_indices].sum(axis=0, dtype=np.float64) + weights[BIAS]
    odds = np.exp(np.clip(logits, -MAX_LOGIT, MAX_LOGIT))
    transitions = np.where(is_text_start, 1.0, np.exp(np.float64(weights[TRANSITION])))
    forward = _forward_odds(odds, transitions)
    backward = _forward_odds(odds[::-1], np.roll(transitions, -1)[::-1])[::-1]
    toxic_probs = forward * backward / (forward * backward + odds)
    prev_odds = transitions * np.roll(forward, 1)
    return toxic_probs, np.where(
        is_text_start, 0.0, toxic_probs * prev_odds / (1 + prev_odds)
    )


def _forward_odds(odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Compute each token's forward-pass toxic odds: r = odds (1 + transitions r') / (1 + r')."""
    return _solve_recurrence(odds * transitions, odds, np.ones_like(odds))


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve r = (a r' + b) / (c r' + 1) from r' = 0 with a prefix scan in O(log n) steps.

    Two maps of this form compose into another, so each step halves the chain.
    """
    if len(a) <= 1:
        return b
    even_len = len(a) // 2 * 2
    (a1, a2), (b1, b2), (c1, c2) = (
        (x[0:even_len:2], x[1:even_len:2]) for x in (a, b, c)
    )
    scale = 1 / (c2 * b1 + 1)
    values = np.empty(len(a))
    values[1::2] = _solve_recurrence(
        *(x * scale for x in (a2 * a1 + b2 * c1, a2 * b1 + b2, c2 * a1 + c1))
    )
    previous = values[1:-1:2]
    values[0], values[2::2] = b[0], (a[2::2] * previous + b[2::2]) / (
        c[2::2] * previous + 1
    )
    return values


def train(
    feature_indices: Sequence[np.ndarray],
    tags: Sequence[np.ndarray],
    min_steps: int = 150,
    batch_size: int = 32,
    learning_rate: float = 0.5,
) -> np.ndarray:
    """Fit the CRF weights by maximizing the conditional log-likelihood with AdaGrad.

    Runs at least one epoch, repeating small datasets as needed to reach ``min_steps``.
    """
    weights = np.zeros(TRANSITION + 1, np.float32)
    gradient = np.zeros_like(weights)
    grad_sq_sums = np.ones_like(weights)
    num_toxic = sum(map(np.count_nonzero, tags))
    num_tokens = sum(map(len, tags))
    if num_toxic == 0:
        weights[BIAS] = -MAX_LOGIT
        return weights
    weights[BIAS] = np.log(num_toxic / (num_tokens - num_toxic + 1))

    steps = max(min_steps, math.ceil(len(tags) / batch_size))
    order = np.random.default_rng(0).permutation(len(tags))
    for batch in np.resize(order, (steps, min(batch_size, len(tags)))):
        features = np.hstack([feature_indices[i] for i in batch]).astype(np.intp)
        targets = np.hstack([tags[i] for i in batch])
        is_text_start = text_start_mask(np.array([len(tags[i]) for i in batch]))
        toxic_probs, pair_probs = compute_marginals(weights, features, is_text_start)

        errors = (toxic_probs - targets).astype(np.float32)
        np.add.at(gradient, features.ravel(), np.tile(errors, len(features)))
        gradient[BIAS] = errors.sum()
        gradient[TRANSITION] = (
            pair_probs.sum() - (targets & np.roll(targets, 1) & ~is_text_start).sum()
        )
        active_indices = np.append(features, [BIAS, TRANSITION])
        active_grad = gradient[active_indices]
        grad_sq_sums[active_indices] = accumulated = (
            grad_sq_sums[active_indices] + active_grad**2
        )
        weights[active_indices] -= learning_rate * active_grad / np.sqrt(accumulated)
        gradient[active_indices] = 0
    return weights

"""A hashed maximum-entropy language model with a class-factored softmax.

    P(word | history) = P(class | history) * P(subclass | class, history) * ...

Classes are split recursively until each word is a leaf, so the depth grows with the vocabulary.
All factors are log-linear, with the add-one unigram model as their base measure, so all-zero
weights give exactly that model. Each n-gram or skip feature of the history is hashed, together with
a class, to one row of weights over the children of that class. A token thus costs a logarithmic
number of small softmaxes, and is exactly normalised. See Goodman, "Classes for fast maximum entropy
training" (2001), and Mikolov et al., "Strategies for training large scale neural network language
models" (2011).
"""

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise, product
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coachyard.llm.batches import sizes_to_offsets

# Words are never empty, so the empty string is safe to use as the end-of-sequence (EOS) token.
EOS_TOKEN = ""
END, RARE, FIRST_WORD = 0, 1, 2
# N-gram features: the previous word and the previous two words.
NGRAM_HISTORIES = (1, 2)
# Skip features: the words two and three positions back.
SKIP_DISTANCES = (2, 3)
CONTEXT_SIZE = max(*SKIP_DISTANCES, *NGRAM_HISTORIES)
NUM_FEATURES = len(NGRAM_HISTORIES) + len(SKIP_DISTANCES) + CONTEXT_SIZE
# Features are hashed a block at a time. A batch is small enough for its sums to stay in cache.
BLOCK_TOKENS, BATCH_TOKENS = 131_072, 2048
# Sized so that the token histories stay in cache while they are hashed.
HASH_BATCH_TOKENS = 8192
# Sized so that the weight rows stay in cache between being read and written back.
UPDATE_BATCH_ROWS = 1024
# 2**64 divided by the golden ratio, the usual multiplier of Fibonacci hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
MAX_LOGIT = 30.0
CACHE_LINE_BYTES = 64


class Lexicon(NamedTuple):
    """The frequent words, their training counts by token id, and the class layout.

    Id 0 is EOS and id 1 represents any word outside the frequent vocabulary. A class is the id
    range between two consecutive ``bounds``. The last class holds the remaining words, whose ids
    follow the frequent ones: the unknown word, then the rare words by ascending count. ``masses``
    holds the cumulative add-one count of all ids below each of the ``knots``. The count per id is
    constant between consecutive knots.
    """

    words: pa.Array
    counts: np.ndarray
    bounds: np.ndarray
    knots: np.ndarray
    masses: np.ndarray

    @property
    def unknown(self) -> int:
        return len(self.counts)

    def counts_of(self, ids: np.ndarray) -> np.ndarray:
        counts = self.counts.take(ids, mode="clip")
        is_rare = ids >= self.unknown
        counts[is_rare] = (
            np.rint(self.mass_below(ids[is_rare] + 1) - self.mass_below(ids[is_rare]))
            - 1
        )
        return counts

    def mass_below(self, ids: np.ndarray) -> np.ndarray:
        return np.interp(ids, self.knots, self.masses)


class TokenBatch(NamedTuple):
    """The concatenated token ids of several texts, the token count per text, and the rare words."""

    ids: np.ndarray
    counts: np.ndarray
    rare_words: pa.Array


class _HierarchyLevel(NamedTuple):
    """One level of the class hierarchy.

    ``classes`` and ``parts`` hold each word's class and child index, or -1 if the word is already
    a leaf. ``keys`` and ``base`` hold each class's hash key and base measure.
    """

    classes: np.ndarray
    parts: np.ndarray
    keys: np.ndarray
    base: np.ndarray


def build_lexicon(
    frequent: pa.Table, rare_histogram: Sequence[tuple[int, int]], width: int
) -> Lexicon:
    """Partition ``(word, count)`` rows into classes of roughly equal probability mass.

    ``width`` is the number of classes, including the final class of rare words. ``rare_histogram``
    holds ``(count, number of words with that count)`` pairs for the rare words.
    """
    is_eos = pc.equal(frequent["word"], EOS_TOKEN)
    eos_count = sum(frequent.filter(is_eos)["count"].to_pylist())
    vocab = frequent.filter(pc.invert(is_eos))
    # Sort by suffix, so that words with the same ending share a class and pool their training data.
    vocab = vocab.take(
        pc.sort_indices(pc.binary_reverse(vocab["word"].cast(pa.binary())))
    )
    words = vocab["word"].combine_chunks()
    counts = np.concatenate([[eos_count, 0], vocab["count"].to_numpy()]).astype(
        np.int64
    )
    cum_mass = sizes_to_offsets(counts + 1)
    bounds = np.searchsorted(cum_mass, np.linspace(0, cum_mass[-1], width))

    masses = counts + 1
    masses[RARE] = 0
    rare_counts, words_per_count = np.array([(0, 1), *sorted(rare_histogram)]).T
    masses = sizes_to_offsets(np.append(masses, (rare_counts + 1) * words_per_count))
    knots = sizes_to_offsets(np.append(np.ones_like(counts), words_per_count))
    bounds = np.append(bounds, knots[-1])
    return Lexicon(words, counts, bounds, knots.astype(float), masses.astype(float))


def split_tokens(texts: pa.Array) -> pa.ListArray:
    """Split each text on whitespace, lower-casing ASCII letters and appending the EOS token."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    # Splitting yields an empty token (EOS) after a trailing space, and for an empty text.
    suffix = pc.if_else(pc.equal(trimmed, ""), "", " ").cast(trimmed.type)
    separator = pa.scalar("", trimmed.type)
    return pc.ascii_split_whitespace(
        pc.binary_join_element_wise(trimmed, suffix, separator)
    )


def tokenize(texts: pa.Array, lexicon: Lexicon) -> TokenBatch:
    tokens = split_tokens(texts)
    words = tokens.flatten()
    counts = pc.list_value_length(tokens).to_numpy().astype(np.int64)
    vocab_indices = pc.index_in(words, value_set=lexicon.words)
    ids = (vocab_indices.fill_null(RARE - FIRST_WORD).to_numpy() + FIRST_WORD).view(
        np.uint32
    )
    ids[np.cumsum(counts) - 1] = END
    return TokenBatch(ids, counts, words.filter(ids == RARE))


def aligned_copy(weights: np.ndarray) -> np.ndarray:
    """Return a cache-line-aligned copy, so that reading a row touches as few lines as possible."""
    buffer = np.empty(weights.nbytes + CACHE_LINE_BYTES, np.uint8)
    copy = np.ndarray(
        weights.shape, weights.dtype, buffer, -buffer.ctypes.data % CACHE_LINE_BYTES
    )
    copy[:] = weights
    return copy


class HierarchicalSoftmax:
    """A hierarchical softmax over a single weight table, which ``learn`` updates in place."""

    def __init__(self, lexicon: Lexicon, weights: np.ndarray) -> None:
        self.lexicon, self.weights = lexicon, weights
        self.bits = len(weights).bit_length() - 1
        self.width = weights.shape[1]
        # Weights are gathered one feature at a time into two small reusable buffers.
        zeros = np.zeros((BATCH_TOKENS, self.width), weights.dtype)
        self._logits = aligned_copy(zeros)
        self._picked = aligned_copy(zeros)
        self._whole_rows, self._whole_picked = _whole_rows(weights), _whole_rows(
            self._picked
        )

    def log_gains(self, ids: np.ndarray) -> np.ndarray:
        """Return the natural log of each token's ratio of model to unigram probability.

        Tokens are processed by class and by level, so the weight rows they share stay in cache.
        """
        unique_ids, inverse, sort_order = _unique_with_inverse(ids)
        levels = list(self._levels(unique_ids))
        histories = self._histories(ids, inverse, levels)
        gains = np.empty(len(ids))
        for start in range(0, len(ids), BLOCK_TOKENS):
            indices = sort_order[start : start + BLOCK_TOKENS]
            features = _hash_features(histories, indices)
            targets = _take_unchecked(inverse, indices)
            batch_starts = range(0, len(indices), BATCH_TOKENS)
            products = np.ones(len(indices))
            batches = self._batches(
                levels, features, targets, batch_starts, level_by_level=True
            )
            for active, rows, (base, classes), outcomes in batches:
                odds = self._odds(rows)
                # Classes are sorted, so a single row can often be broadcast over the whole batch.
                base = self._rows_of(
                    base, classes[:1] if classes[0] == classes[-1] else classes
                )
                normalisers = np.einsum("ij,ij->i", odds, base).astype(float)
                products[active] *= odds.take(outcomes) / normalisers
            gains[indices] = products
        return np.log(gains, out=gains)

    def learn(self, ids: np.ndarray, learning_rate: float) -> None:
        """Run one epoch of stochastic gradient ascent on the log-likelihood.

        Each batch draws tokens from many texts, and gradients for the same weight row are summed.
        They are all computed from the same weights, so the step size shrinks with their number to
        avoid overshooting.
        """
        scale = 1 / (1 + learning_rate * np.arange(NUM_FEATURES * BATCH_TOKENS))
        scale_tables = [
            _tile_columns(x.astype(np.float32), self.width) for x in (scale, scale - 1)
        ]
        unique_ids, inverse = _unique_with_inverse(ids)[:2]
        levels = list(self._levels(unique_ids))
        histories = self._histories(ids, inverse, levels)
        for start in range(0, len(ids), BLOCK_TOKENS):
            block_indices = np.arange(start, min(start + BLOCK_TOKENS, len(ids)))
            num_batches = math.ceil(len(block_indices) / BATCH_TOKENS)
            batches = [block_indices[n::num_batches] for n in range(num_batches)]
            indices = np.concatenate(batches)
            batch_starts = sizes_to_offsets([*map(len, batches)])[:-1].tolist()
            features = _hash_features(histories, indices)
            targets = _take_unchecked(inverse, indices)
            for _, rows, base, outcomes in self._batches(
                levels, features, targets, batch_starts
            ):
                shared_rows, counts, token_indices, *unshared = _find_shared_rows(
                    rows, self.bits, return_sole=True
                )
                updates = self._odds(rows)
                updates *= self._rows_of(*base)
                updates *= _tile_columns(
                    -learning_rate / np.einsum("ij->i", updates), self.width
                )
                updates.reshape(-1)[outcomes] += learning_rate

                self._add_steps(updates, *unshared)
                if len(shared_rows):
                    weights = _take_unchecked(self.weights, shared_rows)
                    _add_shared_updates(
                        weights, updates, counts, token_indices, *scale_tables
                    )
                    self._whole_rows.put(
                        shared_rows, weights.view(self._whole_rows.dtype)
                    )

    def _add_steps(
        self, updates: np.ndarray, rows: np.ndarray, token_indices: np.ndarray
    ) -> None:
        """Update the weight rows used by only one token. Access is faster if ``rows`` is sorted."""
        for start in range(0, len(rows), UPDATE_BATCH_ROWS):
            batch_rows = rows[start : start + UPDATE_BATCH_ROWS]
            weights = self._rows_of(self.weights, batch_rows)
            weights += _take_unchecked(
                updates, token_indices[start : start + UPDATE_BATCH_ROWS]
            )
            self._whole_rows.put(batch_rows, self._whole_picked)

    def _rows_of(self, table: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Gather one table row per token into a buffer that the next call overwrites."""
        return table.take(rows, 0, self._picked[: len(rows)], "clip")

    def _odds(self, rows: np.ndarray) -> np.ndarray:
        """Exponentiate the summed feature weights into a buffer that the next call overwrites."""
        logits = self.weights.take(rows[0], 0, self._logits[: rows.shape[1]], "clip")
        for feature in range(1, NUM_FEATURES):
            logits += self._rows_of(self.weights, rows[feature])
        return np.exp(logits.clip(-MAX_LOGIT, MAX_LOGIT, out=logits), out=logits)

    def _batches(
        self,
        levels: list[_HierarchyLevel],
        features: np.ndarray,
        targets: np.ndarray,
        batch_starts: Sequence[int],
        level_by_level: bool = False,
    ) -> Iterator[tuple]:
        """Yield token indices, weight rows, base measure and outcomes for each batch and level.

        The base measure is a ``(table, row indices)`` pair. Each outcome is an index into the
        batch's flattened probability matrix.
        """
        # Look words up for the whole block first, so their tables are not evicted by the weights.
        bounds, active, factors = (
            [*batch_starts, len(targets)],
            np.arange(len(targets)),
            [],
        )
        for level in levels:
            classes = _take_unchecked(level.classes, targets)
            if classes.min(initial=0) < 0:
                non_leaf = np.flatnonzero(classes >= 0)
                active, targets, classes = (
                    _take_unchecked(x, non_leaf) for x in (active, targets, classes)
                )
            columns = (
                active,
                classes,
                _take_unchecked(level.parts, targets),
                _take_unchecked(level.keys, classes),
            )
            spans = [
                slice(*span)
                for span in pairwise(np.searchsorted(active, bounds).tolist())
            ]
            factors.append((level.base, spans, columns))

        row_offsets = np.arange(BATCH_TOKENS) * self.width
        shift = np.uint64(64 - self.bits)
        order = product(range(len(batch_starts)), range(len(factors)))
        for n, depth in sorted(order, key=itemgetter(1)) if level_by_level else order:
            (start, end), (base, spans, columns) = bounds[n : n + 2], factors[depth]
            if spans[n].start == spans[n].stop:
                continue
            active, classes, children, keys = [column[spans[n]] for column in columns]
            if len(active) == end - start:
                active, rows = slice(start, end), features[:, start:end] + keys
            else:
                rows = _take_unchecked(features, active, axis=1) + keys
            rows >>= shift
            yield active, rows.view(np.int64), (base, classes), row_offsets[
                : len(children)
            ] + children

    def _levels(self, unique_ids: np.ndarray) -> Iterator[_HierarchyLevel]:
        """Yield the hierarchy's levels, splitting the id range until every given id is a leaf."""
        ids = np.where(unique_ids == RARE, self.lexicon.unknown, unique_ids).astype(
            np.int64
        )
        bounds = self.lexicon.bounds
        active = np.arange(len(ids))
        classes = np.zeros(len(ids), np.intp)
        children = np.searchsorted(bounds, ids, side="right") - 1
        starts = bounds[:1]
        ends = bounds[-1:]
        base = self._shares(bounds[None])
        low, high = bounds[children], bounds[children + 1]
        while len(active):
            by_word = np.full((2, len(ids)), -1, np.int32)
            by_word[0][active], by_word[1][active] = classes, children
            yield _HierarchyLevel(
                *by_word, _hash(0, [starts, ends]) * HASH_MULTIPLIER, base
            )

            # RARE represents its entire class, so it is not split further.
            non_leaf = (high - low > 1) & (unique_ids[active] != RARE)
            starts, first, classes = np.unique(
                low[non_leaf], return_index=True, return_inverse=True
            )
            active = active[non_leaf]
            ends = high[non_leaf][first]
            strides = -((starts - ends) // self.width)
            base = self._base(starts, ends, strides)
            low = starts[classes]
            stride = strides[classes]
            children = (ids[active] - low) // stride
            low += children * stride
            high = np.minimum(low + stride, ends[classes])

    def _base(
        self, starts: np.ndarray, ends: np.ndarray, strides: np.ndarray
    ) -> np.ndarray:
        """Compute the base measure of each class, given classes in sorted order.

        Adjacent classes with the same size and the same count per word reuse one result.
        """
        knots, sizes = self.lexicon.knots, ends - starts
        next_knots = knots[np.searchsorted(knots, starts[:-1], side="right")]
        is_distinct = np.ones(len(starts), bool)
        is_distinct[1:] = (sizes[1:] != sizes[:-1]) | (ends[1:] > next_knots)
        starts, ends, strides = (x[is_distinct, None] for x in (starts, ends, strides))
        edges = np.minimum(starts + strides * np.arange(self.width + 1), ends)
        return _take_unchecked(self._shares(edges), is_distinct.cumsum() - 1)

    def _shares(self, edges: np.ndarray) -> np.ndarray:
        """Return the probability mass between consecutive edges, normalised per row."""
        cum_mass = self.lexicon.mass_below(edges)
        return (np.diff(cum_mass) / (cum_mass[:, -1:] - cum_mass[:, :1])).astype(
            np.float32
        )

    def _histories(
        self, ids: np.ndarray, inverse: np.ndarray, levels: list[_HierarchyLevel]
    ) -> np.ndarray:
        """Return each token's id and subclass, left-padded with ``CONTEXT_SIZE`` EOS rows."""
        subclasses = sum(
            level.parts.clip(0) * self.width**n for n, level in enumerate(levels[:2])
        )
        histories = np.full((CONTEXT_SIZE + len(ids), 2), END, np.uint64)
        histories[CONTEXT_SIZE:, 0], histories[CONTEXT_SIZE:, 1] = ids, np.take(
            subclasses, inverse
        )
        return histories


def _hash_features(histories: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return one row of hash keys per feature for the tokens at ``indices``."""
    features = np.empty((NUM_FEATURES, len(indices)), np.uint64)
    for start in range(0, len(indices), HASH_BATCH_TOKENS):
        batch, prev_ids, subclasses, seen_eos = (
            slice(start, start + HASH_BATCH_TOKENS),
            {},
            {},
            False,
        )
        for n in range(1, CONTEXT_SIZE + 1):
            context = _take_unchecked(histories[CONTEXT_SIZE - n :], indices[batch])
            # Every text ends with EOS, which also pads the history of the next text.
            seen_eos = seen_eos | (context[:, 0] == END)
            context[np.flatnonzero(seen_eos)] = END
            prev_ids[n], subclasses[n] = context.T
        inputs = [
            [prev_ids[n] for n in range(1, length + 1)] for length in NGRAM_HISTORIES
        ]
        inputs += [[prev_ids[n]] for n in SKIP_DISTANCES]
        # Subclass features let an infrequent word back off to the statistics of its subclass.
        inputs += [[subclasses[n]] for n in prev_ids]
        for feature, values in enumerate(inputs, 1):
            np.multiply(
                _hash(feature, values),
                HASH_MULTIPLIER,
                out=features[feature - 1, batch],
            )
    return features


def _hash(seed: int, values: list[np.ndarray]) -> np.ndarray:
    keys = np.uint64(seed << 56)
    for value in values:
        keys = keys + value.astype(np.uint64, copy=False)
        keys *= HASH_MULTIPLIER
        keys ^= keys >> 29
    return keys


def _sort_with_indices(values: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted values and their original flat indices.

    Values must be below ``2**bits``. Each is bit-packed with its index to speed up the sort.
    """
    index_bits = (values.size - 1).bit_length()
    packed = values.ravel().astype(np.uint32 if bits + index_bits <= 32 else np.uint64)
    packed <<= index_bits
    packed |= np.arange(values.size, dtype=packed.dtype)
    packed.sort()
    indices = packed & (2**index_bits - 1)
    packed >>= index_bits
    return packed, indices


def _unique_with_inverse(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted unique ids, the inverse indices, and the indices that sort ``ids``."""
    sorted_ids, sort_order = _sort_with_indices(
        ids, int(ids.max(initial=0)).bit_length()
    )
    is_run_start = np.ones(len(ids), bool)
    inverse = np.empty(len(ids), np.intp)
    is_run_start[1:], sort_order = sorted_ids[1:] != sorted_ids[:-1], sort_order.astype(
        np.intp
    )
    run_starts = np.flatnonzero(is_run_start)
    inverse[sort_order] = np.arange(len(run_starts)).repeat(
        np.diff(run_starts, append=len(ids))
    )
    return sorted_ids[run_starts].astype(np.int64), inverse, sort_order


def _find_shared_rows(
    rows: np.ndarray, bits: int, return_sole: bool = False
) -> tuple[np.ndarray, ...]:
    """Return the rows that occur more than once, their counts, and their token indices by row.

    With ``return_sole``, also return the rows that occur once and their token indices. Both sets
    of rows are sorted.
    """
    (sorted_rows, token_indices), is_repeat = _sort_with_indices(rows, bits), np.zeros(
        rows.size + 1, bool
    )
    np.equal(sorted_rows[1:], sorted_rows[:-1], out=is_repeat[1:-1])
    edges = (is_repeat[1:] != is_repeat[:-1]).nonzero()[0]
    is_shared = is_repeat[1:] | is_repeat[:-1]
    run_starts = edges[::2]
    run_ends = edges[1::2]
    num_tokens = rows.shape[1]
    token_indices -= token_indices // num_tokens * num_tokens
    result = [
        _take_unchecked(sorted_rows, run_starts),
        run_ends - run_starts + 1,
        _take_unchecked(token_indices, is_shared.nonzero()[0]),
    ]
    if return_sole:
        unshared = (~is_shared).nonzero()[0]
        result += [
            _take_unchecked(sorted_rows, unshared),
            _take_unchecked(token_indices, unshared),
        ]
    return tuple(x.astype(np.intp, copy=False) for x in result)


def _add_shared_updates(
    weights: np.ndarray,
    updates: np.ndarray,
    counts: np.ndarray,
    token_indices: np.ndarray,
    scales: np.ndarray,
    refunds: np.ndarray,
) -> None:
    """Add to each row of ``weights`` the scaled updates of the two or more tokens that share it.

    The last update is applied unscaled, as for an unshared row, and its excess is subtracted after
    the other updates. ``scales`` and the correction factors in ``refunds`` are indexed by the
    number of other tokens that share the row.
    """
    num_others = counts - 1
    run_ends = counts.cumsum() - 1
    first = _take_unchecked(updates, token_indices[run_ends - num_others])
    last = _take_unchecked(updates, token_indices[run_ends])
    scale = _take_unchecked(scales, num_others)
    first *= scale
    weights += last
    weights += first
    if len(token_indices) > 2 * len(weights):
        run_ids = np.arange(len(weights)).repeat(counts - 2)
        middle = _take_unchecked(
            updates, token_indices[2 * run_ids + np.arange(1, len(run_ids) + 1)]
        )
        middle *= _take_unchecked(scale, run_ids)
        _add_segment_sums(weights, middle, counts - 2)
    last *= _take_unchecked(refunds, num_others)
    weights += last


def _add_segment_sums(
    totals: np.ndarray, updates: np.ndarray, sizes: np.ndarray
) -> None:
    """Add each consecutive segment of ``updates``, in order, to the matching row of ``totals``."""
    if totals.shape[1] % 2 == 0:
        # View the arrays as complex numbers to add two columns at a time.
        complex_dtype = np.promote_types(totals.dtype, np.complex64)
        totals = totals.view(complex_dtype)
        updates = updates.view(complex_dtype)
    flat_indices = np.arange(totals.size).reshape(totals.shape).repeat(sizes, axis=0)
    np.add.at(totals.reshape(-1), flat_indices.ravel(), updates.ravel())


def _tile_columns(values: np.ndarray, width: int) -> np.ndarray:
    """Repeat values across columns. For narrow rows, this multiplies faster than broadcasting."""
    return values.repeat(width).reshape(-1, width)


def _whole_rows(matrix: np.ndarray) -> np.ndarray:
    """Return a flat view with one element per row, so each row is copied in one operation."""
    return matrix.view(f"V{matrix.shape[-1] * matrix.itemsize}").reshape(-1)


def _take_unchecked(
    values: np.ndarray, indices: np.ndarray, axis: int = 0
) -> np.ndarray:
    """Gather values at indices known to be in bounds. Clip mode is faster than raise mode."""
    return values.take(indices, axis, mode="clip")

"""An n-gram model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, 2003).

Each state represents a context. It has an arc for each token that followed it in training, and a
failure arc to the context without its first token. Counts are smoothed towards that lower-order
context::

    P(w | h) = (count(h w) + prior(h) * P(w | suffix(h))) / (count(h) + prior(h))

A failure arc therefore has weight ``prior(h) / (count(h) + prior(h))``, and each state's outgoing
probabilities sum to one. The empty context uses additive smoothing, with one extra vocabulary
entry for unknown tokens.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from repotally.llm.words import (
    Fingerprints,
    factorize_keys,
    concat_ranges,
    fast_argsort,
)

ROOT = 0

# Tokens per lane. The stream is split into lanes that are traversed in vectorised lockstep.
_LANE_TOKENS = 32


@dataclass(frozen=True)
class Smoothing:
    """``additive`` is the per-token pseudocount; ``strength`` scales a context's prior."""

    additive: float = 0.1
    strength: float = 16.0

    def prior(self, context_counts: np.ndarray) -> np.ndarray:
        """Return prior weights, which scale with the expected number of distinct next tokens."""
        return self.strength * np.sqrt(np.maximum(context_counts, 1))

    def unigram(
        self, counts: np.ndarray, num_tokens: int, vocab_size: int
    ) -> np.ndarray:
        """Return unigram probabilities with additive smoothing."""
        return (counts + self.additive) / (
            num_tokens + self.additive * (vocab_size + 1)
        )


@dataclass(frozen=True)
class TokenStream:
    """Concatenated texts, each terminated by the end token. The stream also starts with that token.

    ``labels`` index the ``vocabulary`` of hashes; ``lengths`` holds each text's token count,
    including its end token.
    """

    vocabulary: np.ndarray
    labels: np.ndarray
    lengths: np.ndarray

    @cached_property
    def _fingerprints(self) -> Fingerprints:
        return Fingerprints(self.vocabulary[self.labels])

    @cached_property
    def _longest_order(self) -> np.ndarray:
        return np.append(0, concat_ranges(2, self.lengths))

    def ngrams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the end position and key of each n-gram. N-grams never cross text boundaries."""
        ends = np.flatnonzero(self._longest_order >= order)
        return ends, self._fingerprints.sliding(order)[ends - order + 1]


class BackoffAutomaton:
    """The states and arcs of the corpus-wide model that are reachable from one token stream."""

    def __init__(
        self,
        stream: TokenStream,
        counts: list[np.ndarray],
        unigram_probs: np.ndarray,
        smoothing: Smoothing,
    ) -> None:
        """``counts`` holds the training counts of the stream's n-grams per order, sorted by key."""
        self._labels = stream.labels
        self._alphabet = np.int64(len(stream.vocabulary))
        self._order = len(counts)
        arcs = []
        failure_arcs = [(np.array([ROOT]), np.zeros(1))]

        # The prev_* variables describe the (n-1)-grams, starting with the empty context.
        prev_ids = np.zeros(len(stream.labels), np.int32)
        prev_offset, offset = ROOT, ROOT + 1
        for order, count in enumerate(counts, 1):
            ends, keys = stream.ngrams(order)
            ngram_ids = np.zeros_like(prev_ids)
            unique_indices, ngram_ids[ends] = factorize_keys(keys)
            unique_ends = ends[unique_indices]
            context = prev_ids[unique_ends - 1]
            suffix = prev_ids[unique_ends]
            label = stream.labels[unique_ends]
            state = offset + np.arange(len(count))

            if order == 1:
                ngram_ids[0] = ngram_ids[-1]
                self.unigram_at = ngram_ids[1:]
                probability = unigram_probs
                has_arc = np.ones(len(count), bool)
                target = state if order < self._order else np.full(len(count), ROOT)
            else:
                context_counts = counts[order - 2][context]
                prior = smoothing.prior(context_counts)
                probability = (count + prior * probability[suffix]) / (
                    context_counts + prior
                )
                is_context = (label != stream.labels[0]) & (order < self._order)
                target = np.where(is_context, state, target[suffix])
                has_arc = count > 0
            key = (prev_offset + context) * self._alphabet + label
            arcs.append((key[has_arc], np.log10(probability[has_arc]), target[has_arc]))
            if order < self._order:
                prior = smoothing.prior(count)
                failure_arcs.append(
                    (prev_offset + suffix, np.log10(prior / (count + prior)))
                )
            prev_ids = ngram_ids
            prev_offset = offset
            offset = offset + len(count)

        keys, weights, targets = map(np.concatenate, zip(*arcs))
        by_key = fast_argsort(keys)
        self._keys = keys[by_key]
        self._weights = weights[by_key]
        self._targets = targets[by_key]
        self._failure_targets, self._failure_weights = map(
            np.concatenate, zip(*failure_arcs)
        )

    def _step(self, states: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Advance states in place, backing off until an arc matches; return summed log weights."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            # Sort the lookups by key to improve cache locality in the binary search.
            pending = pending[
                fast_argsort(states[pending] * self._alphabet + labels[pending])
            ]
            current = states[pending]
            lookup_keys = current * self._alphabet + labels[pending]
            arc = np.searchsorted(self._keys, lookup_keys, "right") - 1
            found = self._keys[arc] == lookup_keys
            weights[pending] += np.where(
                found, self._weights[arc], self._failure_weights[current]
            )
            states[pending] = np.where(
                found, self._targets[arc], self._failure_targets[current]
            )
            pending = pending[~found]
        return weights

    def traverse(self) -> np.ndarray:
        """Return the log10 probability of each token in the stream, in one left-to-right pass.

        A state depends on at most ``order - 1`` tokens, so each lane starts that many tokens early
        to reach the same state as a sequential traversal.
        """
        num_tokens = len(self._labels) - 1
        warmup = self._order - 1
        lane_starts = np.arange(1, num_tokens + 1, _LANE_TOKENS)
        states = np.full(len(lane_starts), ROOT)
        log_probs = [
            self._step(states, self._labels.take(lane_starts + step, mode="clip"))
            for step in range(-warmup, _LANE_TOKENS)
        ]
        return np.stack(log_probs[warmup:], axis=1).ravel()[:num_tokens]

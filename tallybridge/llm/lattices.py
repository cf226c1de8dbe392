"""Vectorised forward-backward algorithm over the segmentation lattices of words of any length.

The forward algorithm is sequential, and its products quickly underflow a double, so it runs at two levels.
Each word is split into short chunks. An *entry point* is a position where a segmentation can first enter a chunk:
its first byte, or the end of a piece that crosses into it. From each entry point, a lattice *segment* sums the paths
to each later entry point in linear space, vectorised across segments. The segments are then chained in log space.
Every segmentation passes through exactly one sequence of entry points, so none is lost at a chunk boundary.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd

from tallybridge.llm.texts import (
    TextBuffer,
    counts_to_offsets,
    ragged_indices,
    find_runs,
)

# A product of this many probabilities, each above 1e-9, does not underflow a double.
_PART_BYTES = 32
_LEGS_AT_ONCE = 16_384


class Trie(NamedTuple):
    """A byte trie. ``arcs[i]`` is the edge into node ``i + 1``, encoded as ``parent * 256 + byte``.

    ``pieces[node]`` is the node's piece id in sorted order, or negative for none. ``depth`` is the maximum piece length.
    """

    arcs: pd.Index
    pieces: np.ndarray
    depth: int

    @classmethod
    def of(cls, vocabulary: Iterable[bytes]) -> Trie:
        """Build a trie from the vocabulary, adding every single byte as a piece so that any word can be segmented."""
        pieces = sorted(
            {*filter(None, vocabulary), *(bytes([value]) for value in range(256))}
        )
        prefixes = sorted(
            {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        piece_ids = np.full(len(prefixes), -1)
        piece_ids[[nodes[piece] for piece in pieces]] = np.arange(len(pieces))
        arcs = pd.Index(
            [nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes[1:]]
        )
        return cls(arcs, piece_ids, max(map(len, pieces)))

    @property
    def n_pieces(self) -> int:
        return self.pieces.max() + 1


class _LatticeSegments:
    """A batch of lattice segments. Segment ``i`` has one state per reachable byte, starting at ``origins[i]``.

    ``edges`` holds every piece occurrence, grouped by start and length and ordered by start, as tuples of
    (words, source states, pieces, length). ``exits`` are the states past a segment's chunk or at the end of its
    word. For each exit, ``word`` is the word index, and ``since`` and ``until`` are the start and end offsets in it.
    """

    def __init__(
        self, trie: Trie, words: TextBuffer, word: np.ndarray, offset: np.ndarray
    ):
        first_byte = words.bounds[word] + offset
        n_remaining = words.bounds[word + 1] - first_byte
        n_starts = np.minimum(n_remaining, _PART_BYTES - offset % _PART_BYTES)
        bounds = counts_to_offsets(np.minimum(n_remaining + 1, n_starts + trie.depth))
        self.origins = bounds[:-1]
        self.n_states = bounds[-1]
        self.edges = []
        is_exit = np.zeros(self.n_states, bool)
        for start in range(n_starts.max(initial=0)):
            segment = np.flatnonzero(n_starts > start)
            node, length = np.zeros(len(segment), np.int64), 0
            while len(segment):
                node = (
                    trie.arcs.get_indexer(
                        node * 256 + words.data[first_byte[segment] + start + length]
                    )
                    + 1
                )
                piece, length = trie.pieces[node], length + 1
                matched = segment[piece >= 0]
                state = self.origins[matched] + start
                self.edges.append((word[matched], state, piece[piece >= 0], length))
                is_exit[state[n_starts[matched] <= start + length] + length] = True
                active = np.flatnonzero(
                    (node > 0) & (n_remaining[segment] > start + length)
                )
                segment, node = segment[active], node[active]
        self.exits = np.flatnonzero(is_exit)
        segment = np.searchsorted(self.origins, self.exits, "right") - 1
        self.word, self.since, self.until = (
            word[segment],
            offset[segment],
            offset[segment] + self.exits - self.origins[segment],
        )

    def forward(self, weights: Iterable[np.ndarray], n_columns: int) -> np.ndarray:
        """Compute the forward sum at each state, given the weights of each edge group."""
        sums = np.zeros((self.n_states, n_columns))
        sums[self.origins] = 1
        for (_, state, _, length), weight in zip(self.edges, weights):
            sums[state + length] = (
                sums.take(state + length, axis=0) + sums.take(state, axis=0) * weight
            )
        return sums


class Lattices:
    """The segmentation lattices of a batch of non-empty words."""

    def __init__(self, trie: Trie, words: TextBuffer):
        self.trie, self.words = trie, words
        # Map each (word, offset) to a global position, keeping the end of one word distinct from the start of the next.
        self._word_places = words.bounds + np.arange(len(words.bounds))
        n_chunks = (np.diff(words.bounds) - 1) // _PART_BYTES + 1
        word, chunk = ragged_indices(n_chunks)
        chunk_starts = self._word_places[word] + chunk * _PART_BYTES
        word_ends = self._word_places[1:] - 1
        non_final_starts = chunk_starts[chunk + 1 < n_chunks[word]]
        exit_positions = (
            self._word_places[segments.word] + segments.until
            for segments in self._legs(non_final_starts)
        )
        positions = np.sort(np.concatenate([chunk_starts, word_ends, *exit_positions]))
        self._gates = positions[find_runs(positions)[0]]
        self._firsts, self._lasts = (
            np.searchsorted(self._gates, pos)
            for pos in (self._word_places[:-1], word_ends)
        )

    def log_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Return log-likelihoods of shape (words, languages), given probabilities of shape (pieces, languages)."""
        n_languages = probabilities.shape[1]
        transitions = []
        for segments in self._all_legs():
            sums = segments.forward(
                (
                    probabilities.take(piece, axis=0)
                    for _, _, piece, _ in segments.edges
                ),
                n_languages,
            )
            transitions.append(
                (
                    *self._ends_of(segments),
                    segments.since // _PART_BYTES,
                    np.log(sums[segments.exits]),
                )
            )
        if not transitions:
            return np.zeros((0, n_languages))
        return self._chain(self._firsts, *map(np.concatenate, zip(*transitions)))[
            self._lasts
        ]

    def expected_counts(
        self, probabilities: np.ndarray, language: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return expected piece counts per language, if word ``i`` occurs ``word_counts[i]`` times in ``language[i]``."""

        def iter_forward_passes() -> (
            Iterator[tuple[_LatticeSegments, list[np.ndarray], np.ndarray]]
        ):
            for segments in self._all_legs():
                weights = [
                    probabilities[piece, language[word]]
                    for word, _, piece, _ in segments.edges
                ]
                yield segments, weights, segments.forward(
                    (weight[:, None] for weight in weights), 1
                )[:, 0]

        counts = np.zeros(probabilities.shape)
        transitions = [
            (
                *self._ends_of(segments),
                segments.since // _PART_BYTES,
                np.log(forward[segments.exits, None]),
            )
            for segments, _, forward in iter_forward_passes()
        ]
        if not transitions:
            return counts
        source, target, chunk, log_sum = map(np.concatenate, zip(*transitions))
        log_alpha = self._chain(self._firsts, source, target, chunk, log_sum)[:, 0]
        log_beta = self._chain(self._lasts, target, source, -chunk, log_sum)[:, 0]
        for segments, weights, forward in iter_forward_passes():
            (source, target), backward = self._ends_of(segments), np.zeros(
                segments.n_states
            )
            word_loglik = log_alpha[self._lasts[segments.word]]
            backward[segments.exits] = word_counts[segments.word] * np.exp(
                log_alpha[source] + log_beta[target] - word_loglik
            )
            for (word, state, piece, length), weight in zip(
                reversed(segments.edges), reversed(weights)
            ):
                edge_backward = backward[state + length] * weight
                backward[state] += edge_backward
                np.add.at(
                    counts.ravel(),
                    piece * counts.shape[1] + language[word],
                    forward[state] * edge_backward,
                )
        return counts

    def _legs(self, positions: np.ndarray) -> Iterator[_LatticeSegments]:
        for batch in (
            positions[start : start + _LEGS_AT_ONCE]
            for start in range(0, len(positions), _LEGS_AT_ONCE)
        ):
            word = np.searchsorted(self._word_places, batch, "right") - 1
            yield _LatticeSegments(
                self.trie, self.words, word, batch - self._word_places[word]
            )

    def _all_legs(self) -> Iterator[_LatticeSegments]:
        return self._legs(np.delete(self._gates, self._lasts))

    def _ends_of(self, segments: _LatticeSegments) -> list[np.ndarray]:
        """Return the indices of the source and target entry points of each exit."""
        return [
            np.searchsorted(self._gates, self._word_places[segments.word] + offset)
            for offset in (segments.since, segments.until)
        ]

    def _chain(
        self,
        starts: np.ndarray,
        source: np.ndarray,
        target: np.ndarray,
        step: np.ndarray,
        log_sum: np.ndarray,
    ) -> np.ndarray:
        """Return the log-sum over all paths from ``starts`` to each entry point, applying transitions in ``step`` order."""
        totals = np.full((len(self._gates), log_sum.shape[1]), -np.inf)
        order = np.argsort(step, kind="stable")
        totals[starts] = 0
        for transitions in np.split(order, find_runs(step[order])[0][1:]):
            np.logaddexp.at(
                totals,
                target[transitions],
                totals[source[transitions]] + log_sum[transitions],
            )
        return totals

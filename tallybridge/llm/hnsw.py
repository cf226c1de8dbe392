"""A hierarchical navigable small-world (HNSW) graph over one shard of unit vectors.

See Malkov and Yashunin, Efficient and Robust Approximate Nearest Neighbor Search Using Hierarchical
Navigable Small World Graphs (2018). Searches and insertions are batched so that they run as
vectorized NumPy operations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tallybridge.llm.texts import ragged_indices, find_runs

NO_NODE = -1

_INSERT_BATCH_SIZE = 256
_UPPER_LAYER_BEAM_WIDTH = 4


@dataclass
class HnswGraph:
    """An HNSW index. ``layers`` holds adjacency lists from top to bottom, each over a prefix of ``vectors``."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(
        cls, vectors: np.ndarray, n_neighbours: int, beam_width: int
    ) -> HnswGraph:
        """Build the index. Vectors must be in random order, so that every prefix is an unbiased sample."""
        layer_sizes = [len(vectors)]
        while layer_sizes[0] > 2 * n_neighbours:
            layer_sizes.insert(0, layer_sizes[0] // n_neighbours)
        graph = cls(vectors.astype(np.float32), [])
        for size in layer_sizes:
            graph.layers.append(graph._next_layer(size, n_neighbours, beam_width))
        return graph

    def search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ``beam_width`` approximate nearest neighbours of each unit vector, and their cosine similarities."""
        queries, nodes = queries.astype(np.float32), np.zeros(
            (len(queries), 1), np.int32
        )
        for adjacency in self.layers[:-1]:
            nodes, _ = self._search_layer(
                adjacency, queries, nodes, _UPPER_LAYER_BEAM_WIDTH
            )
        return self._search_layer(self.layers[-1], queries, nodes, beam_width)

    def _search_layer(
        self,
        adjacency: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run beam search on one layer, expanding each query's best unexpanded node until none remain."""
        visited = np.zeros((len(queries), len(adjacency) + 1), bool)
        visited[:, NO_NODE] = True
        nodes = np.full((len(queries), beam_width), NO_NODE, np.int32)
        cosines = np.full(nodes.shape, -np.inf, np.float32)
        unexpanded = np.zeros(nodes.shape, bool)
        active = np.arange(len(queries))
        candidates = entry_points
        while len(active):
            is_new = ~visited[active[:, None], candidates]
            visited[active[:, None], candidates] = True
            scores = np.where(
                is_new,
                (self.vectors[candidates] @ queries[active, :, None])[..., 0],
                -np.inf,
            )
            top_k = np.argpartition(
                np.hstack([cosines[active], scores]), -beam_width, axis=1
            )[:, -beam_width:]
            top_k += np.arange(len(active))[:, None] * (
                beam_width + candidates.shape[1]
            )
            for beam_values, new_values in (
                (nodes, np.where(is_new, candidates, NO_NODE)),
                (cosines, scores),
                (unexpanded, is_new),
            ):
                beam_values[active] = np.hstack([beam_values[active], new_values]).take(
                    top_k
                )
            active = active[unexpanded[active].any(axis=1)]
            best_idx = np.where(unexpanded[active], cosines[active], -np.inf).argmax(
                axis=1
            )
            unexpanded[active, best_idx] = False
            candidates = adjacency[nodes[active, best_idx]]
        return nodes, cosines

    def _next_layer(self, size: int, n_neighbours: int, beam_width: int) -> np.ndarray:
        adjacency = np.full((size, 2 * n_neighbours), NO_NODE, np.int32)
        for start in range(0, size, _INSERT_BATCH_SIZE):
            batch = np.arange(start, min(start + _INSERT_BATCH_SIZE, size))
            batch_vectors = self.vectors[batch]
            # Nodes in this batch are not in the graph yet, so compare them with each other by brute force.
            candidates = batch[
                np.argsort(-(batch_vectors @ batch_vectors.T), axis=1)[
                    :, : n_neighbours + 1
                ]
            ]
            if start:
                use_upper_layers = self.layers and len(self.layers[-1]) <= start
                entry_points = (
                    self.search(batch_vectors, _UPPER_LAYER_BEAM_WIDTH)[0]
                    if use_upper_layers
                    else np.zeros((len(batch), 1), np.int32)
                )
                candidates = np.hstack(
                    [
                        candidates,
                        self._search_layer(
                            adjacency, batch_vectors, entry_points, beam_width
                        )[0],
                    ]
                )
            neighbours = self._diverse(batch, candidates, n_neighbours)
            adjacency[batch, : neighbours.shape[1]] = neighbours
            self._link_back(
                adjacency, np.repeat(batch, neighbours.shape[1]), neighbours.ravel()
            )
        return adjacency

    def _link_back(
        self, adjacency: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> None:
        """Add reverse edges in chunks of up to the maximum degree per target, pruning neighbours after each chunk."""
        max_degree = adjacency.shape[1]
        order = np.argsort(targets, kind="stable")[
            np.count_nonzero(targets == NO_NODE) :
        ]
        sources, targets = sources[order], targets[order]
        _, edge_rank = ragged_indices(find_runs(targets)[1])
        for start in range(0, edge_rank.max(initial=-1) + 1, max_degree):
            in_chunk = (edge_rank >= start) & (edge_rank < start + max_degree)
            nodes, row = np.unique(targets[in_chunk], return_inverse=True)
            candidates = np.full(
                (len(nodes), edge_rank[in_chunk].max() - start + 1), NO_NODE
            )
            candidates[row, edge_rank[in_chunk] - start] = sources[in_chunk]
            for batch in np.array_split(
                np.arange(len(nodes)), len(nodes) // _INSERT_BATCH_SIZE + 1
            ):
                adjacency[nodes[batch]] = self._diverse(
                    nodes[batch],
                    np.hstack([adjacency[nodes[batch]], candidates[batch]]),
                    max_degree,
                )

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, max_neighbours: int
    ) -> np.ndarray:
        """Select each node's neighbours, nearest first, using the HNSW diversity heuristic.

        Candidates closer to an already selected neighbour than to the node are ranked last. This
        preserves the edges that lead out of dense clusters.
        """
        candidates = np.sort(candidates, axis=1)
        is_duplicate = np.diff(candidates, axis=1, prepend=NO_NODE) == 0
        candidates = -np.sort(
            -np.where(
                is_duplicate | (candidates == nodes[:, None]), NO_NODE, candidates
            ),
            axis=1,
        )
        if len(
            rows_to_prune := np.flatnonzero(
                (candidates != NO_NODE).sum(axis=1) > max_neighbours
            )
        ):
            neighbours = candidates[rows_to_prune]
            cosines = (
                self.vectors[neighbours] @ self.vectors[nodes[rows_to_prune], :, None]
            )[..., 0]
            order = np.argsort(
                np.where(neighbours == NO_NODE, np.inf, -cosines), axis=1
            )
            neighbours = np.take_along_axis(neighbours, order, 1)
            cosines = np.take_along_axis(cosines, order, 1)
            vectors = self.vectors[neighbours]
            dominates = np.triu(
                vectors @ vectors.transpose(0, 2, 1) > cosines[:, None, :], 1
            )
            is_deferred = neighbours == NO_NODE
            for rank in range(neighbours.shape[1]):
                is_deferred |= dominates[:, rank] & ~is_deferred[:, rank, None]
            candidates[rows_to_prune] = np.take_along_axis(
                neighbours, np.argsort(is_deferred, axis=1, kind="stable"), 1
            )
        return candidates[:, :max_neighbours]

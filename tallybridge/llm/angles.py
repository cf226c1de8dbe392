"""Exact top-k inner product search that prunes candidates using bounds from precomputed angles.

Angles obey the triangle inequality. If two vectors lie at angles ``a`` and ``b`` from a reference
direction, the angle between them is at least ``|a - b|`` and at most ``a + b``. The tightest bounds over
all reference directions give an interval for the cosine, and scaling it by both norms bounds the score.
See Schubert, A Triangle Inequality for Cosine Similarity (2021).
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

# These tolerances far exceed the rounding error in the arccos of a double near 1, in an angle stored as float32,
# and in a product of norms. An interval widened by them always contains the exact score.
ANGLE_TOLERANCE = 1e-4
SCORE_TOLERANCE = 1e-6

_KMEANS_ITERATIONS = 5
_CANDIDATES_PER_RESULT = 8


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector to unit length. Zero vectors are unchanged."""
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), np.finfo(float).tiny
    )


def fit_reference_directions(sample: np.ndarray, n_directions: int) -> np.ndarray:
    """Return the sample's cluster centroids as unit vectors. The bounds are tightest near these directions.

    Uses spherical k-means with farthest-point initialization. If the sample has no nonzero vectors,
    a single arbitrary direction is returned.
    """
    points = l2_normalize(sample[sample.any(axis=1)].astype(float))
    if not len(points):
        return np.eye(1, sample.shape[1])
    directions = points[:1]
    while len(directions) < min(n_directions, len(points)):
        directions = np.vstack(
            [directions, points[(points @ directions.T).max(axis=1).argmin()]]
        )
    for _ in range(_KMEANS_ITERATIONS):
        cluster_sums = (
            np.eye(len(directions))[(points @ directions.T).argmax(axis=1)].T @ points
        )
        directions = np.where(
            np.linalg.norm(cluster_sums, axis=1, keepdims=True) > 0.5,
            l2_normalize(cluster_sums),
            directions,
        )
    return directions


def compute_angles(directions: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Return a matrix of angles with one row per vector and one column per direction."""
    return np.arccos(
        np.clip(l2_normalize(vectors.astype(float)) @ directions.T, -1, 1)
    ).astype(np.float32)


@dataclass
class VectorBlock:
    """A block of integer vectors sorted by id. ``angles`` has one row per reference direction."""

    vectors: np.ndarray
    norms: np.ndarray
    angles: np.ndarray
    n_scored: int = field(default=0, init=False)

    def score_bounds(
        self, query_norm: float, query_angles: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return integer-valued lower and upper bounds on each vector's inner product with the query."""
        min_angle = (
            np.abs(self.angles - query_angles[:, None]).max(axis=0) - ANGLE_TOLERANCE
        )
        max_angle = (
            np.pi
            - np.abs(self.angles + (query_angles[:, None] - np.pi)).max(axis=0)
            + ANGLE_TOLERANCE
        )
        scale = query_norm * self.norms
        min_cos = np.cos(np.minimum(max_angle, np.pi)) - SCORE_TOLERANCE
        max_cos = np.cos(np.maximum(min_angle, 0)) + SCORE_TOLERANCE
        return np.floor(scale * min_cos), np.ceil(scale * max_cos)

    def search(
        self,
        query: np.ndarray,
        query_norm: float,
        query_angles: np.ndarray,
        eligible: np.ndarray,
        score_ranges: list,
        k: int,
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the indices and scores of the top ``k`` eligible vectors in each score range ``(low, high)``.

        Candidates with the highest upper bounds are scored first. If they yield ``k`` results, ``low`` is
        raised to the k-th best score to prune the remaining candidates. Each vector is scored at most once.
        """
        lower_bounds, upper_bounds = self.score_bounds(query_norm, query_angles)
        scores = np.zeros(len(upper_bounds), np.int64)
        is_pending = eligible.copy()

        def find_candidates(low: int, high: int) -> np.ndarray:
            return np.flatnonzero(
                is_pending
                & (upper_bounds >= float(low))
                & (lower_bounds <= float(high))
            )

        def score_and_select_top_k(
            candidates: np.ndarray, low: int, high: int
        ) -> np.ndarray:
            scores[candidates], is_pending[candidates] = (
                self.vectors.take(candidates, axis=0) @ query,
                False,
            )
            self.n_scored += len(candidates)
            in_range = np.flatnonzero(
                eligible & ~is_pending & (scores >= low) & (scores <= high)
            )
            if len(in_range) > k:
                in_range = in_range[
                    scores[in_range] >= np.partition(scores[in_range], -k)[-k]
                ]
            return in_range[np.argsort(-scores[in_range], kind="stable")[:k]]

        results = []
        n_initial = _CANDIDATES_PER_RESULT * k
        for low, high in score_ranges:
            candidates = find_candidates(low, high)
            if len(candidates) > n_initial:
                top_k = score_and_select_top_k(
                    candidates[
                        np.argpartition(-upper_bounds[candidates], n_initial)[
                            :n_initial
                        ]
                    ],
                    low,
                    high,
                )
                low = scores[top_k[-1]] if len(top_k) == k else low
                candidates = find_candidates(low, high)
            top_k = score_and_select_top_k(candidates, low, high)
            results.append((top_k, scores[top_k]))
        return results

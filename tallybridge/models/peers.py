"""Cluster wards into peer groups by their screening, positivity and treatment shares."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    floor,
    greatest,
    lit,
)

from tallybridge.functions.numbers import exact_sum, safe_divide
from tallybridge.operators.dimensions import build_place_lookup
from tallybridge.operators.scaling import checkpoint_with_stats
from tallybridge.sources.views import View

# Each cascade stage is a subset of the previous one, and each share is the ratio of consecutive stages.
CASCADE_MEASURES = ["n_visits", "n_screened", "n_positive", "n_treated"]
SHARE_COLUMNS = ["screened_share", "positive_share", "treated_share"]

# Number of grid steps across the widest share range, which bounds the grid at 41**3 cells.
_GRID_STEPS = 40
_NUM_RESTARTS = 16
_CONVERGENCE_TOLERANCE = 0.001


def build_ward_profiles(view: View, org_units: DataFrame) -> DataFrame:
    """Compute cascade shares from deduplicated, consistent rows for each org unit with a positive case."""
    is_consistent = " AND ".join(
        f"{stage} BETWEEN 0 AND {prev_stage}"
        for prev_stage, stage in zip(CASCADE_MEASURES, CASCADE_MEASURES[1:])
    )
    valid_df = view.rows.filter(is_consistent).distinct()
    totals = valid_df.groupBy(view.place.alias("place")).agg(
        *(exact_sum(name).alias(name) for name in CASCADE_MEASURES)
    )
    shares = (
        safe_divide(stage, prev_stage).alias(name)
        for name, prev_stage, stage in zip(
            SHARE_COLUMNS, CASCADE_MEASURES, CASCADE_MEASURES[1:]
        )
    )
    return (
        totals.filter("n_positive > 0")
        .join(build_place_lookup(org_units), "place")
        .select("org_unit", *shares)
    )


def with_peer_groups(
    profiles: DataFrame, n_groups: int = 4, seed: int = 0
) -> DataFrame:
    """Add a ``peer_group`` column by running k-means on the shares.

    Random restarts run on a fixed-size grid summary to avoid poor local optima. The best centroids are
    then refined over all wards, with one aggregation per iteration, until almost no assignments change.
    """
    max_range = greatest(*(F.max(share) - F.min(share) for share in SHARE_COLUMNS))
    profiles, n_wards, _, stats = checkpoint_with_stats(profiles, widest=max_range)
    if not stats["widest"]:
        return profiles.withColumn("peer_group", lit(0))

    summary_aggs = [count("*"), *(avg(share) for share in SHARE_COLUMNS)]
    cell_size = stats["widest"] / _GRID_STEPS
    cell = array(*(floor(col(share) / cell_size) for share in SHARE_COLUMNS)).alias(
        "cell"
    )
    grid = np.array(
        [row[1:] for row in sorted(profiles.groupBy(cell).agg(*summary_aggs).collect())]
    )
    centroids = _fit_weighted_kmeans(
        grid[:, 1:], grid[:, 0], n_groups, np.random.default_rng(seed)
    )
    prev_cluster = lit(-1)
    while True:
        cluster = _nearest_centroid(centroids)
        cluster_stats = (
            profiles.groupBy(cluster.alias("peer_group"))
            .agg(count_if(cluster != prev_cluster), *summary_aggs)
            .collect()
        )
        if sum(row[1] for row in cluster_stats) <= _CONVERGENCE_TOLERANCE * n_wards:
            return profiles.withColumn("peer_group", cluster)
        prev_cluster = cluster
        for row in cluster_stats:
            centroids[row.peer_group] = row[3:]


def _nearest_centroid(centroids: np.ndarray) -> Column:
    distances_sql = ", ".join(
        " + ".join(
            f"pow({share} - {value}D, 2)"
            for share, value in zip(SHARE_COLUMNS, centroid)
        )
        for centroid in centroids.tolist()
    )
    return expr(
        f"int(array_position(array({distances_sql}), array_min(array({distances_sql}))) - 1)"
    )


def _fit_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, n_groups: int, rng: np.random.Generator
) -> np.ndarray:
    """Run weighted k-means several times with k-means++ initialisation and return the lowest-cost centroids."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)

    def fit_once() -> np.ndarray:
        seed_indices, sampling_weights = [], weights
        while len(seed_indices) < n_groups and sampling_weights.any():
            seed_indices.append(
                rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
            )
            sampling_weights = weights * squared_distances(points[seed_indices]).min(
                axis=1
            )
        centroids, cost = points[seed_indices], np.inf
        while (new_cost := weights @ squared_distances(centroids).min(axis=1)) < cost:
            labels = squared_distances(centroids).argmin(axis=1)
            cost = new_cost
            for cluster in np.unique(labels):
                centroids[cluster] = np.average(
                    points[labels == cluster],
                    axis=0,
                    weights=weights[labels == cluster],
                )
        return centroids

    return min(
        (fit_once() for _ in range(_NUM_RESTARTS)),
        key=lambda centroids: weights @ squared_distances(centroids).min(axis=1),
    )

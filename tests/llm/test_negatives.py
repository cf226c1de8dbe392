"""Tests for hard negative mining: score bound correctness, pruning efficiency and agreement with brute force."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import col

from tallybridge.llm import negatives
from tallybridge.llm.angles import VectorBlock, compute_angles, fit_reference_directions
from tallybridge.llm.negatives import IndexConfig, mine_hard_negatives
from tests.compare import assert_same_rows
from tests.llm import brute_force

SCHEMA = "vec_id long, embedding array<double>, label int"
SMALL_BLOCK_LAYOUT = IndexConfig(n_directions=6, sample_rows=100, block_bytes=5_000)
COMPONENT_STRATEGY = st.integers(-3, 3) | st.integers(-(10**8), 10**8)


def make_block(vectors, directions):
    return VectorBlock(
        vectors,
        np.linalg.norm(vectors.astype(float), axis=1),
        compute_angles(directions, vectors).T,
    )


def make_clustered_vectors(rng, n_rows, n_dimensions, n_clusters):
    centroids = rng.standard_normal((n_clusters, n_dimensions))
    return centroids[rng.integers(n_clusters, size=n_rows)] + 0.1 * rng.standard_normal(
        (n_rows, n_dimensions)
    )


@settings(deadline=None, max_examples=200)
@given(
    arrays(
        np.int64, st.tuples(st.just(8), st.integers(1, 5)), elements=COMPONENT_STRATEGY
    ),
    st.integers(1, 8),
)
def test_bounds_contain_exact_score_even_along_reference_direction(
    vectors, n_directions
):
    vectors = np.vstack([vectors, -vectors, 7 * vectors + 1])
    block = make_block(vectors, fit_reference_directions(vectors, n_directions))
    for vector, norm, angles in zip(vectors, block.norms, block.angles.T):
        for lower, upper, score in zip(
            *block.score_bounds(norm, angles), (vectors @ vector).tolist()
        ):
            assert int(lower) <= score <= int(upper)


def test_search_prunes_most_vectors_from_other_clusters():
    vectors = np.floor(
        256 * make_clustered_vectors(np.random.default_rng(0), 4_000, 64, 12)
    ).astype(np.int64)
    block = make_block(vectors, fit_reference_directions(vectors[:500], 12))
    scores = vectors @ vectors[0]
    low = int(0.8 * scores[0])
    high = int(scores[0]) - 1
    eligible = np.ones(4_000, bool)
    ((indices, _),) = block.search(
        vectors[0], block.norms[0], block.angles[:, 0], eligible, [(low, high)], 5
    )
    assert (
        indices.tolist()
        == [i for i in np.argsort(-scores, kind="stable") if low <= scores[i] <= high][
            :5
        ]
    )
    assert block.n_scored < 500


def test_block_pruning_preserves_results(spark, monkeypatch):
    rng = np.random.default_rng(1)
    recorded_visits = []
    original_visits = negatives._BlockIndex._visits
    rows = [
        (n, vector, n % 4)
        for n, vector in enumerate(make_clustered_vectors(rng, 600, 8, 6).tolist())
    ]
    monkeypatch.setattr(
        negatives._BlockIndex,
        "_visits",
        lambda *args: recorded_visits.append(original_visits(*args))
        or recorded_visits[-1],
    )
    result = mine_hard_negatives(
        spark.createDataFrame(rows, SCHEMA),
        col("vec_id") % 3 == 0,
        layout=SMALL_BLOCK_LAYOUT,
    )
    assert_same_rows(
        result, brute_force.hard_negatives(rows, lambda vec_id: vec_id % 3 == 0)
    )
    assert recorded_visits[1].n_rows < 0.7 * recorded_visits[0].n_rows


def test_handles_ties_duplicates_and_malformed_rows(strained):
    rng = np.random.default_rng(2)
    vectors = (
        rng.integers(-2, 3, (200, 4)).astype(float).tolist()
        + [[1.0, 1.0, 0.0, 2.0]] * 100
    )
    vectors += [
        None,
        [],
        [0.0] * 4,
        [1.0],
        [1.0] * 6,
        [None, 1.0],
        [float("nan")],
        [float("inf")],
        [1e30],
    ] * 2
    vectors += [
        [2.1e9, 0.0, 0.0, 0.0],
        [2e9, 1.0, 0.0, 0.0],
        [2e9, 0.0, 0.0, 0.0],
        [-2e9, 0.0, 0.0, 0.0],
    ] * 3
    rows = [(n - 5, vector, int(rng.integers(3))) for n, vector in enumerate(vectors)]
    rows += [rows[5], (0, [2.0] * 4, 9), (None, [1.0] * 4, 1), (400, [1.0] * 4, None)]
    rows += [(402, [-1.0], 7), (403, [1.0], 7)]
    conflicting_columns = (
        f"'mine' AS {name}"
        for name in ("score", "rank", "block", "norm", "row", "vector")
    )
    df = strained.createDataFrame(rows, SCHEMA).selectExpr("*", *conflicting_columns)
    options = {
        "n_positives": 3,
        "n_negatives": 4,
        "percent_range": (50, 95),
        "scale": 1,
    }
    result = mine_hard_negatives(
        df, col("vec_id") % 2 == 0, layout=SMALL_BLOCK_LAYOUT, **options
    )
    assert_same_rows(
        result,
        brute_force.hard_negatives(rows, lambda vec_id: vec_id % 2 == 0, **options),
    )


@pytest.mark.parametrize(
    "least, most, stored", [(-128, 127, "tinyint"), (-129, 128, "smallint")]
)
def test_narrow_integer_types_preserve_exact_scores(
    spark, monkeypatch, least, most, stored
):
    vectors = (
        np.random.default_rng(3)
        .choice([least, most, most, most], (60, 40))
        .astype(float)
    )
    rows = [(n, vector, n % 3) for n, vector in enumerate(vectors.tolist())]
    recorded_dtypes = set()
    original_visits = negatives._BlockIndex._visits

    def record_dtype(index, *args):
        recorded_dtypes.add(dict(index.rows.dtypes)["vector"])
        return original_visits(index, *args)

    monkeypatch.setattr(negatives._BlockIndex, "_visits", record_dtype)
    result = mine_hard_negatives(
        spark.createDataFrame(rows, SCHEMA), col("vec_id") % 5 == 0, scale=1
    )
    assert_same_rows(
        result,
        brute_force.hard_negatives(rows, lambda vec_id: vec_id % 5 == 0, scale=1),
    )
    assert recorded_dtypes == {f"array<{stored}>"}


@pytest.mark.parametrize("rows", [[], [(1, [1.0], 0), (2, [1.0], 0), (3, [1.0], 1)]])
def test_empty_input_or_no_anchors_returns_no_rows(spark, rows):
    assert (
        mine_hard_negatives(
            spark.createDataFrame(rows, SCHEMA), col("vec_id") > 5
        ).collect()
        == []
    )

"""Tests for near-duplicate vector detection against exact pairwise cosine similarity."""

import logging

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallybridge.llm import queries
from tallybridge.llm.embeddings import (
    SearchConfig,
    IndexShard,
    find_near_duplicate_vectors,
)
from tests.compare import assert_same_rows
from tests.llm import brute_force

SCHEMA = "vec_id long, embedding array<double>, label int"
RESULT_COLUMNS = ["vec_id", "n_links", "component_id", "kept"]


def make_clustered_vectors(n, seed):
    """Generate random vectors, with a third in one tight cluster and some pairs near the similarity threshold."""
    rng = np.random.default_rng(seed)
    vectors = rng.standard_normal((n, 24))
    vectors[: n // 3] = vectors[0] + 0.1 * rng.standard_normal((n // 3, 24))
    vectors[-n // 5 :] = vectors[n // 2 : n // 2 + n // 5] + 0.35 * rng.standard_normal(
        (n // 5, 24)
    )
    vectors[n // 3 : n // 3 + 20] = vectors[-1]
    return rng.permutation(vectors)


def compute_adjacency_matrix(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.triu(unit_vectors @ unit_vectors.T >= 0.93, 1)


@pytest.mark.parametrize("session, shard_size", [("spark", 10_000), ("strained", 200)])
def test_links_have_high_recall_and_no_false_positives(request, session, shard_size):
    vectors = make_clustered_vectors(1_500, seed=0)
    labels = np.arange(1_500) % 2
    rows = [
        (vec_id, vector.tolist(), int(labels[vec_id]))
        for vec_id, vector in enumerate(vectors)
    ]
    df = request.getfixturevalue(session).createDataFrame(rows, SCHEMA)
    result = (
        find_near_duplicate_vectors(df, search=SearchConfig(shard_size))
        .select(RESULT_COLUMNS)
        .collect()
    )
    ground_truth = brute_force.connected_components(
        range(1_500),
        np.argwhere(
            compute_adjacency_matrix(vectors) & (labels == labels[:, None])
        ).tolist(),
    )

    assert all(row.n_links <= ground_truth[row.vec_id][1] for row in result)
    assert all(
        ground_truth[row.component_id][0] == ground_truth[row.vec_id][0]
        for row in result
    )
    assert all(row.kept == (row.vec_id == row.component_id) for row in result)
    assert sum(
        (row.component_id, row.n_links) == ground_truth[row.vec_id] for row in result
    ) >= 0.99 * len(rows)


def test_low_recall_increases_beam_width():
    vectors = make_clustered_vectors(3_000, seed=1)
    config = SearchConfig(n_neighbours=4, beam=2)
    shard = IndexShard.build(
        np.arange(3_000), np.ones(3_000, int), vectors, 0.93, config
    )
    beam_width, recall = shard.audit(vectors, config)
    assert 2 < beam_width < 3_000 and recall >= config.min_recall
    adjacency = compute_adjacency_matrix(vectors)
    assert (
        np.mean(
            shard.tally(shard, beam_width).n_links
            == (adjacency | adjacency.T).sum(axis=1)
        )
        >= 0.97
    )


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(2 * invalid_vectors)]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0, 0.0], 0)]
    rows += [(23, [1.0, 1.0], 1), (None, [1.0, 1.0], 0)]
    duplicate_rows = [
        (30, [1e300, 1e300], 0),
        (31, [1e-300, 1e-300], 0),
        (32, [1.0, 1.0], 0),
        (32, [1.0, 1.0], 0),
    ]
    df = spark.createDataFrame(rows + duplicate_rows, SCHEMA).selectExpr(
        "*", "1 AS kept", "2 AS node"
    )
    result = find_near_duplicate_vectors(df)
    expected = [(row[0], 0, row[0], True) for row in rows] + [
        (row[0], 3, 30, row[0] == 30) for row in duplicate_rows
    ]
    assert_same_rows(result.select(RESULT_COLUMNS), expected)


def write(output_dir, vectors, labels):
    columns = {
        "vec_id": range(len(vectors)),
        "embedding": list(vectors.astype(np.float32)),
        "label": labels,
    }
    pq.write_table(pa.table(columns), output_dir / "embeddings.parquet")
    return vectors.astype(np.float32).astype(float)


def test_report_matches_brute_force(spark, tmp_path):
    labels = np.arange(600) % 3
    vectors = write(tmp_path, make_clustered_vectors(600, seed=2), labels)
    ground_truth = brute_force.connected_components(
        range(600),
        np.argwhere(
            compute_adjacency_matrix(vectors) & (labels == labels[:, None])
        ).tolist(),
    )
    expected = [
        (vec_id, n_links, component_id, vec_id == component_id)
        for vec_id, (component_id, n_links) in ground_truth.items()
    ]
    assert_same_rows(queries.near_duplicate_embeddings(spark, str(tmp_path)), expected)


def test_high_dimensional_vectors_are_sharded_by_bytes_and_matched_across_shards(
    spark, tmp_path, caplog
):
    rng = np.random.default_rng(3)
    originals = rng.standard_normal((300, 1_536))
    write(
        tmp_path,
        np.vstack([originals, originals + 0.3 * rng.standard_normal(originals.shape)]),
        [0] * 600,
    )
    with caplog.at_level(logging.INFO, "tallybridge"):
        result = find_near_duplicate_vectors(
            spark.read.parquet(str(tmp_path)), search=SearchConfig(shard_bytes=2 << 20)
        )
    assert "10 visits to shards had a mean recall of" in caplog.text
    assert (
        result.filter("n_links = 1 AND component_id = vec_id % 300").count()
        >= 0.97 * 600
    )


@pytest.mark.parametrize("threshold, n_links", [(0.96, 1), (np.nextafter(0.96, 1), 0)])
def test_cosine_similarity_threshold_is_inclusive(spark, threshold, n_links):
    df = spark.createDataFrame([(1, [3.0, 4.0], 0), (2, [4.0, 3.0], 0)], SCHEMA)
    assert_same_rows(
        find_near_duplicate_vectors(df, threshold).select("n_links"), [(n_links,)] * 2
    )

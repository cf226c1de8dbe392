"""Find near-duplicate embeddings using sharded HNSW indexes with recall checks.

Distinct vectors are hash-partitioned into shards of bounded size, and each shard is indexed once.
Every shard is then queried with its own vectors and those of all lower-numbered shards, so each pair
of shards is searched exactly once. A task increases its beam width until it meets the recall target
against brute-force search, and verifies candidates in double precision.
"""

from __future__ import annotations

import logging
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    count,
    exists,
    first,
    forall,
    greatest,
    lit,
    md5,
    size,
    unhex,
    when,
)

from tallybridge.llm import frames
from tallybridge.llm.hnsw import NO_NODE, HnswGraph
from tallybridge.llm.links import (
    LINK_SUMMARY_SCHEMA,
    LinkAccumulator,
    assign_components,
    union_components,
)
from tallybridge.llm.texts import mix64
from tallybridge.operators.scaling import checkpoint_with_stats

log = logging.getLogger(__name__)

_QUERY_BATCH_SIZE = 512
_MAX_ELEMENTS_PER_BATCH = 1 << 20
_AUDIT_SAMPLE_SIZE = 128
_ROUNDING_TOLERANCE = 1e-4


@dataclass(frozen=True)
class SearchConfig:
    """Index and search settings. Larger shards need fewer searches per vector but more memory per task.

    A shard holds up to about ``shard_size`` vectors, or fewer if they would exceed ``shard_bytes`` as doubles.
    """

    shard_size: int = 16_384
    n_neighbours: int = 16
    beam: int = 32
    min_recall: float = 0.98
    shard_bytes: int = 32 << 20


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    within: str | None = "label",
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Link rows, identified by ``vec_id``, whose ``embedding`` cosine similarity is at least ``threshold``.

    Only rows with the same value in the ``within`` column are compared, or all rows if it is None.
    No link falls below the threshold, and sampled recall is at least ``search.min_recall``. Adds
    ``n_links`` (the number of other rows linked directly), ``component_id`` (the minimum id in the
    connected component), and ``kept`` (true if ``component_id`` is the row's own id).

    A row has no links if its id or ``within`` value is null, or if its vector is null, empty, zero,
    or has a null or non-finite element. Vectors of different dimensions never link. Identical vectors
    always do, including duplicate rows, and different vectors with the same id share their links.
    Empty input returns no rows.
    """
    if (
        not 0 < threshold <= 1
        or search.n_neighbours < 2
        or min(search.beam, search.shard_size) < 1
    ):
        raise ValueError(
            "threshold must be above 0 and at most 1, and the search needs shards, a beam and neighbours"
        )
    node_id = F.col("vec_id").cast("long")
    vector = F.col("embedding").cast("array<double>")
    blocking_key = concat(
        size(vector).cast("string"),
        lit(":"),
        F.col(within).cast("string") if within else lit(""),
    )
    digest = when(
        node_id.isNotNull() & _is_valid_vector(vector),
        unhex(md5(concat(blocking_key, vector.cast("string")))),
    )

    keyed_vectors = vectors.select(
        node_id.alias("node"),
        vector.alias("vector"),
        blocking_key.alias("scope"),
        digest.alias("digest"),
    )
    distinct_vectors = (
        keyed_vectors.groupBy("digest", "scope")
        .agg(
            F.min("node").alias("node"),
            count("*").alias("copies"),
            first("vector").alias("vector"),
        )
        .filter("digest IS NOT NULL")
    )
    distinct_vectors = frames.checkpoint_to_parquet(
        distinct_vectors, "distinct-vectors"
    )
    nodes = distinct_vectors.selectExpr("node", "digest", "copies - 1 AS n_inner")
    components = assign_components(
        nodes, _compute_link_summaries(distinct_vectors, threshold, search)
    )

    def build_result_columns(result: Column) -> dict[str, Column]:
        component_id = coalesce(result.component_id, node_id)
        n_links = coalesce(result.n_links, lit(0))
        return {
            "n_links": n_links,
            "component_id": component_id,
            "kept": component_id.eqNullSafe(node_id),
        }

    return frames.join_results(
        vectors, components, build_result_columns, {"digest": digest}
    )


def _is_valid_vector(vector: Column) -> Column:
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
    )
    return is_finite & exists(vector, lambda value: value != 0)


def _compute_link_summaries(
    distinct_vectors: DataFrame, threshold: float, search: SearchConfig
) -> DataFrame:
    """Build the shard indexes, then search each (index shard, query shard) pair and summarize its links."""
    spark = distinct_vectors.sparkSession
    weight_bytes = greatest(
        8 * size("vector"), lit(search.shard_bytes // search.shard_size)
    )
    salted_vectors = frames.salt_by_weight(
        distinct_vectors, ["scope"], weight_bytes, search.shard_bytes, ["digest"]
    )
    n_tasks = frames.compute_bucket_count(
        spark,
        distinct_vectors.agg(F.sum(weight_bytes)).first()[0] or 0,
        search.shard_bytes,
    )
    shards = (
        salted_vectors.repartition(n_tasks, "scope", "piece")
        .groupBy("scope", "piece")
        .applyInArrow(
            lambda table: _build_shard(table, threshold, search),
            "scope string, piece long, shard binary",
        )
    )
    shards = checkpoint_with_stats(shards, n_visits=F.sum(F.col("piece") + 1))
    pair_keys = shards.rows.selectExpr(
        "scope", "piece AS host", "explode(sequence(0, piece)) AS guest"
    )
    n_tasks = max(
        n_tasks, n_tasks * (shards.totals["n_visits"] or 0) // max(shards.n_rows, 1)
    )

    def join_shards(side: str) -> DataFrame:
        aliased_shards = shards.rows.selectExpr(
            "scope", f"piece AS {side}", f"shard AS {side}_shard"
        )
        return pair_keys.join(
            aliased_shards.hint("merge"), ["scope", side]
        ).repartition(n_tasks, *pair_keys.columns)

    n_audits = spark.sparkContext.accumulator(0)
    total_recall = spark.sparkContext.accumulator(0.0)

    def search_shard_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Search each shard pair. The merge join sorts pairs by ``host``, so a task loads each index shard once."""
        loaded_blob = None
        for batch in batches:
            for index_blob, query_blob in zip(
                batch["host_shard"], batch["guest_shard"]
            ):
                if index_blob != loaded_blob:
                    loaded_blob = index_blob
                    index_shard = IndexShard.load(index_blob.as_buffer())
                query_shard = (
                    index_shard
                    if index_blob == query_blob
                    else IndexShard.load(query_blob.as_buffer())
                )
                beam_width, recall = index_shard.audit(query_shard.vectors, search)
                n_audits.add(1)
                total_recall.add(recall)
                yield pa.record_batch(
                    index_shard.tally(query_shard, beam_width).columns()
                )

    shard_pairs = join_shards("host").join(
        join_shards("guest").hint("merge"), pair_keys.columns
    )
    link_summaries = frames.checkpoint_to_parquet(
        shard_pairs.mapInArrow(search_shard_pairs, LINK_SUMMARY_SCHEMA), "tallies"
    )
    if n_audits.value:
        log.info(
            "%d visits to shards had a mean recall of %.4f",
            n_audits.value,
            total_recall.value / n_audits.value,
        )
    return link_summaries


def _build_shard(table: pa.Table, threshold: float, search: SearchConfig) -> pa.Table:
    table = table.append_column("draw", pa.array(mix64(table["node"].to_numpy())))
    table = table.sort_by([("draw", "ascending"), ("digest", "ascending")])
    vectors = (
        table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
    shard = IndexShard.build(
        table["node"].to_numpy(), table["copies"].to_numpy(), vectors, threshold, search
    )
    return table.select(["scope", "piece"])[:1].append_column(
        "shard", pa.array([shard.dump()])
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), np.finfo(float).tiny
    )


@dataclass
class IndexShard:
    """A shard of vectors with its HNSW graph and local connected components.

    ``patches`` labels the components formed by bottom-layer edges that meet the threshold. A large
    cluster of near-duplicates does not fit in the beam, so a query that matches one member of a
    component is verified against all of them.
    """

    nodes: np.ndarray
    copies: np.ndarray
    vectors: np.ndarray
    threshold: float
    patches: np.ndarray
    graph: HnswGraph

    @classmethod
    def build(
        cls,
        nodes: np.ndarray,
        copies: np.ndarray,
        vectors: np.ndarray,
        threshold: float,
        search: SearchConfig,
    ) -> IndexShard:
        # Scaling by a power of two is exact, and prevents overflow or underflow when squaring extreme values.
        vectors = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        graph = HnswGraph.build(
            _l2_normalize(vectors), search.n_neighbours, search.beam
        )
        components = np.arange(len(nodes))
        for neighbours in graph.layers[-1].T:
            is_link = (neighbours != NO_NODE) & (
                (graph.vectors * graph.vectors[neighbours]).sum(axis=1) >= threshold
            )
            components = union_components(
                components, np.flatnonzero(is_link), neighbours[is_link]
            )
        return cls(nodes, copies, vectors, threshold, components, graph)

    def dump(self) -> bytes:
        """Serialize the shard, storing vectors as float32 when that is lossless."""
        float32_vectors = self.vectors.astype(np.float32)
        vectors = (
            float32_vectors
            if np.array_equal(float32_vectors, self.vectors)
            else self.vectors
        )
        return pickle.dumps(
            (
                self.nodes,
                self.copies,
                vectors,
                self.threshold,
                self.patches,
                self.graph.layers,
            )
        )

    @classmethod
    def load(cls, blob: bytes) -> IndexShard:
        nodes, copies, vectors, threshold, components, layers = pickle.loads(blob)
        vectors = vectors.astype(float, copy=False)
        return cls(
            nodes,
            copies,
            vectors,
            threshold,
            components,
            HnswGraph(_l2_normalize(vectors).astype(np.float32), layers),
        )

    def tally(self, query_shard: IndexShard, beam_width: int) -> LinkAccumulator:
        """Accumulate the links between this shard and ``query_shard``, which may be the same shard."""
        shards = [self] if query_shard is self else [self, query_shard]
        accumulator = LinkAccumulator(
            np.concatenate([shard.nodes for shard in shards]),
            np.concatenate([shard.copies for shard in shards]),
        )
        for query_idx, member_idx in self.links(
            query_shard.vectors, beam_width, query_shard is self
        ):
            if query_shard is self:
                accumulator.add(
                    query_idx[query_idx < member_idx],
                    member_idx[query_idx < member_idx],
                )
            else:
                accumulator.add(query_idx + len(self.nodes), member_idx)
        return accumulator

    def audit(self, queries: np.ndarray, search: SearchConfig) -> tuple[int, float]:
        """Double the beam width until sampled recall against brute force meets the target, and return both.

        Few real queries have any links, so the sample also includes synthetic queries: shard vectors
        rotated to just above the threshold. A beam as wide as the shard makes the search exhaustive.
        """
        rng = np.random.default_rng(len(self.nodes))
        members = _l2_normalize(rng.choice(self.vectors, _AUDIT_SAMPLE_SIZE))
        orthogonal = rng.standard_normal(members.shape)
        orthogonal = _l2_normalize(
            orthogonal - members * (orthogonal * members).sum(axis=1, keepdims=True)
        )
        target_cosine = min(self.threshold + _ROUNDING_TOLERANCE, 1.0)
        sample = np.vstack(
            [
                rng.choice(queries, _AUDIT_SAMPLE_SIZE),
                target_cosine * members + np.sqrt(1 - target_cosine**2) * orthogonal,
            ]
        )

        cosines = _l2_normalize(sample) @ _l2_normalize(self.vectors).T
        is_expected = cosines >= self.threshold
        # Exclude self-matches of real queries, which would inflate recall.
        is_expected[:_AUDIT_SAMPLE_SIZE] &= cosines[:_AUDIT_SAMPLE_SIZE] < 1 - 1e-12
        n_expected = is_expected.sum(axis=1)
        beam_width = search.beam
        while beam_width < len(self.nodes) and n_expected.any():
            n_found = np.zeros(len(sample))
            for query_idx, member_idx in self.links(sample, beam_width):
                n_found += np.bincount(
                    query_idx, is_expected[query_idx, member_idx], len(sample)
                )
            macro_recall = np.mean(n_found[n_expected > 0] / n_expected[n_expected > 0])
            if (
                recall := min(macro_recall, n_found.sum() / n_expected.sum())
            ) >= search.min_recall:
                return beam_width, float(recall)
            beam_width *= 2
        return beam_width, 1.0

    def links(
        self, queries: np.ndarray, beam_width: int, is_self_join: bool = False
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield verified matches as (query indices, shard member indices), in batches of bounded size."""
        n_nodes = len(self.nodes)
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = np.arange(start, min(start + _QUERY_BATCH_SIZE, len(queries)))
            component_mask = np.full((len(batch), n_nodes), beam_width >= n_nodes)
            if beam_width < n_nodes:
                nodes, cosines = self.graph.search(
                    _l2_normalize(queries[batch]), beam_width
                )
                row, col = np.nonzero(cosines >= self.threshold - _ROUNDING_TOLERANCE)
                component_mask[row, self.patches[nodes[row, col]]] = True
            if is_self_join:
                component_mask[batch - start, self.patches[batch]] = True
            batch = batch[component_mask.any(axis=1)]
            component_mask = component_mask[component_mask.any(axis=1)]
            candidates = np.flatnonzero(component_mask.any(axis=0)[self.patches])
            for chunk in np.array_split(
                candidates, len(batch) * len(candidates) // _MAX_ELEMENTS_PER_BATCH + 1
            ):
                x, y = queries[batch], self.vectors[chunk]
                cosines = (
                    x
                    @ y.T
                    / np.sqrt(np.outer((x * x).sum(axis=1), (y * y).sum(axis=1)))
                )
                query_idx, member_idx = np.nonzero(
                    component_mask[:, self.patches[chunk]] & (cosines >= self.threshold)
                )
                yield batch[query_idx], chunk[member_idx]

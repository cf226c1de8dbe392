"""Hard negative mining for contrastive training: find rows of other labels that score almost as high as a positive.

The search is exact and uses integer scores. Each vector is stored once with its norm and its angles to a few
reference directions, in size-bounded *blocks* of vectors with similar directions. Anchors are grouped into blocks
the same way. A query block (``guest``) is paired with an index block (``host``) only if their angle and norm ranges
allow a score in the requested range. The same bounds then prune individual pairs; see :mod:`tallybridge.llm.angles`.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    cos,
    count,
    desc,
    expr,
    floor,
    greatest,
    least,
    lit,
    pi,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    xxhash64,
    zip_with,
)

from tallybridge.llm import frames
from tallybridge.llm.angles import (
    ANGLE_TOLERANCE,
    SCORE_TOLERANCE,
    VectorBlock,
    compute_angles,
    fit_reference_directions,
)
from tallybridge.llm.texts import to_list_array, ragged_indices
from tallybridge.operators.scaling import (
    SkewedKeys,
    Checkpointed,
    lookup_join,
    with_distributed_rank,
    checkpoint_with_stats,
)

_MAX_SCORE = 2**63 - 1
_ROW_OVERHEAD_BYTES = 128
# Below this many rows, the per-anchor overhead of searching a block outweighs the gain from an extra task.
_MIN_ROWS_PER_TASK = 512
_INT_TYPE_BY_WIDTH = {1: "tinyint", 2: "smallint", 4: "int", 8: "bigint"}
_HIT_SCHEMA = pa.schema(
    [
        (name, pa.int64())
        for name in ("anchor_id", "positive_id", "positive_score", "vec_id", "score")
    ]
)


@dataclass(frozen=True)
class IndexConfig:
    """Index tuning parameters. None of them affects the results.

    The reference directions are fitted on a hash-based sample of ``sample_rows`` rows; all rows are indexed.
    """

    n_directions: int = 12
    sample_rows: int = 2_000
    block_bytes: int = 2 << 20


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 5,
    percent_range: tuple[int, int] = (80, 100),
    scale: float = 256,
    layout: IndexConfig = IndexConfig(),
) -> DataFrame:
    """Mine training triplets from rows with ``vec_id``, ``embedding`` and ``label`` columns.

    Each component ``x`` is quantized to ``floor(scale * x)``, and a row's score is its inner product with the
    anchor. Rows are ranked by descending score, with ties broken by the smaller id. An anchor's positives are the
    top ``n_positives`` other rows with its label. Each positive gets the top ``n_negatives`` rows of other
    labels that score between ``percent_range[0]`` and ``percent_range[1]`` percent of its own score, so a
    positive with a negative score gets none. Returns ``anchor_id``, ``positive_id``, a 1-based ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``.

    A row is dropped if its id, label or vector is null, a component is null or not finite, or its inner product
    with itself would overflow 63 bits. Shorter vectors, including empty ones, are zero-padded.
    Rows are deduplicated by id, keeping the greatest by label and vector. Other columns are read only by
    ``is_anchor``. The output is empty if there are no rows or no anchors.
    """
    if min(
        n_positives, n_negatives, layout.n_directions, layout.sample_rows
    ) < 1 or not 0 < scale < float("inf"):
        raise ValueError(
            "n_positives, n_negatives, n_directions, sample_rows and scale must be positive"
        )
    index = _BlockIndex(_quantize_vectors(vectors, is_anchor, scale), layout)
    anchors = index.in_blocks(index.rows.filter("is_anchor"))

    unbounded_window = _build_score_window(
        lit(0), lit(0), lit(-_MAX_SCORE), lit(_MAX_SCORE)
    )
    positives = index.search(
        anchors.withColumn("windows", array(unbounded_window)),
        n_positives,
        same_label=True,
    )

    low, high = (
        col("score").cast("decimal(19, 0)") * percent / 100 for percent in percent_range
    )
    low = greatest(ceil(low), lit(-_MAX_SCORE))
    high = least(floor(high), lit(_MAX_SCORE))
    windows = collect_list(
        _build_score_window(col("vec_id"), col("score"), low, high)
    ).alias("windows")
    anchor_windows = (
        positives.filter(low <= high)
        .groupBy("anchor_id")
        .agg(windows)
        .withColumnRenamed("anchor_id", "vec_id")
    )
    queries = frames.checkpoint_to_parquet(
        anchors.join(anchor_windows, "vec_id"), "score-windows"
    )
    return index.search(queries, n_negatives, same_label=False).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _build_score_window(
    positive_id: Column, positive_score: Column, low: Column, high: Column
) -> Column:
    fields = {
        "positive_id": positive_id,
        "positive_score": positive_score,
        "low": low,
        "high": high,
    }
    return struct(*(field.cast("long").alias(name) for name, field in fields.items()))


def _quantize_vectors(vectors: DataFrame, is_anchor: Column, scale: float) -> DataFrame:
    """Drop invalid rows, quantize each embedding to an integer ``vector`` and deduplicate by id."""
    scaled = transform(col("embedding").cast("array<double>"), lambda x: x * scale)
    # Null if any component is null, and greater than every finite number if any is NaN or infinite.
    squared_norm_bound = aggregate(
        scaled, lit(0.0), lambda acc, x: acc + F.pow(F.abs(x) + 1, 2)
    )
    valid_rows = vectors.filter(
        col("vec_id").isNotNull()
        & col("label").isNotNull()
        & (squared_norm_bound < 0.999 * _MAX_SCORE)
    )
    row = struct(
        col("label").cast("string").alias("label"),
        transform(scaled, lambda x: floor(x)).alias("vector"),
        coalesce(is_anchor, lit(False)).alias("is_anchor"),
    )
    keyed = valid_rows.select(
        col("vec_id").cast("long").alias("vec_id"), row.alias("row")
    )
    return (
        keyed.groupBy("vec_id").agg(F.max("row").alias("row")).select("vec_id", "row.*")
    )


class _BlockIndex:
    """An index of all rows with their ``norm``, ``angles`` and ``block``, plus the bounds of each block.

    Components use the narrowest integer type that fits them all. Halving the row size halves the number of blocks
    on both sides, which cuts the number of block pairs and their shuffle volume to a quarter.
    """

    def __init__(self, rows: DataFrame, layout: IndexConfig):
        rows = frames.checkpoint_to_parquet(rows, "integer-vectors")
        max_magnitude = F.max(greatest(array_max("vector"), -1 - array_min("vector")))
        stats = rows.agg(count("*"), F.max(size("vector")), max_magnitude).first()
        n_rows, self.n_dimensions, max_magnitude = (value or 1 for value in stats)
        n_bytes = next(
            n_bytes
            for n_bytes in _INT_TYPE_BY_WIDTH
            if max_magnitude.bit_length() < 8 * n_bytes
        )
        rows = rows.withColumn(
            "vector", col("vector").cast(f"array<{_INT_TYPE_BY_WIDTH[n_bytes]}>")
        )
        max_block_rows = max(
            layout.block_bytes // (n_bytes * self.n_dimensions + _ROW_OVERHEAD_BYTES), 1
        )
        rows_per_task = n_rows // frames.get_shuffle_partitions(rows.sparkSession) + 1
        self.block_rows = min(max_block_rows, max(rows_per_task, _MIN_ROWS_PER_TASK))
        sample_ids = (
            rows.select("vec_id").orderBy(xxhash64("vec_id")).limit(layout.sample_rows)
        )
        sample = rows.join(broadcast(sample_ids), "vec_id").toArrow().sort_by("vec_id")
        directions = fit_reference_directions(
            _to_matrix(sample["vector"], self.n_dimensions), layout.n_directions
        )
        angles_udf = arrow_udf(
            lambda column: _compute_norms_and_angles(directions, column),
            "norm double, angles array<float>",
        )
        rows_with_angles = frames.with_derived_columns(
            rows, angles_udf("vector"), frames.fields("norm", "angles")
        )
        self.rows = self.in_blocks(
            frames.checkpoint_to_parquet(rows_with_angles, "angles")
        )
        self.spans = _compute_block_bounds(
            self.rows, F.min("norm").alias("min_norm"), F.max("norm").alias("max_norm")
        )

    def in_blocks(self, rows: DataFrame) -> DataFrame:
        """Assign blocks by nearest direction and angle to it. Ties break on id, so identical vectors can span blocks."""
        min_angle = array_min("angles")
        keyed = rows.withColumns(
            {"cell": array_position("angles", min_angle), "angle": min_angle}
        )
        ranked = with_distributed_rank(
            keyed.drop("block"), [], ["cell", "angle", "vec_id"], "block"
        ).drop("cell", "angle")
        return frames.checkpoint_to_parquet(
            ranked.withColumn("block", expr(f"(block - 1) DIV {self.block_rows}")),
            "vector-blocks",
        )

    def search(self, queries: DataFrame, n_best: int, same_label: bool) -> DataFrame:
        """Return the top ``n_best`` rows, with ``score`` and ``rank``, for each score range in a query's ``windows``."""
        block_pairs = self._visits(queries, same_label)
        n_tasks = frames.compute_bucket_count(
            queries.sparkSession, block_pairs.n_rows, 32
        )

        def group_by_block_pair(rows: DataFrame, block_col: str):
            replicated = lookup_join(
                rows.withColumnRenamed("block", block_col),
                block_pairs,
                [block_col],
                crowd=SkewedKeys(),
            )
            return replicated.repartition(n_tasks, "guest", "host").groupBy(
                "guest", "host"
            )

        search_pair = partial(_search_block, self.n_dimensions, n_best, same_label)
        hits = group_by_block_pair(queries, "guest").cogroup(
            group_by_block_pair(self.rows, "host")
        )
        hits = hits.applyInArrow(
            lambda guests, hosts: search_pair(guests, hosts),
            " long, ".join(_HIT_SCHEMA.names) + " long",
        )
        rank_window = Window.partitionBy("anchor_id", "positive_id").orderBy(
            desc("score"), "vec_id"
        )
        return hits.withColumn("rank", row_number().over(rank_window)).filter(
            col("rank") <= n_best
        )

    def _visits(self, queries: DataFrame, same_label: bool) -> Checkpointed:
        """Return the pairs of query block (``guest``) and index block (``host``) that their bounds cannot prune.

        Scores are normalised by the query's norm here, so that one interval covers a whole query block.
        """
        low = coalesce(try_divide(array_min("windows.low"), "norm"), lit(float("-inf")))
        high = coalesce(
            try_divide(array_max("windows.high"), "norm"), lit(float("inf"))
        )
        query_bounds = _compute_block_bounds(
            queries, F.min(low).alias("low"), F.max(high).alias("high")
        )
        index_blocks = self.spans.rows.select(
            col("block").alias("host"), struct("*").alias("h")
        )
        index_blocks = index_blocks.withColumn(
            "guest", expr(f"explode(sequence(0L, {max(query_bounds.n_rows - 1, 0)}L))")
        )
        query_blocks = query_bounds.bounding(
            query_bounds.rows.select(
                col("block").alias("guest"), struct("*").alias("g")
            )
        )

        def max_over_directions(left: str, right: str, combine) -> Column:
            return array_max(zip_with(left, right, combine))

        angle_gaps = (
            max_over_directions(f"{a}.least", f"{b}.most", lambda x, y: x - y)
            for a, b in ("gh", "hg")
        )
        min_angle = greatest(*angle_gaps) - ANGLE_TOLERANCE
        max_angle = ANGLE_TOLERANCE - max_over_directions(
            "g.most", "h.most", lambda x, y: -x - y
        )
        max_cosine = cos(greatest(min_angle, lit(0))) + SCORE_TOLERANCE
        min_cosine = cos(least(max_angle, pi())) - SCORE_TOLERANCE
        norms = col("h.min_norm"), col("h.max_norm")
        overlaps = (
            greatest(*(max_cosine * norm for norm in norms)) >= col("g.low")
        ) & (least(*(min_cosine * norm for norm in norms)) <= col("g.high"))
        if same_label:
            overlaps &= expr("g.label_bits & h.label_bits != 0")
        return checkpoint_with_stats(
            lookup_join(index_blocks, query_blocks, ["guest"], crowd=SkewedKeys())
            .filter(overlaps)
            .select("guest", "host")
        )


def _compute_block_bounds(rows: DataFrame, *extra_aggs: Column) -> Checkpointed:
    """Compute each block's angle range per direction (``least``, ``most``), label hash bitmask and ``extra_aggs``."""
    angles = rows.select(
        "block", posexplode("angles").alias("direction", "angle")
    ).groupBy("block", "direction")
    ranges = angles.agg(
        F.min("angle").alias("least"), F.max("angle").alias("most")
    ).groupBy("block")
    ranges = ranges.agg(
        sort_array(collect_list(struct("direction", "least", "most"))).alias("ranges")
    )
    label_bits = expr("bit_or(shiftleft(1L, pmod(hash(label), 64))) AS label_bits")
    block_stats = rows.groupBy("block").agg(label_bits, *extra_aggs)
    return checkpoint_with_stats(
        block_stats.join(ranges.select("block", "ranges.least", "ranges.most"), "block")
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, n_columns: int) -> np.ndarray:
    values = pc.list_flatten(vectors).to_numpy()
    lengths = pc.list_value_length(vectors).to_numpy()
    if (lengths == n_columns).all():
        return values.reshape(len(lengths), n_columns)
    matrix = np.zeros((len(lengths), n_columns), values.dtype)
    matrix[ragged_indices(lengths)] = values
    return matrix


def _compute_norms_and_angles(directions: np.ndarray, column: pa.Array) -> pa.Array:
    vectors = _to_matrix(column, directions.shape[1])
    angles = to_list_array(
        compute_angles(directions, vectors).ravel(),
        np.arange(len(vectors) + 1) * len(directions),
    )
    return pa.StructArray.from_arrays(
        [np.linalg.norm(vectors.astype(float), axis=1), angles], ["norm", "angles"]
    )


def _search_block(
    n_dimensions: int, n_best: int, same_label: bool, guests: pa.Table, hosts: pa.Table
) -> pa.Table:
    """Return the top rows of an index block (``hosts``) for each score window in a query block (``guests``)."""
    hosts, n_directions = hosts.sort_by("vec_id"), len(hosts["angles"][0])
    angles = np.ascontiguousarray(_to_matrix(hosts["angles"], n_directions).T)
    block = VectorBlock(
        _to_matrix(hosts["vector"], n_dimensions).astype(np.int64),
        hosts["norm"].to_numpy(),
        angles,
    )
    labels = hosts["label"].combine_chunks().dictionary_encode()
    ids = hosts["vec_id"].to_numpy()
    label_codes = labels.indices.to_numpy()
    hits = []
    for anchor_id, anchor_label_code, vector, norm, anchor_angles, windows in zip(
        guests["vec_id"].to_pylist(),
        pc.index_in(guests["label"], labels.dictionary).fill_null(-1).to_pylist(),
        _to_matrix(guests["vector"], n_dimensions).astype(np.int64),
        guests["norm"].to_pylist(),
        _to_matrix(guests["angles"], n_directions),
        guests["windows"].to_pylist(),
    ):
        eligible = ((label_codes == anchor_label_code) == same_label) & (
            ids != anchor_id
        )
        matches = block.search(
            vector,
            norm,
            anchor_angles,
            eligible,
            [(w["low"], w["high"]) for w in windows],
            n_best,
        )
        for window, (indices, scores) in zip(windows, matches):
            key = anchor_id, window["positive_id"], window["positive_score"]
            hits += [
                (*key, *hit) for hit in zip(ids[indices].tolist(), scores.tolist())
            ]
    return pa.table(
        list(np.array(hits, np.int64).reshape(-1, len(_HIT_SCHEMA)).T),
        schema=_HIT_SCHEMA,
    )

"""Joins and rankings that scale to very large lookups and heavy skew, such as one key with a third of all rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import accumulate
from types import MappingProxyType
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    pmod,
    rand,
    rank,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BooleanType, NumericType

from tallybridge.functions.expressions import quoted, text_literal
from tallybridge.session import get_conf_bytes, checkpoint
from tallybridge.sources.metastore import bucket_by_keys

BROADCAST_LIMIT_SETTING = "spark.tallybridge.broadcastBytes"
SKEW_THRESHOLD_SETTING = "spark.tallybridge.crowdedRows"
VALUES_PER_TASK_SETTING = "spark.tallybridge.valuesPerTask"
DRIVER_MEMORY_SETTING = "spark.driver.memory"
DEFAULT_SKEW_THRESHOLD = 50_000
DEFAULT_VALUES_PER_TASK = 2_000_000
PARTITION_ID_COLUMN = "_task"

_MIN_VALUES_PER_TASK = 50_000
_MAX_SKEWED_KEYS = 20_000
_SAMPLES_PER_SKEWED_KEY = 100
# Splits are hash-partitioned, so the load is only balanced if there are many more splits than tasks.
_SPLITS_PER_TASK = 16
_BYTES_PER_FIELD = 16
_PAGE_BYTES = 1 << 20

Transform = Callable[[DataFrame], DataFrame]
# Value counts by the string form of a low-cardinality column, such as the period.
SizeEstimates = Mapping[str, int]


class Checkpointed(NamedTuple):
    """A checkpointed DataFrame and the statistics collected while writing it."""

    rows: DataFrame
    n_rows: int
    n_bytes: int
    totals: dict[str, Any]

    def bounding(self, derived_df: DataFrame) -> Checkpointed:
        """Reuse the size statistics as bounds for a DataFrame that only renames, regroups or aggregates the rows."""
        return Checkpointed(derived_df, self.n_rows, self.n_bytes, {})


class SkewedKeys(NamedTuple):
    """Hashes of the keys with too many rows for one task, grouped by the number of splits they need."""

    keys: Sequence[str] = ()
    hashes_by_pieces: Mapping[int, Sequence[int]] = MappingProxyType({})

    def __bool__(self) -> bool:
        return bool(self.hashes_by_pieces)

    @property
    def pieces(self) -> Column:
        """The number of splits for a row's key, or 1 if the key is not skewed."""
        key_hash = f"xxhash64({', '.join(self.keys)})"
        cases = (
            f"WHEN {key_hash} IN ({', '.join(f'{value}L' for value in hashes)}) THEN {n_splits}"
            for n_splits, hashes in self.hashes_by_pieces.items()
        )
        return expr(f"CASE {' '.join(cases)} ELSE 1 END" if self else "1")

    @property
    def holds_row(self) -> Column:
        return self.pieces > 1

    @property
    def is_complete(self) -> bool:
        """False if there are so many skewed keys that only the largest are listed."""
        return sum(map(len, self.hashes_by_pieces.values())) < _MAX_SKEWED_KEYS

    def split(
        self, rows: DataFrame, regular_fn: Transform, skewed_fn: Transform
    ) -> DataFrame:
        """Apply ``skewed_fn`` to rows with skewed keys and ``regular_fn`` to the rest."""
        if not self:
            return regular_fn(rows)
        if not self.is_complete:
            return skewed_fn(rows)
        return regular_fn(rows.filter(~self.holds_row)).unionByName(
            skewed_fn(rows.filter(self.holds_row))
        )


class HashedKeySet(NamedTuple):
    """A set of ``n_keys`` keys over ``columns``, stored as hashes in the ``key`` column of ``rows``.

    Hashes are small enough to broadcast millions of them. Keys whose hashes collide are always selected together.
    """

    columns: Sequence[str]
    rows: DataFrame
    n_keys: int

    @property
    def can_be_broadcast(self) -> bool:
        return self._hashes.n_bytes <= get_broadcast_limit(self.rows.sparkSession)

    def among(self, rows: DataFrame, n_values: int = 0) -> DataFrame:
        """Return the rows whose key is in the set (semi join)."""
        return self._join(rows, "left_semi", n_values) if self.n_keys else rows.limit(0)

    def without(self, rows: DataFrame, n_values: int = 0) -> DataFrame:
        """Return the rows whose key is not in the set (anti join)."""
        return self._join(rows, "left_anti", n_values) if self.n_keys else rows

    @property
    def _hashes(self) -> Checkpointed:
        return Checkpointed(
            self.rows.selectExpr("key AS _key"),
            self.n_keys,
            self.n_keys * _BYTES_PER_FIELD,
            {},
        )

    def _join(self, rows: DataFrame, how: str, n_values: int) -> DataFrame:
        keyed_df = rows.withColumn("_key", xxhash64(*self.columns))
        return lookup_join(
            keyed_df, self._hashes, ["_key"], how, n_values=n_values
        ).drop("_key")


def estimate_partition_count(spark: SparkSession, n_values: int) -> int | None:
    """Return the partition count needed to sort ``n_values`` in memory, or None if one partition is enough.

    The count is rounded up to a multiple of the number of cores.
    """
    n_partitions = math.ceil(
        n_values
        / int(spark.conf.get(VALUES_PER_TASK_SETTING, str(DEFAULT_VALUES_PER_TASK)))
    )
    n_cores = spark.sparkContext.defaultParallelism
    return math.ceil(n_partitions / n_cores) * n_cores if n_partitions > 1 else None


def gather(
    rows: DataFrame,
    keys: Sequence[str],
    n_values: int,
    in_order: bool = False,
    sizes: SizeEstimates | None = None,
) -> DataFrame:
    """Repartition the rows by key. ``in_order`` uses range partitioning, which costs a sampling pass.

    Adaptive query execution sizes partitions by their compressed input, which unpivoting and sorting expand many
    times over. The partition count is therefore based on ``n_values``, the number of values in the rows.

    Passing ``sizes`` for the first key skips the sampling pass, and DataFrames repartitioned with the same sizes are
    co-partitioned. The rows then get a partition ID column, which downstream operations must include in their keys:
    see :func:`get_partition_id_columns`.
    """
    if in_order and sizes:
        return _repartition_by_sizes(rows, keys, sizes)
    repartition = rows.repartitionByRange if in_order else rows.repartition
    n_partitions = estimate_partition_count(rows.sparkSession, n_values)
    return repartition(n_partitions, *keys) if n_partitions else repartition(*keys)


def _repartition_by_sizes(
    rows: DataFrame, keys: Sequence[str], sizes: SizeEstimates
) -> DataFrame:
    """Split the cumulative sizes into equal partitions, placing each row by key hash within its first key's range."""
    spark = rows.sparkSession
    total_size = sum(sizes.values())
    fallback_partitions = min(
        spark.sparkContext.defaultParallelism,
        math.ceil(total_size / _MIN_VALUES_PER_TASK),
    )
    n_partitions = estimate_partition_count(spark, total_size) or fallback_partitions
    key_values, key_sizes = zip(*sorted(sizes.items()))

    def build_lookup_expr(values: Iterable[int], default: int) -> str:
        entries = ", ".join(
            f"{text_literal(key)}, {value}L" for key, value in zip(key_values, values)
        )
        return f"coalesce(map({entries})[string({keys[0]})], {default}L)"

    start = build_lookup_expr(accumulate(key_sizes, initial=0), 0)
    length = build_lookup_expr(key_sizes, total_size)
    position = f"{start} + pmod(xxhash64({', '.join(keys)}), {length})"
    return rows.withColumn(
        PARTITION_ID_COLUMN,
        expr(f"int(({position}) * {n_partitions} DIV {total_size})"),
    ).repartitionById(n_partitions, PARTITION_ID_COLUMN)


def get_partition_id_columns(rows: DataFrame) -> list[str]:
    """Return the partition ID column, if present, to add to grouping or join keys to avoid another shuffle."""
    return [PARTITION_ID_COLUMN] if PARTITION_ID_COLUMN in rows.columns else []


def get_skew_threshold(spark: SparkSession) -> int:
    """Return the row count at which a key is split across tasks. The threshold never affects results."""
    return int(spark.conf.get(SKEW_THRESHOLD_SETTING, str(DEFAULT_SKEW_THRESHOLD)))


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup is broadcast.

    Spark's own threshold is low to guard against bad estimates, which would force a needless shuffle
    when the lookup size has been measured. The default is 256 MB, or less if the driver or executor
    heap is too small to build a table of that size several times over.
    """
    if spark.conf.get(BROADCAST_LIMIT_SETTING, None):
        return get_conf_bytes(spark, BROADCAST_LIMIT_SETTING)
    is_local = spark.sparkContext.master.partition("[")[0] == "local"
    memory_settings = (
        [DRIVER_MEMORY_SETTING]
        if is_local
        else [DRIVER_MEMORY_SETTING, "spark.executor.memory"]
    )
    return min(
        256 << 20,
        *(get_conf_bytes(spark, setting, "1g") // 32 for setting in memory_settings),
    )


def checkpoint_with_stats(rows: DataFrame, **aggregates: Column) -> Checkpointed:
    """Checkpoint the rows, computing their size and any extra aggregates in the same pass."""
    length_exprs = [
        f"coalesce(octet_length(string({quoted(field.name)})), 0)"
        for field in rows.schema
        if not isinstance(field.dataType, (NumericType, BooleanType))
    ]
    row_bytes = " + ".join([f"{_BYTES_PER_FIELD * len(rows.columns)}L", *length_exprs])
    observation = Observation()
    checkpointed_df = checkpoint(
        rows.observe(
            observation,
            expr("count(*) AS n_rows"),
            expr(f"coalesce(sum({row_bytes}), 0) AS n_bytes"),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
    )
    metrics = observation.get
    return Checkpointed(
        checkpointed_df, metrics.pop("n_rows"), metrics.pop("n_bytes"), metrics
    )


def detect_skewed_keys(rows: DataFrame, keys: Sequence[str]) -> SkewedKeys:
    """Detect skewed keys from a sample of the key columns.

    The outcome only selects between two exact strategies for a key, so sampling affects performance
    but never results.
    """
    fraction = _get_sample_fraction(rows.sparkSession)
    sample_df = rows.select(xxhash64(*keys).alias("key")).sample(fraction, seed=0)
    return skewed_keys_from_counts(
        sample_df.groupBy("key").agg((count("*") / fraction).alias("n_rows")), keys
    )


def profile_keys(
    rows: DataFrame,
    exact_col: str,
    *sampled_keys: Sequence[str],
    counted: str | None = None,
) -> DataFrame:
    """Count every value of ``exact_col`` and estimate the skewed values of ``sampled_keys`` in one pass.

    ``kind`` is 0 for ``exact_col`` and the 1-based index for ``sampled_keys``. Every row has the ``key`` hash and
    ``n_rows`` that :func:`skewed_keys_from_counts` needs. All values of a ``counted`` column are included as kind -1.
    """
    fraction = _get_sample_fraction(rows.sparkSession)
    exact_structs = f"struct(0 AS kind, {exact_col}, xxhash64({exact_col}) AS key)"
    if counted:
        exact_structs += f", struct(-1 AS kind, {counted} AS {exact_col}, xxhash64({counted}) AS key)"
    hashes = (f"xxhash64({', '.join(keys)})" for keys in sampled_keys)
    sampled_structs = (
        f"struct({kind} AS kind, NULL AS {exact_col}, {key} AS key)"
        for kind, key in enumerate(hashes, 1)
    )
    entries = f"IF(is_sampled, array({', '.join([exact_structs, *sampled_structs])}), array({exact_structs}))"
    keyed_df = rows.withColumn("is_sampled", rand(0) < fraction).selectExpr(
        f"inline({entries})"
    )
    counts_df = keyed_df.groupBy("kind", exact_col, "key").agg(
        expr(f"count(*) / IF(kind > 0, {fraction}D, 1) AS n_rows")
    )
    return counts_df.filter(
        f"kind <= 0 OR n_rows >= {get_skew_threshold(rows.sparkSession)}"
    )


def skewed_keys_from_counts(counts_df: DataFrame, keys: Sequence[str]) -> SkewedKeys:
    """Find skewed keys from the exact or estimated ``n_rows`` per ``key``, which is a hash of the key columns."""
    threshold = get_skew_threshold(counts_df.sparkSession)
    top_keys_df = (
        counts_df.filter(col("n_rows") >= threshold)
        .orderBy(desc("n_rows"))
        .limit(_MAX_SKEWED_KEYS)
    )
    hashes_by_split_count: dict[int, list[int]] = {}
    for key, n_rows in top_keys_df.select("key", "n_rows").collect():
        n_tasks = 4 ** math.ceil(math.log(n_rows / threshold, 4))
        hashes_by_split_count.setdefault(n_tasks * _SPLITS_PER_TASK, []).append(key)
    return SkewedKeys(keys, hashes_by_split_count)


def _get_sample_fraction(spark: SparkSession) -> float:
    return min(1.0, _SAMPLES_PER_SKEWED_KEY / get_skew_threshold(spark))


def row_salt(rows: DataFrame) -> Column:
    """Return a per-row salt that is stable across retries and differs even for duplicates in different partitions."""
    atomic_cols = (
        quoted(field.name)
        for field in rows.schema
        if isinstance(field.dataType, AtomicType)
    )
    return xxhash64(spark_partition_id(), *atomic_cols)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame | Checkpointed,
    on: Sequence[str],
    how: str = "inner",
    crowd: SkewedKeys | None = None,
    n_values: int = 0,
) -> DataFrame:
    """Join a large DataFrame to a lookup of any size: ``inner``, ``left``, ``left_semi`` or ``left_anti``.

    The lookup is broadcast if its measured size is within :func:`get_broadcast_limit`. Otherwise both
    sides are shuffled: skewed keys are salted, and only the lookup rows for those keys are replicated.
    Passing known skewed keys as ``crowd`` skips the detection pass, and is the only way to handle skew
    in a stream. For a stream the lookup is bucketed, so that it is not reshuffled in every micro-batch.
    ``n_values``, if known, sets the shuffle partition count as in :func:`gather`.
    """
    on = list(on)
    lookup = (
        lookup if isinstance(lookup, Checkpointed) else checkpoint_with_stats(lookup)
    )
    if lookup.n_bytes <= get_broadcast_limit(rows.sparkSession):
        return rows.join(broadcast(lookup.rows), on, how)

    if crowd is None:
        crowd = SkewedKeys() if rows.isStreaming else detect_skewed_keys(rows, on)
    lookup_df = lookup.rows
    if crowd:
        rows = rows.withColumn("_salt", pmod(row_salt(rows), crowd.pieces).cast("int"))
        on = [*on, "_salt"]
        lookup_df = lookup_df.withColumn(
            "_salt", explode(sequence(lit(0), crowd.pieces - 1))
        )
    if estimate_partition_count(rows.sparkSession, n_values):
        rows = gather(rows, on, n_values)
    joined_df = rows.join(
        (bucket_by_keys(lookup_df, on) if rows.isStreaming else lookup_df).hint(
            "merge"
        ),
        on,
        how,
    )
    return joined_df.drop("_salt") if crowd else joined_df


def repartition_and_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str,
    keys: Sequence[str],
    n_values: int,
    in_order: bool = False,
    sizes: SizeEstimates | None = None,
) -> DataFrame:
    """Repartition the rows with :func:`gather` and inner-join a lookup ``on`` one of the keys, shuffling the rows once.

    Lookup entries are shuffled to the same partitions as their matching rows. If the lookup lacks some of the key
    columns, it is first joined to the rows' distinct keys, which costs two shuffles of those keys.
    """
    rows = rows.filter(isnotnull(on))
    entry = struct(lookup.drop(*keys).columns).alias("_entry")
    if not set(keys) <= set(lookup.columns):
        lookup = rows.select(*keys).distinct().join(lookup.hint("merge"), on)
    union_df = rows.unionByName(lookup.select(*keys, entry), allowMissingColumns=True)
    union_df = gather(union_df, keys, n_values, in_order, sizes)
    # Leading with a numeric hash lets the window's sort avoid almost all string comparisons.
    matches = collect_list("_entry").over(
        Window.partitionBy(xxhash64(*keys), *keys, *get_partition_id_columns(union_df))
    )
    matched_df = union_df.withColumn("_matches", matches).filter("_entry IS NULL")
    return matched_df.select(
        *rows.columns, *get_partition_id_columns(union_df), inline("_matches")
    )


def cross_join_paged(rows: DataFrame, lookup: DataFrame, name: str) -> DataFrame:
    """Attach an entire small lookup to each row as an array of structs.

    If the lookup's measured size exceeds one page of about a megabyte, it is split into several pages
    and each row appears once per page.
    """
    lookup = checkpoint_with_stats(lookup)
    n_pages = lookup.n_bytes // _PAGE_BYTES + 1
    page_id = pmod(xxhash64(*lookup.rows.columns), lit(n_pages)).alias("_page")
    pages_df = lookup.rows.groupBy(page_id).agg(
        collect_list(struct(*lookup.rows.columns)).alias(name)
    )
    exploded_df = rows.withColumn(
        "_page", expr(f"explode(sequence(0L, {n_pages - 1}L))")
    )
    return lookup_join(exploded_df, lookup.bounding(pages_df), ["_page"], "left").drop(
        "_page"
    )


def with_distributed_rank(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    name: str,
) -> DataFrame:
    """Add each row's 1-based rank within its group, without moving a whole group into one partition.

    Rows are range-partitioned and ranked within each partition, then offset by the group's row count
    in earlier partitions. The partitioned rows are checkpointed because the range bounds are sampled,
    and both reads must see the same bounds. Group columns must not be null.
    """
    partitioned_df = checkpoint(
        rows.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_range", spark_partition_id()
        )
    )
    range_keys = [*group_cols, "_range"]
    running_count = F.sum("count").over(
        Window.partitionBy(*group_cols).orderBy("_range")
    )
    offsets_df = (
        partitioned_df.groupBy(range_keys)
        .count()
        .select(*range_keys, (running_count - col("count")).alias("_offset"))
    )
    local_rank = rank().over(Window.partitionBy(range_keys).orderBy(*order_cols))
    joined_df = partitioned_df.withColumn(name, local_rank).join(offsets_df, range_keys)
    return joined_df.select(*rows.columns, (col(name) + col("_offset")).alias(name))

"""Stateful jobs that update existing results as rows arrive, which an append-only file sink cannot do.

A streaming aggregation merges new files into Spark's state store exactly once, however late they arrive.
The state store's change feed then identifies the keys whose results must be recomputed.

Results are stored in a table partitioned into *slices*, usually one bucket of org units in one period, and only slices
that contain a changed key are rewritten. The table records how many batches it reflects, so if a job is interrupted
between the two steps, its next run picks up the same changes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr, xxhash64
from pyspark.sql.types import StructType

from tallybridge.operators.scaling import Transform, lookup_join, checkpoint_with_stats
from tallybridge.session import empty_dataframe, with_settings
from tallybridge.sources.files import Folder
from tallybridge.sources.table import Table, rebalance_by_partition
from tallybridge.streaming.landing import ROCKSDB_STATE_CONF, run_available_now

SLICE_COLUMN = "slice"
BUCKETS_CONF_KEY = "spark.tallybridge.periodBuckets"
RETENTION_CONF_KEY = "spark.sql.streaming.minBatchesToRetain"

_SHUFFLE_PARTITIONS_PER_BUCKET = 128
# The change feed reads the state store's changelogs. Writing a snapshot with each one means no run has to replay them.
_CHANGE_FEED_CONF = ROCKSDB_STATE_CONF | {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.minDeltasForSnapshot": "1",
}


@dataclass(frozen=True)
class AggregationState:
    """The checkpointed state of a streaming aggregation after ``n_batches`` micro-batches."""

    spark: SparkSession
    checkpoint: str
    n_batches: int
    keys: StructType
    totals: StructType

    def rows(self) -> DataFrame:
        """Return every grouping key with its current aggregates."""
        return (
            self._read(batchId=self.n_batches - 1)
            if self.n_batches
            else self._nothing()
        )

    def recalls(self, n_processed: int) -> bool:
        """Return whether Spark still retains the changes made after the first ``n_processed`` batches."""
        return (
            0
            <= self.n_batches - n_processed
            < int(self.spark.conf.get(RETENTION_CONF_KEY))
        )

    def changes(self, n_processed: int) -> DataFrame:
        """Return one row per key update made after the first ``n_processed`` batches."""
        if n_processed == self.n_batches:
            return self._nothing()
        return self._read(
            readChangeFeed=True,
            changeStartBatchId=n_processed,
            changeEndBatchId=self.n_batches - 1,
        )

    def _read(self, **options: object) -> DataFrame:
        """Read the state store, mapping fields by position because it names them after the aggregate functions."""
        state_df = self.spark.read.load(self.checkpoint, "statestore", **options)
        renamed_df = state_df.select(
            col("key").cast(self.keys), col("value").cast(self.totals)
        )
        return renamed_df.select("key.*", "value.*")

    def _nothing(self) -> DataFrame:
        return empty_dataframe(self.spark, StructType([*self.keys, *self.totals]))


def aggregate_stream(
    stream_df: DataFrame, checkpoint: str, **aggregations: Callable[[str], Column]
) -> AggregationState:
    """Merge the stream's unprocessed rows into running aggregates, grouped by all other columns, and stop.

    ``aggregations`` maps column names to ``F.sum``, ``F.min`` or ``F.max``: functions whose state equals their result.
    Partial aggregation runs before the shuffle, so even a heavily skewed key shuffles only one row per input partition.
    """
    spark = stream_df.sparkSession
    keys = [name for name in stream_df.columns if name not in aggregations]
    aggregated_df = stream_df.groupBy(keys).agg(
        *(agg_func(name).alias(name) for name, agg_func in aggregations.items())
    )
    run_available_now(
        with_settings(aggregated_df, _CHANGE_FEED_CONF)
        .writeStream.outputMode("update")
        .format("noop"),
        checkpoint,
    )
    committed_batch_ids = (
        int(name)
        for name in Folder(spark, checkpoint).names("commits")
        if name.isdigit()
    )
    schema = aggregated_df.schema.toNullable()
    return AggregationState(
        spark,
        checkpoint,
        max(committed_batch_ids, default=-1) + 1,
        schema[: len(keys)],
        schema[len(keys) :],
    )


def materialise(
    states: Sequence[AggregationState],
    transform: Transform,
    path: str,
    key_columns: Sequence[str],
    slice_expr: Column,
    version: str = "",
) -> DataFrame:
    """Refresh the table at ``path`` to match ``transform`` applied to all state rows, and return its contents.

    The results for each value of ``key_columns`` must depend only on the rows with that key. Only changed keys are
    then recomputed, and the other rows in their slices are copied without a shuffle. A full refresh runs if ``version``,
    which identifies all other dependencies, has changed, or if the table is further behind than Spark's state retention.
    """
    table = Table(states[0].spark, path, SLICE_COLUMN, rebalance=False)
    last_progress = table.mark()
    progress = {"version": version, "batches": [state.n_batches for state in states]}
    if last_progress == progress:
        return table.read().drop(SLICE_COLUMN)

    def compute_results(df: DataFrame) -> DataFrame:
        return rebalance_by_partition(
            transform(df).withColumn(SLICE_COLUMN, slice_expr), SLICE_COLUMN
        )

    state_df = reduce(DataFrame.unionByName, (state.rows() for state in states))
    processed_batches = (
        last_progress["batches"] if last_progress.get("version") == version else []
    )
    if len(processed_batches) == len(states) and all(
        map(AggregationState.recalls, states, processed_batches)
    ):
        # Join on key hashes, which are compact and never null. A collision only causes an extra key to be recomputed.
        key_hash = xxhash64(*key_columns).alias("_key")
        changes_df = reduce(
            DataFrame.unionByName,
            map(AggregationState.changes, states, processed_batches),
        )
        changed_keys = checkpoint_with_stats(
            changes_df.select(key_hash, slice_expr.alias(SLICE_COLUMN)).distinct(),
            slices=collect_set(SLICE_COLUMN),
        )
        changed_slices = changed_keys.totals["slices"]
        changed_hashes = changed_keys.bounding(changed_keys.rows.select("_key"))
        changed_state_df = lookup_join(
            state_df.filter(slice_expr.isin(changed_slices)).select("*", key_hash),
            changed_hashes,
            ["_key"],
            "left_semi",
        )
        unchanged_df = lookup_join(
            table.read(changed_slices).select("*", key_hash),
            changed_hashes,
            ["_key"],
            "left_anti",
        )
        table.replace(
            compute_results(changed_state_df.drop("_key")).unionByName(
                unchanged_df.drop("_key")
            ),
            changed_slices,
            progress,
        )
    else:
        table.replace(compute_results(state_df), mark=progress)
    return table.read().drop(SLICE_COLUMN)


def assign_bucket(group: str, key: str, spark: SparkSession, path: str) -> Column:
    """Build the ``GROUP-BUCKET`` slice expression. A job's first run permanently fixes the bucket count for ``path``."""
    folder = Folder(spark, path)
    if not folder.exists("buckets"):
        default_buckets = (
            int(spark.conf.get("spark.sql.shuffle.partitions"))
            // _SHUFFLE_PARTITIONS_PER_BUCKET
        )
        folder.publish_text(
            "buckets",
            str(max(int(spark.conf.get(BUCKETS_CONF_KEY, str(default_buckets))), 1)),
        )
    return expr(
        f"concat({group}, '-', pmod(xxhash64({key}), {int(folder.read_text('buckets'))}))"
    )

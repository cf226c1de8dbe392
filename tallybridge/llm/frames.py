"""Shared DataFrame helpers for corpus operators: checkpointing, salting skewed keys, and joining results back."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    greatest,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tallybridge.llm.texts import SLICE_BYTES
from tallybridge.session import create_scratch_dir

ROW_KEY = ("doc_id", "text_hash")

_CHECKPOINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 * SLICE_BYTES),
}
_BUCKETS_PER_TASK = 2

ResultColumnsFn = Callable[[Column], dict[str, Column]]


def checkpoint_to_parquet(
    df: DataFrame, name: str, compression: str | None = None
) -> DataFrame:
    """Write the rows as Parquet under ``spark.checkpoint.dir`` and read them back.

    No lost executor affects them after that, so Spark is told to release the shuffles behind them.
    A job then needs disk for its largest step and not for the sum of its steps. Python is handed
    text in small batches meanwhile.
    """
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark, name)}/rows"
    original_conf = {key: spark.conf.get(key) for key in _CHECKPOINT_CONF}
    try:
        for key, value in _CHECKPOINT_CONF.items():
            spark.conf.set(key, value)
        df.write.parquet(path, compression=compression)
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
    return spark.read.schema(df.schema).parquet(path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_bucket_count(spark: SparkSession, total_size: int, bucket_size: int) -> int:
    """Return a bucket count that caps buckets at about ``bucket_size`` and gives every task some work."""
    return max(
        total_size // bucket_size + 1, _BUCKETS_PER_TASK * get_shuffle_partitions(spark)
    )


def salt_by_weight(
    df: DataFrame,
    keys: Sequence[str],
    weight: Column,
    max_weight: int,
    hash_columns: Sequence[str],
    growth_factor: int = 1,
) -> DataFrame:
    """Salt each key by hashing ``hash_columns`` into ``n_pieces`` buckets of up to about ``max_weight`` each.

    The salt is added as ``piece``. Once a key has ``growth_factor`` buckets, they grow to
    ``growth_factor`` times ``max_weight`` before more are added. Per-key totals use a separate
    shuffle, because adaptive query execution (AQE) splits skewed join partitions only if nothing
    else depends on the partitioning of the join inputs.
    """
    weight_ratio = F.sum(weight) / max_weight
    n_buckets = ceil(
        greatest(least(weight_ratio, lit(growth_factor)), weight_ratio / growth_factor)
    )
    bucket_counts = df.groupBy(struct(*keys).alias("key")).agg(
        n_buckets.alias("n_pieces")
    )
    joined_df = df.join(bucket_counts.select("key.*", "n_pieces"), list(keys))
    return joined_df.withColumn("piece", pmod(xxhash64(*hash_columns), col("n_pieces")))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``text`` and the :data:`ROW_KEY`, which distinguishes texts even when ids are null or duplicated."""
    return docs.select(*row_key_columns(), col("text").cast("string"))


def row_key_columns() -> list[Column]:
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(col("text").cast("string")).alias("text_hash"),
    ]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_derived_columns(
    df: DataFrame, value: Column, columns_fn: ResultColumnsFn
) -> DataFrame:
    """Compute ``value`` once per row, and add the columns that ``columns_fn`` derives from it."""
    temp_name = unique_column_name(df, "_value")
    return (
        df.withColumn(temp_name, value)
        .withColumns(columns_fn(col(temp_name)))
        .drop(temp_name)
    )


def join_results(
    df: DataFrame,
    results_df: DataFrame,
    columns_fn: ResultColumnsFn,
    join_keys: dict[str, Column] | None = None,
) -> DataFrame:
    """Left join ``results_df`` and add the columns that ``columns_fn`` derives from the matching row.

    The matching row is passed as a struct, which is null if there is no match. ``join_keys`` maps
    the key columns of ``results_df`` to expressions over ``df``, and defaults to the :data:`ROW_KEY`.
    The join is null-safe. Keys are computed before the join, so text is shuffled only if a downstream
    step reads it.
    """
    join_keys = join_keys or dict(zip(ROW_KEY, row_key_columns()))
    struct_name = unique_column_name(df, "_found")
    key_aliases = {column: unique_column_name(df, f"_{column}") for column in join_keys}
    keyed_df = df.withColumns(
        {key_aliases[column]: value for column, value in join_keys.items()}
    )
    join_conditions = [
        col(key_aliases[column]).eqNullSafe(col(struct_name)[column])
        for column in join_keys
    ]
    joined_df = keyed_df.join(
        results_df.select(struct("*").alias(struct_name)), join_conditions, "left"
    )
    return joined_df.withColumns(columns_fn(col(struct_name))).drop(
        struct_name, *key_aliases.values()
    )


def fields(*names: str) -> ResultColumnsFn:
    """Return a function that extracts the named struct fields as result columns."""
    return lambda struct_col: {name: struct_col[name] for name in names}

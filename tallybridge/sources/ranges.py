"""Parallel reads of large files in non-splittable formats, where record boundaries depend on the preceding bytes.

Whether a line break ends a CSV record, or a brace opens a JSON item, depends on all preceding quotes. Each
file is therefore split into byte ranges and read in two passes. The first summarizes each range for every possible
initial state. Running totals over those summaries give each range its actual state, and the second pass reads
the records that start in it. The last range needs no summary, so a small file is read only once.

Executors open the files with PyArrow. This module and the readers built on it are pickled by value with the tasks.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql.functions import col, concat, expr, lit, substring_index, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallybridge.session import get_conf_bytes

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_BYTES = 4 << 20

_FIRST_CHUNK_BYTES = 1 << 14
_COMPRESSED_EXTENSIONS = (".gz", ".bz2", ".zst", ".lz4")
_FILE_PATH_EXPR = "url_decode(replace(_metadata.file_path, '+', '%2B')) AS file"


def list_ranges(
    spark: SparkSession, path: str, picked: Column | None = None
) -> DataFrame:
    """Return the byte ranges (``file``, ``start``, ``end``) of the files under a path, optionally filtered by ``picked``.

    Range sizes follow Spark's file split settings. The last range of a file has a null ``end``, and
    compressed files are not split.
    """
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    min_bytes, max_bytes = (
        get_conf_bytes(spark, f"spark.sql.files.{name}")
        for name in ("openCostInBytes", "maxPartitionBytes")
    )
    size_expr = f"least({max_bytes}L, greatest({min_bytes}L, length DIV {spark.sparkContext.defaultParallelism} + 1)) AS size"
    sized_df = (files_df if picked is None else files_df.where(picked)).selectExpr(
        _FILE_PATH_EXPR, "length", size_expr
    )
    is_unsplittable = concat(lit("."), substring_index("file", ".", -1)).isin(
        *_COMPRESSED_EXTENSIONS
    ) | (col("length") == 0)
    return (
        sized_df.withColumn(
            "last", when(is_unsplittable, 0).otherwise(col("length") - 1)
        )
        .withColumn("start", expr("explode(sequence(0L, last, size))"))
        .selectExpr(
            "file", "start", "IF(start + size <= last, start + size, NULL) AS end"
        )
    )


def preceding_ranges_window() -> WindowSpec:
    """Return a window over the preceding ranges of the same file, excluding the current row."""
    return (
        Window.partitionBy("file")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def map_ranges(
    ranges_df: DataFrame, func: Callable[..., Iterable[dict]], schema: str
) -> DataFrame:
    """Repartition the ranges and call ``func`` with each one's columns. It yields batches as dicts of column lists."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from (
                    pa.record_batch(columns, arrow_schema) for columns in func(**row)
                )

    n_tasks = int(ranges_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return ranges_df.repartition(n_tasks).mapInArrow(process_partition, spark_schema)


def summarize_ranges(
    ranges_df: DataFrame, func: Callable[[str, int, int | None], dict], schema: str
) -> DataFrame:
    """Add the summary columns that ``func`` returns for each range. Columns it omits are null."""
    summary_cols = StructType.fromDDL(schema).names

    def summarize(**row: object) -> Iterator[dict]:
        yield {
            name: [value]
            for name, value in (row | dict.fromkeys(summary_cols) | func(**row)).items()
        }

    return map_ranges(
        ranges_df, summarize, f"file STRING, start BIGINT, end BIGINT, {schema}"
    )


def read_bytes(uri: str, start: int = 0, end: int | None = None) -> Iterator[bytes]:
    """Yield a byte range of a file in chunks, which start small in case the caller stops early."""
    if uri.startswith("file:"):
        filesystem = fs.LocalFileSystem()
        path = uri.removeprefix("file:").removeprefix("//")
    else:
        filesystem, path = fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    with (
        filesystem.open_input_stream(path)
        if path.endswith(_COMPRESSED_EXTENSIONS)
        else filesystem.open_input_file(path)
    ) as stream:
        offset, size = (
            stream.seek(start) if stream.seekable() else 0
        ), _FIRST_CHUNK_BYTES
        while (end is None or offset < end) and (
            chunk := stream.read(size := min(size, CHUNK_BYTES))
        ):
            if trimmed := chunk[
                max(start - offset, 0) : None if end is None else end - offset
            ]:
                yield trimmed
            offset, size = offset + len(chunk), 2 * size

"""Spark session setup, checkpointing and shared scratch storage for intermediate data."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any
from urllib.parse import urlsplit

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallybridge.sources.files import Folder

# The JVM does not JIT-compile methods above this size, which codegen would exceed for views with many string measures.
_CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    **_CODEGEN_SETTINGS,
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
CONCURRENT_JOBS = 8
# A task writes to this many output partitions concurrently. Beyond that, it falls back to sorting by partition.
MAX_OPEN_FILES = 64
UNSORTED_WRITE_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES)
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library also works with any other session."""
    builder = SparkSession.builder.appName("tallybridge").config(
        map=DEFAULT_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_conf_bytes(spark: SparkSession, key: str, default: str | None = None) -> int:
    """Read a size setting such as ``128MB`` and return it in bytes."""
    size = spark.conf.get(key) if default is None else spark.conf.get(key, default)
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** " kmgtp".index(unit or " ")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, made ready for ``DataFrame.checkpoint``.

    Only a local session may go without the setting, and gets a folder that lasts as long as it does.
    On a cluster, such a folder would be visible to one machine alone and vanish with it.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        root = Folder(spark, tempfile.gettempdir()).make_temporary(
            f"tallybridge-{uuid.uuid4().hex}"
        )
    if current_dir is None or urlsplit(root).path not in current_dir:
        sc.setCheckpointDir(root)
    return root


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a temporary directory on shared storage that lasts until the application ends."""
    return Folder(spark, ensure_checkpoint_dir(spark)).make_temporary(
        f"{prefix}-{uuid.uuid4().hex}"
    )


def park(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize a DataFrame as Parquet in a scratch directory, using far less space than a checkpoint."""
    path = f"{create_scratch_dir(rows.sparkSession, 'parked')}/rows"
    writer = with_settings(rows, UNSORTED_WRITE_SETTINGS | _CODEGEN_SETTINGS).write
    writer.parquet(path, partitionBy=partition_by, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions in a thread pool so that small jobs do not leave executors idle."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def with_settings(rows: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Rebind a DataFrame to an isolated session so that ``settings`` do not affect concurrent jobs."""
    spark = rows.sparkSession
    view_name = f"rows_{uuid.uuid4().hex}"
    isolated_session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **settings,
    }.items() - isolated_session.conf.getAll.items():
        isolated_session.conf.set(key, value)
    rows.createGlobalTempView(view_name)
    try:
        return isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)

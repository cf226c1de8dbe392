"""Streaming ingestion from the landing zone into Spark's exactly-once file sink."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tallybridge.operators.scaling import (
    Checkpointed,
    get_broadcast_limit,
    detect_skewed_keys,
    lookup_join,
)
from tallybridge.session import UNSORTED_WRITE_SETTINGS, with_settings
from tallybridge.sources.catalog import Catalog
from tallybridge.sources.files import Folder
from tallybridge.sources.views import View, union_views

# Split a large backlog into several micro-batches, so that an interrupted run does not lose all its progress.
_FILE_SOURCE_OPTIONS = {"maxFileAge": "36500d", "maxFilesPerTrigger": 10_000}
# Rows may arrive arbitrarily late, so state is never evicted and belongs on disk. A run stops once it has caught up,
# so each task closes its state store and uploads a full snapshot, leaving no changelog for the next run to replay.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


@dataclass(frozen=True)
class LandingZone:
    """A directory with one Parquet subdirectory per table. ``tables`` provides their schemas and all other inputs."""

    tables: Catalog
    path: str

    def names(self) -> list[str]:
        """List the tables in the landing zone."""
        return Folder(self.tables.spark, self.path).names()

    def stream(self, name: str) -> DataFrame:
        """Read a table's subdirectory recursively as a stream."""
        return read_parquet_stream(
            self.tables.spark,
            f"{self.path}/{name}",
            self._schema(name),
            recursiveFileLookup=True,
        )

    def view(self, name: str) -> View:
        return View(name, self.stream(name))

    def join_places(
        self,
        stream_df: DataFrame,
        views: Sequence[View],
        places: Checkpointed,
        how: str = "inner",
    ) -> DataFrame:
        """Join a stream derived from ``views`` to the ``places`` lookup table on ``place``.

        A stream cannot be sampled, so if the lookup table is too large to broadcast, skewed join keys are detected
        from a batch read of the files that have landed so far.
        """
        exceeds_broadcast_limit = places.n_bytes > get_broadcast_limit(
            self.tables.spark
        )
        skewed_keys = (
            detect_skewed_keys(
                union_views([self._so_far(view) for view in views]), ["place"]
            )
            if exceeds_broadcast_limit
            else None
        )
        return lookup_join(stream_df, places, ["place"], how, skewed_keys)

    def _so_far(self, view: View) -> View:
        reader = self.tables.spark.read.schema(view.rows.schema)
        return View(
            view.name,
            reader.parquet(f"{self.path}/{view.name}", recursiveFileLookup=True),
        )

    def _schema(self, name: str) -> StructType | str:
        return self.tables.schema(name) or self.tables[name].schema


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType | str, **options: object
) -> DataFrame:
    """Read the Parquet files under ``path`` as a stream, regardless of file age."""
    return (
        spark.readStream.schema(schema)
        .options(**_FILE_SOURCE_OPTIONS, **options)
        .parquet(path)
    )


def run_available_now(writer: DataStreamWriter, checkpoint: str) -> None:
    """Run a streaming query from its checkpoint until all available data has been processed."""
    query = writer.trigger(availableNow=True).start(checkpointLocation=checkpoint)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_available_rows(
    stream_df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    stateful: bool = False,
    checkpoint: str | None = None,
) -> DataFrame:
    """Append the stream's unprocessed rows to the Parquet sink at ``path``, stop, and return all rows in the sink.

    Spark tracks processed input files and any state in ``checkpoint`` (default ``PATH-checkpoint``), and committed
    output files in the sink's metadata log. Restarting an interrupted run therefore never loses or duplicates rows.
    """
    settings = UNSORTED_WRITE_SETTINGS | (ROCKSDB_STATE_CONF if stateful else {})
    writer = with_settings(stream_df, settings).writeStream.format("parquet")
    run_available_now(
        writer.option("path", path).partitionBy(*partition_by),
        checkpoint or f"{path}-checkpoint",
    )
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet(path)

"""Append-only request log, stored as plain Parquet with one directory per delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallybridge.sources.files import Folder

_ENTRY_COLUMN = "entry"
_KIND_COLUMN = "_kind"


class ReceiptLog:
    """Receipts with increasing ids, partitioned as ``entry=NUMBER-NEXT_FREE_ID``. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    def exists(self) -> bool:
        return bool(self._entries())

    def next_id(self) -> int:
        """Return a ``receipt_id`` greater than any in the log."""
        return next(
            (int(name.rpartition("-")[2]) for name in reversed(self._entries())), 0
        )

    def read(self) -> DataFrame:
        """Read all receipts, merging schemas. Columns missing from a delivery are null in its rows."""
        return self.spark.read.parquet(self.path, mergeSchema=True).drop(_ENTRY_COLUMN)

    def append(self, receipts: DataFrame, next_id: int) -> DataFrame:
        """Append receipts atomically, so readers never see a partial write, and return them as stored."""
        staging_dir = self._folder.draft_name()
        partition_dir = f"{_ENTRY_COLUMN}={len(self._entries()) + 1:08}-{next_id}"
        receipts.write.parquet(f"{self.path}/{staging_dir}", compression="zstd")
        self._folder.move(staging_dir, partition_dir)
        return self.spark.read.schema(receipts.schema).parquet(
            f"{self.path}/{partition_dir}"
        )

    def reserve(self, is_dry_run: bool) -> None:
        """Reserve the log for dry runs or real deliveries. Mixing them would make dry-run requests look delivered."""
        kind = "rehearsals" if is_dry_run else "real deliveries"
        if not self._folder.exists(_KIND_COLUMN):
            self._folder.publish_text(_KIND_COLUMN, kind)
        elif (existing_kind := self._folder.read_text(_KIND_COLUMN)) != kind:
            raise ValueError(
                f"{self.path} is a log of {existing_kind}; give {kind} an output folder of their own"
            )

    def adopt(self, receipts: DataFrame) -> None:
        """Import receipts from external runs, skipping those already imported.

        The original id is stored as ``adopted_id``. If the log has already used that id range, the
        imported ``receipt_id`` values are offset past it, preserving order. Later receipts get higher ids.
        """
        log_exists = self.exists()
        if log_exists and "adopted_id" in (existing := self.read()).columns:
            receipts = receipts.join(
                existing.selectExpr("adopted_id AS receipt_id").distinct(),
                "receipt_id",
                "left_anti",
            )
        min_id, max_id = receipts.selectExpr(
            "min(receipt_id)", "max(receipt_id)"
        ).first()
        if log_exists and min_id is None:
            return
        offset = max(self.next_id() - min_id, 0) if log_exists else 0
        imported = receipts.withColumns(
            {"adopted_id": col("receipt_id"), "receipt_id": col("receipt_id") + offset}
        )
        self.append(imported, max((max_id or 0) + offset + 1, 0))

    def _entries(self) -> list[str]:
        return [
            name
            for name in self._folder.names()
            if name.startswith(f"{_ENTRY_COLUMN}=")
        ]

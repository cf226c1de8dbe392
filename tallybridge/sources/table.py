"""Versioned output tables whose partitions are swapped in Spark's catalog, with no deletes or visible partial writes.

Spark's overwrite mode deletes a partition before its replacement is in place. Here, rows are written to a hidden
staging directory, which a single rename commits as a new version::

    values/version=1683188880000/period=202303/part-...
    values/version=1683793680000/period=202304/part-...

``ALTER TABLE ... PARTITION ... SET LOCATION`` then points the catalog at the new partitions. Finally, the replaced
directories are moved under ``_superseded``, so that tools that bypass the catalog also see each partition only once.
"""

from __future__ import annotations

import dataclasses
import json
import time
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import cached_property, partial, reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from tallybridge.functions.expressions import quoted
from tallybridge.session import UNSORTED_WRITE_SETTINGS, with_settings
from tallybridge.sources.files import Folder
from tallybridge.sources.metastore import ExternalTable, parse_partition_value

_METADATA_FILE = "_about.json"
_SUPERSEDED_MARKER = "_superseded"
_SPLITS_PER_PARTITION = 4


def rebalance_by_partition(rows: DataFrame, partition_by: str) -> DataFrame:
    """Cluster rows by the partition column to avoid writing a small file per task and partition.

    Each partition is salted into a few splits, and adaptive query execution divides any that are still too large.
    """
    salt_columns = [quoted(name) for name in rows.columns if name != partition_by][:2]
    salt = pmod(xxhash64(*salt_columns), lit(_SPLITS_PER_PARTITION))
    return (
        rows.withColumn("_piece", salt)
        .hint("rebalance", partition_by, "_piece")
        .drop("_piece")
    )


class _TableVersion(NamedTuple):
    """A committed write. ``live`` maps each of its partitions that no later write has replaced to its directory."""

    name: str
    about: dict[str, Any]
    folders: list[str]
    live: dict[str, str]


@dataclass
class Table:
    """A file-based table, optionally partitioned by one non-null string column. Supports one writer at a time.

    If ``rebalance`` is set, :func:`rebalance_by_partition` is applied before writing.
    """

    spark: SparkSession
    path: str
    partition_by: str | None = None
    file_format: str = "parquet"
    read_options: Mapping[str, object] = field(default_factory=dict)
    write_options: Mapping[str, object] = field(default_factory=dict)
    rebalance: bool = True

    def as_arranged(self) -> Table:
        """Return a copy that skips rebalancing, for rows that have been through :func:`rebalance_by_partition`."""
        return dataclasses.replace(self, rebalance=False)

    def exists(self) -> bool:
        return bool(self._version_names())

    def partitions(self) -> list[str]:
        return sorted(value for version in self._versions() for value in version.live)

    def mark(self) -> dict[str, Any]:
        """Return the progress marker stored with the latest write, from which an incremental job resumes."""
        return next((self._about(name)["mark"] for name in self._version_names()), {})

    def catalog_name(self) -> str:
        """Return the table's name in the catalog, which is valid until its schema changes."""
        return next(iter(self._entries(self._versions()))).name

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table or the given partitions. The DataFrame reflects later replacements.

        Partitions written with different schemas are unioned by column name.
        """
        requested = None if partitions is None else set(partitions)
        entries = self._entries(self._versions())
        latest, *older = entries
        matching = (
            entry
            for entry in older
            if (entries[entry] if requested is None else entries[entry] & requested)
        )
        scans = (entry.read(requested) for entry in [latest, *matching])
        return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), scans)

    def replace(
        self,
        rows: DataFrame,
        partitions: Iterable[str] | None = None,
        mark: Mapping | None = None,
    ) -> None:
        """Overwrite the whole table or only the given partitions, even if ``rows`` is empty."""
        replaced = None if partitions is None else sorted(partitions)
        staging_dir = self._folder.draft_name()
        metadata = {
            "schema": rows.schema.toNullable().json(),
            "replaces": replaced,
            "mark": mark or self.mark(),
        }
        if self.partition_by:
            rows = with_settings(
                (
                    rebalance_by_partition(rows, self.partition_by)
                    if self.rebalance
                    else rows
                ),
                UNSORTED_WRITE_SETTINGS,
            )
        writer = rows.write.format(self.file_format).options(**self.write_options)
        subpath = "" if self.partition_by else f"/{self._column}=all"
        writer.save(
            f"{self._folder.path}/{staging_dir}{subpath}", partitionBy=self.partition_by
        )
        if replaced is not None and (
            unexpected := sorted(
                self._partitions_in(staging_dir).keys() - set(replaced)
            )
        ):
            raise ValueError(
                f"Rows lie outside the partitions being replaced: {unexpected}"
            )
        self._folder.write_text(f"{staging_dir}/{_METADATA_FILE}", json.dumps(metadata))

        # Timestamps keep version numbers increasing even if the catalog still tracks an earlier table at this path.
        version_number = max(
            time.time_ns() // 10**6,
            *(_parse_version_number(name) + 1 for name in self._version_names()),
            0,
        )
        self._folder.move(staging_dir, f"version={version_number}")
        versions = self._versions()
        try:
            self._entries(versions)
        finally:
            self._hide_replaced(versions)

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)

    @property
    def _column(self) -> str:
        return self.partition_by or "table_part"

    def _version_names(self) -> list[str]:
        return sorted(
            (name for name in self._folder.names() if name.startswith("version=")),
            key=_parse_version_number,
            reverse=True,
        )

    def _about(self, name: str) -> dict[str, Any]:
        return json.loads(self._folder.read_text(f"{name}/{_METADATA_FILE}"))

    def _partitions_in(self, name: str) -> dict[str, str]:
        partition_dirs = (
            folder
            for folder in self._folder.names(name)
            if folder.startswith(f"{self._column}=")
        )
        return {
            parse_partition_value(folder): f"{name}/{folder}"
            for folder in partition_dirs
        }

    def _versions(self) -> list[_TableVersion]:
        """Return the unarchived versions, latest first. There is at most one per partition, plus one."""
        versions = []
        replaced = set()
        is_all_replaced = False
        for name in self._version_names():
            metadata, partition_dirs = self._about(name), self._partitions_in(name)
            live = (
                {}
                if is_all_replaced
                else {
                    value: partition_dirs[value]
                    for value in partition_dirs.keys() - replaced
                }
            )
            versions.append(
                _TableVersion(name, metadata, list(partition_dirs.values()), live)
            )
            replaced.update(metadata["replaces"] or ())
            is_all_replaced |= metadata["replaces"] is None
        return versions

    def _entries(self, versions: list[_TableVersion]) -> dict[ExternalTable, set[str]]:
        """Sync one catalog table per schema and return each with its partitions, latest first."""
        if not versions:
            raise FileNotFoundError(f"Nothing has been written to {self.path}")
        entries = {}
        options = tuple(self.read_options.items())
        for schema in dict.fromkeys(version.about["schema"] for version in versions):
            entry = ExternalTable(
                self.spark,
                self._folder.uri,
                schema,
                self._column,
                self.file_format,
                options,
            )
            locations = {
                _parse_version_number(v.name): (
                    v.live if v.about["schema"] == schema else {}
                )
                for v in versions
            }
            entry.point_at(locations)
            entries[entry] = set().union(*locations.values())
        return entries

    def _hide_replaced(self, versions: list[_TableVersion]) -> None:
        """Archive replaced directories oldest first, so a crash cannot restore a partition that a later version emptied."""
        for version in reversed(versions[1:]):
            for name in (
                set(version.folders) - set(version.live.values())
                if version.live
                else [version.name]
            ):
                archive_path = f"{_SUPERSEDED_MARKER}/{_parse_version_number(versions[0].name)}/{name}"
                self._folder.make(archive_path.rpartition("/")[0])
                self._folder.move(name, archive_path)


def _parse_version_number(version_name: str) -> int:
    return int(version_name.removeprefix("version="))

"""Register directories as external tables in Spark's catalog, whether metastore-backed or in-memory.

The catalog does not manage the files of an external table, so no statement here deletes data.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tallybridge.functions.expressions import quoted, text_literal
from tallybridge.session import create_scratch_dir

DATABASE_CONF_KEY = "spark.tallybridge.database"

_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_VERSION_PROPERTY = "tallybridge.version"


def parse_partition_value(dir_name: str) -> str:
    """Return the unescaped value from a partition directory name of the form ``COLUMN=ESCAPED``."""
    return unquote(dir_name.partition("=")[2]).replace(_HIVE_DEFAULT_PARTITION, "")


@dataclass(frozen=True)
class ExternalTable:
    """A table over the files under ``location`` that share a schema (given as JSON), partitioned by a string column."""

    spark: SparkSession
    location: str
    schema: str
    column: str
    file_format: str
    options: tuple[tuple[str, object], ...] = ()

    @cached_property
    def name(self) -> str:
        stem = re.sub("[^a-z0-9]+", "_", self.location.rpartition("/")[2].lower())[:60]
        digest = hashlib.sha256(
            repr((self.location, self.schema, self.column, self.file_format)).encode()
        ).hexdigest()
        return _qualify_table_name(self.spark, f"{stem}_{digest[:16]}")

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        df = self.spark.table(self.name)
        column = quoted(self.column)
        if partitions is not None:
            in_list = ", ".join(map(text_literal, sorted(partitions))) or "NULL"
            df = df.filter(
                f"{column} IN ({in_list})"
                + (f" OR {column} IS NULL" if "" in partitions else "")
            )
        null_to_empty = {self.column: f"ifnull({column}, '') AS {column}"}
        return df.selectExpr(
            *(null_to_empty.get(name, quoted(name)) for name in self._fields.names)
        )

    def point_at(self, partitions_by_version: Mapping[int, Mapping[str, str]]) -> None:
        """Sync the table to exactly these partition directories, grouped by the version that wrote them.

        The last synced version is stored as a table property, so only later changes are applied.
        """
        synced_version = self._version_seen()
        existing = set()
        if synced_version == max(partitions_by_version):
            return
        if synced_version is None:
            self._create()
        else:
            existing = {
                parse_partition_value(name)
                for (name,) in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
            }
        to_add = []
        for version, partition_dirs in partitions_by_version.items():
            for value, directory in partition_dirs.items():
                location = f"LOCATION {text_literal(f'{self.location}/{directory}')}"
                if value not in existing:
                    to_add.append(f"{self._partition(value)} {location}")
                elif version > synced_version:
                    self._alter(f"{self._partition(value)} SET {location}")
        if to_add:
            self._alter(f"ADD IF NOT EXISTS {' '.join(to_add)}")
        if to_drop := existing.difference(*partitions_by_version.values()):
            self._alter(f"DROP IF EXISTS {', '.join(map(self._partition, to_drop))}")
        self._alter(
            f"SET TBLPROPERTIES ('{_VERSION_PROPERTY}' = '{max(partitions_by_version)}')"
        )

    @cached_property
    def _fields(self) -> StructType:
        return StructType.fromJson(json.loads(self.schema))

    def _version_seen(self) -> int | None:
        if not self.spark.catalog.tableExists(self.name):
            return None
        return int(
            dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()).get(
                _VERSION_PROPERTY, 0
            )
        )

    def _create(self) -> None:
        data_fields = (field for field in self._fields if field.name != self.column)
        columns = StructType(
            [*data_fields, StructField(self.column, StringType())]
        ).toDDL()
        options = ", ".join(
            f"{text_literal(name)} {text_literal(str(value))}"
            for name, value in self.options
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}) USING {self.file_format}"
            f"{f' OPTIONS ({options})' if options else ''}"
            f" PARTITIONED BY ({quoted(self.column)}) LOCATION {text_literal(self.location)}"
        )

    def _partition(self, value: str) -> str:
        return f"PARTITION ({quoted(self.column)} = {text_literal(value or _HIVE_DEFAULT_PARTITION)})"

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} {clause}")


def bucket_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Write the rows with one bucket file per shuffle partition, so that joins on these keys do not reshuffle them.

    The returned DataFrame retains the bucket spec, so the table can be dropped from the catalog right away.
    """
    spark = df.sparkSession
    table_name = _qualify_table_name(spark, uuid.uuid4().hex)
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = (
        df.repartition(n_buckets, *keys).write.bucketBy(n_buckets, *keys).sortBy(*keys)
    )
    writer.saveAsTable(
        table_name, "parquet", path=f"{create_scratch_dir(spark, 'lookup')}/buckets"
    )
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def _qualify_table_name(spark: SparkSession, name: str) -> str:
    return f"spark_catalog.{quoted(spark.conf.get(DATABASE_CONF_KEY, 'default'))}.tallybridge_{name}"

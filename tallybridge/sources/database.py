"""Read source views from a relational database over parallel JDBC connections."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime
from functools import cached_property, partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegralType,
    LongType,
    TimestampNTZType,
    TimestampType,
)

from tallybridge.sources.views import View, read_view_definition

Months = Sequence[date | str] | None

# Matches the missing-table error messages of PostgreSQL, Derby and MySQL.
_TABLE_NOT_FOUND_PATTERN = re.compile(
    r"(relation|Table/View|Table) \S+ (does not|doesn't) exist"
)
# Partition key types in order of preference: ingestion timestamps rarely repeat, whereas counts often do.
_PARTITION_KEY_TYPES = (
    (TimestampNTZType, TimestampType),
    LongType,
    (IntegralType, DecimalType, DateType),
)
_BUCKETS_PER_CONNECTION = 16


@dataclass
class Database:
    """JDBC source for views. Spark pushes month filters and column projections down to the database.

    A view is range-partitioned across up to ``n_connections`` on an integer, date or timestamp column: the
    one in ``split_columns``, or the most suitable one by default. The column's distribution in the requested
    months is queried first, so that partitions have similar row counts. ``splits`` overrides this with explicit
    SQL predicates per view. Either way every row is read exactly once, even if its key is null or it matches
    several predicates or none. The connections do not share a transaction, so this guarantee does not hold
    for a row whose key changes during the read.

    ``definitions`` is a directory of ``.sql`` files in the database's dialect, which it runs as subqueries.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    splits: Mapping[str, Sequence[str]] = field(default_factory=dict)
    definitions: str | None = None
    n_connections: int = 8
    split_columns: Mapping[str, str] = field(default_factory=dict)

    def view(self, name: str) -> View | None:
        """Return the named view, or None if it does not exist. Names come from a sheet and are untrusted input."""
        query = read_view_definition(self.spark, self.definitions, name)
        if query is None and not re.fullmatch(r"\w+(\.\w+)?", name):
            return None
        source = name if query is None else f"({query}\n) defined_view"
        try:
            base_view = View(name, self._read(source))
        except Py4JJavaError as error:
            if _TABLE_NOT_FOUND_PATTERN.search(str(error)):
                return None
            raise
        return _LazyPartitionedView(
            base_view, partial(self._divided, source, base_view)
        )

    def _read(self, source: str, predicates: Sequence[str] = ()) -> DataFrame:
        properties = {
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **self.properties,
        }
        return self.spark.read.jdbc(
            self.url, source, predicates=list(predicates) or None, properties=properties
        )

    def _divided(self, source: str, base_view: View, months: Months) -> View:
        if base_view.name in self.splits:
            predicates = _make_predicates_disjoint(self.splits[base_view.name])
        elif self.n_connections > 1 and (key := self._key(base_view)):
            predicates = _build_range_predicates(
                key, self._cuts(source, base_view, key, months)
            )
        else:
            predicates = []
        return View(base_view.name, self._read(source, predicates)).in_months(months)

    def _key(self, view: View) -> str | None:
        """Return the quoted partition column. The month is never auto-selected, since most runs read only one."""
        candidates = [
            name
            for key_type in _PARTITION_KEY_TYPES
            for name in view.types
            if isinstance(view.types[name], key_type)
        ]
        if view.name not in self.split_columns:
            return next(
                (
                    self._quoted(name)
                    for name in candidates
                    if name != view.month_column
                ),
                None,
            )
        if (split_column := self.split_columns[view.name]) not in candidates:
            raise ValueError(
                f"The view {view.name} has no whole-number, date or time column {split_column}"
            )
        return self._quoted(split_column)

    def _quoted(self, column: str) -> str:
        dialects = getattr(self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects")
        return dialects.get(self.url).quoteIdentifier(column)

    def _cuts(self, source: str, view: View, key: str, months: Months) -> list[str]:
        """Return balanced partition boundaries as SQL literals, using a histogram between the key's min and max."""
        month_cols = [] if months is None else [self._quoted(view.month_column)]

        def run_aggregation(aggregates: str, table: str, *group_cols: str) -> DataFrame:
            """Aggregate in the database, grouping by month so that Spark can push down the month filter."""
            group_keys = [*month_cols, *group_cols]
            query = (
                f"SELECT {', '.join([*group_keys, aggregates])} FROM {table}"
                + f" GROUP BY {', '.join(group_keys)}" * bool(group_keys)
            )
            return (
                View(view.name, self._read(f"({query}) totals")).in_months(months).rows
            )

        bounds_df = run_aggregation(
            f"MIN({key}) AS least_key, MAX({key}) AS greatest_key", source
        )
        min_key, max_key = bounds_df.selectExpr(
            "min(least_key)", "max(greatest_key)"
        ).first()
        if min_key == max_key:
            return []
        n_buckets = _BUCKETS_PER_CONNECTION * self.n_connections
        bucket_edges = (
            min_key + (max_key - min_key) * bucket // n_buckets
            for bucket in range(1, n_buckets + 1)
        )
        bucket_edges = list(dict.fromkeys(map(_to_sql_literal, bucket_edges)))
        bucket_query = f"SELECT {', '.join([*month_cols, _bucket_index_sql(key, bucket_edges)])} AS key_step FROM {source}"
        histogram = (
            run_aggregation(
                "COUNT(*) AS n_rows", f"({bucket_query}) stepped", "key_step"
            )
            .groupBy("key_step")
            .sum("n_rows")
        )
        histogram = sorted(
            (int(bucket), n_rows) for bucket, n_rows in histogram.collect()
        )

        boundaries = []
        n_in_partition = 0
        n_remaining = sum(n_rows for _, n_rows in histogram)
        for bucket, n_rows in histogram[:-1]:
            n_in_partition += n_rows
            if n_in_partition * (self.n_connections - len(boundaries)) >= n_remaining:
                boundaries.append(bucket_edges[bucket])
                n_in_partition, n_remaining = 0, n_remaining - n_in_partition
        return boundaries


class _LazyPartitionedView(View):
    """A view that defers partitioning until the requested months are known."""

    def __init__(self, base_view: View, read_partitioned: Callable[[Months], View]):
        vars(self).update(
            name=base_view.name, types=base_view.types, _divided=read_partitioned
        )

    @cached_property
    def rows(self) -> DataFrame:
        return self._divided(None).rows

    def in_months(self, months: Iterable[date | str] | None) -> View:
        return self if months is None else self._divided(list(months))


def _to_sql_literal(value: datetime | date | int) -> str:
    """Format a value as a SQL literal. Dates and timestamps use the JDBC escape syntax that all drivers support."""
    if isinstance(value, datetime):
        return f"{{ts '{value.isoformat(' ', 'microseconds')}'}}"
    return (
        f"{{d '{value.isoformat()}'}}" if isinstance(value, date) else str(int(value))
    )


def _bucket_index_sql(key: str, edges: Sequence[str], base_index: int = 0) -> str:
    """Build SQL that finds a key's bucket index by binary search over ascending edges. Nulls go to bucket 0."""
    if not edges:
        return str(base_index)
    mid = len(edges) // 2
    upper_sql = _bucket_index_sql(key, edges[mid + 1 :], base_index + mid + 1)
    lower_sql = _bucket_index_sql(key, edges[:mid], base_index)
    return f"CASE WHEN {key} >= {edges[mid]} THEN {upper_sql} ELSE {lower_sql} END"


def _build_range_predicates(key: str, boundaries: Sequence[str]) -> list[str]:
    """Build range predicates. The first and last are unbounded, to cover rows added after the boundaries were computed."""
    if not boundaries:
        return []
    inner_predicates = (
        f"{key} >= {low} AND {key} < {high}"
        for low, high in zip(boundaries, boundaries[1:])
    )
    return [
        f"{key} < {boundaries[0]} OR {key} IS NULL",
        *inner_predicates,
        f"{key} >= {boundaries[-1]}",
    ]


def _make_predicates_disjoint(predicates: Sequence[str]) -> list[str]:
    """Assign each row to the first predicate it matches, and add a catch-all predicate for unmatched rows."""
    if not predicates:
        return []
    first_match = f"CASE {' '.join(f'WHEN {predicate} THEN {n}' for n, predicate in enumerate(predicates, 1))} ELSE 0 END"
    return [
        *(
            f"({predicate}) AND {first_match} = {n}"
            for n, predicate in enumerate(predicates, 1)
        ),
        f"{first_match} = 0",
    ]

"""Source rows with resolved IDs, kept in wide format for as long as possible.

Each view row yields several values, so rows are shuffled with their values packed into one array,
``figures``, and are unpivoted only afterwards. A value's *slot* is the index of its column among
all published columns; a row's slots start at ``first_slot``.

A *report* is all data for one org unit and period, and a *line* is the part of a report for one
option combo. Once a report is co-located in one partition, computations per value, cell or payload
need no further shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    get,
    inline_outer,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallybridge.functions.expressions import bind_once, string_array_literal
from tallybridge.operators.mapping import ColumnTarget
from tallybridge.operators.scaling import (
    PARTITION_ID_COLUMN,
    SkewedKeys,
    Checkpointed,
    SizeEstimates,
    Transform,
    gather,
    repartition_and_join,
    lookup_join,
    get_partition_id_columns,
)
from tallybridge.sources.table import rebalance_by_partition

REPORT_KEY = ["org_unit", "period"]
LINE_KEY = [*REPORT_KEY, "category_option_combo"]

_PLACE_COLUMN = "_place"
# Each place's rows are split into buckets; a report never spans buckets.
_PART_COLUMN = "_part"
_MONTHS_PER_YEAR = 12
# Minimum row size, measured in values, to account for the overhead of the ID columns.
_MIN_ROW_WIDTH = 4
# A numeric leading key avoids string comparisons in the sort behind collect_list. This one keeps reports contiguous.
_LINE_HASH_EXPR = (
    "shiftleft(xxhash64(org_unit, period), 16) | (hash(category_option_combo) & 65535)"
)


def estimate_value_count(n_rows: int, max_width: int) -> int:
    """Estimate the number of values in packed rows that hold at most ``max_width`` values each."""
    return n_rows * max(max_width, _MIN_ROW_WIDTH)


def get_line_grouping_keys(rows: DataFrame) -> list[str]:
    """Return the columns that group repartitioned rows into lines without triggering another shuffle."""
    return (
        [*LINE_KEY, _PART_COLUMN, _PLACE_COLUMN]
        if _PLACE_COLUMN in rows.columns
        else LINE_KEY
    ) + get_partition_id_columns(rows)


def collect_lines(packed: DataFrame, *extra_columns: str) -> DataFrame:
    """Group repartitioned reports by line, collecting the packed rows and ``extra_columns`` into a ``rows`` array."""
    lines = packed.groupBy(expr(_LINE_HASH_EXPR), *get_line_grouping_keys(packed))
    return lines.agg(
        collect_list(struct("first_slot", "figures", *extra_columns)).alias("rows")
    )


def _explode_slots(packed: DataFrame) -> DataFrame:
    exploded = packed.selectExpr(
        "*", "posexplode_outer(figures) AS (position, value)"
    ).filter("value IS NOT NULL")
    return exploded.selectExpr(
        "* EXCEPT (figures, first_slot, position)", "first_slot + position AS slot"
    )


def unpivot(packed: DataFrame, targets: Sequence[ColumnTarget]) -> DataFrame:
    """Return one row per non-null ``value``, with its slot, db_column, data_set and data_element."""
    return with_targets(_explode_slots(packed), targets)


def with_targets(values: DataFrame, targets: Sequence[ColumnTarget]) -> DataFrame:
    """Add the db_column, data_set and data_element for each row's ``slot``."""
    slot_lookups = {
        "db_column": [target.map_key for target in targets],
        "data_set": [target.data_set for target in targets],
        "data_element": [target.data_element for target in targets],
    }
    return values.withColumns(
        {
            name: get(string_array_literal(lookup), "slot")
            for name, lookup in slot_lookups.items()
        }
    )


@dataclass(frozen=True)
class UnresolvedReports:
    """Packed rows not yet joined to ``units`` on ``place``. ``crowd`` identifies the skewed places."""

    rows: DataFrame
    units: Checkpointed
    crowd: SkewedKeys

    def joined(self, n_values: int) -> DataFrame:
        return lookup_join(
            self.rows, self.units, ["place"], crowd=self.crowd, n_values=n_values
        )

    def gathered(
        self, n_values: int, in_order: bool, period_sizes: SizeEstimates | None = None
    ) -> DataFrame:
        """Join the rows to their units, co-locating the rows of each place and period in one partition."""
        bucketed = self._by_month(n_values) if in_order else self._by_crowding()
        rows, units = (df.withColumnRenamed("place", _PLACE_COLUMN) for df in bucketed)
        month_sizes = Counter()
        for period, size in (period_sizes or {}).items():
            month_sizes[period[-2:].lstrip("0")] += size
        return repartition_and_join(
            rows,
            units,
            _PLACE_COLUMN,
            [_PART_COLUMN, _PLACE_COLUMN],
            n_values,
            in_order,
            month_sizes,
        )

    def _by_crowding(self) -> tuple[DataFrame, DataFrame]:
        """Salt skewed places by period and replicate their units. Every other place gets a single bucket."""
        rows = self.rows.withColumn(
            _PART_COLUMN, pmod(F.hash("period"), self.crowd.pieces)
        )
        return rows, self.units.rows.withColumn(
            _PART_COLUMN, explode(sequence(lit(0), self.crowd.pieces - 1))
        )

    def _by_month(self, n_values: int) -> tuple[DataFrame, DataFrame]:
        """Bucket the rows by calendar month, replicating the units to each bucket if the rows are the larger side.

        This makes at most twelve copies for any length of history, and needs no lookup of who reported in which period.
        """
        rows = self.rows.withColumn(
            _PART_COLUMN, expr("try_cast(right(period, 2) AS INT)")
        )
        if n_values < _MIN_ROW_WIDTH * _MONTHS_PER_YEAR * self.units.n_rows:
            return rows, self.units.rows
        return rows, self.units.rows.crossJoin(
            broadcast(rows.select(_PART_COLUMN).distinct())
        )

    def keeps_reports_whole(self) -> bool:
        """Return whether every unit has a single place name, so that all rows of a report share the same place."""
        unit_places = self.units.rows.select("org_unit", "place").distinct()
        return unit_places.groupBy("org_unit").count().filter("count > 1").isEmpty()


@dataclass(frozen=True)
class Reports:
    """Packed rows with a period, an ``org_unit`` and, if resolved, a ``category_option_combo``.

    ``crowd`` identifies skewed reports, which have too many rows for one task. These are never co-located:
    they are unpivoted before any shuffle and distributed by the finer-grained keys of a partial aggregation.
    Other reports are repartitioned, with the partition count derived from ``n_figures`` if it is known.
    If the units are too large to broadcast, ``unplaced`` holds the same rows before that join.
    ``period_sizes`` lets :meth:`by_period` partition the rows without a sampling pass.
    """

    rows: DataFrame
    targets: Sequence[ColumnTarget]
    crowd: SkewedKeys = SkewedKeys()
    n_figures: int = 0
    in_order: bool = False
    unplaced: UnresolvedReports | None = None
    gathers_places: bool = False
    period_sizes: SizeEstimates | None = None

    def with_rows(self, rows: DataFrame) -> Reports:
        """Return a copy with the given rows, which must already be joined to their units."""
        return replace(self, rows=rows, unplaced=None, gathers_places=False)

    def narrowed(self, transform: Transform) -> Reports:
        """Apply a row-wise transform that does not depend on the unit, so it can be pushed down before any shuffle."""
        if self.unplaced is None:
            return self.with_rows(transform(self.rows))
        unresolved = replace(self.unplaced, rows=transform(self.unplaced.rows))
        return replace(
            self, rows=unresolved.joined(self.n_figures), unplaced=unresolved
        )

    def deliverable(self) -> Reports:
        """Drop rows whose label matches no option combo, since the server cannot import them."""
        return self.narrowed(
            lambda rows: rows.filter("category_option_combo IS NOT NULL")
        )

    def by_place(self) -> Reports:
        """Partition the next transform by place instead of by unit, where that saves a shuffle for the unit join.

        That transform, and any shuffle-free grouping of its result, must group by :func:`get_line_grouping_keys`.
        """
        return replace(
            self,
            gathers_places=self.unplaced is not None
            and self.unplaced.keeps_reports_whole(),
        )

    def by_period(self) -> Reports:
        """Lay out the next transform's output for a period-partitioned table, which saves a shuffle."""
        return replace(self, in_order=True)

    def figures(self) -> DataFrame:
        return unpivot(self.rows, self.targets)

    def reduce(
        self, transform: Transform, skew_transform: Transform | None = None
    ) -> DataFrame:
        """Apply a transform to the unpivoted values. It must process each report independently.

        A transform without partial aggregation, such as a window function, needs a ``skew_transform``
        that gives the same result without moving a whole report into one task.
        """
        return self.reduce_packed(
            lambda rows: transform(
                unpivot(rows.sortWithinPartitions(LINE_KEY), self.targets)
            ),
            skew_transform or transform,
        )

    def reduce_packed(
        self, transform: Transform, skew_transform: Transform
    ) -> DataFrame:
        """Like :meth:`reduce`, but pass ``transform`` the repartitioned rows still packed, to avoid sorting values."""
        return self._split(
            transform, lambda rows: skew_transform(unpivot(rows, self.targets))
        )

    def distinct(self, *order_by: str) -> Reports:
        """Deduplicate values per line and slot, keeping the row that sorts first by ``order_by``."""
        return self._thinned(_ValueDeduplicator(["slot", "value"], list(order_by)))

    def latest(self) -> Reports:
        """Keep the latest value per cell by ``landed_at``, breaking ties by the greatest value."""
        deduplicator = _ValueDeduplicator(
            ["slot"], ["landed_at", "value"], greatest=True, slots=self.element_slots()
        )
        if not (self.crowd and self.period_sizes):
            return self._thinned(deduplicator)
        # Deduplicating skewed reports first leaves one row per cell, so they can be repartitioned with the rest.
        packed_columns = [*LINE_KEY, "first_slot", "figures", "landed_at"]
        pre_aggregated = self.crowd.split(
            self.rows,
            lambda rows: rows.select(packed_columns),
            deduplicator.across_tasks,
        )
        return replace(self.with_rows(pre_aggregated), crowd=SkewedKeys())._thinned(
            deduplicator
        )

    def contested(self) -> Reports:
        """Drop rows that are guaranteed to be the only source of their cells, which is true of most rows."""
        if self.element_slots():
            return self

        def filter_duplicate_keys(rows: DataFrame) -> DataFrame:
            n_rows = count("*").over(Window.partitionBy(xxhash64(*LINE_KEY)))
            return rows.withColumn("n_rows", n_rows).filter("n_rows > 1").drop("n_rows")

        return self.with_rows(
            self.crowd.split(self.rows, filter_duplicate_keys, lambda rows: rows)
        )

    def _thinned(self, deduplicator: _ValueDeduplicator) -> Reports:
        return replace(
            self.with_rows(
                self._split(deduplicator.within_lines, deduplicator.across_tasks)
            ),
            crowd=SkewedKeys(),
        )

    def _split(self, transform: Transform, skew_transform: Transform) -> DataFrame:
        """Apply ``transform`` to non-skewed reports, each in one partition, and ``skew_transform`` to skewed ones."""

        def process_skewed(rows: DataFrame) -> DataFrame:
            if not self.in_order:
                return skew_transform(rows)
            return rebalance_by_partition(
                skew_transform(
                    rows.withColumn(PARTITION_ID_COLUMN, lit(0))
                    if self.period_sizes
                    else rows
                ),
                "period",
            )

        if self.gathers_places:
            make_unresolved = partial(
                UnresolvedReports, units=self.unplaced.units, crowd=self.unplaced.crowd
            )
            single_bucket_columns = {_PART_COLUMN: lit(0), _PLACE_COLUMN: col("place")}
            return self.crowd.split(
                self.unplaced.rows,
                lambda rows: transform(
                    make_unresolved(rows).gathered(
                        self.n_figures, self.in_order, self.period_sizes
                    )
                ),
                lambda rows: process_skewed(
                    make_unresolved(rows)
                    .joined(self.n_figures)
                    .withColumns(single_bucket_columns)
                    .drop("place")
                ),
            )
        partition_keys = REPORT_KEY[::-1] if self.in_order else REPORT_KEY
        return self.crowd.split(
            self.rows,
            lambda rows: transform(
                gather(
                    rows,
                    partition_keys,
                    self.n_figures,
                    self.in_order,
                    self.period_sizes,
                )
            ),
            process_skewed,
        )

    def element_slots(self) -> list[int] | None:
        """Map each slot to the first slot with the same element, or return None if no two columns share an element."""
        elements = [target.data_element for target in self.targets]
        return (
            [elements.index(element) for element in elements]
            if len(set(elements)) < len(elements)
            else None
        )


@dataclass(frozen=True)
class _ValueDeduplicator:
    """Deduplicate a line's values on ``identity``, keeping the minimum by ``order`` (the maximum if ``greatest``).

    ``slots`` remaps the slots first. Both public methods return the same values, as packed rows.
    """

    identity: list[str]
    order: list[str]
    greatest: bool = False
    slots: list[int] | None = None

    @property
    def _fields(self) -> list[str]:
        return self.identity + self.order

    @property
    def _carried(self) -> list[str]:
        return [name for name in self._fields if name not in ("slot", "value")]

    def within_lines(self, packed: DataFrame) -> DataFrame:
        """Collect and deduplicate each line's rows. Most lines have one row, passed through unless slots are remapped."""
        rows = col("rows")
        deduplicated = bind_once(self._sorted_figures(rows), self._first_of_each)
        if self.slots is None:
            deduplicated = when(F.size(rows) == 1, rows).otherwise(deduplicated)
        return collect_lines(packed, *self._carried).select(
            *get_line_grouping_keys(packed), inline_outer(deduplicated)
        )

    def across_tasks(self, packed: DataFrame) -> DataFrame:
        """Deduplicate by aggregating the unpivoted values, which scales to lines of any size."""
        values = _explode_slots(packed).withColumn(
            "slot", self._renumbered(col("slot"))
        )
        line_keys = get_line_grouping_keys(packed)
        entry = struct(self._fields)
        if self.order:
            deduplicated = values.groupBy(*line_keys, *self.identity).agg(
                (F.max if self.greatest else F.min)(entry).alias("kept")
            )
        else:
            deduplicated = (
                values.select(*line_keys, *self.identity)
                .distinct()
                .withColumn("kept", entry)
            )
        return deduplicated.select(*line_keys, *self._as_row(col("kept")))

    def _renumbered(self, slot: Column) -> Column:
        return slot if self.slots is None else lit(self.slots)[slot]

    def _sorted_figures(self, rows: Column) -> Column:
        def build_entry(row: Column, value: Column, index: Column) -> Column:
            value_fields = {
                "slot": self._renumbered(row["first_slot"] + index),
                "value": value,
            }
            return struct(
                [
                    (value_fields[name] if name in value_fields else row[name]).alias(
                        name
                    )
                    for name in self._fields
                ]
            )

        nested = F.transform(
            rows,
            lambda row: F.transform(
                row["figures"], lambda value, index: build_entry(row, value, index)
            ),
        )
        return sort_array(
            F.filter(flatten(nested), lambda entry: entry["value"].isNotNull()),
            asc=not self.greatest,
        )

    def _first_of_each(self, entries: Column) -> Column:
        def is_first(entry: Column, index: Column) -> Column:
            return reduce(
                or_,
                (entry[name] != entries[index - 1][name] for name in self.identity),
                index == 0,
            )

        return F.transform(
            F.filter(entries, is_first), lambda entry: struct(self._as_row(entry))
        )

    def _as_row(self, entry: Column) -> list[Column]:
        extra_columns = (entry[name].alias(name) for name in self._carried)
        return [
            entry["slot"].alias("first_slot"),
            array(entry["value"]).alias("figures"),
            *extra_columns,
        ]

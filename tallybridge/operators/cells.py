"""Cell-level operations: latest values, revision history, upserts and deltas against the server."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    expr,
    flatten,
    get,
    inline_outer,
    lit,
    map_from_entries,
    sort_array,
    struct,
    transform,
    when,
)

from tallybridge.functions.expressions import bind_once
from tallybridge.operators import payloads
from tallybridge.operators.reports import (
    LINE_KEY,
    REPORT_KEY,
    Reports,
    collect_lines,
    unpivot,
)
from tallybridge.operators.scaling import (
    PARTITION_ID_COLUMN,
    SizeEstimates,
    gather,
    lookup_join,
    with_distributed_rank,
    get_partition_id_columns,
)
from tallybridge.session import checkpoint
from tallybridge.sources.schemas import CELL_KEY_COLUMNS
from tallybridge.sources.table import Table

_VERSION_COLUMNS = [
    *CELL_KEY_COLUMNS,
    "int(version) AS version",
    "value",
    "landed_at AS valid_from",
    "valid_to",
]


def latest_values(reports: Reports) -> DataFrame:
    """Return the latest ``value`` and ``landed_at`` for each cell, breaking ties by the greatest value."""
    figures = reports.deliverable().latest().figures()
    return figures.select(
        *CELL_KEY_COLUMNS, "value", "landed_at", *get_partition_id_columns(figures)
    )


def find_conflicting_cells(reports: Reports) -> DataFrame:
    """Return the cells that would be uploaded with conflicting values, with the distinct count, min and max."""

    def aggregate_value_stats(figures: DataFrame) -> DataFrame:
        return figures.groupBy(CELL_KEY_COLUMNS).agg(
            count_distinct("value").alias("n_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )

    return (
        reports.deliverable()
        .contested()
        .reduce(aggregate_value_stats)
        .filter("n_values > 1")
    )


def revision_history(reports: Reports) -> DataFrame:
    """Return each cell's SCD Type 2 history. A version is valid from its ``landed_at`` until the next value change."""
    return (
        reports.deliverable()
        .by_place()
        .reduce_packed(partial(_build_history_by_line, reports), _build_history_by_rank)
    )


def _build_history_by_line(reports: Reports, packed: DataFrame) -> DataFrame:
    """Build the history, sorting only packed rows. Most lines have a single row, so their cells have one version."""
    rows = col("rows")
    slots = reports.element_slots()
    versions = bind_once(
        _sorted_line_values(rows, slots),
        lambda entries: bind_once(_filter_value_changes(entries), _assign_versions),
    )
    if slots is None:
        single_version = _version_struct(
            rows[0]["first_slot"],
            rows[0]["figures"],
            rows[0]["landed_at"],
            lit(1),
            lit(None),
        )
        versions = when(F.size(rows) == 1, array(single_version)).otherwise(versions)
    lines = collect_lines(packed.filter("landed_at IS NOT NULL"), "landed_at")
    return unpivot(
        lines.select(*LINE_KEY, inline_outer(versions)), reports.targets
    ).selectExpr(_VERSION_COLUMNS)


def _sorted_line_values(rows: Column, slots: list[int] | None) -> Column:
    """Sort a line's non-null values by slot, ``landed_at`` and value. ``slots`` remaps slots that share an element."""

    def build_entry(row: Column, value: Column, idx: Column) -> Column:
        slot = (
            row["first_slot"] + idx
            if slots is None
            else lit(slots)[row["first_slot"] + idx]
        )
        return struct(
            slot.alias("slot"),
            row["landed_at"].alias("landed_at"),
            value.alias("value"),
        )

    nested_entries = transform(
        rows,
        lambda row: transform(
            row["figures"], lambda value, idx: build_entry(row, value, idx)
        ),
    )
    return sort_array(
        F.filter(flatten(nested_entries), lambda entry: entry["value"].isNotNull())
    )


def _filter_value_changes(sorted_entries: Column) -> Column:
    """Keep the greatest value per slot and timestamp, then drop values unchanged since the previous timestamp."""

    def drop_adjacent_duplicates(figures: Column, offset: int, field: str) -> Column:
        def differs_from_neighbour(entry: Column, idx: Column) -> Column:
            neighbour = get(figures, idx + offset)
            return (
                neighbour.isNull()
                | (neighbour["slot"] != entry["slot"])
                | (neighbour[field] != entry[field])
            )

        return F.filter(figures, differs_from_neighbour)

    return bind_once(
        drop_adjacent_duplicates(sorted_entries, 1, "landed_at"),
        lambda deduplicated: drop_adjacent_duplicates(deduplicated, -1, "value"),
    )


def _assign_versions(changes: Column) -> Column:
    """Convert changes to packed rows with a per-slot ``version`` and the next change's timestamp as ``valid_to``."""

    def mark_slot_start(change: Column, idx: Column) -> Column:
        return when(
            ~get(changes, idx - 1)["slot"].eqNullSafe(change["slot"]),
            struct(change["slot"], idx),
        )

    def build_version(starts: Column, change: Column, idx: Column) -> Column:
        slot = change["slot"]
        next_change = get(changes, idx + 1)
        valid_to = when(next_change["slot"] == slot, next_change["landed_at"])
        return _version_struct(
            slot,
            array(change["value"]),
            change["landed_at"],
            idx - starts[slot] + 1,
            valid_to,
        )

    slot_starts = map_from_entries(
        F.filter(transform(changes, mark_slot_start), lambda entry: entry.isNotNull())
    )
    return bind_once(
        slot_starts,
        lambda starts: transform(
            changes, lambda change, idx: build_version(starts, change, idx)
        ),
    )


def _version_struct(*fields: Column) -> Column:
    names = ["first_slot", "figures", "landed_at", "version", "valid_to"]
    return struct([field.alias(name) for field, name in zip(fields, names)])


def _build_history_by_rank(figures: DataFrame) -> DataFrame:
    """Build the history for cells with too many rows for one task, using self-joins on rank to find adjacent rows."""
    timeline = figures.groupBy(*CELL_KEY_COLUMNS, "landed_at").agg(
        F.max("value").alias("value")
    )
    timeline = checkpoint(
        with_distributed_rank(timeline, CELL_KEY_COLUMNS, ["landed_at"], "turn")
    )
    previous_values = timeline.selectExpr(
        *CELL_KEY_COLUMNS, "turn + 1 AS turn", "value AS before"
    )
    changes = timeline.join(
        previous_values.hint("merge"), [*CELL_KEY_COLUMNS, "turn"], "left"
    ).filter("before IS DISTINCT FROM value")
    versions = checkpoint(
        with_distributed_rank(changes, CELL_KEY_COLUMNS, ["landed_at"], "version")
    )
    next_versions = versions.selectExpr(
        *CELL_KEY_COLUMNS, "version - 1 AS version", "landed_at AS valid_to"
    )
    return versions.join(
        next_versions.hint("merge"), [*CELL_KEY_COLUMNS, "version"], "left"
    ).selectExpr(_VERSION_COLUMNS)


def deduplicate_server_cells(
    server_values: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return one row per server cell. Overlapping exports contain duplicates but never conflicting values."""
    return server_values.select(*CELL_KEY_COLUMNS, "value", *extra_columns).distinct()


def _merge_action() -> Column:
    return expr(
        """CASE WHEN incoming IS NULL THEN 'kept' WHEN is_stored IS NULL THEN 'inserted'
                WHEN incoming = value THEN 'unchanged' ELSE 'updated' END"""
    )


def merge_cells(
    stored: DataFrame,
    incoming: DataFrame,
    n_cells: int = 0,
    sizes: SizeEstimates | None = None,
) -> DataFrame:
    """Upsert one incoming value per cell into the stored cells and record the ``action`` taken. No cell is deleted.

    If ``incoming`` is already partitioned by the per-period ``sizes``, only ``stored`` is shuffled. Otherwise both
    sides share one shuffle, sized for ``n_cells`` in total. The result is clustered by period.
    """
    partition_by_period = partial(
        gather, keys=REPORT_KEY[::-1], n_values=n_cells, in_order=True, sizes=sizes
    )
    target = stored.selectExpr(*CELL_KEY_COLUMNS, "value", "true AS is_stored")
    source = incoming.selectExpr(
        *CELL_KEY_COLUMNS, "value AS incoming", *get_partition_id_columns(incoming)
    )
    if sizes:
        join_condition = [
            *(expr(f"held.{key} <=> sent.{key}") for key in CELL_KEY_COLUMNS),
            expr(f"held.{PARTITION_ID_COLUMN} = sent.{PARTITION_ID_COLUMN}"),
        ]
        joined = (
            partition_by_period(target)
            .alias("held")
            .join(source.alias("sent").hint("merge"), join_condition, "full")
        )
        key_exprs = (
            f"coalesce(held.{key}, sent.{key}) AS {key}" for key in CELL_KEY_COLUMNS
        )
        merged = joined.selectExpr(*key_exprs, "value", "is_stored", "incoming")
    else:
        cell_window = Window.partitionBy(CELL_KEY_COLUMNS)
        window_cols = {
            "incoming": F.max("incoming").over(cell_window),
            "is_held": F.max("is_stored").over(cell_window),
        }
        unioned = partition_by_period(
            target.unionByName(source, allowMissingColumns=True)
        )
        merged = unioned.withColumns(window_cols).filter("is_stored <=> is_held")
    return merged.select(
        *CELL_KEY_COLUMNS,
        coalesce("incoming", "value").alias("value"),
        _merge_action().alias("action"),
    )


def repartition_for_upsert(
    table: Table, reports: Reports, n_rows: Mapping[str, int]
) -> Reports:
    """Partition the reports by period, sized for both their ``n_rows`` per period and the table's existing cells."""
    stored_counts = dict(table.read(n_rows).groupBy("period").count().collect())
    total_rows = sum(n_rows.values())
    sizes = {
        period: reports.n_figures * n // total_rows + stored_counts.get(period, 0)
        for period, n in n_rows.items()
    }
    return replace(
        reports.by_period(),
        period_sizes={period: size for period, size in sizes.items() if size},
    )


def upsert(
    table: Table,
    incoming: DataFrame,
    periods: Iterable[str],
    n_incoming: int = 0,
    sizes: SizeEstimates | None = None,
) -> DataFrame:
    """Upsert about ``n_incoming`` cells for the given periods into a period-partitioned table and return its contents.

    If the cells come from reports prepared by :func:`repartition_for_upsert`, pass their ``sizes`` to avoid reshuffling them.
    """
    periods = list(periods)
    stored = table.read(periods)
    n_cells = sum(sizes.values()) if sizes else stored.count() + n_incoming
    table.as_arranged().replace(merge_cells(stored, incoming, n_cells, sizes), periods)
    action = when(col("period").isin(periods), col("action")).otherwise("kept")
    return table.read().withColumn("action", action)


def delta_payloads(
    reports: Reports, server_values: DataFrame, mapping: DataFrame
) -> DataFrame:
    """Build payloads containing only the latest values that are missing or different on the server.

    A cell is included in a payload for every dataset that its data element is mapped to.
    """
    published = server_values.filter(
        col("data_element").isin([target.data_element for target in reports.targets])
    )
    grouped_by_line = gather(
        published.dropna(subset=LINE_KEY), REPORT_KEY, reports.n_figures
    ).groupBy(LINE_KEY)
    server_lines = grouped_by_line.agg(
        expr("map_from_entries(collect_set(struct(data_element, value)))")
    )
    server_lines = server_lines.toDF("held_unit", "held_period", "held_combo", "held")
    # Use array_contains so Spark does not treat the combo as an equi-join key, which would reshuffle the reports.
    combo_condition = "array_contains(array(held_combo), category_option_combo)"
    join_condition = expr(
        f"org_unit = held_unit AND period = held_period AND {combo_condition}"
    )
    latest = reports.deliverable().latest()
    joined_reports = replace(
        latest,
        rows=latest.rows.join(server_lines.hint("merge"), join_condition, "left"),
    )
    data_sets = mapping.select("data_element", "data_set").distinct()

    def build_changed_payloads(figures: DataFrame) -> DataFrame:
        changed_values = figures.filter(
            "value IS DISTINCT FROM held[data_element]"
        ).drop("data_set")
        return payloads.group_into_payloads(
            lookup_join(changed_values, data_sets, ["data_element"])
        )

    return joined_reports.reduce(build_changed_payloads)

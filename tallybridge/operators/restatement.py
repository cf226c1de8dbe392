"""Maintain a stored table of data values: full loads, monthly restatements and mapping changes."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tallybridge.functions.periods import parse_month, format_period
from tallybridge.operators.conversion import (
    VALUE_COLUMNS,
    data_values,
    load_reports,
    resolve_reports,
)
from tallybridge.operators.mapping import resolve_mappings
from tallybridge.operators.scaling import lookup_join, checkpoint_with_stats
from tallybridge.sources.catalog import Catalog
from tallybridge.sources.table import Table, rebalance_by_partition


def restate_periods(
    table: Table,
    catalog: Catalog,
    months: Iterable[date | str] | None = None,
    columns: list[str] = VALUE_COLUMNS,
) -> DataFrame:
    """Convert the given months (all by default), write them to a period-partitioned table and return its contents.

    Each month's partition is fully overwritten, even if it is now empty; other partitions are untouched.
    Writes the distinct rows of ``columns``, and raises ``ValueError`` if the existing table has different columns.
    """
    month_dates = None if months is None else [parse_month(month) for month in months]
    periods = (
        None
        if month_dates is None
        else [format_period(month_date) for month_date in month_dates]
    )
    if table.exists() and (existing_columns := table.read([]).columns) != columns:
        raise ValueError(
            f"{table.path} has the columns {existing_columns}, and not {columns}"
        )
    reports = load_reports(catalog, month_dates)
    if columns == VALUE_COLUMNS:
        table.as_arranged().replace(data_values(reports.by_period()), periods)
    else:
        table.replace(
            reports.reduce(lambda values: values.select(columns).distinct()), periods
        )
    return table.read()


def apply_mapping_changes(
    table: Table, catalog: Catalog, previous_mapping: DataFrame, changelog: Table
) -> DataFrame:
    """Update a table of data values built with ``previous_mapping`` to match the current mapping sheet.

    Only newly mapped columns are converted; existing values are remapped or deleted in place.
    Each changed value is written to ``changelog`` with its ``change`` type and its old and new targets,
    and those rows are returned. The table is updated in a single commit, and rerunning leaves it unchanged.
    """
    mapping = checkpoint_with_stats(resolve_mappings(catalog["element_map"]))
    targets = mapping.bounding(
        mapping.rows.selectExpr("map_key AS db_column", "data_set", "data_element")
    )
    newly_mapped = mapping.rows.join(
        previous_mapping.select("map_key"), "map_key", "left_anti"
    )
    reports = resolve_reports(
        catalog.views(), newly_mapped, catalog["org_units"], catalog["option_combos"]
    )

    def remap_targets(values: DataFrame) -> DataFrame:
        old_values = values.withColumnsRenamed(
            {"data_set": "old_data_set", "data_element": "old_data_element"}
        )
        change_expr = """CASE WHEN data_set IS NULL THEN 'removed'
            WHEN data_set != old_data_set OR data_element != old_data_element THEN 'refiled' END"""
        return lookup_join(old_values, targets, ["db_column"], "left").withColumn(
            "change", expr(change_expr)
        )

    existing = remap_targets(table.read())
    already_loaded = existing.filter(
        col("db_column").isin([target.map_key for target in reports.targets])
    )
    if already_loaded.isEmpty():
        missing = data_values(reports.by_period())
    else:
        missing = rebalance_by_partition(
            data_values(reports).subtract(already_loaded.select(VALUE_COLUMNS)),
            "period",
        )
    added = missing.withColumn("change", lit("added"))
    changed = existing.filter("change IS NOT NULL").unionByName(
        added, allowMissingColumns=True
    )
    key_columns = VALUE_COLUMNS[:5]
    target_columns = VALUE_COLUMNS[5:]
    changelog.as_arranged().replace(
        changed.select(
            *key_columns, "change", "old_data_set", "old_data_element", *target_columns
        )
    )

    if periods := changelog.partitions():
        unchanged = remap_targets(table.read(periods)).filter("change IS NULL")
        updated = unchanged.unionByName(changelog.read().filter("change != 'removed'"))
        table.as_arranged().replace(updated.select(VALUE_COLUMNS), periods)
    return changelog.read()

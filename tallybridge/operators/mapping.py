"""Resolve the mapping sheet, which maps view columns to data elements and datasets."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_distinct,
    expr,
    lit,
    max_by,
)

from tallybridge.sources.schemas import MAPPING_COLUMNS
from tallybridge.sources.views import KEY_COLUMNS, View

log = logging.getLogger(__name__)

# Columns whose map key contains this substring are helper columns and are never published.
HELPER_MARKER = "drop"


class ColumnTarget(NamedTuple):
    """The data element and dataset that a view column is mapped to."""

    map_key: str
    sheet_row: int
    data_element: str
    data_set: str
    n_targets: int


def map_key() -> Column:
    return concat("db_view", lit("__"), "db_column")


def resolve_mappings(sheet: DataFrame) -> DataFrame:
    """Return one target per ``map_key``, taken from the complete row with the highest ``sheet_row``.

    ``n_targets`` is the number of distinct targets that the sheet lists for the key.
    """
    complete_rows = sheet.dropna(subset=MAPPING_COLUMNS)
    candidate = expr(
        "struct(sheet_row, db_view, db_column, element_id AS data_element, dataset_id AS data_set)"
    )
    return (
        complete_rows.groupBy(map_key().alias("map_key"))
        .agg(
            F.max(candidate).alias("winner"),
            count_distinct("element_id", "dataset_id").alias("n_targets"),
        )
        .select("map_key", "winner.*", "n_targets")
    )


def warn_on_conflicting_targets(mapping: DataFrame) -> None:
    """Log a warning for each key that the sheet maps to multiple targets."""
    for target in (
        mapping.filter("n_targets > 1").select(*ColumnTarget._fields).toLocalIterator()
    ):
        _log_target_conflict(ColumnTarget(*target))


def _log_target_conflict(target: ColumnTarget) -> None:
    log.warning(
        "%s has %d targets; sheet row %d is used",
        target.map_key,
        target.n_targets,
        target.sheet_row,
    )


def get_targets(mapping: DataFrame, keys: Iterable[str]) -> dict[str, ColumnTarget]:
    """Return the targets for the given keys, omitting unmapped keys. Collects at most one row per key."""
    rows = (
        mapping.filter(col("map_key").isin(list(keys)))
        .select(*ColumnTarget._fields)
        .collect()
    )
    return {row.map_key: ColumnTarget(*row) for row in rows}


def get_view_targets(
    mapping: DataFrame, views: Sequence[View]
) -> dict[str, ColumnTarget]:
    """Return the targets for the measures present in the views."""
    return get_targets(
        mapping, (view.map_key(measure) for view in views for measure in view.measures)
    )


def is_helper_column(key: str, marker: str | None = HELPER_MARKER) -> bool:
    return marker is not None and marker in key


def get_published_targets(
    mapping: DataFrame, views: Sequence[View], marker: str | None = HELPER_MARKER
) -> list[ColumnTarget]:
    """Return the targets for the measures to publish, in view and column order."""
    targets = get_view_targets(mapping, views)
    for key, target in targets.items():
        if is_helper_column(key, marker):
            log.warning(
                "%s is mapped but not published, because its name contains %r",
                key,
                marker,
            )
        elif target.n_targets > 1:
            _log_target_conflict(target)
    keys = (view.map_key(measure) for view in views for measure in view.measures)
    return [
        targets[key]
        for key in keys
        if key in targets and not is_helper_column(key, marker)
    ]


def get_mapped_view_names(mapping: DataFrame) -> list[str]:
    """Return the sorted, distinct view names in the mapping. Each view is scanned separately."""
    return sorted({name for (name,) in mapping.select("db_view").collect()})


def get_published_measures(mapping: DataFrame) -> dict[str, list[str]]:
    """Return the columns to publish for each mapped view, without checking that they exist in its schema."""
    measures: dict[str, list[str]] = {}
    for key, view, column in sorted(
        mapping.select("map_key", "db_view", "db_column").collect()
    ):
        measures.setdefault(view, []).extend(
            [] if is_helper_column(key) or column in KEY_COLUMNS else [column]
        )
    return measures


def with_dataset_names(rows: DataFrame, sheet: DataFrame) -> DataFrame:
    """Add ``dataset_name`` from the last mapped sheet row that names the ``data_set``, falling back to its ID."""
    dataset_names = (
        sheet.dropna(subset=["db_column", "element_id", "dataset_name"])
        .groupBy(col("dataset_id").alias("data_set"))
        .agg(max_by("dataset_name", "sheet_row").alias("dataset_name"))
    )
    return rows.join(dataset_names, "data_set", "left").withColumn(
        "dataset_name", coalesce("dataset_name", "data_set")
    )

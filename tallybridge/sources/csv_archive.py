"""Reader for CSV extracts written by other tools or affected by schema drift (added, dropped or reordered columns).

The only assumption is that each file's first record is a header. All fields are read as strings,
so malformed values are counted and never silently dropped.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    from_csv,
    get,
    lit,
    nullif,
    regexp_extract,
    size,
    when,
)
from pyspark.sql.types import BooleanType, DataType, DoubleType, FloatType, StructType

from tallybridge.functions.expressions import prevent_inlining, quoted
from tallybridge.operators.scaling import checkpoint_with_stats
from tallybridge.session import park
from tallybridge.sources import csv_records
from tallybridge.sources.staging import CSV_READ_OPTIONS
from tallybridge.sources.views import KEY_COLUMNS, View, month_column, place_columns

log = logging.getLogger(__name__)

_EXTRACT_NAME_PATTERN = r"^(.+)-([0-9]{4}-[0-9]{2}-01)\.csv\z"
_FIELD_OPTIONS = {
    key: value
    for key, value in CSV_READ_OPTIONS.items()
    if key not in ("header", "lineSep")
}


class Extracts(NamedTuple):
    """A view read from CSV files, with details of skipped files and unparseable values.

    ``set_aside`` lists the ``file`` and ``header`` of files skipped for a missing place or month column.
    ``n_unreadable`` counts the non-empty values that failed to parse, by map key.
    """

    view: View | None
    set_aside: DataFrame
    n_unreadable: dict[str, int]


def extract_file_filter(view_name: str, months: Iterable[date] | None = None) -> Column:
    """Build a predicate matching a view's ``VIEW-yyyy-MM-01.csv`` files for the given months (default: all)."""
    file_view, file_month = (
        regexp_extract("_metadata.file_name", _EXTRACT_NAME_PATTERN, group)
        for group in (1, 2)
    )
    return (file_view == view_name) & (
        file_month != ""
        if months is None
        else file_month.isin([day.isoformat() for day in months])
    )


def read_extracts(
    spark: SparkSession,
    path: str,
    view_name: str,
    measures: Sequence[str],
    schema: str | None = None,
    file_filter: Column | None = None,
) -> Extracts:
    """Read the CSV files under ``path`` that match the optional ``file_filter``, each using its own header.

    The view has the full place key, at any level, in ``district``, the month and label as strings, and
    the ``measures`` as integers; missing columns are null. A declared ``schema`` determines the place
    columns and which measures are booleans or doubles. Without one, place columns are inferred from each
    header, and ``True`` and ``False`` are accepted in any measure. Files are parsed in a single scan
    regardless of the number of layouts, and large files are split across tasks.
    """
    splits = checkpoint_with_stats(
        csv_records.plan_splits(spark, path, file_filter), all=collect_set("header")
    )
    headers = [list(header) for header in splits.totals["all"]]
    files = splits.rows.filter("start = 0")
    if not headers and not schema:
        return Extracts(None, files.select("file", "header"), {})

    declared_types = (
        {field.name: field.dataType for field in StructType.fromDDL(schema)}
        if schema
        else {}
    )
    present_measures = (
        measure for measure in measures if any(measure in header for header in headers)
    )
    columns = [month_column(view_name), "disaggregation_value", *present_measures]
    layouts = {}
    for header in headers:
        place = place_columns(declared_types or header)
        if missing := [
            column for column in (*place, columns[0]) if column not in header
        ]:
            log.warning(
                "Setting aside the files of %s that have the columns %s and so lack %s",
                view_name,
                header,
                missing,
            )
        else:
            layouts[tuple(header)] = [
                header.index(column) if column in header else -1
                for column in (*columns, *place)
            ]
    layout_cases = (
        when(col("header") == lit(list(header)), i) for i, header in enumerate(layouts)
    )
    layout_index = coalesce(*layout_cases, lit(None).cast("int"))

    record_schema = ", ".join(
        f"_c{i} STRING" for i in range(max([1, *map(len, layouts)]))
    )
    records = csv_records.read_records(
        splits.rows.filter(layout_index.isNotNull()), layout_index
    ).select(
        get(lit(list(layouts.values())).cast("ARRAY<ARRAY<INT>>"), "tag").alias(
            "positions"
        ),
        prevent_inlining(from_csv("record", record_schema, _FIELD_OPTIONS)).alias(
            "parsed"
        ),
    )
    records = records.selectExpr("positions", "array(parsed.*) AS fields")
    *values, place_prefix, place_suffix = (
        expr(f"get(fields, get(positions, {i}))") for i in range(len(columns) + 2)
    )
    place = when(
        size("positions") > len(columns) + 1,
        concat(place_prefix, lit("."), place_suffix),
    ).otherwise(place_prefix)
    view, n_unreadable = _cast_measures(
        View(view_name, records.select(place, *values).toDF("district", *columns)),
        declared_types,
    )
    return Extracts(
        view, files.filter(layout_index.isNull()).select("file", "header"), n_unreadable
    )


def _cast_measures(
    view: View, declared_types: Mapping[str, DataType]
) -> tuple[View, dict[str, int]]:
    """Cast the view's string measures to numbers, materialize the result and count unparseable values."""

    def normalize_measure(measure: str) -> Column:
        text = nullif(col(quoted(measure)), lit(""))
        data_type = declared_types.get(measure)
        if data_type is None:
            return when(text == "True", "1").when(text == "False", "0").otherwise(text)
        if isinstance(data_type, BooleanType):
            return coalesce(text.try_cast(data_type).cast("int").cast("string"), text)
        if isinstance(data_type, (FloatType, DoubleType)):
            # Map unparseable text to infinity so that it still counts as non-empty but invalid.
            return coalesce(
                text.try_cast(data_type), when(text.isNotNull(), float("inf"))
            )
        return text

    key_cols = [column for column in view.types if column in KEY_COLUMNS]
    view = View(
        view.name,
        view.rows.select(
            *key_cols,
            *(normalize_measure(measure).alias(measure) for measure in view.measures),
        ),
    )
    measures_by_alias = {
        f"figure_{i}": measure for i, measure in enumerate(view.measures)
    }
    value_cols = (
        view.value(measure).alias(alias) for alias, measure in measures_by_alias.items()
    )
    empty_flags = (
        view.is_empty(measure).alias(f"no_{alias}")
        for alias, measure in measures_by_alias.items()
    )
    materialized = park(view.rows.select(*key_cols, *value_cols, *empty_flags))
    error_count_exprs = [
        f"count_if({alias} IS NULL AND NOT no_{alias})" for alias in measures_by_alias
    ]
    error_counts = (
        materialized.selectExpr(error_count_exprs).first() if measures_by_alias else ()
    )
    typed_df = materialized.select(
        *key_cols,
        *(col(alias).alias(measure) for alias, measure in measures_by_alias.items()),
    )
    return View(view.name, typed_df), dict(
        zip(map(view.map_key, view.measures), error_counts)
    )

"""Catalog of a job's inputs: a directory of named tables plus any additional view sources."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import AtomicType

from tallybridge.functions.periods import parse_month
from tallybridge.session import run_concurrently, park
from tallybridge.sources import exports, schemas
from tallybridge.sources.files import Folder
from tallybridge.sources.views import (
    ViewDefinition,
    View,
    ViewSource,
    read_view_definition,
)

log = logging.getLogger(__name__)

# Tables that can be read from their native export file when NAME.parquet is absent.
_EXPORT_READERS = {
    "element_map": ("element_map.csv", exports.read_sheet),
    "element_template": ("element_template.json", exports.read_template),
    "org_units": ("org_units.json", exports.ORG_UNITS.read),
    "option_combos": ("option_combos.json", exports.OPTION_COMBOS.read),
    "category_combos": ("category_combos.json", exports.CATEGORY_COMBOS.read),
    "metadata_docs": ("metadata_docs.json", exports.read_documents),
}


@dataclass
class Catalog:
    """The input tables under ``path``, each stored as a file or directory named ``NAME.parquet``.

    Views are resolved first from the external ``sources``, such as a database, then from the tables
    (any table with place and month columns qualifies), and then from the ``.sql`` files in the
    ``definitions`` directory. ``view_schemas`` declares the schemas of the standard views.
    DataFrames in ``given`` override the tables of the same name.
    """

    spark: SparkSession
    path: str
    view_schemas: Mapping[str, str] = field(
        default_factory=lambda: schemas.VIEW_SCHEMAS
    )
    definitions: str | None = None
    sources: Sequence[ViewSource] = ()
    given: Mapping[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def of(cls, spark: SparkSession, data: Inputs) -> Catalog:
        return data if isinstance(data, Catalog) else cls(spark, data)

    @cached_property
    def folder(self) -> Folder:
        return Folder(self.spark, self.path)

    def with_tables(self, **overrides: DataFrame) -> Catalog:
        return replace(self, given={**self.given, **overrides})

    def with_definitions_run(self) -> Catalog:
        """Return a catalog with the mapped SQL-defined views materialized, for jobs that fully scan them repeatedly.

        Otherwise each scan reruns their queries, including shuffles. Views whose schema Parquet may not support
        are not materialized.
        """
        sql_views = (
            [self.view(name) for name in self.named_views() if self.definition(name)]
            if self.definitions
            else []
        )
        to_materialize = {
            view.name: view.rows
            for view in sql_views
            if view.is_convertible and _has_simple_schema(view.rows)
        }
        materialized = run_concurrently(
            self.spark, (partial(park, df) for df in to_materialize.values())
        )
        return (
            self.with_tables(**dict(zip(to_materialize, materialized)))
            if to_materialize
            else self
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.given:
            return self.given[name]
        return (
            self._sheet
            if name == "element_map"
            else self._read(name, self.schema(name))
        )

    def schema(self, name: str) -> str | None:
        """Return the declared schema of a table, or None if it has none."""
        return self.view_schemas.get(name) or schemas.TABLE_SCHEMAS.get(name)

    def view(self, name: str) -> View | None:
        """Resolve a view by exact name, returning None if it is not found."""
        for source in self.sources:
            if view := source.view(name):
                return view
        if name in self.table_names:
            view = View(name, self[name])
            return view if view.is_convertible else None
        query = read_view_definition(self.spark, self.definitions, name)
        return None if query is None else View(name, self._run(query))

    def views(self, months: Iterable[date | str] | None = None) -> list[View]:
        """Return the declared and mapped views that exist, optionally filtered to the given months."""
        month_dates = (
            None if months is None else [parse_month(month) for month in months]
        )
        return [view.in_months(month_dates) for view in self._views]

    def definition(self, name: str) -> ViewDefinition | None:
        """Return a view's SQL definition, or None unless Spark computes the view from the catalog's tables."""
        query = (
            None
            if name in self.table_names
            else read_view_definition(self.spark, self.definitions, name)
        )
        return (
            None
            if query is None or any(source.view(name) for source in self.sources)
            else ViewDefinition(query)
        )

    def named_views(self) -> list[str]:
        """Return the view names referenced by complete mapping sheet rows, whether or not the views exist."""
        mapped_views = (
            self["element_map"].dropna(subset=schemas.MAPPING_COLUMNS).select("db_view")
        )
        return sorted({name for (name,) in mapped_views.collect()})

    def landing_views(self) -> list[str]:
        """Return the names of views that can land as files: declared views and mapped views stored as tables.

        Logs a warning for any other mapped view.
        """
        names = list(self.view_schemas)
        for name in (
            name for name in self.named_views() if name not in self.view_schemas
        ):
            if name in self.table_names and View(name, self[name]).is_convertible:
                names.append(name)
            else:
                log.warning(
                    "The mapping names the view %r, which is no stored table, so it cannot land",
                    name,
                )
        return names

    @cached_property
    def _views(self) -> list[View]:
        mapped_names = self.named_views()
        views = {
            name: self.view(name)
            for name in dict.fromkeys([*self.view_schemas, *mapped_names])
        }
        for name in mapped_names:
            if not views[name]:
                log.warning(
                    "The mapping names the view %r, which is found nowhere", name
                )
            elif not views[name].is_convertible:
                raise ValueError(f"The view {name} lacks its place or month column")
        return [view for view in views.values() if view]

    @cached_property
    def _sheet(self) -> DataFrame:
        return exports.enforce_sheet_schema(self._read("element_map", None))

    @cached_property
    def table_names(self) -> set[str]:
        stored_names = (
            name.removesuffix(".parquet")
            for name in self.folder.names()
            if name.endswith(".parquet")
        )
        return {*stored_names, *self.given}

    def _read(self, name: str, schema: str | None) -> DataFrame:
        if name in _EXPORT_READERS and not self.folder.exists(f"{name}.parquet"):
            file_name, read_export = _EXPORT_READERS[name]
            return read_export(self.spark, f"{self.folder.path}/{file_name}")
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(f"{self.folder.path}/{name}.parquet")

    def _run(self, query: str) -> DataFrame:
        """Run a query with its referenced tables bound as CTEs, leaving no temp views in the session."""
        tables = {
            name: self[name] for name in ViewDefinition(query).reads(self.table_names)
        }
        ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
        escaped_query = query.replace("{", "{{").replace("}", "}}")
        return self.spark.sql(
            f"WITH {ctes} SELECT * FROM ({escaped_query}\n)" if tables else query,
            **tables,
        )


def _has_simple_schema(df: DataFrame) -> bool:
    """Return whether all columns have case-insensitively unique names and atomic types."""
    has_unique_names = len({name.lower() for name in df.columns}) == len(df.columns)
    return has_unique_names and all(
        isinstance(column.dataType, AtomicType) for column in df.schema
    )


# A plan's input: the path to a directory of tables, or a catalog that can include other sources.
Inputs = str | Catalog

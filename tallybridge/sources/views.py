"""Column conventions and SQL definitions for wide-format source views."""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property, reduce
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import DataType

from tallybridge.functions import numbers, periods
from tallybridge.sources.files import Folder

# Dimension columns for location, time and disaggregation. Every other column is a measure.
KEY_COLUMNS = (
    "district",
    "shehia",
    "supervisory_area_uuid",
    "reported_month",
    "issued_month",
    "disaggregation_value",
    "landed_at",
)
SQL_VIEW_PREFIX = "sql_"
MONTHLY_REFRESH_DIRECTIVE = "-- refresh: by month"


def place_columns(columns: Collection[str]) -> list[str]:
    """Return the columns that identify a place. They depend on the view's schema, not on row values."""
    if "shehia" in columns:
        return ["district", "shehia"]
    return [
        "supervisory_area_uuid" if "supervisory_area_uuid" in columns else "district"
    ]


def month_column(view_name: str) -> str:
    return "issued_month" if "referral" in view_name else "reported_month"


@dataclass(frozen=True)
class View:
    """A named batch or streaming DataFrame with place, month, label and measure columns."""

    name: str
    rows: DataFrame

    @cached_property
    def types(self) -> dict[str, DataType]:
        return {field.name: field.dataType for field in self.rows.schema}

    @property
    def measures(self) -> list[str]:
        return [column for column in self.types if column not in KEY_COLUMNS]

    @property
    def month_column(self) -> str:
        return month_column(self.name)

    @property
    def place_columns(self) -> list[str]:
        return place_columns(self.types)

    @property
    def is_convertible(self) -> bool:
        """Whether the view has the required place and month columns."""
        return {*self.place_columns, self.month_column} <= self.types.keys()

    @property
    def place(self) -> Column:
        """The place lookup key: the place columns joined with dots, or null if any of them is null."""
        return expr(
            " || '.' || ".join(f"string({column})" for column in self.place_columns)
        )

    @property
    def period(self) -> Column:
        return periods.month_start_to_period(
            self.month_column, self.types[self.month_column]
        )

    def optional(self, column: str, data_type: str = "STRING") -> Column:
        """Return the column cast to ``data_type``, or a typed null if the view does not have it."""
        return expr(
            f"CAST({column if column in self.types else 'NULL'} AS {data_type})"
        )

    def map_key(self, measure: str) -> str:
        return f"{self.name}__{measure}"

    def value(self, measure: str) -> Column:
        return numbers.truncate_to_long(measure, self.types[measure])

    def is_empty(self, measure: str) -> Column:
        return numbers.is_empty(measure, self.types[measure])

    def in_months(self, months: Iterable[date | str] | None) -> View:
        """Filter to rows dated exactly the first day of one of ``months``. ``None`` keeps all rows."""
        if months is None:
            return self
        month_starts = [periods.parse_month(month) for month in months]
        predicate = periods.in_months(
            self.month_column, self.types[self.month_column], month_starts
        )
        return View(self.name, self.rows.filter(predicate))

    def extract(self, month: date | str) -> View:
        """Extract one month of the view. For referral views, also copy the month column to ``reported_month``."""
        if self.month_column not in self.types:
            raise ValueError(f"The view {self.name} has no column {self.month_column}")
        df = self.in_months([month]).rows
        if self.month_column != "reported_month":
            df = df.drop("reported_month").withColumn(
                "reported_month", col(self.month_column)
            )
        return View(self.name, df)


class ViewSource(Protocol):
    """Interface for looking up views by their name in the mapping sheet."""

    def view(self, name: str) -> View | None: ...


def union_views(
    views: Sequence[View],
    extra_columns: Callable[[View], list[Column]] = lambda view: [],
) -> DataFrame:
    """Union the views into one DataFrame with db_view, place, period, label, landed_at and ``extra_columns``.

    Spark pushes column pruning down to the scans, so columns the caller does not use are never read.
    """
    if not views:
        raise ValueError("There is no view to read")
    dfs = [
        view.rows.select(
            lit(view.name).alias("db_view"),
            view.place.alias("place"),
            view.period.alias("period"),
            view.optional("disaggregation_value").alias("label"),
            view.optional("landed_at", "TIMESTAMP_NTZ").alias("landed_at"),
            *extra_columns(view),
        )
        for view in views
    ]
    return reduce(DataFrame.union, dfs)


class ViewDefinition(NamedTuple):
    """The SQL query that defines a view."""

    text: str

    @property
    def works_by_month(self) -> bool:
        """Whether a comment directive declares that each output month depends only on input rows from that month."""
        return MONTHLY_REFRESH_DIRECTIVE in map(str.strip, self.text.splitlines())

    def reads(self, table_names: Iterable[str]) -> list[str]:
        """Return the table names that appear in the query text."""
        tokens = set(re.findall(r"\w+", self.text.lower()))
        return sorted(name for name in table_names if name.lower() in tokens)


def read_view_definition(
    spark: SparkSession, definitions_dir: str | None, name: str
) -> str | None:
    """Read the query for the view ``sql_NAME`` from ``NAME.sql`` in ``definitions_dir``, if it exists."""
    if definitions_dir is None or not re.fullmatch(rf"{SQL_VIEW_PREFIX}[\w-]+", name):
        return None
    folder = Folder(spark, definitions_dir)
    file_name = f"{name.removeprefix(SQL_VIEW_PREFIX)}.sql"
    return (
        folder.read_text(file_name).strip().rstrip(";")
        if folder.exists(file_name)
        else None
    )


def list_sql_view_names(spark: SparkSession, definitions_dir: str) -> list[str]:
    """List the views defined by the ``.sql`` files in ``definitions_dir``."""
    sql_files = [
        name for name in Folder(spark, definitions_dir).names() if name.endswith(".sql")
    ]
    return [SQL_VIEW_PREFIX + name.removesuffix(".sql") for name in sql_files]

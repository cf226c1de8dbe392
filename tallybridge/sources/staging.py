"""Monthly CSV extracts of the views that are human-readable and round-trip losslessly through Spark."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from datetime import date
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallybridge.functions.periods import parse_month, format_period
from tallybridge.sources.table import Table
from tallybridge.sources.views import View

_PERIOD_COLUMN = "staged_period"

_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Null is written as an empty field and an empty string as "". The reader would parse both as null
# unless nullValue is set to a sentinel that never occurs in the data.
CSV_READ_OPTIONS = _CSV_DIALECT | {"multiLine": True, "nullValue": uuid.uuid4().hex}
# Multiline CSV is not splittable, so each file is read by a single task and its size must be capped.
CSV_WRITE_OPTIONS = _CSV_DIALECT | {
    "maxRecordsPerFile": 1_000_000,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


class Staging:
    """A staging area with one directory per view and month, plus a snapshot of each month's mapping."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def stage(self, view: View, months: Iterable[date | str] | None = None) -> None:
        """Overwrite the view's partitions for the given months (all by default), even where there are no new rows.

        Rows that are not dated the first day of a month are not staged.
        """
        months = None if months is None else list(months)
        df = (
            view.in_months(months)
            .rows.withColumn(_PERIOD_COLUMN, view.period)
            .dropna(subset=_PERIOD_COLUMN)
        )
        self._view_table(view.name).replace(df, _months_to_periods(months))

    def view(
        self, name: str, months: Iterable[date | str] | None = None
    ) -> View | None:
        """Read the given months of a staged view with its original schema. Return None if it was never staged."""
        table = self._view_table(name)
        return (
            View(name, table.read(_months_to_periods(months)).drop(_PERIOD_COLUMN))
            if table.exists()
            else None
        )

    def snapshot_mapping(self, mapping_df: DataFrame, month: date | str) -> None:
        """Save a snapshot of the mapping used to extract a month."""
        (period,) = _months_to_periods([month])
        self._table("mapping").replace(
            mapping_df.withColumn(_PERIOD_COLUMN, lit(period)), [period]
        )

    def mapping(self, month: date | str) -> DataFrame:
        return (
            self._table("mapping")
            .read(_months_to_periods([month]))
            .drop(_PERIOD_COLUMN)
        )

    def _view_table(self, name: str) -> Table:
        return self._table(f"views/{quote(name, safe='')}")

    def _table(self, name: str) -> Table:
        """Return a staging table. Views are already roughly clustered by month, so writes skip the shuffle."""
        path = f"{self.folder}/{name}"
        return Table(
            self.spark,
            path,
            _PERIOD_COLUMN,
            "csv",
            CSV_READ_OPTIONS,
            CSV_WRITE_OPTIONS,
            rebalance=False,
        )


def _months_to_periods(months: Iterable[date | str] | None) -> list[str] | None:
    return (
        None
        if months is None
        else [format_period(parse_month(month)) for month in months]
    )

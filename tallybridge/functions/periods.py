"""Helpers for months, ``yyyyMM`` periods and the weekly run schedule. No time zone conversion is applied."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date, time, timedelta
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    col,
    date_sub,
    expr,
    floor,
    last_day,
    lit,
    lpad,
    make_date,
    next_day,
    substring,
    trunc,
)
from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType

from tallybridge.functions.expressions import quoted

_MONTH_START_PATTERN = "[0-9]{4}-(0[1-9]|1[0-2])-01"


class WeeklySchedule(NamedTuple):
    """Weekday and start time of the weekly run. Each run uploads the previous month's data."""

    weekday: str = "Thursday"
    start: time = time(8, 28)

    def first_run(self, period: Column | str) -> Column:
        """Return the start timestamp of the first run that uploads the period."""
        return self._run_after(last_day(period_start_date(period)))

    def last_run(self, period: Column | str) -> Column:
        """Return the start timestamp of the last run that uploads the period."""
        return self._run_after(
            date_sub(last_day(offset_month_start(period_start_date(period), 1)), 7)
        )

    def _run_after(self, day: Column) -> Column:
        start_offset = expr(f"INTERVAL '{self.start.isoformat()}' HOUR TO SECOND")
        return next_day(day, self.weekday).cast("timestamp_ntz") + start_offset


def parse_month(month: date | str) -> date:
    """Parse the first day of a month from a date or ``yyyy-MM-01`` string. Raise ``ValueError`` for any other value."""
    if not re.fullmatch(_MONTH_START_PATTERN, str(month)):
        raise ValueError(
            f"A month must be given by its first day, as yyyy-MM-01, not as {month!r}"
        )
    return date.fromisoformat(str(month))


def resolve_reporting_month(
    month: date | str | None = None, run_date: date | None = None
) -> date:
    """Return ``month`` if given, otherwise the month before ``run_date``, which defaults to today."""
    if month is not None:
        return parse_month(month)
    return ((run_date or date.today()).replace(day=1) - timedelta(days=1)).replace(
        day=1
    )


def format_period(month: date) -> str:
    return f"{month.year:04}{month.month:02}"


def month_start_to_period(column_name: str, data_type: DataType) -> Column:
    """Return ``yyyyMM`` if the column's ISO string starts with the first day of a month, otherwise null."""
    return _extract_period(quoted(column_name), data_type)


def date_to_period(column_name: str, data_type: DataType) -> Column:
    """Return ``yyyyMM`` if the column's ISO string starts with a valid month, otherwise null. The day is ignored."""
    column = quoted(column_name)
    is_date = isinstance(data_type, DateType)
    return _extract_period(
        (
            f"trunc({column}, 'month')"
            if is_date
            else f"left(string({column}), 7) || '-01'"
        ),
        data_type,
    )


def _extract_period(column_sql: str, data_type: DataType) -> Column:
    if isinstance(data_type, DateType):
        is_valid_sql = f"day({column_sql}) = 1 AND {column_sql} BETWEEN DATE'0000-01-01' AND DATE'9999-12-01'"
        period_sql = (
            f"lpad(string(year({column_sql}) * 100 + month({column_sql})), 6, '0')"
        )
    else:
        is_valid_sql = f"string({column_sql}) RLIKE '^{_MONTH_START_PATTERN}'"
        period_sql = f"replace(left(string({column_sql}), 7), '-', '')"
    return expr(f"CASE WHEN {is_valid_sql} THEN {period_sql} END")


def in_months(column_name: str, data_type: DataType, months: Sequence[date]) -> Column:
    """Build a filter that matches the first day of any of ``months`` and supports predicate pushdown."""
    column = col(quoted(column_name))
    if isinstance(data_type, DateType):
        return column.isin(list(months))
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        month_starts = [lit(month).cast(data_type) for month in months]
        predicates = [
            (column >= start) & (column < start + expr("INTERVAL 1 DAY"))
            for start in month_starts
        ]
    else:
        predicates = [
            column.cast("string").startswith(month.isoformat()) for month in months
        ]
    return reduce(or_, predicates, lit(False))


def is_monthly(period: str) -> Column:
    """Check whether the column holds a monthly period rather than a year, quarter, week or malformed value."""
    return col(period).rlike(r"^[0-9]{4}(0[1-9]|1[0-2])\z")


def _split_period(period: Column | str) -> tuple[Column, Column]:
    return substring(period, 1, 4).try_cast("int"), substring(period, 5, 2).try_cast(
        "int"
    )


def period_start_date(period: Column | str) -> Column:
    return make_date(*_split_period(period), lit(1))


def period_to_month_index(period: Column | str) -> Column:
    """Convert a period to the number of months since year 0, so that consecutive months differ by 1."""
    year, month = _split_period(period)
    return year * 12 + month - 1


def month_index_to_period(month_index: Column) -> Column:
    """Convert a month index to a ``yyyyMM`` period. Inverse of :func:`period_to_month_index`."""
    return lpad(
        (floor(month_index / 12) * 100 + month_index % 12 + 1).cast("string"), 6, "0"
    )


def offset_month_start(day: Column | str, months: int) -> Column:
    """Add ``months`` to ``day`` and truncate the result to the first day of the month."""
    return trunc(add_months(day, months), "month")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds elapsed between two ``TIMESTAMP_NTZ`` values."""
    return (end - start).cast("bigint")


def time_bucket(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains a ``TIMESTAMP_NTZ`` value."""
    elapsed_seconds = (timestamp - expr("TIMESTAMP_NTZ'0001-01-01 00:00:00'")).cast(
        "bigint"
    )
    return floor(elapsed_seconds / bucket_seconds)

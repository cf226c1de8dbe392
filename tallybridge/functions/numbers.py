"""Convert measures of any type to the integers that the server stores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
)

from tallybridge.functions.expressions import quoted

EXACT_DECIMAL_TYPE = "decimal(38,0)"

_FLOAT_TYPES = (FloatType, DoubleType)
_PLAIN_NUMBER_PATTERN = r"^-?[0-9]{1,18}+(?:\.[0-9]*+)?\z"
_NUMBER_PATTERN = r"^ *+[+-]?(?=\.?[0-9])[0-9]*+\.?[0-9]*+([eE][+-]?[0-9]++)? *+\z"


def truncate_to_long(name: str, data_type: DataType) -> Column:
    """Truncate the column toward zero, returning null if the result does not fit in a 64-bit integer.

    Booleans map to 1 and 0. Strings must be ASCII decimal numbers, with optional sign, decimal point,
    exponent and surrounding spaces. NaN, infinities and unsupported types return null.
    """
    column = quoted(name)
    if isinstance(data_type, StringType):
        return expr(_build_truncate_sql(column))
    if isinstance(data_type, _FLOAT_TYPES):
        in_range = f"{column} >= {-(2**63)}D AND {column} < {2**63}D"
        return expr(f"CASE WHEN {in_range} THEN CAST({column} AS BIGINT) END")
    if isinstance(data_type, DecimalType):
        return expr(f"try_cast({column} AS BIGINT)")
    if isinstance(data_type, (IntegralType, BooleanType)):
        return expr(f"CAST({column} AS BIGINT)")
    return expr("CAST(NULL AS BIGINT)")


def _build_truncate_sql(text: str) -> str:
    """Build SQL that truncates a numeric string via a decimal, since a double loses precision on large integers.

    The decimal has scale 19, so rounding can carry into the integer part only through 19 consecutive nines.
    The last of those is never part of a 64-bit integer, so it is safely replaced with zero before the cast.
    Plain numbers such as ``33.0``, the common case, take a fast path that drops the fractional part.
    """
    without_carry = rf"regexp_replace({text}, r'((?:9\.?){{18}})9', r'$1\0')"
    return f"""
        CASE
            WHEN {text} RLIKE r'{_PLAIN_NUMBER_PATTERN}' THEN CAST(substring_index({text}, '.', 1) AS BIGINT)
            WHEN {text} IS NULL OR {text} NOT RLIKE r'{_NUMBER_PATTERN}' THEN NULL
            WHEN abs(try_cast({text} AS DOUBLE)) < 0.5D THEN 0
            ELSE try_cast(try_cast({without_carry} AS DECIMAL(38, 19)) AS BIGINT)
        END"""


def is_empty(name: str, data_type: DataType) -> Column:
    """Check whether the measure is missing: null, or NaN in a floating-point column."""
    column = quoted(name)
    nan_check = f" OR isnan({column})" if isinstance(data_type, _FLOAT_TYPES) else ""
    return expr(f"{column} IS NULL{nan_check}")


def exact_sum(value: Column | str) -> Column:
    """Sum 64-bit integers as decimals to avoid overflow."""
    return F.sum(
        (col(value) if isinstance(value, str) else value).cast(EXACT_DECIMAL_TYPE)
    )


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide two columns as doubles, returning null if the denominator is 0."""
    return try_divide(col(numerator).cast("double"), col(denominator).cast("double"))


def median_of_sorted(values: str) -> Column:
    """Return the median of a sorted, non-empty array of doubles."""
    return expr(
        f"({values}[(size({values}) - 1) DIV 2] + {values}[size({values}) DIV 2]) / 2"
    )

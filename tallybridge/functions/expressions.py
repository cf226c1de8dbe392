"""Small helpers for building expressions."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, lit, parse_json, transform


def quoted(name: str) -> str:
    """Quote a column name as a Spark identifier, so that dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Build a SQL string literal for statements that take no parameters. Also prevents ``${name}`` substitution."""
    return (
        "'"
        + re.sub(r"['\\$\x00-\x1f]", lambda match: f"\\u{ord(match[0]):04x}", text)
        + "'"
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` once however often ``func`` references it."""
    return transform(array(value), func)[0]


def prevent_inlining(value: Column) -> Column:
    """Wrap an expensive expression so that the optimizer does not inline it into downstream expressions."""
    return explode(array(value))


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a constant string array, passed to the JVM as a single literal regardless of its length."""
    return parse_json(lit(json.dumps(list(values)))).cast("ARRAY<STRING>")

"""Column profiling and validation rules for the measures in the source views."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, lit, stack, struct

from tallybridge.sources.views import View, union_views


class ValidationRule(NamedTuple):
    """A row-level constraint on a view: ``measure`` must not exceed ``limit_measure``."""

    view: str
    measure: str
    limit_measure: str


def profile_columns(views: Sequence[View], mapping: DataFrame) -> DataFrame:
    """Compute empty, numeric and zero counts and min/max values per view, measure and period."""
    profiles = reduce(
        DataFrame.union, (_profile_view(view) for view in views if view.measures)
    )
    mapped_keys = mapping.selectExpr("map_key", "true AS mapped")
    return profiles.join(mapped_keys, "map_key", "left").selectExpr(
        "db_view",
        "measure",
        "period",
        "mapped IS NOT NULL AS mapped",
        "n_rows",
        "figures.*",
    )


def _profile_view(view: View) -> DataFrame:
    """Aggregate all of a view's measures in a single pass, then unpivot only the aggregated result."""
    parsed_cols = [view.period.alias("period")]
    agg_exprs = [expr("count(*) AS n_rows")]
    stack_args = []
    for i, measure in enumerate(view.measures):
        parsed_cols += [
            view.is_empty(measure).alias(f"empty_{i}"),
            view.value(measure).alias(f"value_{i}"),
        ]
        metrics = {
            "n_empty": f"count_if(empty_{i})",
            "n_numeric": f"count(value_{i})",
            "n_zero": f"count_if(value_{i} = 0)",
            "min_value": f"min(value_{i})",
            "max_value": f"max(value_{i})",
        }
        struct_fields = ", ".join(
            f"{agg_sql} AS {name}" for name, agg_sql in metrics.items()
        )
        agg_exprs.append(expr(f"struct({struct_fields}) AS figures_{i}"))
        stack_args += [lit(measure), lit(view.map_key(measure)), col(f"figures_{i}")]
    unpivoted = stack(lit(len(view.measures)), *stack_args).alias(
        "measure", "map_key", "figures"
    )
    summary = view.rows.select(parsed_cols).groupBy("period").agg(*agg_exprs)
    return summary.select(
        lit(view.name).alias("db_view"), "period", "n_rows", unpivoted
    )


def find_rule_violations(
    views: Sequence[View], rules: Sequence[ValidationRule]
) -> DataFrame:
    """Return one row per source row and violated rule. A null on either side is not a violation."""
    measures_by_view = {view.name: set(view.measures) for view in views}
    if invalid_rules := [
        rule
        for rule in rules
        if not {rule.measure, rule.limit_measure}
        <= measures_by_view.get(rule.view, set())
    ]:
        raise ValueError(
            f"These rules name a view or measure that does not exist: {invalid_rules}"
        )

    def build_comparisons(view: View) -> list[Column]:
        pairs = [
            struct(
                lit(rule.measure).alias("measure"),
                view.value(rule.measure).alias("value"),
                lit(rule.limit_measure).alias("limit_measure"),
                view.value(rule.limit_measure).alias("limit_value"),
            )
            for rule in rules
            if rule.view == view.name
        ]
        return [array(*pairs).alias("comparisons")]

    def filter_violations(view: View) -> View:
        conditions = (
            view.value(rule.measure) > view.value(rule.limit_measure)
            for rule in rules
            if rule.view == view.name
        )
        return View(view.name, view.rows.filter(reduce(or_, conditions)))

    views_with_rules = {rule.view for rule in rules}
    violating_rows = union_views(
        [filter_violations(view) for view in views if view.name in views_with_rules],
        build_comparisons,
    )
    comparisons = violating_rows.selectExpr(
        "db_view", "place", "period", "label", "inline_outer(comparisons)"
    )
    return comparisons.filter("value > limit_value")
